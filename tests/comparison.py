"""Helpers for comparing a job's result with its SQL definition or with another result."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.queries import get_sql_definition
from fleetgauge.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists() and name in sql:
                conn.read_parquet(str(path)).create(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: pa.Table | DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``result`` has the columns, types and rows of the SQL definition ``name``."""
    assert_same_rows(result, run_sql(data_dir, get_sql_definition(name)))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    n_rows = min(len(actual), len(expected))
    for actual_col, expected_col in zip(
        actual[:n_rows].columns, expected[:n_rows].columns
    ):
        for row_index in _find_differing_rows(actual_col, expected_col)[:1]:
            raise AssertionError(
                f"{len(actual)} rows, expected {len(expected)}\n"
                f"     got {actual.slice(row_index, 1).to_pylist()}\n"
                f"expected {expected.slice(row_index, 1).to_pylist()}"
            )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _sort_rows(rows: pa.Table | DataFrame) -> pa.Table:
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    sortable = [field for field in table.schema if not pa.types.is_nested(field.type)]
    sort_fields = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _find_differing_rows(a: pa.ChunkedArray, b: pa.ChunkedArray) -> list[int]:
    if pa.types.is_floating(a.type):
        is_close = np.isclose(
            a.to_numpy(), b.to_numpy(), rtol=1e-8, atol=1e-9, equal_nan=True
        )
        return list(
            np.flatnonzero(
                ~is_close | (a.is_null().to_numpy() != b.is_null().to_numpy())
            )
        )
    if a.equals(b):
        return []
    return [i for i, (x, y) in enumerate(zip(a.to_pylist(), b.to_pylist())) if x != y]
