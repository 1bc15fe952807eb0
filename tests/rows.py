"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources.tables import SCHEMAS
from tests.odd_fleet import START, to_arrow


def at(**offset: float) -> datetime:
    """Return ``START`` (midnight) plus ``offset``, given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def reading(
    reading_id: int,
    ts: datetime | None,
    value: float | None = 1.0,
    device_id: int = 1,
    metric: str = "power",
    props: str | None = None,
    received_at: datetime | None = None,
) -> tuple:
    """Build a ``readings`` row; ``received_at`` defaults to the event time ``ts``."""
    return (reading_id, device_id, metric, ts, value, props, received_at or ts)


def device(
    device_id: int, site_id: int | None = 1, is_gateway: bool | None = False
) -> tuple:
    """Build a ``devices`` row."""
    return (device_id, site_id, "a1", "1.0", is_gateway, 3600)


def table(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the input table ``table_name``."""
    return spark.createDataFrame(to_arrow(table_name, rows), SCHEMAS[table_name])


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of ``df`` (all by default) as sorted tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def column(df: DataFrame, column_name: str) -> list:
    """Collect one column of ``df`` as a sorted list."""
    return [value for (value,) in collect_tuples(df, column_name)]


def rows_on_disk(folder: Path | str) -> int:
    """Count rows in all Parquet files under ``folder``, including files no table references."""
    files = filter(Path.is_file, Path(folder).rglob("*.parquet"))
    return sum(pq.read_metadata(file).num_rows for file in files)
