"""Exact medians and percentiles without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.ordered import OrderedRows, order_by_key
from fleetgauge.plans.scans import Count, WindowFrame


def ranked(
    rows: DataFrame, by: Sequence[str], value_column: str, id_column: str
) -> OrderedRows:
    """Add each row's 1-based ``rank`` by ascending ``value_column``, and its ``group_size``.

    Rows in a group with the same ``id_column`` value are duplicates and count once.
    """
    return order_by_key(rows, by, [value_column, id_column], distinct=True).scan(
        rank=Count(), group_size=Count(span=WindowFrame.WHOLE)
    )


def percentile(column: str, percent: int) -> Column:
    """Aggregate ranked rows to the value at rank ``ceil(group_size * percent / 100)``."""
    return F.min(
        F.when(F.col("rank") * 100 >= F.col("group_size") * percent, F.col(column))
    )


def median_term(column: str) -> Column:
    """Return a ranked row's contribution to its group's median.

    A single middle row contributes its full value; two middle rows each contribute half of theirs.
    """
    center_offset = F.abs(2 * F.col("rank") - F.col("group_size") - 1)
    return F.when(center_offset == 0, F.col(column)).when(
        center_offset == 1, F.col(column) / 2
    )
