"""Lookup and as-of joins for large, skewed fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fleetgauge.plans.hot_keys import find_hot_keys
from fleetgauge.plans.ordered import order_by_key
from fleetgauge.plans.scans import Nearest
from fleetgauge.session import get_broadcast_max_bytes

# The optimizer's size estimates are based on compressed file sizes.
_COMPRESSION_SAFETY_FACTOR = 100


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast.

    Scans the table to measure it, unless the optimizer's conservative estimate is far below the limit.
    """
    max_bytes = get_broadcast_max_bytes(table.sparkSession)
    estimated_bytes = int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if estimated_bytes * _COMPRESSION_SAFETY_FACTOR <= max_bytes:
        return True
    row_bytes = _variable_length_bytes(F.struct("*"), table.schema)
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _variable_length_bytes(value: Column, sql_type: DataType) -> Column:
    """Estimate a value's in-memory size, excluding its fixed 8-byte slot in the row or array."""
    if isinstance(sql_type, StructType):
        field_sizes = (
            _variable_length_bytes(value[field.name], field.dataType)
            for field in sql_type
        )
        return sum(field_sizes, F.lit(8 * (len(sql_type) + 1)))
    if isinstance(sql_type, ArrayType):
        size = F.aggregate(
            value,
            F.lit(16),
            lambda total, item: total
            + 8
            + _variable_length_bytes(item, sql_type.elementType),
        )
    elif isinstance(sql_type, (StringType, BinaryType, MapType)):
        size = F.octet_length(value.cast("string"))
    else:
        return F.lit(0)
    return F.coalesce(size, F.lit(0))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``table`` if it fits within the broadcast size limit."""
    return F.broadcast(table) if fits_broadcast(table) else table


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` with a lookup table that has one or a few rows per key.

    A small table is broadcast. A large one uses a shuffle join, except for hot keys, whose few
    lookup rows are broadcast so their facts aren't shuffled. If ``facts`` is expensive to compute,
    pass a cheaper DataFrame with a similar key distribution as ``sample_from``.
    """
    join_keys = list(keys)
    if fits_broadcast(table):
        return facts.join(F.broadcast(table), join_keys, how)
    hot_keys = find_hot_keys(sample_from or facts, keys)
    if hot_keys is None:
        return facts.join(table, join_keys, how)
    hot_lookup = broadcast_if_small(table.where(hot_keys.condition))
    shuffled = facts.where(~hot_keys.condition).join(table, join_keys, how)
    return shuffled.unionByName(
        facts.where(hot_keys.condition).join(hot_lookup, join_keys, how)
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    fact_order: tuple[str, str],
    version_order: tuple[str, str],
) -> DataFrame:
    """Add a ``version`` struct to each fact: its key's latest version at or before its timestamp.

    ``fact_order`` and ``version_order`` each name a timestamp column and an id column. Rows with the
    same id on one side are duplicates, and each fact is returned once. ``version`` is null for facts
    that precede their key's first version or have a null timestamp. Both sides are unioned into one
    timeline, so no fact matches more than one version.
    """

    def to_timeline(
        rows: DataFrame, order: tuple[str, str], is_fact: bool
    ) -> DataFrame:
        renamed = rows.withColumnsRenamed(dict(zip(order, ("_time", "_id"))))
        return renamed.withColumn("_is_fact", F.lit(is_fact))

    version = F.struct(*(name for name in versions.columns if name not in keys)).alias(
        "version"
    )
    timeline = to_timeline(facts, fact_order, True).unionByName(
        to_timeline(
            versions.select(*keys, *version_order, version), version_order, False
        ),
        allowMissingColumns=True,
    )
    return (
        order_by_key(timeline, keys, ["_time", "_is_fact", "_id"], distinct=True)
        .scan(version=Nearest("version"))
        .rows.where("_is_fact")
        .withColumnsRenamed(dict(zip(("_time", "_id"), fact_order)))
        .select(*facts.columns, "version")
    )
