"""Skew-tolerant window functions.

``Window.partitionBy(key)`` sends all rows of a key to one task, and one device may produce a third
of all rows. :func:`order_by_key` splits each hot key into slices of consecutive rows. Windows run
per slice and are then combined with aggregates of the other slices. Slice boundaries are sampled
sort keys rather than fixed times, so even rows with the same timestamp are spread evenly, and results
are exact for any boundaries. Every other key is a single slice; all rows share one scan and shuffle.

    order_by_key(readings, by=["device_id"], order=["ts", "reading_id"])
        .scan(previous=Previous("value"), total=Sum("value"))
        .rows
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.plans.hot_keys import (
    HotKeys,
    find_hot_keys_in_sample,
    key_sample,
    sample_fraction,
)
from fleetgauge.plans.scans import Scan
from fleetgauge.plans.sizing import estimate_task_count

_SLICE = "_slice"
_SAMPLED_ROWS_PER_SLICE = 20


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each partition key. Chained operations share one shuffle."""

    _by: Sequence[str]
    _order: Sequence[str]
    _rows: DataFrame
    _hot: HotKeys | None = None

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including the columns added so far."""
        return self._rows.drop(_SLICE) if self._hot else self._rows

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows by ``condition``; subsequent scans see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **columns: Column) -> OrderedRows:
        """Add columns that depend only on the current row."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def scan(self, **scans: Scan) -> OrderedRows:
        """Add one column per scan, computed over the rows with the same partition key."""
        if self._hot:
            rows = _apply_scans_across_slices(
                self._rows, self._by, self._order, scans, self._hot
            )
        else:
            rows = _apply_scans(self._rows, self._by, self._order, scans)
        return replace(self, _rows=rows)


def order_by_key(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    distinct: bool = False,
    sample_from: DataFrame | None = None,
) -> OrderedRows:
    """Partition ``rows`` on the ``by`` columns and sort by ``order``, ascending with nulls first.

    ``order`` must be unique within a key. With ``distinct``, rows that tie on ``order`` are
    deduplicated, which needs no extra shuffle. Select the needed columns first: if any key is hot,
    all columns of ``rows`` are shuffled.

    ``rows`` is sampled eagerly. If it is expensive to compute, materialize it first, or pass a
    cheaper DataFrame with similar partition and sort keys as ``sample_from``.
    """
    n_tasks = estimate_task_count(rows)
    sample = key_sample(sample_from or rows, [*by, *order]).persist()
    try:
        hot_keys = find_hot_keys_in_sample(sample, by, n_tasks or 0)
        boundaries = hot_keys and _SliceBoundaries(sample, by, order, hot_keys)
    finally:
        sample.unpersist()

    keys = [*by, _SLICE] if boundaries else by
    if boundaries:
        if distinct and boundaries.coincide:
            # Duplicates of a single row fill a whole slice, so deduplicate before the shuffle.
            rows = rows.dropDuplicates([*by, *order])
        rows = _repartition_for_reuse(boundaries.number_slices(rows), keys, n_tasks)
    elif n_tasks and keys:
        rows = rows.repartition(n_tasks, *keys)
    return OrderedRows(
        by,
        order,
        _drop_adjacent_duplicates(rows, keys, order) if distinct else rows,
        hot_keys,
    )


def _repartition_for_reuse(
    rows: DataFrame, keys: Sequence[str], n_tasks: int | None
) -> DataFrame:
    """Repartition ``rows`` so that all downstream branches reuse the same shuffle exchange.

    Spark reuses an exchange only if all branches have the same filters and columns. A filter that
    depends on the partition id blocks predicate pushdown and pruning of the columns it references.
    Its first operand is always true, so the hash is never evaluated.
    """
    always_true = (F.spark_partition_id() >= 0) | (F.xxhash64(*rows.columns) == 0)
    shuffled = rows.repartition(n_tasks, *keys) if n_tasks else rows.repartition(*keys)
    return shuffled.where(always_true)


def _drop_adjacent_duplicates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    is_first = F.rank().over(window) == F.row_number().over(window)
    return rows.withColumn("_is_first", is_first).where("_is_first").drop("_is_first")


def _apply_scans(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    return rows.withColumns(
        {name: scan.over(keys, order) for name, scan in scans.items()}
    )


def _apply_scans_across_slices(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, Scan],
    hot_keys: HotKeys,
) -> DataFrame:
    keys, sort_key = [*by, _SLICE], F.struct(*order)
    summaries = (scan.summary(sort_key).alias(name) for name, scan in scans.items())
    carries = (
        scan.carry(F.col(name), by, _SLICE).alias(name) for name, scan in scans.items()
    )
    # One row per slice: at most about four per shuffle partition, regardless of input size.
    slice_carries = (
        rows.where(hot_keys.condition)
        .groupBy(*keys)
        .agg(*summaries)
        .select(F.struct(*keys).alias("_keys"), F.struct(*carries).alias("_carried"))
    )

    def apply_carry(name: str) -> Column:
        partial, carry = F.col(name), F.col("_carried")
        return F.when(carry.isNull(), partial).otherwise(
            scans[name].with_carry(partial, carry[name])
        )

    return (
        _apply_scans(rows, keys, order, scans)
        .join(F.broadcast(slice_carries), F.struct(*keys) == F.col("_keys"), "left")
        .withColumns({name: apply_carry(name) for name in scans})
        .drop("_keys", "_carried")
    )


class _SliceBoundaries:
    """The ascending sort key values at which a new slice starts, for each hot key.

    A slice holds a fixed fraction of an average shuffle partition, so the number of boundaries and
    their sample size depend only on the partition count. Boundaries are collected once, so that
    every plan branch and retried task assigns the same slices.
    """

    def __init__(
        self,
        sample: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys,
    ) -> None:
        self._key_hash = F.xxhash64(*by)
        self._position = F.struct(*order)
        samples_per_slice = max(
            1, int(hot_keys.threshold / 2 * sample_fraction(sample.sparkSession))
        )
        step = min(_SAMPLED_ROWS_PER_SLICE, samples_per_slice)
        sort_keys = F.sort_array(F.collect_list(self._position))
        boundaries = (
            sample.where(hot_keys.condition)
            .sample(step / samples_per_slice, seed=2)
            .groupBy(self._key_hash.alias("_key_hash"))
            .agg(
                F.filter(sort_keys, lambda _, index: (index + 1) % step == 0).alias(
                    "_cuts"
                )
            )
        )
        arrow_table = boundaries.toArrow()
        bounds_per_key = [bounds.values for bounds in arrow_table["_cuts"]]
        self._table = sample.sparkSession.createDataFrame(
            arrow_table, boundaries.schema
        )
        self._most_cuts = max(map(len, bounds_per_key), default=0)
        self.coincide = any(
            a == b for bounds in bounds_per_key for a, b in pairwise(bounds)
        )

    def number_slices(self, rows: DataFrame) -> DataFrame:
        """Assign slice indexes by binary search, counting the key's boundaries at or before each row."""
        rows = rows.join(
            F.broadcast(self._table), self._key_hash == F.col("_key_hash"), "left"
        )
        rows = rows.withColumn(_SLICE, F.lit(0))
        slice_idx = F.col(_SLICE)
        for power in reversed(range(self._most_cuts.bit_length())):
            candidate_idx = slice_idx + 2**power
            can_advance = F.get("_cuts", candidate_idx - 1) <= self._position
            rows = rows.withColumn(
                _SLICE, F.when(can_advance, candidate_idx).otherwise(slice_idx)
            )
        # The generator is an optimization barrier. Without it, the optimizer would inline the search
        # steps when it traces a join key, and the expression would triple in size with every step.
        return rows.withColumn(_SLICE, F.explode(F.array(_SLICE))).drop(
            "_key_hash", "_cuts"
        )
