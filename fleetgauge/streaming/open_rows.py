"""Streaming state stored as a changelog, so that small batches write only deltas.

Spark's keyed state would send all of a device's rows to one task, and emits nothing until the
watermark has passed. Here the state is the ``open`` partition of the job's table: a changelog in
which inserts have weight 1 and retractions have weight -1. Matching pairs cancel during compaction.
Rows that can no longer change move to the ``final`` partition in the same commit.

A batch as large as the log would retract most of it, so it rewrites the log instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.joins import lookup_join
from fleetgauge.plans.sizing import cached, estimate_source_bytes
from fleetgauge.sources.loads import Load
from fleetgauge.sources.scratch import materialize, release
from fleetgauge.sources.stored_table import StoredTable

OPEN, FINAL = "open", "final"
LOG_COLUMNS = "weight bigint, status string"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AffectedRows:
    """The ``log`` entries of the open rows that a batch updates.

    If ``rest`` (the unaffected entries) is set, the log is rewritten. Otherwise deltas are appended.
    """

    log: DataFrame
    rest: DataFrame | None = None


def net_changes(log: DataFrame) -> DataFrame:
    """Sum the weights of identical rows in a log segment and drop those that cancel out."""
    totals = log.groupBy(*log.drop("weight").columns).agg(
        F.sum("weight").alias("weight")
    )
    return totals.where("weight != 0")


def read_current_rows(table: StoredTable) -> DataFrame:
    """Read the final and open rows, with their ``status``."""
    return (
        table.read([FINAL]).unionByName(net_changes(table.read([OPEN]))).drop("weight")
    )


def find_affected_rows(
    table: StoredTable, batch: Load, keys: Sequence[str], is_due: Column
) -> AffectedRows:
    """Find the open rows that are due or that may match the batch on ``keys``.

    The key lookup is skipped for a batch at least as large as the log, since updating every key
    then costs at most about as much as processing the batch. Null keys never match a batch.
    """
    log = table.read([OPEN])
    if OPEN not in table.partitions() or estimate_source_bytes(
        log
    ) <= estimate_source_bytes(batch.rows):
        has_key = reduce(and_, map(F.isnotnull, keys))
        is_affected = has_key | F.coalesce(is_due, F.lit(False))
        return AffectedRows(log.where(is_affected), rest=log.where(~is_affected))
    batch_keys = batch.rows.select(*keys, F.lit(True).alias("is_touched")).distinct()
    flagged_log = lookup_join(log, batch_keys, *keys)
    return AffectedRows(
        flagged_log.where(F.col("is_touched") | is_due).drop("is_touched")
    )


def update_open_rows(
    table: StoredTable, affected: AffectedRows, change: Transform, number: int
) -> None:
    """Replace the ``affected`` open rows with the result of applying ``change`` to them.

    ``change`` must flag final rows in an ``is_final`` column. It must not modify rows that are
    neither due nor matched by a key in the batch.
    """
    write = _append_deltas if affected.rest is None else _rewrite_log
    write(table, affected, change, number)


def _append_deltas(
    table: StoredTable, affected: AffectedRows, change: Transform, number: int
) -> None:
    before = table.read([])
    if OPEN in table.partitions():
        before = materialize(net_changes(affected.log), "open-rows")
    after = _apply_transform(before, change)
    retractions = before.withColumn("weight", -F.col("weight"))
    is_open = F.col("status") == OPEN
    # Final rows are never retracted, so they skip the shuffle.
    with cached(after):
        deltas = net_changes(after.where(is_open).union(retractions))
        table.append(after.where(~is_open).unionByName(deltas), number)
    release(before)


def _rewrite_log(
    table: StoredTable, affected: AffectedRows, change: Transform, number: int
) -> None:
    before, unaffected = affected.log, affected.rest
    # Entries within a single folder never cancel each other.
    if len(table.folders([OPEN])) > 1:
        before = materialize(net_changes(before), "open-rows")
        unaffected = net_changes(unaffected)
    table.append(
        _apply_transform(before, change).unionByName(unaffected),
        number,
        replacing=[OPEN],
    )
    release(before)


def _apply_transform(before: DataFrame, change: Transform) -> DataFrame:
    status = F.when(F.col("is_final"), FINAL).otherwise(OPEN)
    after = change(before.drop("weight", "status"))
    return after.withColumns({"weight": F.lit(1), "status": status}).select(
        *before.columns
    )
