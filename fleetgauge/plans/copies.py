"""Deduplication of identical rows ahead of a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.sizing import bounded_tasks, cached
from fleetgauge.session import get_broadcast_max_bytes
from fleetgauge.sources.scratch import materialize, release

_BYTES_PER_BITMAP_ROW = 24


def get_dedup_key(rows: DataFrame) -> list[str]:
    """Return the columns to deduplicate on: all except those of type double.

    Leaving string columns out of the key would force a sort aggregate instead of a hash aggregate.
    Doubles are left out because grouping would normalize -0.0 to 0.0.
    """
    return [name for name, sql_type in rows.dtypes if sql_type != "double"]


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate identical rows, which must include an id. Select the needed columns first."""
    return rows.dropDuplicates(get_dedup_key(rows))


@contextmanager
def distinct_rows(rows: DataFrame, id_column: str) -> Iterator[DataFrame]:
    """Yield the same rows as :func:`drop_duplicate_rows`, shuffling only possible duplicates.

    Only the ids are counted, and duplicate ids are hashed into a bitmap of bounded size. A row whose
    bit is unset is unique and skips the shuffle. All others are compared in full, so the result is
    exact regardless of hash collisions. The result is only valid inside the ``with`` block.
    ``rows`` is read several times, so it should be materialized or cached.
    """
    n_words = max(
        1, get_broadcast_max_bytes(rows.sparkSession) // _BYTES_PER_BITMAP_ROW
    )
    id_hash = F.xxhash64(id_column)
    word = F.pmod(F.shiftright(id_hash, 6), F.lit(n_words))
    bit = id_hash.bitwiseAND(63).cast("int")
    duplicate_ids = rows.groupBy(id_column).count().where("count > 1")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias(
        "_bits"
    )
    with bounded_tasks(rows):
        bitmap = materialize(
            duplicate_ids.groupBy(word.alias("_word")).agg(bits), "repeated-ids"
        )
    joined = rows.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    is_candidate = F.getbit(F.zeroifnull("_bits"), bit) == 1
    try:
        with cached(
            drop_duplicate_rows(joined.where(is_candidate).select(*rows.columns))
        ) as deduped:
            yield joined.where(~is_candidate).select(*rows.columns).union(deduped)
    finally:
        release(bitmap)
