"""Detection of hot keys that would overload a single task after a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.session import get_hot_key_min_rows, get_shuffle_partitions

# Expected number of sampled rows for the smallest hot key.
_SAMPLED_ROWS_PER_HOT_KEY = 200


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching rows with hot keys, and the row count above which a key is hot."""

    condition: Column
    threshold: float


def sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / get_hot_key_min_rows(spark))


def key_sample(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and sample the rows. Sampling requires a full scan of those columns."""
    return rows.select(*columns).sample(sample_fraction(rows.sparkSession), seed=1)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Find the keys with over half the rows of an average shuffle partition, if there are any.

    Runs one job over the key columns. By definition there are at most twice as many hot keys as
    partitions. The result only affects how work is distributed, never the query output.
    """
    return find_hot_keys_in_sample(key_sample(rows, keys), keys)


def find_hot_keys_in_sample(
    sample: DataFrame, keys: Sequence[str], n_tasks: int = 0
) -> HotKeys | None:
    """Like :func:`find_hot_keys`, but takes an existing :func:`key_sample` so it can be reused.

    Pass ``n_tasks`` if the shuffle may have more partitions than the session default.
    """
    spark = sample.sparkSession
    min_rows = get_hot_key_min_rows(spark)
    max_hot_keys = 2 * max(n_tasks, get_shuffle_partitions(spark))
    fraction = sample_fraction(spark)
    # Cast first: hashes depend on the data type, and the condition may be applied to another table.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(sample.schema[key].dataType) for key in keys)
    )
    top_counts = dict(
        sample.select(key_hash.alias("key_hash"))
        .rollup("key_hash")
        .agg((F.count("*") / fraction).alias("n_rows"))
        .where(F.col("n_rows") > min_rows)
        .orderBy(F.desc("n_rows"))
        .take(max_hot_keys + 1)
    )
    total_rows = top_counts.pop(None, 0)
    threshold = max(min_rows, total_rows / max_hot_keys)
    hot_hashes = [
        hash_value for hash_value, n_rows in top_counts.items() if n_rows > threshold
    ]
    return HotKeys(key_hash.isin(hot_hashes), threshold) if hot_hashes else None
