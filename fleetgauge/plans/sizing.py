"""Scale the task count with input size to keep the data per task bounded.

Spark sizes tasks by compressed bytes and never increases the number of shuffle partitions. Readings
are over ten times larger in memory than in Parquet, so sorts and hash tables would spill.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.session import get_hot_key_min_rows, overridden, get_shuffle_partitions

_INPUT_BYTES_PER_TASK = 16 * 1024 * 1024
# A task that writes to more partition directories than this sorts its remaining rows first.
_MAX_OPEN_FILES = 12
_COALESCE_CACHES = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the files and caches that ``rows`` reads from.

    Does not trigger a Spark job. Sources of unknown size are excluded.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    # The optimizer reports a size near Long.MaxValue for sources without statistics.
    return sum(size for size in sizes if size < 2**50)


def estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate the task count for the sources of ``rows``; ``None`` if one per core is enough."""
    n_tasks = math.ceil(estimate_source_bytes(rows) / _INPUT_BYTES_PER_TASK)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return math.ceil(n_tasks / n_cores) * n_cores if n_tasks > n_cores else None


def bounded_tasks(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that bounds task size for scans, shuffles and writes of ``rows``."""
    spark = rows.sparkSession
    settings = {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES}
    if n_tasks := estimate_task_count(rows):
        n_partitions = max(n_tasks, get_shuffle_partitions(spark))
        settings |= {
            "spark.sql.files.maxPartitionBytes": _INPUT_BYTES_PER_TASK,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": _INPUT_BYTES_PER_TASK,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_partitions,
        }
    return overridden(spark, {name: str(value) for name, value in settings.items()})


def rebalance_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance ``rows`` for a write partitioned by ``partition_col``.

    A hot key skips the shuffle if it makes up a large enough share of the tasks that contain it,
    since those tasks write few files on average. This only affects how work is distributed, never
    the result. ``rows`` is read several times, so it should be materialized or cached.
    """
    key_hash = F.xxhash64(partition_col)
    n_rows = F.col("count")
    is_hot_key = F.sum(n_rows) > get_hot_key_min_rows(rows.sparkSession)
    dense_keys = (
        rows.groupBy(F.spark_partition_id().alias("task"), key_hash.alias("key"))
        .count()
        .withColumn("share", n_rows / F.sum(n_rows).over(Window.partitionBy("task")))
        .groupBy("key")
        .agg((is_hot_key & (F.avg("share") * _MAX_OPEN_FILES >= 1)).alias("is_dense"))
        .where("is_dense")
        .collect()
    )
    if not dense_keys:
        return rows.hint("rebalance", partition_col)
    is_dense = key_hash.isin([row.key for row in dense_keys])
    return rows.where(is_dense).union(
        rows.where(~is_dense).hint("rebalance", partition_col)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` with a partition count suited to its size, and unpersist on exit."""
    try:
        with bounded_tasks(rows), overridden(rows.sparkSession, _COALESCE_CACHES):
            rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
