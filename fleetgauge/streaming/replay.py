"""Replay stored tables through a streaming job in arrival order to test it on historical data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import epoch_micros
from fleetgauge.plans.sizing import bounded_tasks
from fleetgauge.session import get_shuffle_partitions
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.scratch import temporary_folder
from fleetgauge.sources.tables import read_stream
from fleetgauge.streaming.job import StreamJob

# Jobs cache each batch while processing it, so larger tables are split into more loads.
_ROWS_PER_PARTITION = 1_000_000
_FINISHED = "replayed"


def replay(
    job: StreamJob,
    stream_tables: Mapping[str, DataFrame],
    static_tables: Sequence[DataFrame] = (),
    min_loads: int = 3,
) -> DataFrame:
    """Run a new ``job`` over complete tables, keyed by name, and return its result.

    Each incremental load lands unchanged in an input directory and the job resumes from its
    checkpoint, as in a scheduled run. A completed replay is not run again.
    """
    job_dir = Folder(job.spark, job.path)
    if job_dir.has(_FINISHED):
        return job.read()
    if job_dir.names():
        raise FileExistsError(f"a replay needs a new folder, but {job.path} is in use")

    arrivals = (
        df.select(_arrival(name).alias("at")) for name, df in stream_tables.items()
    )
    min_arrival, max_arrival, n_rows = (
        reduce(DataFrame.union, arrivals)
        .agg(F.min("at"), F.max("at"), F.count("*"))
        .first()
    )
    rows_per_load = _ROWS_PER_PARTITION * get_shuffle_partitions(job.spark)
    n_loads = max(min_loads, math.ceil(n_rows / rows_per_load))

    def assign_loads(name: str) -> DataFrame:
        bucket = F.width_bucket(
            _arrival(name), F.lit(min_arrival), F.lit(max_arrival), n_loads
        )
        return stream_tables[name].withColumn("load", F.least(bucket, F.lit(n_loads)))

    with ExitStack() as stack:
        feeds = [_ReplayFeed(name, assign_loads(name), stack) for name in stream_tables]
        for load in range(1, n_loads + 1):
            job.run(*(feed.deliver(load) for feed in feeds), *static_tables)
    job_dir.create_text(_FINISHED, "")
    return job.read()


def _arrival(table_name: str) -> Column:
    """Return a numeric column that orders the table's rows by arrival."""
    if table_name == "events":
        return F.col("event_id")
    return epoch_micros(
        F.col("opened_at" if table_name == "work_orders" else "received_at")
    )


class _ReplayFeed:
    """Stages a table partitioned by ``load`` in one pass, then streams it one load at a time."""

    def __init__(self, name: str, rows: DataFrame, stack: ExitStack) -> None:
        spark = rows.sparkSession
        self._waiting = stack.enter_context(temporary_folder(spark, "waiting"))
        self._inbox = stack.enter_context(temporary_folder(spark, "inbox"))
        with bounded_tasks(rows):
            rows.write.mode("append").partitionBy("load").parquet(self._waiting.path)
        self._stream = read_stream(spark, self._inbox.path, name)

    def deliver(self, load: int) -> DataFrame:
        """Move a staged load to the input directory and return the stream that reads it."""
        if self._waiting.has(f"load={load}"):
            self._waiting.move(f"load={load}", self._inbox, str(load))
        return self._stream
