"""Hourly statistics per metric over a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import HOUR, hour_start, utc_date
from fleetgauge.operators.summaries import merged_value_stats, value_stats
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.streaming.intake import MicroBatch
from fleetgauge.streaming.job import MAX_LATENESS, BoundedLatenessJob


class HourlyStats(BoundedLatenessJob):
    """Maintains hourly aggregates per metric, including windows that are still open.

    Each batch is aggregated and merged into the date partitions within the allowed lateness.
    Earlier partitions are never read or written again.
    """

    schema = (
        "metric string, window_start timestamp_ntz, window_end timestamp_ntz, n_readings bigint, "
        "min_value double, max_value double, total_value double, window_date date"
    )
    partition_by = "window_date"

    def read(self) -> DataFrame:
        return self.table().read().drop("window_date")

    def _merge(self, table: StoredTable, batch: MicroBatch) -> None:
        first_date = (batch.earliest - MAX_LATENESS).date().isoformat()
        open_partitions = [date for date in table.partitions() if date >= first_date]
        grouped = batch.rows.groupBy(
            "metric", hour_start(F.col("ts")).alias("window_start")
        )
        hourly_stats = (
            grouped.agg(*value_stats())
            .unionByName(table.read(open_partitions).drop("window_end", "window_date"))
            .groupBy("metric", "window_start")
            .agg(*merged_value_stats())
            .withColumn("window_end", F.col("window_start") + HOUR)
            .withColumn("window_date", utc_date(F.col("window_start")))
        )
        table.replace(hourly_stats, batch.number, open_partitions)
