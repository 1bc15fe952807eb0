"""Persisted daily summaries per series, updated incrementally as late readings arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import utc_date
from fleetgauge.operators.readings import SERIES_KEY, filter_timestamped
from fleetgauge.operators.summaries import merged_value_stats, value_stats
from fleetgauge.sources.loads import Loads
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.sources.tables import DELIVERY_SCHEMA

SUMMARY_SCHEMA = (
    "device_id bigint, metric string, reading_date date, n_readings bigint, min_value double, "
    "max_value double, total_value double, n_late bigint, last_received_at timestamp_ntz"
)


class SeriesSummary:
    """Maintains the ``days`` table, partitioned by reading date, under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._loads = Loads(spark, f"{path}/loads", DELIVERY_SCHEMA)
        self.days = StoredTable(spark, path, SUMMARY_SCHEMA, "reading_date")

    def update(self, readings: DataFrame, *cutoffs: datetime) -> None:
        """Merge new readings into their date partitions, leaving other partitions untouched."""
        for load in self._loads.take(
            filter_timestamped(readings).drop("props"), cutoffs
        ):
            if load.is_new_to(self.days):
                self.days.merge(
                    _summarize(load.rows), _merge_daily_summaries, load.number
                )


def _summarize(readings: DataFrame) -> DataFrame:
    is_late = utc_date(F.col("received_at")) > utc_date(F.col("ts"))
    return readings.groupBy(
        *SERIES_KEY, utc_date(F.col("ts")).alias("reading_date")
    ).agg(
        *value_stats(),
        F.count_if(is_late).alias("n_late"),
        F.max("received_at").alias("last_received_at"),
    )


def _merge_daily_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*SERIES_KEY, "reading_date").agg(
        *merged_value_stats(),
        F.sum("n_late").alias("n_late"),
        F.max("last_received_at").alias("last_received_at"),
    )
