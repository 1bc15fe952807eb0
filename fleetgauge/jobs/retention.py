"""Tiered retention: keep recent readings raw and roll up older ones into hourly summaries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import hour_start, utc_date
from fleetgauge.operators.readings import SERIES_KEY, filter_usable
from fleetgauge.operators.summaries import VALUE_STATS, merged_value_stats
from fleetgauge.sources.loads import Loads
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.sources.tables import SCHEMAS

RAW_SCHEMA = f"{SCHEMAS['readings']}, reading_date date"
HOURLY_SCHEMA = (
    "reading_id bigint, device_id bigint, metric string, ts timestamp_ntz, n_readings bigint, "
    "min_value double, max_value double, total_value double, reading_date date"
)


class Retention:
    """Maintains the ``raw`` and ``hourly`` tiers, both partitioned by reading date, under ``path``.

    Readings expire a whole date at a time, so the raw tier drops partitions and is never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, raw_days: int = 7) -> None:
        self._loads = Loads(spark, f"{path}/loads", SCHEMAS["readings"])
        self.raw = StoredTable(spark, f"{path}/raw", RAW_SCHEMA, "reading_date")
        self.hourly = StoredTable(
            spark, f"{path}/hourly", HOURLY_SCHEMA, "reading_date"
        )
        self._kept_raw = timedelta(days=raw_days)

    def update(self, readings: DataFrame, *cutoffs: datetime) -> None:
        """Append new usable readings to the raw tier, then roll up expired partitions."""
        self._drop_summarized()
        for load in self._loads.take(filter_usable(readings), cutoffs):
            if load.is_new_to(self.raw):
                new_readings = load.rows.withColumn(
                    "reading_date", utc_date(F.col("ts"))
                )
                self.raw.append(new_readings, load.number, staged=True)
        if not self._loads.through:
            return
        min_raw_date = (self._loads.through.date() - self._kept_raw).isoformat()
        # ISO dates sort lexicographically, except for years beyond 9999, which have a "+" prefix.
        if expired := [
            day for day in self.raw.partitions() if day < min_raw_date and day[0] != "+"
        ]:
            progress = {"raw_version": self.raw.version, "dates": expired}
            summaries = self.hourly.read(expired).unionByName(
                _to_summaries(self.raw.read(expired))
            )
            self.hourly.replace(_merge_hourly_summaries(summaries), progress, expired)
            self._drop_summarized()

    def read(self) -> DataFrame:
        """Return both tiers in a common schema. Hourly rows use their minimum ``reading_id``."""
        raw_dates = set(self.raw.partitions()) - set(self._summarized_raw_dates())
        raw = _to_summaries(self.raw.read(raw_dates)).withColumn("tier", F.lit("raw"))
        combined = raw.unionByName(
            self.hourly.read().withColumn("tier", F.lit("hourly"))
        )
        return combined.select("reading_id", "tier", *SERIES_KEY, "ts", *VALUE_STATS)

    def _summarized_raw_dates(self) -> list[str]:
        """Return dates rolled up but still in ``raw``, as happens between an update's commits."""
        progress = self.hourly.progress
        return (
            progress["dates"]
            if progress and progress["raw_version"] == self.raw.version
            else []
        )

    def _drop_summarized(self) -> None:
        if dates := self._summarized_raw_dates():
            self.raw.drop(dates)


def _to_summaries(readings: DataFrame) -> DataFrame:
    stat_cols = (F.col("value").alias(name) for name in VALUE_STATS[1:])
    count = F.lit(1).cast("bigint").alias("n_readings")
    return readings.select(
        "reading_id", *SERIES_KEY, "ts", count, *stat_cols, "reading_date"
    )


def _merge_hourly_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(
        *SERIES_KEY, hour_start(F.col("ts")).alias("ts"), "reading_date"
    ).agg(F.min("reading_id").alias("reading_id"), *merged_value_stats())
