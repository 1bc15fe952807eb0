"""Validation job that routes readings to the accepted or quarantine table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.quality import clean_metric
from fleetgauge.operators.validation import ACCEPTED, validate
from fleetgauge.sources.loads import Loads
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.sources.tables import SCHEMAS

VALIDATED_SCHEMA = f"{SCHEMAS['readings']}, verdict string"


class Validation:
    """Maintains the ``accepted``, ``quarantine`` and verdict ``counts`` tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._loads = Loads(spark, f"{path}/loads", VALIDATED_SCHEMA)
        self.accepted = StoredTable(spark, f"{path}/accepted", SCHEMAS["readings"])
        self.quarantine = StoredTable(spark, f"{path}/quarantine", VALIDATED_SCHEMA)
        self.counts = StoredTable(
            spark, f"{path}/counts", "verdict string, n_readings bigint"
        )

    def update(
        self,
        readings: DataFrame,
        devices: DataFrame,
        metric_specs: DataFrame,
        *cutoffs: datetime,
    ) -> None:
        """Validate new readings. Normalize accepted metric names; quarantine other rows as is."""

        def validate_load(df: DataFrame) -> DataFrame:
            return validate(df, devices, metric_specs, sample_from=readings)

        is_accepted = F.col("verdict") == ACCEPTED
        for load in self._loads.take(readings, cutoffs, validate_load):
            if load.is_new_to(self.quarantine):
                self.quarantine.append(load.rows.where(~is_accepted), load.number)
            if load.is_new_to(self.accepted):
                cleaned = load.rows.withColumn("metric", clean_metric(F.col("metric")))
                self.accepted.append(cleaned.where(is_accepted), load.number)
            if load.is_new_to(self.counts):
                increments = load.rows.selectExpr("verdict", "1L AS n_readings")
                self.counts.merge(increments, _sum_verdict_counts, load.number)

    def verdicts(self) -> DataFrame:
        """Return every stored reading with its normalized metric name and verdict."""
        accepted = self.accepted.read().withColumn("verdict", F.lit(ACCEPTED))
        rejected = self.quarantine.read().withColumn(
            "metric", clean_metric(F.col("metric"))
        )
        return accepted.unionByName(rejected).select(
            "reading_id", "device_id", "metric", "verdict"
        )


def _sum_verdict_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("verdict").agg(F.sum("n_readings").alias("n_readings"))
