"""Validation of readings against timestamp rules, the device registry and metric limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.quality import (
    clean_metric,
    has_plausible_timestamp,
    is_finite,
    within_limits,
)
from fleetgauge.plans.joins import lookup_join

ACCEPTED = "ok"


def validate(
    readings: DataFrame,
    devices: DataFrame,
    metric_specs: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``clean_metric`` and ``verdict`` (the first failed check, or ``ok``) to each reading."""
    registered_devices = devices.select("device_id", F.lit(True).alias("is_registered"))
    limits = metric_specs.selectExpr(
        "metric AS clean_metric", "min_valid", "max_valid", "true AS is_known"
    )
    enriched = lookup_join(
        readings, registered_devices, "device_id", sample_from=sample_from
    )
    enriched = lookup_join(
        enriched.withColumn("clean_metric", clean_metric(F.col("metric"))),
        limits,
        "clean_metric",
    )
    value = F.col("value")
    verdict = (
        F.when(F.col("ts").isNull(), "no_time")
        .when(~has_plausible_timestamp(), "bad_clock")
        .when(F.col("is_registered").isNull(), "unknown_device")
        .when(F.col("is_known").isNull(), "unknown_metric")
        .when(~is_finite(value), "no_value")
        .when(
            ~within_limits(value, F.col("min_valid"), F.col("max_valid")),
            "out_of_range",
        )
        .otherwise(ACCEPTED)
    )
    return enriched.select(*readings.columns, "clean_metric", verdict.alias("verdict"))
