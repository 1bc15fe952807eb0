"""Approximate aggregations using mergeable sketches whose size doesn't grow with the fleet."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import utc_date
from fleetgauge.functions.quality import is_finite
from fleetgauge.operators.readings import deduplicate
from fleetgauge.plans.joins import lookup_join

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def build_device_sketches(readings: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of device ids per metric and arrival date.

    The default takes at most 16 KB per sketch and has a standard error of 0.8%.
    """
    return readings.groupBy(
        "metric", utc_date(F.col("received_at")).alias("received_date")
    ).agg(F.hll_sketch_agg("device_id", lg_buckets).alias("devices"))


def merge_device_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one per metric and date."""
    return sketches.groupBy("metric", "received_date").agg(
        F.hll_union_agg("devices").alias("devices")
    )


def active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct device count per metric across all dates in ``sketches``."""
    return sketches.groupBy("metric").agg(
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("n_devices")
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct device counts per metric."""
    day_offset = F.col("days_later")
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(
            "metric", F.date_add("received_date", day_offset).alias("received_date")
        )
        .agg(
            F.max(F.when(day_offset == 0, F.hll_sketch_estimate("devices"))).alias(
                "day_devices"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("week_devices"),
        )
        .where(F.col("day_devices").isNotNull())
    )


def estimate_value_quantiles(
    readings: DataFrame,
    devices: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of finite values per metric and model, within ``rank_error`` by rank."""
    values = readings.select("reading_id", "device_id", "metric", "value")
    values = deduplicate(values.where(is_finite(F.col("value"))))
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        lookup_join(
            values,
            devices.select("device_id", "model"),
            "device_id",
            sample_from=readings,
        )
        .groupBy("metric", "model")
        .agg(F.count("*").alias("n_readings"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def find_heavy_hitters(readings: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find devices with more than ``min_share`` of a day's deliveries, including redeliveries.

    One frequent-items sketch per day replaces an exact count per device and day. It is sized so
    that the estimation error is less than a quarter of ``min_share`` of the day's rows.
    """
    k = math.ceil(2 / min_share)
    top_devices = F.call_function(
        "approx_top_k", F.col("device_id"), F.lit(k), F.lit(8 * k)
    )
    return (
        readings.groupBy(utc_date(F.col("received_at")).alias("received_date"))
        .agg(top_devices.alias("senders"), F.count("*").alias("day_rows"))
        .selectExpr(
            "received_date",
            "inline(senders) AS (device_id, estimated_rows)",
            "day_rows",
        )
        .where(F.col("estimated_rows") > F.col("day_rows") * min_share)
    )
