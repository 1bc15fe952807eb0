"""Summary statistics (count, min, max, sum and mean) per day, window, site and model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import (
    HOUR,
    MICROSECOND,
    hour_start,
    to_interval_string,
    seconds_between,
    utc_date,
)
from fleetgauge.functions.quality import finite_or_null, has_plausible_timestamp
from fleetgauge.operators.readings import (
    SERIES_KEY,
    deduplicate,
    deduplicate_by_device,
    filter_plausible,
    filter_timestamped,
    filter_usable,
)
from fleetgauge.operators.registry import join_device_sites
from fleetgauge.plans.joins import broadcast_if_small, lookup_join

VALUE_STATS = ("n_readings", "min_value", "max_value", "total_value")
WIDE_METRICS = ("temperature", "humidity", "battery", "power", "pm25", "vibration")


def value_stats() -> list[Column]:
    """Return aggregates for the reading count and the min, max and sum of finite values."""
    value = finite_or_null(F.col("value"))
    return [
        F.count("*").alias("n_readings"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(value).alias("total_value"),
    ]


def merged_value_stats() -> list[Column]:
    """Return aggregates that merge partial :func:`value_stats` over disjoint sets of readings."""
    return [
        F.sum("n_readings").alias("n_readings"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("total_value").alias("total_value"),
    ]


def daily_summary(readings: DataFrame) -> DataFrame:
    """Compute :func:`value_stats` per device and UTC date, across all metrics."""
    return (
        deduplicate_by_device(filter_timestamped(readings))
        .groupBy("device_id", utc_date(F.col("ts")).alias("reading_date"))
        .agg(*value_stats())
    )


def window_stats(
    readings: DataFrame, size: timedelta = HOUR, slide: timedelta | None = None
) -> DataFrame:
    """Compute :func:`value_stats` per metric and non-empty window ``[start, end)``.

    Windows overlap if ``slide`` is shorter than ``size``. They are then merged from partial
    aggregates of non-overlapping panes, so each reading is processed only once.
    """
    slide = slide or size
    pane_size = MICROSECOND * math.gcd(size // MICROSECOND, slide // MICROSECOND)
    pane = F.window("ts", to_interval_string(pane_size))
    deduplicated = deduplicate(
        filter_timestamped(readings).select("reading_id", "metric", "ts", "value")
    )
    stats = deduplicated.groupBy("metric", pane).agg(*value_stats())
    if slide != size:
        window = F.window("start", to_interval_string(size), to_interval_string(slide))
        panes = stats.withColumn("start", F.col("window.start")).drop("window")
        stats = panes.groupBy("metric", window).agg(*merged_value_stats())
    return stats.select(
        "metric",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *VALUE_STATS,
    )


def pivot_hourly(
    readings: DataFrame, metrics: Sequence[str] = WIDE_METRICS
) -> DataFrame:
    """Pivot to one row per device and hour, with a column for the mean of each of ``metrics``."""
    metric = F.col("metric")
    means = (
        F.avg(F.when(metric == name, F.col("value"))).alias(name) for name in metrics
    )
    return (
        deduplicate_by_device(filter_usable(readings).where(metric.isin(*metrics)))
        .groupBy("device_id", hour_start(F.col("ts")).alias("hour_start"))
        .agg(F.count("*").alias("n_readings"), *means)
    )


def fleet_rollup(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregate each metric at site-model, site, model and fleet level, labeled by ``grain``.

    Readings are pre-aggregated per series. The registry join and the four grouping sets then
    process one row per series, so the row count equals the distinct device count.
    """
    per_series = (
        deduplicate_by_device(filter_usable(readings))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
        )
    )
    registry = broadcast_if_small(devices.select("device_id", "site_id", "model"))
    grains = F.lit(["site_model", "site", "model", "fleet"])
    groupings = [
        ["metric", "site_id", "model"],
        ["metric", "site_id"],
        ["metric", "model"],
    ]
    return (
        per_series.join(registry, "device_id", "left")
        .groupingSets([*groupings, ["metric"]], "metric", "site_id", "model")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            F.count("*").alias("n_devices"),
            F.sum("n").alias("n_readings"),
            (F.sum("total") / F.sum("n")).alias("mean_value"),
            F.max("peak").alias("max_value"),
        )
        .select(
            "grain", *groupings[0], "n_devices", "n_readings", "mean_value", "max_value"
        )
    )


def site_peak_demand(
    readings: DataFrame, devices: DataFrame, max_gap_hours: int = 3
) -> DataFrame:
    """Find the hour with the highest total power demand for each site and UTC day.

    Supply is sized and billed by this coincident peak, not by the sum of the meters' own peaks.
    A meter still draws power while not reporting, so gaps up to ``max_gap_hours`` are interpolated.
    ``n_meters`` counts the meters in the peak, and ``n_bridged`` the interpolated ones among them.
    ``load_factor`` is the day's mean demand divided by its peak. Ties go to the earliest hour.
    """
    hour = F.col("hour")
    mean = F.col("mean")
    step = F.col("step")
    demand = F.col("demand")
    device_window = Window.partitionBy("device_id").orderBy("hour")
    hours_to_next = (
        seconds_between(hour, F.lead(hour).over(device_window)) / HOUR.total_seconds()
    ).cast("int")
    hours_to_fill = F.when(
        F.col("apart") <= max_gap_hours + 1, F.col("apart") - 1
    ).otherwise(0)
    per_meter = (
        deduplicate_by_device(
            filter_plausible(readings, "power").where(has_plausible_timestamp())
        )
        .groupBy("device_id", hour_start(F.col("ts")).alias("hour"))
        .agg(F.avg("value").alias("mean"))
        .withColumns(
            {"apart": hours_to_next, "rise": F.lead(mean).over(device_window) - mean}
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .withColumn("hour", hour + step * F.lit(HOUR))
        .withColumn("mean", mean + F.zeroifnull(F.col("rise") * step / F.col("apart")))
    )
    peak = F.struct(
        hour.alias("peak_hour"), demand.alias("peak_power"), "n_meters", "n_bridged"
    )
    return (
        join_device_sites(per_meter, devices)
        .groupBy("site_id", "hour")
        .agg(
            # Round so that equal demands tie regardless of floating-point summation order.
            F.round(F.sum(mean), 6).alias("demand"),
            F.count("*").alias("n_meters"),
            F.count_if(step > 0).alias("n_bridged"),
        )
        .groupBy("site_id", utc_date(hour).alias("reading_date"))
        .agg(
            F.min_by(peak, F.struct(-demand, hour)).alias("peak"),
            F.try_divide(F.avg(demand), F.max(demand)).alias("load_factor"),
        )
        .select("site_id", "reading_date", "peak.*", "load_factor")
    )


def site_local_days(
    readings: DataFrame, devices: DataFrame, sites: DataFrame
) -> DataFrame:
    """Aggregate each site's metrics by local date, using UTC if it has no valid time zone."""
    is_valid = _is_region_zone(sites.sparkSession, F.col("time_zone"))
    zones = sites.select(
        "site_id",
        F.when(is_valid, F.col("time_zone")).otherwise("UTC").alias("zone_used"),
    )
    device_zones = lookup_join(
        devices.select("device_id", "site_id"), zones, "site_id", how="inner"
    )
    local_date = F.convert_timezone(F.lit("UTC"), F.col("zone_used"), "ts").cast("date")
    measurements = deduplicate_by_device(filter_usable(readings))
    return (
        lookup_join(
            measurements, device_zones, "device_id", how="inner", sample_from=readings
        )
        .groupBy("site_id", "metric", local_date.alias("local_date"), "zone_used")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        )
    )


def _is_region_zone(spark: SparkSession, name: Column) -> Column:
    """Check whether ``name`` is an IANA Region/City time zone that Spark supports."""
    zone_ids = spark._jvm.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    )
    is_known = F.array_contains(F.split(F.lit(zone_ids), " "), name)
    return is_known & name.contains("/") & ~name.startswith("SystemV/")
