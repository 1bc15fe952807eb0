"""Device health reports, battery life forecasts and reliability by model."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import (
    DAY,
    EPOCH,
    seconds_between,
    time_literal,
    utc_date,
)
from fleetgauge.functions.quality import finite_or_null, has_plausible_timestamp
from fleetgauge.operators.activity import OFFLINE_THRESHOLD
from fleetgauge.operators.alerts import ALERT_LIMIT, crosses_above
from fleetgauge.operators.readings import (
    MEASUREMENT_COLUMNS,
    SERIES_KEY,
    SERIES_ORDER,
    get_last_arrival,
    filter_plausible,
)
from fleetgauge.plans.ordered import order_by_key
from fleetgauge.plans.scans import Count, Nearest, Previous, WindowFrame

# Drain rates below this, in percent per day, are indistinguishable from noise.
_MIN_DRAIN = 0.01


def build_health_report(
    readings: DataFrame, devices: DataFrame, limit: float = ALERT_LIMIT
) -> DataFrame:
    """Return one summary row per device that is registered or has sent readings.

    A device is ``silent`` if its last arrival is more than a day behind the fleet's last arrival.
    """
    count_columns = ("n_readings", "n_missing", "n_gaps", "n_alerts")
    # Gaps are longer than a day, so they can only occur between a device's daily aggregates.
    device_window = Window.partitionBy("device_id").orderBy("first_ts")
    follows_gap = (
        F.col("first_ts") - F.lag("last_ts").over(device_window) > OFFLINE_THRESHOLD
    )
    device_stats = (
        _aggregate_device_days(readings, limit)
        .withColumn("n_gaps", follows_gap.cast("int"))
        .groupBy("device_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.max("last_received_at").alias("last_received_at"),
        )
    )
    fleet_last_arrival = time_literal(get_last_arrival(readings))
    status = (
        F.when(F.col("last_received_at").isNull(), "never_seen")
        .when(
            fleet_last_arrival - F.col("last_received_at") > OFFLINE_THRESHOLD, "silent"
        )
        .otherwise("active")
    )
    registered_devices = devices.select("device_id", F.lit(True).alias("is_registered"))
    return device_stats.join(registered_devices, "device_id", "full").select(
        "device_id",
        F.col("is_registered").isNotNull().alias("is_registered"),
        *(F.zeroifnull(name).alias(name) for name in count_columns),
        "last_received_at",
        status.alias("status"),
    )


def _aggregate_device_days(readings: DataFrame, limit: float) -> DataFrame:
    """Compute counts and time bounds per device and date, reusing the alert detection shuffle."""
    value = F.col("value")
    timestamped_value = F.when(F.col("ts").isNotNull(), value)
    is_alert = crosses_above(timestamped_value, F.col("previous_value"), limit)
    cleaned = readings.select(*MEASUREMENT_COLUMNS, "received_at")
    cleaned = cleaned.withColumn("value", finite_or_null(value))
    return (
        order_by_key(cleaned, SERIES_KEY, SERIES_ORDER, distinct=True)
        .scan(previous_value=Nearest(timestamped_value, WindowFrame.BEFORE))
        .rows.groupBy("device_id", utc_date(F.col("ts")))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.count_if(is_alert).alias("n_alerts"),
            F.max("received_at").alias("last_received_at"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def battery_outlook(
    readings: DataFrame,
    swap_threshold: float = 30.0,
    min_readings: int = 5,
    min_duration: timedelta = DAY,
) -> DataFrame:
    """Estimate the daily drain rate and days remaining for each device's current battery.

    An increase of more than ``swap_threshold`` percentage points marks a battery swap. The drain
    rate is the least-squares slope since the last swap; ``days_left`` is null if the battery is
    not draining.
    """
    ts, slope = F.col("ts"), F.col("slope_per_day")
    battery_readings = (
        filter_plausible(readings, "battery")
        .where(has_plausible_timestamp())
        .select(*MEASUREMENT_COLUMNS)
    )
    is_swap = F.col("value") - F.col("previous.value") > swap_threshold
    epoch_days = seconds_between(time_literal(EPOCH), ts) / DAY.total_seconds()
    return (
        order_by_key(battery_readings, ["device_id"], SERIES_ORDER, distinct=True)
        .scan(previous=Previous("value"))
        .scan(swaps_so_far=Count(is_swap), all_swaps=Count(is_swap, WindowFrame.WHOLE))
        .rows.where("swaps_so_far = all_swaps")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.min(ts).alias("since_ts"),
            F.max_by("value", F.struct(*SERIES_ORDER)).alias("last_value"),
            F.regr_slope("value", epoch_days).alias("slope_per_day"),
            (F.max(ts) - F.min(ts)).alias("span"),
        )
        .where((F.col("n_readings") >= min_readings) & (F.col("span") >= min_duration))
        .withColumn(
            "days_left", F.when(slope < -_MIN_DRAIN, -F.col("last_value") / slope)
        )
        .drop("span")
    )


def model_reliability(
    work_orders: DataFrame, devices: DataFrame, dedup_gap: timedelta = DAY
) -> DataFrame:
    """Compute failure counts and mean time to repair per device model.

    Failures are often reported twice, so a device's reports at most ``dedup_gap`` apart count as
    one failure. It is repaired once all its reports are closed; a ``closed_at`` earlier than
    ``opened_at`` is ignored. Model names are trimmed and lowercased. Devices without a model and
    unregistered devices with failures are grouped under null.
    """
    opened_at = F.col("opened_at")
    closed_at = F.col("closed_at")
    failure_reports = work_orders.where("kind = 'failure' AND device_id IS NOT NULL")
    repaired_at = F.when(
        F.bool_and(closed_at.isNotNull()),
        F.max(F.when(closed_at >= opened_at, closed_at)),
    )
    device_stats = (
        order_by_key(failure_reports, ["device_id"], ["opened_at", "work_order_id"])
        .scan(previous=Previous("opened_at"))
        .scan(failure_no=Count(opened_at - F.col("previous.opened_at") > dedup_gap))
        .rows.groupBy("device_id", "failure_no")
        .agg((seconds_between(F.min(opened_at), repaired_at) / 3600).alias("hours"))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("failures"),
            F.count("hours").alias("repairs"),
            F.sum("hours").alias("hours"),
        )
    )
    return (
        devices.join(device_stats, "device_id", "full")
        .groupBy(F.nullif(F.lower(F.trim("model")), F.lit("")).alias("model"))
        .agg(
            F.count("*").alias("n_devices"),
            F.count("failures").alias("n_failed_devices"),
            F.sum(F.zeroifnull("failures")).alias("n_failures"),
            F.try_divide(F.sum("hours"), F.sum("repairs")).alias("mean_repair_hours"),
        )
    )
