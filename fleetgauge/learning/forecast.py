"""Day-ahead forecasts of each meter's hourly power."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import DAY, HOUR, day_start, hour_start, time_literal
from fleetgauge.operators.readings import deduplicate_by_device, filter_plausible

FORECAST_SCHEMA = (
    "device_id bigint, hour_start timestamp_ntz, actual double, forecast double"
)


def forecast_power(readings: DataFrame, day: datetime | None) -> DataFrame:
    """Forecast the 24 hours of ``day``, including the ``actual`` hourly means where available.

    The forecast uses only readings measured and received before that day. Load varies by hour and
    day type (weekday or weekend), so each hour's forecast is its median over earlier days of the
    same type. It falls back to that hour's median over all days, then to the meter's mean.
    """
    start = day_start(time_literal(day))
    ts = F.col("ts")
    hour = F.col("hour_start")
    is_history = (ts < start) & (F.col("received_at") < start)
    power_readings = filter_plausible(readings, "power").where(ts < start + DAY)
    hourly_means = (
        deduplicate_by_device(
            power_readings, ["reading_id", "device_id", "ts", "value", "received_at"]
        )
        .groupBy("device_id", hour_start(ts).alias("hour_start"))
        .agg(
            F.avg(F.when(is_history, F.col("value"))).alias("past"),
            F.avg(F.when(ts >= start, F.col("value"))).alias("actual"),
        )
    )
    # These medians aggregate one value per day, regardless of the meter's reporting frequency.
    same_day_type_load = F.when(_is_weekend(hour) == _is_weekend(start), F.col("past"))
    by_hour = hourly_means.groupBy("device_id", F.hour(hour).alias("hour")).agg(
        F.coalesce(F.median(same_day_type_load), F.median("past")).alias("usual"),
        F.max("actual").alias("actual"),
    )
    hour_map = F.map_from_entries(
        F.collect_list(F.struct("hour", F.struct("usual", "actual")))
    )
    hour_stats = F.try_element_at("hours", "hour")
    return (
        by_hour.groupBy("device_id")
        .agg(hour_map.alias("hours"), F.avg("usual").alias("level"))
        .where(F.col("level").isNotNull())
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            "device_id",
            (start + F.col("hour") * F.lit(HOUR)).alias("hour_start"),
            hour_stats["actual"].alias("actual"),
            F.coalesce(hour_stats["usual"], "level").alias("forecast"),
        )
    )


def _is_weekend(ts: Column) -> Column:
    return F.weekday(ts.cast("date")) >= 5
