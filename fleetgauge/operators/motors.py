"""Sessionize motor readings into runs, from switch-on to switch-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import seconds_between
from fleetgauge.functions.quality import has_plausible_timestamp
from fleetgauge.operators.readings import (
    MEASUREMENT_COLUMNS,
    PLAUSIBLE_RANGES,
    deduplicate_by_device,
)
from fleetgauge.plans.ordered import order_by_key
from fleetgauge.plans.scans import Nearest, WindowFrame


def motor_runs(readings: DataFrame) -> DataFrame:
    """Return each motor run with its RMS vibration and peak temperature; bounds are inclusive.

    To avoid joining runs to measurements, measurements with the same timestamp are aggregated into
    one row that sorts before the device's switch events at that timestamp. A run starting at that
    timestamp picks the row up with a backward lookup.
    """

    def valid_value(metric: str) -> Column:
        is_valid = (F.col("metric") == metric) & value.between(
            *PLAUSIBLE_RANGES[metric]
        )
        return F.when(is_valid, value)

    value = F.col("value")
    ts = F.col("ts")
    switch_id = F.col("switch_id")
    vibration = valid_value("vibration")
    temperature = valid_value("temperature")
    state = F.when((F.col("metric") == "running") & value.isin(0, 1), value == 1)
    motor_readings = (
        readings.where(F.col("metric").isin("running", "vibration", "temperature"))
        .where(has_plausible_timestamp())
        .withColumn("switch_id", F.when(state.isNotNull(), F.col("reading_id")))
    )
    measurement_stats = F.struct(
        ts,
        F.count(vibration).alias("n"),
        F.sum(vibration * vibration).alias("squares"),
        F.max(temperature).alias("peak"),
    )
    events = (
        deduplicate_by_device(motor_readings, [*MEASUREMENT_COLUMNS, "switch_id"])
        .groupBy("device_id", "ts", "switch_id")
        .agg(
            F.max(state).alias("is_on"),
            F.when(switch_id.isNull(), measurement_stats).alias("measured"),
        )
    )
    was_on = F.coalesce("was_on", F.lit(False))
    is_start = F.col("is_on") & ~was_on
    stats_in_run = F.coalesce(
        F.when(is_start & (F.col("last.ts") == ts), F.col("last")), "measured"
    )
    mean_square = F.try_divide(F.sum("covered.squares"), F.sum("covered.n"))
    stopped_at = F.max(F.when(~F.col("is_on"), ts))
    return (
        order_by_key(
            events, ["device_id"], ["ts", "switch_id"], sample_from=motor_readings
        )
        .scan(was_on=Nearest("is_on", WindowFrame.BEFORE), last=Nearest("measured"))
        .where(is_start | was_on)
        .scan(start_id=Nearest(F.when(is_start, switch_id)))
        .rows.withColumn("covered", stats_in_run)
        .groupBy("start_id", "device_id")
        .agg(
            F.min(ts).alias("started_at"),
            stopped_at.alias("stopped_at"),
            seconds_between(F.min(ts), stopped_at).alias("run_seconds"),
            F.zeroifnull(F.sum("covered.n")).alias("n_vibration"),
            F.sqrt(mean_square).alias("rms_vibration"),
            F.max("covered.peak").alias("max_temperature"),
        )
    )
