"""Resampling, time-weighted means, counter deltas, alignment and smoothing of irregular series."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    epoch_micros,
    from_epoch_micros,
    utc_date,
)
from fleetgauge.operators.readings import (
    MEASUREMENT_COLUMNS,
    SERIES_KEY,
    SERIES_ORDER,
    order_by_series,
    filter_usable,
)
from fleetgauge.plans.ordered import order_by_key
from fleetgauge.plans.scans import Max, Nearest, Next, Previous, WindowFrame, Sum

SIX_HOURS = timedelta(hours=6)

# Weights down to 2**-256 retain full double precision; beyond four eras they underflow.
_HALF_LIVES_PER_ERA = 256
_ERAS_UNTIL_UNDERFLOW = 4
_ERA_SUMS = ("mass", "weight")


def resample(
    readings: DataFrame, interval: timedelta = HOUR, max_gap: timedelta = SIX_HOURS
) -> DataFrame:
    """Resample each series to a regular grid using both forward fill and linear interpolation.

    Gaps longer than ``max_gap`` aren't filled and nothing is extrapolated. Among readings with the
    same timestamp, the last one is used.
    """
    step = F.lit(interval // MICROSECOND)
    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    grid = F.col("grid")
    # Fill up to the next reading; if the gap is too long, a reading covers only its own timestamp.
    is_within_max_gap = F.col("next.start") - start <= max_gap // MICROSECOND
    first_point = start + F.pmod(-start, step)
    points = F.when(first_point < end, F.sequence(first_point, end - 1, step))
    duration = end - start
    next_value = F.coalesce("next.value", value)
    interpolated = value * ((end - grid) / duration) + next_value * (
        (grid - start) / duration
    )
    return (
        order_by_series(readings)
        .scan(rival=Next("ts"))
        .where(~F.col("ts").eqNullSafe(F.col("rival.ts")))
        .with_columns(start=epoch_micros(F.col("ts")))
        .scan(next=Next("start", "value"))
        .rows.withColumn(
            "end", F.when(is_within_max_gap, F.col("next.start")).otherwise(start + 1)
        )
        .withColumn("grid", F.explode(points))
        .select(
            *SERIES_KEY,
            from_epoch_micros(grid).alias("grid_ts"),
            value.alias("held_value"),
            _clamp(interpolated, value, next_value).alias("linear_value"),
            (grid == start).alias("is_observed"),
        )
    )


def _clamp(value: Column, bound_a: Column, bound_b: Column) -> Column:
    return F.least(
        F.greatest(value, F.least(bound_a, bound_b)), F.greatest(bound_a, bound_b)
    )


def time_weighted_average(
    readings: DataFrame, max_hold: timedelta = SIX_HOURS
) -> DataFrame:
    """Compute the daily mean of each series, weighting each value by its duration.

    A value is carried forward to the next reading, up to ``max_hold``; the last has zero weight.
    """
    day = DAY // MICROSECOND
    start = F.col("start")
    end = F.col("end")
    day_start = F.col("midnight")
    day_starts = F.sequence(start - F.pmod(start, day), end - 1, F.lit(day))
    overlap_micros = F.least(end, day_start + day) - F.greatest(start, day_start)
    weight = overlap_micros / day
    return (
        order_by_series(readings)
        .with_columns(start=epoch_micros(F.col("ts")))
        .scan(next=Next("start"))
        .rows.where(F.col("next.start") > start)
        .withColumn("end", F.least("next.start", start + max_hold // MICROSECOND))
        .withColumn("midnight", F.explode(day_starts))
        .groupBy(*SERIES_KEY, "midnight")
        .agg(
            (F.sum(overlap_micros) / 1e6).alias("covered_seconds"),
            (F.sum(F.col("value") * weight) / F.sum(weight)).alias("weighted_mean"),
        )
        .withColumn("reading_date", utc_date(from_epoch_micros(day_start)))
        .select(*SERIES_KEY, "reading_date", "covered_seconds", "weighted_mean")
    )


def counter_consumption(counter_readings: DataFrame) -> DataFrame:
    """Compute the daily increase of cumulative counters, treating a decrease as a reset to 0."""
    value = F.col("value")
    previous_value = F.col("previous.value")
    is_reset = value < previous_value
    return (
        order_by_series(counter_readings.where(value >= 0))
        .scan(previous=Previous("value"))
        .rows.where(previous_value.isNotNull())
        .groupBy(*SERIES_KEY, utc_date(F.col("ts")).alias("reading_date"))
        .agg(
            F.count("*").alias("n_steps"),
            F.count_if(is_reset).alias("n_resets"),
            F.sum(F.when(is_reset, value).otherwise(value - previous_value)).alias(
                "consumption"
            ),
        )
    )


def align(
    readings: DataFrame,
    metric: str = "temperature",
    other_metric: str = "humidity",
    tolerance: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Match each ``metric`` reading to the same device's nearest ``other_metric`` reading.

    Ties are broken by earliest timestamp, then lowest id. The matched columns are null if there is
    no match within ``tolerance``. One pass in each direction finds both candidates without a join.
    """
    ts = F.col("ts")
    is_other_metric = F.col("is_partner")
    metric_readings = (
        filter_usable(readings)
        .where(F.col("metric").isin(metric, other_metric))
        .withColumn("is_partner", F.col("metric") == other_metric)
        .select("device_id", *SERIES_ORDER, "value", "is_partner")
    )
    candidate = F.when(is_other_metric, F.struct(*SERIES_ORDER, "value"))
    # Bitwise NOT reverses the id order, so the maximum is the lowest id at the latest timestamp.
    recency_key = F.when(
        is_other_metric,
        F.struct(ts, F.bitwise_not("reading_id"), candidate.alias("candidate")),
    )
    before = F.col("before.candidate")
    after = F.col("after")
    gap_before = ts - before["ts"]
    gap_after = after["ts"] - ts
    nearest = F.when(gap_before <= F.least(gap_after, F.lit(tolerance)), before).when(
        gap_after <= tolerance, after
    )
    return (
        order_by_key(metric_readings, ["device_id"], SERIES_ORDER, distinct=True)
        .scan(before=Max(recency_key), after=Nearest(candidate, WindowFrame.FROM_HERE))
        .rows.where(~is_other_metric)
        .withColumn("nearest", nearest)
        .select(
            "reading_id",
            "device_id",
            "ts",
            F.col("value").alias(metric),
            F.col("nearest.reading_id").alias(f"{other_metric}_id"),
            F.col("nearest.ts").alias(f"{other_metric}_ts"),
            F.col("nearest.value").alias(other_metric),
        )
    )


def chart_downsample(readings: DataFrame) -> DataFrame:
    """Downsample each series to its first, last, minimum and maximum reading per day.

    A line through these four looks like a line through all readings when a day is one pixel wide
    (the M4 aggregation of Jugel et al., 2014). Ties on value go to the earliest reading.
    """
    value = F.col("value")
    point = F.struct(*SERIES_ORDER, "value")
    aggregates = {
        "first": F.min(point),
        "last": F.max(point),
        "min": F.min_by(point, F.struct(value, *SERIES_ORDER)),
        "max": F.min_by(point, F.struct(-value, *SERIES_ORDER)),
    }
    flags = (
        (F.col("point.reading_id") == F.col(f"{name}.reading_id")).alias(f"is_{name}")
        for name in aggregates
    )
    return (
        filter_usable(readings)
        .groupBy(*SERIES_KEY, utc_date(F.col("ts")))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn("point", F.explode(F.array_distinct(F.array(*aggregates))))
        .select("point.reading_id", *SERIES_KEY, "point.ts", "point.value", *flags)
    )


def smooth(readings: DataFrame, half_life: timedelta = SIX_HOURS) -> DataFrame:
    """Add ``smoothed``, the exponentially weighted moving average with the given ``half_life``.

    The average is independent of the weights' reference time, so it is the ratio of two running
    sums and needs no loop over rows. To keep the weights within the range of a double, the
    reference time is the end of an *era*, a time bucket spanning many half-lives. Sums from
    earlier eras are decayed and carried forward.
    """
    half_life_micros = half_life // MICROSECOND
    micros = F.col("micros")
    era_micros = _HALF_LIVES_PER_ERA * half_life_micros
    micros_to_era_end = F.pmod(-micros, era_micros)
    readings_with_era = (
        filter_usable(readings)
        # Otherwise the join adds this filter to one side only, which prevents shuffle reuse.
        .where("device_id IS NOT NULL AND metric IS NOT NULL")
        .select(*MEASUREMENT_COLUMNS, epoch_micros(F.col("ts")).alias("micros"))
        .withColumn("era_end", micros + micros_to_era_end)
    )
    weighted = (
        order_by_key(
            readings_with_era, [*SERIES_KEY, "era_end"], SERIES_ORDER, distinct=True
        )
        .with_columns(weight=F.pow(0.5, micros_to_era_end / half_life_micros))
        .with_columns(mass=F.col("weight") * F.col("value"))
    )
    weighted_sum, total_weight = (
        F.col(f"{name}_so_far") + F.zeroifnull(f"old_{name}") for name in _ERA_SUMS
    )
    return (
        weighted.scan(mass_so_far=Sum("mass"), weight_so_far=Sum("weight"))
        .rows.join(
            _sum_previous_eras(weighted.rows, era_micros),
            [*SERIES_KEY, "era_end"],
            "left",
        )
        .select(*MEASUREMENT_COLUMNS, (weighted_sum / total_weight).alias("smoothed"))
    )


def _sum_previous_eras(weighted: DataFrame, era_micros: int) -> DataFrame:
    era_offset = F.col("eras_later").cast("bigint")
    decay = F.pow(0.5, era_offset * _HALF_LIVES_PER_ERA)
    return (
        weighted.groupBy(*SERIES_KEY, "era_end")
        .agg(*(F.sum(name).alias(name) for name in _ERA_SUMS))
        .withColumn(
            "eras_later", F.explode(F.sequence(F.lit(1), F.lit(_ERAS_UNTIL_UNDERFLOW)))
        )
        .groupBy(
            *SERIES_KEY, (F.col("era_end") + era_offset * era_micros).alias("era_end")
        )
        .agg(*(F.sum(F.col(name) * decay).alias(f"old_{name}") for name in _ERA_SUMS))
    )
