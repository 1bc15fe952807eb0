"""Sensor fault detection: outliers, stuck values, level shifts and peer drift."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import DAY, hour_start, utc_date
from fleetgauge.functions.quality import within_limits
from fleetgauge.operators.readings import (
    MEASUREMENT_COLUMNS,
    SERIES_KEY,
    SERIES_ORDER,
    order_by_series,
    filter_plausible,
    filter_usable,
)
from fleetgauge.operators.registry import join_device_sites
from fleetgauge.plans.joins import lookup_join
from fleetgauge.plans.ranks import median_term, ranked
from fleetgauge.plans.scans import (
    Count,
    Max,
    Min,
    Nearest,
    Next,
    Previous,
    WindowFrame,
    Sum,
)
from fleetgauge.plans.trailing import with_trailing_moments
from fleetgauge.sources.scratch import materialize

# Scores within this relative tolerance of the best differ only by floating-point summation order.
_SCORE_TOLERANCE = 1e-11


def rolling_anomalies(
    gauge_readings: DataFrame,
    lookback: timedelta = DAY,
    min_samples: int = 8,
    max_z: float = 4.0,
) -> DataFrame:
    """Return readings more than ``max_z`` standard deviations from their series' rolling mean.

    A reading's baseline is the preceding ``lookback`` window of its series, excluding its own
    timestamp. Readings are not scored if the baseline is constant or smaller than ``min_samples``.
    """
    measurements = filter_usable(gauge_readings).select(*MEASUREMENT_COLUMNS)
    stddev = F.sqrt(F.try_divide("trailing.squares", F.col("trailing.n") - 1))
    return (
        with_trailing_moments(measurements, SERIES_KEY, SERIES_ORDER, "value", lookback)
        .where(F.col("trailing.n") >= min_samples)
        .select(
            *MEASUREMENT_COLUMNS,
            F.col("trailing.n").alias("n_baseline"),
            F.col("trailing.mean").alias("baseline_mean"),
            stddev.alias("baseline_stddev"),
            F.try_divide(F.col("value") - F.col("trailing.mean"), stddev).alias(
                "z_score"
            ),
        )
        .where(F.nanvl(F.abs("z_score"), F.lit(None)) > max_z)
    )


def stuck_sensors(
    gauge_readings: DataFrame,
    min_readings: int = 6,
    min_duration: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Find long runs of a repeated value; ``is_ongoing`` flags a run at the end of its series."""
    is_run_start = ~F.col("value").eqNullSafe(F.col("previous.value"))
    return (
        order_by_series(gauge_readings)
        .scan(previous=Previous("value"), next=Next("value"))
        .where(~is_run_start | (F.col("value") == F.col("next.value")))
        .scan(first_id=Nearest(F.when(is_run_start, F.col("reading_id"))))
        .rows.groupBy("first_id", *SERIES_KEY)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("value").alias("value"),
            F.count("*").alias("n_readings"),
            F.bool_or(F.col("next").isNull()).alias("is_ongoing"),
        )
        .where(F.col("n_readings") >= min_readings)
        .where(F.col("last_ts") - F.col("first_ts") >= min_duration)
    )


def filter_within_specs(readings: DataFrame, metric_specs: DataFrame) -> DataFrame:
    """Keep readings whose metric has a spec and whose value is within its valid range."""
    limits = metric_specs.select("metric", "min_valid", "max_valid")
    return (
        lookup_join(readings, limits, "metric", how="inner")
        .where(within_limits(F.col("value"), F.col("min_valid"), F.col("max_valid")))
        .select(*readings.columns)
    )


def level_shifts(gauge_readings: DataFrame, min_segment_size: int = 20) -> DataFrame:
    """Find the strongest change point in the mean of each non-constant series.

    A split's score is the reduction in squared error from fitting two means instead of one. Prefix
    and suffix sums score all splits at once. Ties go to the earliest split.
    """
    n_before = F.col("n_before")
    n = F.col("n_readings")
    n_after = n - n_before
    mean_before = F.try_divide("sum_before", n_before).alias("mean_before")
    mean_after = F.try_divide("sum_after", n_after).alias("mean_after")
    mean_shift = mean_after - mean_before
    split = F.struct(
        F.col("reading_id").alias("shift_id"),
        F.col("ts").alias("shift_ts"),
        mean_before,
        mean_after,
        "score",
    )
    return (
        order_by_series(gauge_readings)
        .scan(
            n_readings=Count(span=WindowFrame.WHOLE),
            lowest=Min("value", WindowFrame.WHOLE),
            highest=Max("value", WindowFrame.WHOLE),
            n_before=Count(span=WindowFrame.BEFORE),
            sum_before=Sum("value", WindowFrame.BEFORE),
            sum_after=Sum("value", WindowFrame.FROM_HERE),
        )
        .where(
            (F.least(n_before, n_after) >= min_segment_size)
            & (F.col("lowest") < F.col("highest"))
        )
        .with_columns(score=n_before / n * n_after * mean_shift * mean_shift)
        .scan(best_from_here=Max("score", WindowFrame.FROM_HERE))
        .rows.where(F.col("score") >= F.col("best_from_here") * (1 - _SCORE_TOLERANCE))
        .groupBy(*SERIES_KEY, "n_readings")
        .agg(F.min_by(split, F.struct(*SERIES_ORDER)).alias("split"))
        .select(*SERIES_KEY, "n_readings", "split.*")
    )


def peer_drift(
    readings: DataFrame,
    devices: DataFrame,
    metric: str = "temperature",
    min_peers: int = 3,
    min_hours: int = 4,
    tolerance: float = 2.0,
) -> DataFrame:
    """Find days on which a device averaged more than ``tolerance`` above or below its site.

    Each device's hourly median is compared with the median of the device medians at its site.
    Medians keep the comparison robust to spikes and to the drifting device itself.
    """
    group_keys = ["device_id", "hour"]
    values = filter_plausible(readings, metric).select(
        "reading_id", "device_id", hour_start(F.col("ts")).alias("hour"), "value"
    )
    hourly_medians = (
        ranked(values, group_keys, "value", "reading_id")
        .rows.groupBy(*group_keys)
        .agg(F.sum(median_term("value")).alias("level"))
    )
    hourly_medians = materialize(join_device_sites(hourly_medians, devices), "levels")
    return (
        ranked(hourly_medians, ["site_id", "hour"], "level", "device_id")
        .where(F.col("group_size") >= min_peers)
        .scan(site_level=Sum(median_term("level"), WindowFrame.WHOLE))
        .rows.groupBy(
            "device_id", utc_date(F.col("hour")).alias("reading_date"), "site_id"
        )
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(F.col("level") - F.col("site_level")).alias("mean_deviation"),
        )
        .where((F.col("n_hours") >= min_hours) & (F.abs("mean_deviation") > tolerance))
    )
