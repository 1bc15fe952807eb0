"""Daily anomaly scores for each device, relative to its device model's baselines for all metrics.

Each day is summarized by a few features per metric, named in the ``trait`` column. Devices of the
same model operate in different conditions (e.g. a thermometer in a freezer), so each feature is
centered on the device's own median. A baseline is the typical size of these deviations for a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import utc_date
from fleetgauge.functions.quality import (
    clean_metric,
    finite_or_null,
    has_plausible_timestamp,
)
from fleetgauge.operators.readings import SERIES_KEY, deduplicate_by_device
from fleetgauge.plans.joins import broadcast_if_small, lookup_join

BASELINE_KEY = ("model_key", "metric", "trait")
BASELINE_SCHEMA = (
    "model_key string, metric string, trait string, n_days bigint, spread double"
)

# Under a normal distribution, 90% of values lie within this many standard deviations of the mean.
_Z_90_PERCENT = 1.645
# Approximate standard deviation of the square root of a Poisson count, regardless of its mean.
_NOISE_SPREAD = 0.5
_COUNT_TRAITS = ("missing", "traffic")
# Cap z-scores so that a single outlier can't outweigh several anomalous features.
_MAX_Z = 6.0


def departures(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the deviation from the series median for each device, date, metric and feature.

    The features are ``level`` (mean), ``swing`` (standard deviation), ``missing`` (square root of
    the missing value count) and ``traffic`` (square root of the reading count). Metric and model
    names are normalized to merge spelling variants.
    """
    value = finite_or_null(F.col("value"))
    features = {
        "level": F.avg(value),
        "swing": F.stddev(value),
        "missing": F.sqrt(F.count_if(value.isNull())),
        "traffic": F.sqrt(F.count("*")),
    }
    # There is one row per series and day, so window partitions stay small even for busy series.
    series_window = Window.partitionBy(*SERIES_KEY)
    daily_deviations = (
        deduplicate_by_device(readings.where(has_plausible_timestamp()))
        .withColumn("metric", clean_metric(F.col("metric")))
        .groupBy(*SERIES_KEY, utc_date(F.col("ts")).alias("reading_date"))
        .agg(
            *(finite_or_null(feature).alias(name) for name, feature in features.items())
        )
        .withColumns(
            {
                name: F.col(name) - F.median(name).over(series_window)
                for name in features
            }
        )
    )
    id_columns = [*SERIES_KEY, "reading_date", "model", "model_key"]
    return (
        daily_deviations.join(
            broadcast_if_small(devices.select("device_id", "model")),
            "device_id",
            "left",
        )
        .withColumn("model_key", F.lower(F.trim(F.coalesce("model", F.lit("")))))
        .unpivot(id_columns, list(features), "trait", "departure")
        .where(F.col("departure").isNotNull())
    )


def fit_baselines(deviations: DataFrame) -> DataFrame:
    """Estimate an outlier-robust ``spread`` for each device model, metric and feature.

    Falls back to the root mean square if the quantile is zero, as for a near-constant feature.
    """
    abs_dev = F.abs("departure")
    noise_floor = F.when(F.col("trait").isin(*_COUNT_TRAITS), _NOISE_SPREAD)
    robust_std = F.greatest(
        F.percentile_approx(abs_dev, 0.9) / _Z_90_PERCENT, noise_floor
    )
    return deviations.groupBy(*BASELINE_KEY).agg(
        F.count("*").alias("n_days"),
        F.when(robust_std > 0, robust_std)
        .otherwise(F.sqrt(F.avg(abs_dev * abs_dev)))
        .alias("spread"),
    )


def score_days(deviations: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return the anomaly ``score`` and the most anomalous feature for each device and date.

    The score is the root mean square of the features' capped z-scores (deviation / spread). It is
    below 1 on a typical day, and at most 6.
    """
    z = F.zeroifnull(F.try_divide("departure", "spread"))
    top_feature = F.max(F.struct(F.abs(z), "metric", "trait", z.alias("z")))
    return (
        lookup_join(deviations, baselines, *BASELINE_KEY, how="inner")
        .groupBy("device_id", "reading_date", "model")
        .agg(
            F.count("*").alias("n_traits"),
            F.sqrt(F.avg(F.least(F.abs(z), F.lit(_MAX_Z)) ** 2)).alias("score"),
            top_feature.alias("top"),
        )
        .withColumns(
            {f"top_{name}": F.col("top")[name] for name in ("metric", "trait", "z")}
        )
        .drop("top")
    )
