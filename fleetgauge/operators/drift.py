"""Distribution drift detection for fleet readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import utc_date
from fleetgauge.functions.quality import is_finite
from fleetgauge.operators.readings import deduplicate
from fleetgauge.plans.joins import lookup_join
from fleetgauge.plans.ordered import order_by_key
from fleetgauge.plans.scans import WindowFrame, Sum
from fleetgauge.sources.scratch import materialize

# Kolmogorov-Smirnov critical value coefficient at the 1% significance level.
_CRITICAL_FACTOR = 1.63


def distribution_drift(
    readings: DataFrame,
    devices: DataFrame,
    baseline_days: int = 7,
    min_samples: int = 30,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the baseline per metric, model and day.

    The baseline covers the preceding ``baseline_days``. Readings are first aggregated into value
    counts, each contributing to its own day and to the baselines of the following days. Cumulative
    sums ordered by value then give both empirical CDFs.
    """
    group_keys = ["metric", "model", "received_date"]
    day_offset = F.col("later")
    received_date = utc_date(F.col("received_at")).alias("received_date")
    values = readings.select(
        "reading_id", "device_id", "metric", "value", received_date
    )
    values = values.where(is_finite(F.col("value")))
    models = devices.select("device_id", "model")
    counts = lookup_join(deduplicate(values), models, "device_id", sample_from=readings)
    counts = materialize(counts.groupBy(*group_keys, "value").count(), "value-counts")
    exploded_counts = counts.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    exploded_counts = exploded_counts.withColumn(
        "received_date", F.date_add("received_date", day_offset)
    )
    frequencies = exploded_counts.groupBy(*group_keys, "value").agg(
        F.sum(F.when(day_offset == 0, F.col("count")).otherwise(0)).alias("day"),
        F.sum(F.when(day_offset > 0, F.col("count")).otherwise(0)).alias("baseline"),
    )
    n_day = F.col("n_day")
    n_baseline = F.col("n_baseline")
    cdf_diff = F.abs(
        F.col("day_so_far") / n_day - F.col("baseline_so_far") / n_baseline
    )
    critical_value = _CRITICAL_FACTOR * F.sqrt(1 / n_day + 1 / n_baseline)
    return (
        order_by_key(frequencies, group_keys, ["value"], sample_from=exploded_counts)
        .scan(
            day_so_far=Sum("day"),
            baseline_so_far=Sum("baseline"),
            n_day=Sum("day", WindowFrame.WHOLE),
            n_baseline=Sum("baseline", WindowFrame.WHOLE),
        )
        .rows.where(F.least(n_day, n_baseline) >= min_samples)
        .groupBy(*group_keys, "n_day", "n_baseline")
        .agg(F.max(cdf_diff).alias("distance"))
        .withColumn("is_drifted", F.col("distance") > critical_value)
    )
