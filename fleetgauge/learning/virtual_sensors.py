"""Impute gaps of any length in a thermometer's readings from other thermometers at its site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.clock import hour_start, utc_date
from fleetgauge.functions.quality import has_plausible_timestamp
from fleetgauge.operators.readings import (
    PLAUSIBLE_RANGES,
    deduplicate_by_device,
    filter_plausible,
)
from fleetgauge.operators.registry import join_device_sites
from fleetgauge.plans.joins import lookup_join
from fleetgauge.plans.sizing import bounded_tasks
from fleetgauge.sources.scratch import materialize

_METRIC = "temperature"
# Clip a peer's deviation at this multiple of its median absolute deviation to limit spikes and jumps.
_MAX_DEVIATION = 3
# Sensors drift, so the regression uses the nearest dates with data on each side, with these weights.
_DATE_WEIGHTS = (1.0, 0.5, 0.25)
# Strength of the prior that shrinks the slope towards 1, in squared degrees.
_SLOPE_PRIOR = 10.0
# An hour without peers only informs the baseline level, so it matters only if there is no other data.
_LONE_WEIGHT = 1e-6
_SUMS = ("n", "x", "y", "xx", "xy")
_SIDES = ("before", "after")
_DEVICE_DAY_KEY = ("device_id", "site_id", "day")


def virtual_thermometers(
    readings: DataFrame, devices: DataFrame, min_dates: int = 3
) -> DataFrame:
    """Return ``actual`` and ``estimate`` for each thermometer and each hour with peer readings.

    The *peer signal* is the peers' mean deviation from their own medians. A device's hourly mean is
    regressed on that signal over neighboring dates, so its readings on a date are held out of that
    date's fit. Devices are joined only to their site's hourly sums, avoiding a pairwise self-join.
    """
    n_peers = F.col("n_all") - F.col("actual").isNotNull().cast("int")
    peer_signal = F.try_divide(
        (F.col("all") - F.zeroifnull("departure")).cast("double"), n_peers
    )
    with bounded_tasks(readings):
        levels = materialize(
            join_device_sites(_compute_hourly_levels(readings), devices), "levels"
        )
        site_hours = levels.groupBy("site_id", "day", "hour_start").agg(
            F.count("*").alias("n_all"), F.sum("departure").alias("all")
        )
        site_hours = materialize(site_hours, "site-hours")
        observations = lookup_join(
            levels, site_hours.drop("day"), "site_id", "hour_start"
        )
        daily_sums = materialize(
            _compute_daily_regression_sums(observations, peer_signal),
            "days",
            replacing=[levels],
        )
        regression_inputs = materialize(
            _build_daily_regression_inputs(daily_sums, site_hours, min_dates),
            "lines",
            replacing=[daily_sums],
        )

    # Expand days to hours last, to avoid shuffling or sorting the much larger hourly output.
    hour_stats = F.try_element_at("levels", F.hour("hour_start"))
    return (
        lookup_join(regression_inputs, site_hours, "site_id", "day", how="inner")
        .withColumns({name: hour_stats[name] for name in ("actual", "departure")})
        .where(n_peers > 0)
        .select(
            "device_id",
            "hour_start",
            "site_id",
            "actual",
            _predict_linear(peer_signal).alias("estimate"),
        )
        .withColumn("filled", F.coalesce("actual", "estimate"))
    )


def _compute_hourly_levels(readings: DataFrame) -> DataFrame:
    device_window = Window.partitionBy("device_id")
    deviation = F.col("departure")
    limit = _MAX_DEVIATION * F.median(F.abs(deviation)).over(device_window)
    return (
        deduplicate_by_device(
            filter_plausible(readings, _METRIC).where(has_plausible_timestamp())
        )
        .groupBy("device_id", hour_start(F.col("ts")).alias("hour_start"))
        .agg(F.avg("value").alias("actual"))
        .withColumn("day", F.unix_date(utc_date(F.col("hour_start"))))
        .withColumn(
            "departure", F.col("actual") - F.median("actual").over(device_window)
        )
        .withColumn("departure", F.signum(deviation) * F.least(F.abs(deviation), limit))
        # Use decimals so a device's contribution can be subtracted exactly from its site's sum.
        .withColumn("departure", deviation.cast("decimal(16,9)"))
    )


def _from(side: str) -> WindowSpec:
    return Window.partitionBy("device_id").orderBy(
        (F.asc if side == "before" else F.desc)("day")
    )


def _compute_daily_regression_sums(
    observations: DataFrame, peer_signal: Column
) -> DataFrame:
    """Compute the regression sums and hourly ``levels`` map for each device and date with data."""
    x, y = F.zeroifnull(peer_signal), F.col("actual")
    weight = F.when(peer_signal.isNull(), _LONE_WEIGHT).otherwise(1.0)
    terms = zip(_SUMS, (1, x, y, x * x, x * y))
    hour_entry = F.struct(F.hour("hour_start"), F.struct("actual", "departure"))
    return observations.groupBy(*_DEVICE_DAY_KEY).agg(
        *(F.sum(weight * term).alias(name) for name, term in terms),
        F.map_from_entries(F.array_distinct(F.collect_list(hour_entry))).alias(
            "levels"
        ),
    )


def _build_daily_regression_inputs(
    daily_sums: DataFrame, site_hours: DataFrame, min_dates: int
) -> DataFrame:
    """Return ``levels`` and the neighboring dates' sums for each device and date with site data."""
    eligible_devices = (
        daily_sums.groupBy("device_id", "site_id")
        .count()
        .where(F.col("count") >= min_dates)
    )
    before, after = (
        F.last(side, True).over(_from(side).rangeBetween(Window.unboundedPreceding, -1))
        for side in _SIDES
    )
    sums = (
        (F.zeroifnull(before[i]) + F.zeroifnull(after[i])).alias(name)
        for i, name in enumerate(_SUMS)
    )
    return (
        lookup_join(
            eligible_devices,
            site_hours.select("site_id", "day").distinct(),
            "site_id",
            how="inner",
        )
        .join(
            _compute_weighted_window_sums(daily_sums.drop("levels")),
            list(_DEVICE_DAY_KEY),
            "left",
        )
        .select(*_DEVICE_DAY_KEY, *sums)
        .join(daily_sums.drop(*_SUMS), list(_DEVICE_DAY_KEY), "left")
    )


def _compute_weighted_window_sums(daily_sums: DataFrame) -> DataFrame:
    """Compute trailing and leading weighted sums per device and date, including that date."""

    def weighted_sum(name: str, side: str) -> Column:
        lag_weights = enumerate(_DATE_WEIGHTS)
        return sum(
            weight * F.lag(name, lag, 0.0).over(_from(side))
            for lag, weight in lag_weights
        )

    sums_by_side = {
        side: F.array(*(weighted_sum(name, side) for name in _SUMS)) for side in _SIDES
    }
    return daily_sums.withColumns(sums_by_side).drop(*_SUMS)


def _predict_linear(peer_signal: Column) -> Column:
    n, x, y, xx, xy = map(F.col, _SUMS)
    slope = (xy - x * y / n + _SLOPE_PRIOR) / (xx - x * x / n + _SLOPE_PRIOR)
    low, high = (F.lit(float(limit)) for limit in PLAUSIBLE_RANGES[_METRIC])
    return F.greatest(low, F.least(high, y / n + (peer_signal - x / n) * slope))
