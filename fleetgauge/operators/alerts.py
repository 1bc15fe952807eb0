"""Alert detection, rule backtesting, maintenance suppression, incidents and weekly rankings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import (
    DAY,
    seconds_between,
    time_literal,
    utc_date,
    week_start,
)
from fleetgauge.functions.quality import is_finite
from fleetgauge.operators.readings import (
    MEASUREMENT_COLUMNS,
    SERIES_ORDER,
    order_by_series,
    filter_usable,
)
from fleetgauge.operators.registry import join_device_sites, get_device_sites
from fleetgauge.plans.joins import lookup_join
from fleetgauge.plans.ordered import order_by_key
from fleetgauge.plans.scans import Count, Max, Nearest, Previous, WindowFrame, Sum
from fleetgauge.sources.scratch import materialize

ALERT_LIMIT = 200.0


def crosses_above(value: Column, previous_value: Column, limit: float) -> Column:
    """Return whether ``value`` exceeds ``limit`` while ``previous_value`` is null or does not."""
    return (value > limit) & (previous_value.isNull() | (previous_value <= limit))


def threshold_alerts(readings: DataFrame, limit: float = ALERT_LIMIT) -> DataFrame:
    """Return readings where a series crosses above ``limit``, along with the previous value."""
    return (
        order_by_series(readings)
        .scan(previous=Previous("value"))
        .rows.select(
            *MEASUREMENT_COLUMNS, F.col("previous.value").alias("previous_value")
        )
        .where(crosses_above(F.col("value"), F.col("previous_value"), limit))
    )


def is_breach() -> Column:
    """Return whether a reading's ``value`` is strictly beyond the rule's ``raise_level``."""
    value = F.col("value")
    raise_level = F.col("raise_level")
    is_beyond_threshold = F.when(F.col("is_upper"), value > raise_level).otherwise(
        value < raise_level
    )
    return is_finite(value) & ~F.isnan(raise_level) & is_beyond_threshold


def _join_rules(readings: DataFrame, devices: DataFrame, rules: DataFrame) -> DataFrame:
    """Join readings to rules on metric and, if the rule specifies one, on device model."""
    registry = devices.select(
        "device_id", "site_id", F.col("model").alias("device_model")
    )
    enriched_readings = lookup_join(
        readings.select(*MEASUREMENT_COLUMNS), registry, "device_id"
    )
    return lookup_join(enriched_readings, rules, "metric", how="inner").where(
        F.col("model").isNull() | (F.col("model") == F.col("device_model"))
    )


def find_rule_breaches(
    readings: DataFrame, devices: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per reading and breached rule, evaluating each reading independently."""
    return (
        _join_rules(readings, devices, rules)
        .where(is_breach())
        .select(
            "reading_id", "rule_id", *MEASUREMENT_COLUMNS[1:], "severity", "site_id"
        )
    )


def find_alert_episodes(
    readings: DataFrame, devices: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find intervals per rule and device from a breach until the value returns to the clear level.

    Values between the raise and clear levels leave the state unchanged (hysteresis), so the state
    at any reading is the most recent signal. A scan forward-fills that signal, avoiding a
    per-device state machine.
    """
    value = F.col("value")
    is_upper = F.col("is_upper")
    clear_level = F.coalesce("clear_level", "raise_level")
    is_clear = F.when(is_upper, value <= clear_level).otherwise(value >= clear_level)
    valid_rules = rules.where(~F.isnan("raise_level") & ~F.isnan("clear_level"))
    signals = _join_rules(filter_usable(readings), devices, valid_rules).select(
        "rule_id",
        "device_id",
        *SERIES_ORDER,
        "value",
        "is_upper",
        "severity",
        F.when(is_breach(), True).when(is_clear, False).alias("raises"),
    )
    was_raised = F.coalesce("last_signal", F.lit(False))
    is_raised = F.coalesce("raises", was_raised)
    raised_value = F.when(is_raised, value)
    peak = F.when(is_upper, F.max(raised_value)).otherwise(F.min(raised_value))
    partition_keys = ["rule_id", "device_id"]
    sample_source = lookup_join(
        filter_usable(readings), valid_rules, "metric", how="inner"
    )
    return (
        order_by_key(
            signals,
            partition_keys,
            SERIES_ORDER,
            distinct=True,
            sample_from=sample_source,
        )
        .scan(last_signal=Nearest("raises", WindowFrame.BEFORE))
        .where(is_raised | was_raised)
        .scan(raised_id=Nearest(F.when(~was_raised, F.col("reading_id"))))
        .rows.groupBy("rule_id", "raised_id", "device_id", "severity", "is_upper")
        .agg(
            F.min("ts").alias("raised_at"),
            F.max(F.when(~is_raised, F.col("ts"))).alias("cleared_at"),
            F.count(raised_value).alias("n_readings"),
            peak.alias("peak_value"),
        )
        .drop("is_upper")
    )


def backtest_rules(
    readings: DataFrame,
    devices: DataFrame,
    rules: DataFrame,
    work_orders: DataFrame,
    horizon: timedelta = 2 * DAY,
) -> DataFrame:
    """Compute each rule's precision, recall and mean lead time in predicting failures.

    A warning is a device and arrival date with at least one breach. A breach predicts the failures
    that follow within ``horizon``. To avoid a range join, both go on one timeline per rule and
    device: each breach looks up the next failure, and a marker placed ``horizon`` before each
    failure looks up the next breach.
    """
    partition_keys = ["rule_id", "device_id"]
    event_ts = F.col("at")
    kind = F.col("kind")
    arrivals = readings.where(is_finite(F.col("value"))).withColumn(
        "ts", F.col("received_at")
    )
    evaluations = _join_rules(arrivals, devices, rules)
    evaluations = evaluations.select(
        *partition_keys, F.when(is_breach(), F.col("ts")).alias("at")
    ).distinct()
    evaluations = materialize(evaluations, "watched")
    failures = (
        work_orders.where("kind = 'failure'")
        .select("device_id", "opened_at")
        .distinct()
    )
    failures = lookup_join(
        failures,
        evaluations.select(*partition_keys).distinct(),
        "device_id",
        how="inner",
    )
    # On timestamp ties, a breach sorts after the marker and the failure it is too late to predict.
    marker_kind, failure_kind, breach_kind = range(3)
    horizon_bounds = F.array(F.col("opened_at") - horizon, "opened_at")
    timeline = failures.select(
        *partition_keys, F.posexplode(horizon_bounds).alias("kind", "at")
    ).unionByName(evaluations.dropna().withColumn("kind", F.lit(breach_kind)))
    lead_hours = seconds_between(F.col("next_breach"), event_ts + horizon) / 3600
    daily_stats = (
        order_by_key(timeline, partition_keys, ["at", "kind"])
        .scan(
            next_failure=Nearest(
                F.when(kind == failure_kind, event_ts), WindowFrame.AFTER
            ),
            next_breach=Nearest(
                F.when(kind == breach_kind, event_ts), WindowFrame.AFTER
            ),
        )
        .rows.withColumn(
            "lead", F.when((kind == marker_kind) & (lead_hours > 0), lead_hours)
        )
        .groupBy(*partition_keys, utc_date(event_ts).alias("date"))
        .agg(
            F.max(kind == breach_kind).alias("warned"),
            F.max(
                (kind == breach_kind) & (F.col("next_failure") <= event_ts + horizon)
            ).alias("confirmed"),
            F.count_if(kind == failure_kind).alias("failures"),
            F.count("lead").alias("foretold"),
            F.sum("lead").alias("lead"),
        )
    )
    return (
        daily_stats.unionByName(rules.select("rule_id"), allowMissingColumns=True)
        .groupBy("rule_id")
        .agg(
            F.count_if("warned").alias("n_warnings"),
            F.count_if("confirmed").alias("n_confirmed"),
            F.zeroifnull(F.sum("failures")).alias("n_failures"),
            F.zeroifnull(F.sum("foretold")).alias("n_foretold"),
            F.try_divide(F.count_if("confirmed"), F.count_if("warned")).alias(
                "confirmed_share"
            ),
            F.try_divide(F.sum("foretold"), F.sum("failures")).alias("foretold_share"),
            F.try_divide(F.sum("lead"), F.sum("foretold")).alias("mean_lead_hours"),
        )
    )


def mark_maintenance(alerts: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Annotate each alert with its device's open work order count and oldest open order.

    To avoid a range join, each order emits events on its device's timeline: +1 when it opens, a
    marker when it becomes the oldest open order, and -1 when it closes.
    """
    opened_at = F.col("opened_at")
    closed_at = F.col("closed_at")
    far_future_ts = time_literal(datetime.max) + DAY
    order_intervals = (
        work_orders.withColumn("closed_at", F.coalesce(closed_at, far_future_ts))
        .where(F.col("device_id").isNotNull() & (opened_at < closed_at))
        .select("device_id", "work_order_id", "opened_at", "closed_at")
    )
    order_events = (
        order_by_key(order_intervals, ["device_id"], ["opened_at", "work_order_id"])
        .scan(older_open_until=Max("closed_at", WindowFrame.BEFORE))
        .rows.withColumn("oldest_from", F.greatest("older_open_until", opened_at))
        .selectExpr(
            "device_id",
            "work_order_id AS id",
            "stack(3, opened_at, 1, NULL, closed_at, -1, NULL, oldest_from, 0,"
            " if(oldest_from < closed_at, work_order_id, NULL)) AS (ts, step, becomes_oldest)",
            "false AS is_alert",
        )
    )
    timeline = alerts.select(
        *MEASUREMENT_COLUMNS,
        F.col("reading_id").alias("id"),
        F.lit(True).alias("is_alert"),
    ).unionByName(order_events, allowMissingColumns=True)
    is_suppressed = F.zeroifnull("n_open") > 0
    return (
        order_by_key(
            materialize(timeline, "timeline"),
            ["device_id"],
            ["ts", "is_alert", "id", "step"],
        )
        .scan(n_open=Sum("step"), oldest=Nearest("becomes_oldest"))
        .rows.where("is_alert")
        .select(
            *MEASUREMENT_COLUMNS,
            F.zeroifnull("n_open").alias("n_orders"),
            F.when(is_suppressed, F.col("oldest")).alias("work_order_id"),
            is_suppressed.alias("is_suppressed"),
        )
    )


def site_incidents(
    alerts: DataFrame, devices: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group a site's alerts at most ``gap`` apart into incidents involving two or more devices."""
    alerts = materialize(alerts.select("device_id", *SERIES_ORDER), "alerts")
    site_alerts = lookup_join(
        alerts, get_device_sites(devices), "device_id", how="inner"
    )
    return (
        order_by_key(site_alerts, ["site_id"], SERIES_ORDER)
        .scan(previous=Previous("ts"))
        .scan(incident_no=Count(F.col("ts") - F.col("previous.ts") > gap))
        .rows.groupBy("site_id", "incident_no")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("n_alerts"),
            F.count_distinct("device_id").alias("n_devices"),
            F.min_by("device_id", F.struct(*SERIES_ORDER)).alias("first_device_id"),
        )
        .where("n_devices >= 2")
        .drop("incident_no")
    )


def top_alerting_devices(
    alerts: DataFrame, devices: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` devices by alert count per site and week, with their share of the total.

    Spark limits each task's output to its top rows before shuffling for the ranking window.
    """
    group_keys = ["site_id", "week_start"]
    device_counts = alerts.groupBy(
        "device_id", week_start(F.col("ts")).alias("week_start")
    ).agg(F.count("*").alias("n_alerts"))
    counts = materialize(join_device_sites(device_counts, devices), "alert-counts")
    totals = counts.groupBy(*group_keys).agg(F.sum("n_alerts").alias("all_alerts"))
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("n_alerts"), "device_id"
    )
    return (
        counts.withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top_n)
        .join(totals, group_keys)
        .withColumn("alert_share", F.col("n_alerts") / F.col("all_alerts"))
        .select(*group_keys, "rank_no", "device_id", "n_alerts", "alert_share")
    )
