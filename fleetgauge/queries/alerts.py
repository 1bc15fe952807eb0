"""Queries for alerts and for sensor faults that fixed thresholds cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import alerts, drift, faults
from fleetgauge.operators.correlation import find_correlated_sensors
from fleetgauge.operators.readings import filter_by_metric_kind
from fleetgauge.sources.tables import read_table, read_tables


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a series rises above 200."""
    return alerts.threshold_alerts(read_table(spark, data_dir, "readings"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each alert episode's start, end and peak using the rules' raise and clear thresholds."""
    return alerts.find_alert_episodes(
        *read_tables(spark, data_dir, "readings", "devices", "alert_rules")
    )


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each alert rule for precision, number of failures predicted and lead time."""
    tables = read_tables(
        spark, data_dir, "readings", "devices", "alert_rules", "work_orders"
    )
    return alerts.backtest_rules(*tables)


def alerts_in_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return threshold alerts, flagging those raised while the device was under maintenance."""
    work_orders = read_table(spark, data_dir, "work_orders")
    return alerts.mark_maintenance(threshold_alerts(spark, data_dir), work_orders)


def site_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group threshold alerts raised close in time by several devices at a site into incidents."""
    devices = read_table(spark, data_dir, "devices")
    return alerts.site_incidents(threshold_alerts(spark, data_dir), devices)


def top_alerting_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three devices by threshold alert count per site and week."""
    devices = read_table(spark, data_dir, "devices")
    return alerts.top_alerting_devices(threshold_alerts(spark, data_dir), devices)


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gauge readings that are outliers relative to their series' trailing 24 hours."""
    readings, specs = read_tables(spark, data_dir, "readings", "metric_specs")
    return faults.rolling_anomalies(filter_by_metric_kind(readings, specs, "gauge"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gauges that reported exactly the same value for hours."""
    readings, specs = read_tables(spark, data_dir, "readings", "metric_specs")
    return faults.stuck_sensors(filter_by_metric_kind(readings, specs, "gauge"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time of each gauge's largest level shift, with the level before and after."""
    readings, specs = read_tables(spark, data_dir, "readings", "metric_specs")
    return faults.level_shifts(
        faults.filter_within_specs(readings, specs.where("kind = 'gauge'"))
    )


def peer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find thermometers that deviate from their peers at the same site for a day."""
    return faults.peer_drift(*read_tables(spark, data_dir, "readings", "devices"))


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find correlated pairs of thermometers at each site."""
    return find_correlated_sensors(*read_tables(spark, data_dir, "readings", "devices"))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily distribution drift per metric and model against the preceding week."""
    return drift.distribution_drift(
        *read_tables(spark, data_dir, "readings", "devices")
    )
