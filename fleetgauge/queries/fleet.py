"""Queries for device, network and site health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import activity, health, motors, topology, uplinks
from fleetgauge.sources.tables import read_table, read_tables


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings, splitting on gaps of more than 30 minutes."""
    return activity.sessionize(read_table(spark, data_dir, "readings"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 24 hours in each device's readings."""
    return activity.reporting_gaps(read_table(spark, data_dir, "readings"))


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of expected reports each device delivered, and its longest gap."""
    return activity.availability(*read_tables(spark, data_dir, "readings", "devices"))


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely power or network outages, when most devices at a site stopped reporting."""
    return activity.site_outages(*read_tables(spark, data_dir, "readings", "devices"))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late and out-of-order arrivals per model and day, for tuning allowed lateness."""
    return activity.delivery_lag(*read_tables(spark, data_dir, "readings", "devices"))


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clock offset of each device whose clock is off by more than a minute."""
    return activity.clock_offsets(read_table(spark, data_dir, "readings"))


def device_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per device with its traffic, bad values, alerts, gaps and current status."""
    return health.build_health_report(
        *read_tables(spark, data_dir, "readings", "devices")
    )


def battery_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drain rate and remaining days of each device's current battery."""
    return health.battery_outlook(read_table(spark, data_dir, "readings"))


def motor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize vibration and temperature for each motor run, from switch-on to switch-off."""
    return motors.motor_runs(read_table(spark, data_dir, "readings"))


def model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failures and repair time per device model, deduplicating failure reports."""
    return health.model_reliability(
        *read_tables(spark, data_dir, "work_orders", "devices")
    )


def gateway_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each gateway's traffic, including messages and devices no other gateway covers."""
    return uplinks.gateway_coverage(read_table(spark, data_dir, "uplinks"))


def frame_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost radio frames per device and day from frame counter gaps, handling wraparound."""
    return uplinks.frame_loss(read_table(spark, data_dir, "uplinks"))


def mesh_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components formed by good radio links, and the gateways in each."""
    return topology.mesh_islands(
        *read_tables(spark, data_dir, "devices", "radio_links")
    )


def mesh_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's lowest-cost path through the radio mesh to any gateway."""
    return topology.mesh_routes(*read_tables(spark, data_dir, "devices", "radio_links"))


def mesh_relay_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices routed through each device, to identify critical relays."""
    return topology.compute_relay_load(mesh_routes(spark, data_dir))


def mesh_weak_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single points of failure: devices whose loss disconnects others from all gateways."""
    return topology.mesh_weak_points(
        *read_tables(spark, data_dir, "devices", "radio_links")
    )


def site_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up devices and readings for each site and all of its descendants."""
    return topology.site_tree_rollup(
        *read_tables(spark, data_dir, "sites", "devices", "readings")
    )
