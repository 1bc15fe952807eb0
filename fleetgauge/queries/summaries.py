"""Exact and approximate aggregations per device, metric, site and model."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.active_devices import ActiveDevices
from fleetgauge.jobs.series_summary import SeriesSummary
from fleetgauge.jobs.site_reports import SiteReports
from fleetgauge.operators import sketches, summaries
from fleetgauge.operators.readings import get_latest_readings
from fleetgauge.sources.loads import compute_load_cutoffs
from fleetgauge.sources.scratch import new_folder
from fleetgauge.sources.tables import read_table, read_tables


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, minimum, maximum and sum of readings per device and day."""
    return summaries.daily_summary(read_table(spark, data_dir, "readings"))


def daily_summary_merge(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally merge readings, including late ones, into a stored daily summary per series."""
    readings = read_table(spark, data_dir, "readings")
    job = SeriesSummary(spark, store or new_folder(spark, "series-summary"))
    job.update(readings, *compute_load_cutoffs(readings))
    return job.days.read()


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device and metric."""
    return get_latest_readings(read_table(spark, data_dir, "readings"))


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric across the fleet over one-hour tumbling windows."""
    return summaries.window_stats(read_table(spark, data_dir, "readings"))


def sliding_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric over one-hour windows that slide every 15 minutes."""
    readings = read_table(spark, data_dir, "readings")
    return summaries.window_stats(readings, slide=timedelta(minutes=15))


def hourly_metrics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per device and hour, with a column per metric."""
    return summaries.pivot_hourly(read_table(spark, data_dir, "readings"))


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each metric by site and model, with subtotals and a fleet total."""
    return summaries.fleet_rollup(*read_tables(spark, data_dir, "readings", "devices"))


def site_local_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's metrics by local calendar day, handling DST transitions."""
    return summaries.site_local_days(
        *read_tables(spark, data_dir, "readings", "devices", "sites")
    )


def site_report_revisions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Log daily aggregates per site, revised when late readings or device changes alter them."""
    tables = read_tables(spark, data_dir, "readings", "devices", "device_changes")
    readings, _, changes = tables
    cutoffs = compute_load_cutoffs(
        readings.select("received_at").union(changes.select("received_at"))
    )
    job = SiteReports(spark, store or new_folder(spark, "site-reports"))
    job.update(*tables, *cutoffs)
    return job.log.read()


def site_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's daily peak hour of total power demand, for capacity planning."""
    return summaries.site_peak_demand(
        *read_tables(spark, data_dir, "readings", "devices")
    )


def approx_active_devices(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct devices per metric, by day and trailing week, from stored sketches."""
    readings = read_table(spark, data_dir, "readings")
    job = ActiveDevices(spark, store or new_folder(spark, "active-devices"))
    job.update(readings, *compute_load_cutoffs(readings, n_loads=1))
    return sketches.estimate_active_devices(job.sketches.read())


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles per metric and model, as a basis for alert thresholds."""
    return sketches.estimate_value_quantiles(
        *read_tables(spark, data_dir, "readings", "devices")
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices with a disproportionate share of each day's traffic."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "readings"))
