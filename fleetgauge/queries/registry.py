"""Queries that maintain the device registry and its history, and enrich readings from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.erasure import ERASED_TABLES, Erasure
from fleetgauge.jobs.registry import Registry
from fleetgauge.operators import registry
from fleetgauge.sources.loads import compute_load_cutoffs
from fleetgauge.sources.scratch import new_folder
from fleetgauge.sources.tables import read_table, read_tables


def registry_merge(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally merge the change feed into the stored registry and return the result."""
    devices, changes = read_tables(spark, data_dir, "devices", "device_changes")
    job = Registry(spark, store or new_folder(spark, "registry"))
    job.start_from(devices)
    job.update(changes, *compute_load_cutoffs(changes))
    return job.devices()


def registry_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rebuild the stored SCD Type 2 history of each device's site, model and firmware."""
    job = Registry(spark, store or new_folder(spark, "registry"))
    job.rebuild_history(*read_tables(spark, data_dir, "devices", "device_changes"))
    return job.history.read()


def erase_deleted_devices(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Erase deleted devices from stored copies of referencing tables and return the audit log."""
    job = Erasure(spark, store or new_folder(spark, "erasure"))
    job.start_from({name: read_table(spark, data_dir, name) for name in ERASED_TABLES})
    job.erase(read_table(spark, data_dir, "device_changes"))
    return job.audit.read()


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich readings with device and site attributes, keeping readings from unknown devices."""
    return registry.enrich(
        *read_tables(spark, data_dir, "readings", "devices", "sites")
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its device's site, model and firmware as of the event time."""
    tables = read_tables(spark, data_dir, "readings", "devices", "device_changes")
    return registry.enrich_as_of(*tables)


def calibrate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each reading with the calibration in effect at its event time."""
    return registry.calibrate(*read_tables(spark, data_dir, "readings", "calibrations"))


def firmware_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missing-value rates two days before and after upgrades, to detect bad releases."""
    tables = read_tables(spark, data_dir, "readings", "devices", "device_changes")
    return registry.firmware_impact(*tables)
