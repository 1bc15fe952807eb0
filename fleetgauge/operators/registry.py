"""Device registry history, and current or point-in-time enrichment of readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.quality import finite_or_null, is_finite
from fleetgauge.operators.readings import (
    MEASUREMENT_COLUMNS,
    SERIES_KEY,
    SERIES_ORDER,
    deduplicate,
    filter_timestamped,
)
from fleetgauge.plans.joins import as_of_join, broadcast_if_small, lookup_join
from fleetgauge.plans.ordered import OrderedRows, order_by_key
from fleetgauge.plans.scans import Count, Next, Previous
from fleetgauge.sources.scratch import materialize

ATTRIBUTES = ("site_id", "model", "firmware")
CHANGE_ORDER = ("changed_at", "change_id")


class DuplicateKeyError(ValueError):
    """A registry table has a duplicate key, so joining it would fan out readings."""


def require_unique(table: DataFrame, key: str) -> None:
    """Raise :class:`DuplicateKeyError` if ``key`` has duplicate values."""
    duplicate = table.groupBy(key).count().where("count > 1").first()
    if duplicate:
        raise DuplicateKeyError(
            f"{key} {duplicate[key]} comes {duplicate['count']} times"
        )


def get_device_sites(devices: DataFrame) -> DataFrame:
    """Return ``device_id`` and ``site_id`` for devices assigned to a site."""
    return devices.select("device_id", "site_id").dropna()


def join_device_sites(summaries: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``site_id``, dropping devices without a site. Assumes few rows per device (no skew)."""
    return summaries.join(broadcast_if_small(get_device_sites(devices)), "device_id")


def enrich(readings: DataFrame, devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the device's model and site to each reading, keeping readings of unknown devices."""
    require_unique(devices, "device_id")
    require_unique(sites, "site_id")
    lookup_columns = ("model", "site_id", "site_name", "time_zone")
    registry = lookup_join(devices, sites, "site_id").select(
        "device_id", F.lit(True).alias("is_registered"), *lookup_columns
    )
    measurements = deduplicate(readings.select(*MEASUREMENT_COLUMNS))
    return lookup_join(
        measurements, registry, "device_id", sample_from=readings
    ).select(
        *MEASUREMENT_COLUMNS,
        F.col("is_registered").isNotNull().alias("is_registered"),
        *lookup_columns,
    )


def to_initial_states(devices: DataFrame) -> DataFrame:
    """Convert registry rows to the change schema. Their null timestamps sort before any change."""
    return devices.select(
        "device_id",
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("is_delete"),
        *ATTRIBUTES,
    )


def to_changed_states(changes: DataFrame) -> DataFrame:
    """Return the device state after each change; attributes are null for deletes."""
    attributes = (
        F.when(~F.col("is_delete"), F.col(name)).alias(name) for name in ATTRIBUTES
    )
    return changes.select("device_id", *CHANGE_ORDER, "is_delete", *attributes)


def last_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each device.

    Deletes are kept as tombstones so that an older, late-arriving change can't undo them.
    """
    return (
        states.groupBy("device_id")
        .agg(F.max(F.struct(*CHANGE_ORDER, "is_delete", *ATTRIBUTES)).alias("last"))
        .select("device_id", "last.*")
    )


def _union_states(devices: DataFrame, changes: DataFrame) -> DataFrame:
    return to_initial_states(devices).unionByName(to_changed_states(changes))


def _order_states(devices: DataFrame, changes: DataFrame) -> OrderedRows:
    return order_by_key(
        _union_states(devices, changes), ["device_id"], CHANGE_ORDER, distinct=True
    )


def history(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each device.

    Versions are numbered and valid in ``[valid_from, valid_to)``; null means unbounded. Among
    changes with the same timestamp, the last one applies. No-op changes don't create a version,
    and a delete closes the current version without opening a new one.
    """
    state_columns = ("is_delete", *ATTRIBUTES)
    is_superseded = F.col("next").isNotNull() & F.col("next.changed_at").eqNullSafe(
        F.col("changed_at")
    )
    return (
        _order_states(devices, changes)
        .scan(next=Next("changed_at"))
        .where(~is_superseded)
        .scan(previous=Previous(*state_columns))
        .where(~F.col("previous").eqNullSafe(F.struct(*state_columns)))
        .scan(successor=Next("changed_at"), version_no=Count(~F.col("is_delete")))
        .rows.where(~F.col("is_delete"))
        .select(
            "device_id",
            F.col("version_no").cast("int"),
            *ATTRIBUTES,
            F.col("changed_at").alias("valid_from"),
            F.col("successor.changed_at").alias("valid_to"),
        )
    )


def enrich_as_of(
    readings: DataFrame, devices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each timestamped reading with its device's status and attributes as of event time."""
    facts = filter_timestamped(readings).select("reading_id", "device_id", "ts")
    status = (
        F.when(F.col("version").isNull(), "unknown")
        .when(F.col("version.is_delete"), "deleted")
        .otherwise("registered")
    )
    states = _union_states(devices, changes)
    return as_of_join(facts, states, ["device_id"], SERIES_ORDER, CHANGE_ORDER).select(
        *facts.columns,
        "version.change_id",
        status.alias("status"),
        *(f"version.{name}" for name in ATTRIBUTES),
    )


def calibrate(readings: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Compute ``gain * value + bias`` using the calibration in effect at each reading's timestamp.

    A missing gain defaults to 1 and a missing bias to 0. Non-finite results are null.
    """
    gain = F.coalesce("version.gain", F.lit(1.0))
    bias = F.coalesce("version.bias", F.lit(0.0))
    facts = readings.select(*MEASUREMENT_COLUMNS)
    calibration_order = ("valid_from", "calibration_id")
    return as_of_join(
        facts, calibrations, SERIES_KEY, SERIES_ORDER, calibration_order
    ).select(
        *MEASUREMENT_COLUMNS,
        "version.calibration_id",
        finite_or_null(gain * F.col("value") + bias).alias("calibrated_value"),
    )


def find_firmware_upgrades(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changes from one non-null firmware version to another."""
    return (
        _order_states(devices, changes)
        .scan(previous=Previous("firmware"))
        .rows.where(F.col("firmware") != F.col("previous.firmware"))
        .select(
            "device_id",
            *CHANGE_ORDER,
            F.col("previous.firmware").alias("from_firmware"),
            F.col("firmware").alias("to_firmware"),
        )
    )


def firmware_impact(
    readings: DataFrame,
    devices: DataFrame,
    changes: DataFrame,
    window_size: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Compute missing-value rates within ``window_size`` before and after each upgrade path.

    To avoid a range join, each upgrade adds three marker rows to its device's timeline. The
    difference between the running counts at two markers is the number of readings between them.
    """
    upgrades = materialize(find_firmware_upgrades(devices, changes), "upgrades")
    marker_index = F.col("mark")
    changed_at = F.col("changed_at")
    boundaries = F.array(changed_at - window_size, changed_at, changed_at + window_size)
    markers = upgrades.select(
        "device_id",
        F.posexplode(boundaries).alias("mark", "ts"),
        F.lit(False).alias("is_reading"),
        F.col("change_id").alias("id"),
        "from_firmware",
        "to_firmware",
    )
    measurements = filter_timestamped(readings).select(
        "device_id",
        "ts",
        F.lit(True).alias("is_reading"),
        F.col("reading_id").alias("id"),
        (~is_finite(F.col("value"))).alias("is_missing"),
    )

    def window_count(start_marker: int, running_count: str) -> Column:
        sign = F.when(marker_index == start_marker + 1, 1).when(
            marker_index == start_marker, -1
        )
        return F.sum(sign * F.col(running_count))

    timeline = measurements.unionByName(markers, allowMissingColumns=True)
    order = ["ts", "is_reading", "id"]
    upgraded_devices = upgrades.select("device_id").distinct()
    upgraded_timeline = lookup_join(
        timeline, upgraded_devices, "device_id", how="left_semi"
    )
    return (
        order_by_key(
            upgraded_timeline, ["device_id"], order, distinct=True, sample_from=timeline
        )
        .scan(n=Count(F.col("is_reading")), n_missing=Count(F.col("is_missing")))
        .rows.where(~F.col("is_reading"))
        .groupBy("from_firmware", "to_firmware")
        .agg(
            F.count_if(marker_index == 1).alias("n_upgrades"),
            window_count(0, "n").alias("n_before"),
            window_count(1, "n").alias("n_after"),
            F.try_divide(window_count(0, "n_missing"), window_count(0, "n")).alias(
                "missing_before"
            ),
            F.try_divide(window_count(1, "n_missing"), window_count(1, "n")).alias(
                "missing_after"
            ),
        )
    )
