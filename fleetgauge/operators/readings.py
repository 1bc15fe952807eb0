"""The readings schema, and the filters and deduplication shared by most analyses.

A *series* is one metric of one device. It is ordered by event time, with ties broken by reading id.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.quality import is_finite
from fleetgauge.plans.copies import get_dedup_key, drop_duplicate_rows
from fleetgauge.plans.joins import lookup_join
from fleetgauge.plans.ordered import OrderedRows, order_by_key

SERIES_KEY = ("device_id", "metric")
SERIES_ORDER = ("ts", "reading_id")
MEASUREMENT_COLUMNS = ("reading_id", "device_id", "metric", "ts", "value")

# Physically possible values, inclusive; anything else is an error code or a spike.
PLAUSIBLE_RANGES = {
    "temperature": (-40, 125),
    "battery": (0, 100),
    "power": (0, 5000),
    "vibration": (0, 80),
}

_MAX_NAMES_IN_FILTER = 1000


def from_events(events: DataFrame) -> DataFrame:
    """Map batch or streaming events to the readings schema without changing any values."""
    return events.select(
        F.col("event_id").alias("reading_id"),
        F.col("user_id").alias("device_id"),
        F.col("event_type").alias("metric"),
        "ts",
        "value",
        "props",
    )


def deduplicate(readings: DataFrame) -> DataFrame:
    """Deduplicate readings on all columns, combining redeliveries map-side before the shuffle."""
    return drop_duplicate_rows(readings)


def deduplicate_by_device(
    readings: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Select ``columns`` and deduplicate, co-locating each device's rows unless it is a hot key.

    A subsequent per-device aggregation doesn't need to shuffle the readings again.
    """
    return order_by_key(
        readings.select(*columns), ["device_id"], ["reading_id"], distinct=True
    ).rows


def count_deliveries(readings: DataFrame) -> DataFrame:
    """Return one row per reading, with its delivery count in ``n_deliveries``."""
    return (
        readings.groupBy(*get_dedup_key(readings))
        .agg(F.first("value").alias("value"), F.count("*").alias("n_deliveries"))
        .select(*readings.columns, "n_deliveries")
    )


def filter_timestamped(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null timestamp."""
    return readings.where(F.col("ts").isNotNull())


def filter_usable(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null timestamp and a finite value."""
    return filter_timestamped(readings).where(is_finite(F.col("value")))


def filter_plausible(readings: DataFrame, metric: str) -> DataFrame:
    """Keep timestamped readings of ``metric`` whose value is physically possible."""
    is_in_range = F.col("value").between(*PLAUSIBLE_RANGES[metric])
    return filter_timestamped(readings).where((F.col("metric") == metric) & is_in_range)


def filter_by_metric_kind(
    readings: DataFrame, metric_specs: DataFrame, kind: str
) -> DataFrame:
    """Keep gauge, counter or state readings. A short metric list is pushed down to the scan."""
    metrics = metric_specs.where(F.col("kind") == kind).select("metric")
    names = [row.metric for row in metrics.take(_MAX_NAMES_IN_FILTER + 1)]
    if len(names) > _MAX_NAMES_IN_FILTER:
        return lookup_join(readings, metrics, "metric", how="left_semi")
    return readings.where(F.col("metric").isin(names))


def order_by_series(readings: DataFrame) -> OrderedRows:
    """Deduplicate the usable readings and sort them within each series."""
    return order_by_key(
        filter_usable(readings).select(*MEASUREMENT_COLUMNS),
        SERIES_KEY,
        SERIES_ORDER,
        distinct=True,
    )


def get_last_arrival(readings: DataFrame) -> datetime | None:
    """Return the latest ``received_at`` as a proxy for the current time, or ``None`` if empty."""
    return readings.agg(F.max("received_at")).first()[0]


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest timestamped reading of each series, regardless of its value."""
    return (
        filter_timestamped(readings)
        .groupBy(*SERIES_KEY)
        .agg(F.max(F.struct(*SERIES_ORDER, "value")).alias("last"))
        .select(*SERIES_KEY, "last.reading_id", "last.ts", "last.value")
    )
