"""Persisted sketches for estimating the number of active devices over any date range."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.sketches import (
    active_devices,
    build_device_sketches,
    merge_device_sketches,
)
from fleetgauge.sources.loads import filter_by_arrival
from fleetgauge.sources.stored_table import StoredTable

SKETCH_SCHEMA = "metric string, received_date date, devices binary"


class ActiveDevices:
    """Maintains ``sketches``, one per metric and arrival date, under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.sketches = StoredTable(spark, path, SKETCH_SCHEMA)

    def update(self, readings: DataFrame, *cutoffs: datetime) -> None:
        """Add the device ids of new readings to the sketches.

        Adding a device is idempotent, so rows exactly at the previous cutoff are safely re-read.
        """
        previous_cutoff = self.sketches.progress and datetime.fromisoformat(
            self.sketches.progress
        )
        if cutoffs and max(cutoffs) >= (previous_cutoff or datetime.min):
            sketches = build_device_sketches(
                filter_by_arrival(readings, previous_cutoff, max(cutoffs))
            )
            self.sketches.merge(
                sketches, merge_device_sketches, max(cutoffs).isoformat()
            )

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Estimate distinct devices per metric from ``start_date`` to ``end_date``, inclusive."""
        in_range = F.col("received_date").between(start_date, end_date)
        return active_devices(self.sketches.read().where(in_range))
