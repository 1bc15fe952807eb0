"""The persisted device registry, updated from its CDC feed, and its version history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.registry import (
    ATTRIBUTES,
    to_changed_states,
    history,
    last_states,
    to_initial_states,
)
from fleetgauge.sources.loads import Loads
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.sources.tables import SCHEMAS

STATE_SCHEMA = (
    "device_id bigint, changed_at timestamp_ntz, change_id bigint, is_delete boolean, "
    "site_id bigint, model string, firmware string"
)
HISTORY_SCHEMA = (
    "device_id bigint, version_no int, site_id bigint, model string, firmware string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)


class Registry:
    """Maintains each device's latest state and its SCD Type 2 ``history`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._loads = Loads(spark, f"{path}/loads", SCHEMAS["device_changes"])
        self._states = StoredTable(spark, f"{path}/states", STATE_SCHEMA)
        self.history = StoredTable(spark, f"{path}/history", HISTORY_SCHEMA)

    def start_from(self, devices: DataFrame) -> None:
        """Store the initial registry snapshot, unless already initialized."""
        if not self._states.version:
            self._states.replace(to_initial_states(devices))

    def update(self, changes: DataFrame, *cutoffs: datetime) -> None:
        """Apply new inserts, updates and deletes, ordered by event time, not arrival time."""
        for load in self._loads.take(changes, cutoffs):
            if load.is_new_to(self._states):
                self._states.merge(
                    to_changed_states(load.rows), last_states, load.number
                )

    def devices(self) -> DataFrame:
        """Return the current devices; ``changed_at`` is null for those that never changed."""
        existing = self._states.read().where(~F.col("is_delete"))
        return existing.select("device_id", *ATTRIBUTES, "changed_at")

    def rebuild_history(self, devices: DataFrame, changes: DataFrame) -> None:
        """Rebuild the full history, since a late-arriving change can renumber any version."""
        self.history.replace(history(devices, changes))
