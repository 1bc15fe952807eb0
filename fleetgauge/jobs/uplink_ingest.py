"""Ingestion of raw gateway messages into a measurements table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import utc_date
from fleetgauge.operators.uplinks import decode, deduplicate_messages
from fleetgauge.sources.loads import Loads
from fleetgauge.sources.scratch import materialize, release
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.sources.tables import SCHEMAS

_SOURCE_FIELDS = "uplink_id bigint, sample_no int, device_id bigint, gateway_id bigint"
MEASUREMENT_SCHEMA = (
    f"{_SOURCE_FIELDS}, metric string, ts timestamp_ntz, value double, message_key binary, "
    "reading_date date"
)
QUARANTINE_SCHEMA = (
    f"{_SOURCE_FIELDS}, received_at timestamp_ntz, payload string, reason string, message_key binary, "
    "reading_date string"
)


class UplinkIngest:
    """Maintains ``measurements`` and ``quarantine`` under ``path``, partitioned by reading date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._loads = Loads(spark, f"{path}/loads", SCHEMAS["uplinks"])
        self.measurements = StoredTable(
            spark, f"{path}/measurements", MEASUREMENT_SCHEMA, "reading_date"
        )
        self.quarantine = StoredTable(
            spark, f"{path}/quarantine", QUARANTINE_SCHEMA, "reading_date"
        )

    def update(self, uplinks: DataFrame, *cutoffs: datetime) -> None:
        """Decode new messages; quarantine invalid messages and samples with payload and reason.

        Another gateway may redeliver a stored message in a later load. Redeliveries are
        deduplicated on ``message_key``, checking only the date partitions that the load touches.
        """
        is_valid = F.col("reason").isNull()
        derived_cols = {
            "payload": F.when(~is_valid, F.col("payload")),
            "reading_date": utc_date(F.col("ts")),
        }
        date_or_none = F.coalesce(F.col("reading_date").cast("string"), F.lit("none"))
        for load in self._loads.take(uplinks, cutoffs):
            decoded = materialize(
                decode(deduplicate_messages(load.rows)).withColumns(derived_cols),
                "decoded",
            )
            valid = decoded.where(is_valid)
            invalid = decoded.where(~is_valid).withColumn("reading_date", date_or_none)
            for table, df in ((self.quarantine, invalid), (self.measurements, valid)):
                if load.is_new_to(table):
                    table.append_unseen(df, ["message_key"], load.number)
            release(decoded)
