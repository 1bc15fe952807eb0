"""The curated table: deduplicated readings with parsed properties and device attributes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import utc_date
from fleetgauge.operators.props import parse_props
from fleetgauge.operators.readings import filter_timestamped
from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.loads import Loads
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.sources.tables import SCHEMAS

CURATED_SCHEMA = (
    "reading_id bigint, device_id bigint, metric string, ts timestamp_ntz, value double, "
    "reading_date date, rssi int, quality string, site_id bigint, model string"
)
_STAGED_SCHEMA = f"{CURATED_SCHEMA}, props string, received_at timestamp_ntz"


class Curation:
    """Maintains ``curated``, partitioned by reading date, and ``quarantine`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._loads = Loads(spark, f"{path}/loads", _STAGED_SCHEMA)
        self.curated = StoredTable(
            spark, f"{path}/curated", CURATED_SCHEMA, "reading_date"
        )
        self.quarantine = StoredTable(spark, f"{path}/quarantine", SCHEMAS["readings"])

    def update(
        self, readings: DataFrame, devices: DataFrame, *cutoffs: datetime
    ) -> None:
        """Append new and late readings to their date partitions; quarantine null timestamps."""

        def curate(df: DataFrame) -> DataFrame:
            ts = F.col("ts")
            registry = devices.select("device_id", "site_id", "model")
            # Keep raw props only for quarantined rows, since a large registry needs a shuffle join.
            parsed = parse_props(df).withColumn(
                "props", F.when(ts.isNull(), F.col("props"))
            )
            enriched = lookup_join(parsed, registry, "device_id", sample_from=readings)
            return enriched.withColumn("reading_date", utc_date(ts))

        for load in self._loads.take(readings, cutoffs, curate):
            if load.is_new_to(self.quarantine):
                self.quarantine.append(
                    load.rows.where(F.col("ts").isNull()), load.number
                )
            if load.is_new_to(self.curated):
                self.curated.append(
                    filter_timestamped(load.rows), load.number, staged=True
                )
