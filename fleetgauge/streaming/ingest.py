"""Exactly-once ingestion of incoming files into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.clock import utc_date
from fleetgauge.operators.readings import from_events
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.sources.tables import SCHEMAS, create_empty_df
from fleetgauge.streaming.intake import MicroBatch
from fleetgauge.streaming.job import ReadingsJob, StreamJob

LOADED_SCHEMA = (
    "reading_id bigint, device_id bigint, metric string, ts timestamp_ntz, value double, "
    "props string, reading_date date"
)


class EventLoader(StreamJob):
    """Converts events to readings and appends them to a table, regardless of lateness."""

    def start(self, events: DataFrame) -> StreamingQuery:
        readings = from_events(events).withColumn("reading_date", utc_date(F.col("ts")))
        writer = readings.writeStream.format("parquet")
        return self._launch(writer.option("path", f"{self.path}/readings"))

    def read(self) -> DataFrame:
        if not Folder(self.spark, f"{self.path}/readings").names():
            return create_empty_df(self.spark, LOADED_SCHEMA)
        return self.spark.read.schema(LOADED_SCHEMA).parquet(f"{self.path}/readings")


class Deduplicator(ReadingsJob):
    """Appends each reading to a table exactly once, even if it is redelivered after a restart."""

    schema = SCHEMAS["readings"]

    def read(self) -> DataFrame:
        return self.table().read()

    def _merge(self, table: StoredTable, batch: MicroBatch) -> None:
        table.append(batch.rows, batch.number)
