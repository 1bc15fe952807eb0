"""Base classes for streaming jobs: checkpointing, commits and late data handling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgauge.functions.clock import to_interval_string
from fleetgauge.functions.quality import has_plausible_timestamp
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.sources.tables import SCHEMAS
from fleetgauge.streaming.intake import MicroBatch, BatchPreprocessor

ARRIVAL_TOLERANCE = timedelta(minutes=10)
MAX_LATENESS = timedelta(hours=24)


class StreamJob(ABC):
    """A job that resumes from its checkpoint in ``path`` without losing or duplicating output.

    With a trigger interval ``every``, it runs until stopped; otherwise it processes the available
    data and exits. ``slack`` is how far a row may lag the latest arrival, as in a delayed file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        every: timedelta | None = None,
        slack: timedelta = ARRIVAL_TOLERANCE,
    ) -> None:
        self.spark = spark
        self.path = path
        self._every = every
        self._slack = slack

    @abstractmethod
    def start(self, *inputs: DataFrame) -> StreamingQuery:
        """Start the job's streaming query."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result for all data processed so far."""

    def run(self, *inputs: DataFrame) -> None:
        """Start the job and wait for it to terminate."""
        query = self.start(*inputs)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        if self._every:
            writer = writer.trigger(processingTime=to_interval_string(self._every))
        else:
            writer = writer.trigger(availableNow=True)
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start()


class TableJob(StreamJob):
    """A job that updates a stored table with one commit per batch, skipping replayed batches.

    Replaced files are retained until the next batch so that in-flight reads can finish.
    """

    schema: str
    partition_by: str | None = None
    condense: Callable[[DataFrame], DataFrame] | None = None

    def run(self, *inputs: DataFrame) -> None:
        super().run(*inputs)
        self.table().remove_unused()

    def table(self) -> StoredTable:
        """Open the job's table at its latest commit."""
        layout = (f"{self.path}/table", self.schema, self.partition_by)
        return StoredTable(
            self.spark, *layout, rebalance=False, tidy=False, condense=self.condense
        )

    def intake(
        self, name: str = "readings", arrival_col: str = "received_at"
    ) -> BatchPreprocessor:
        """Return the preprocessor that tracks an input's deduplication state and late rows."""
        return BatchPreprocessor(self.spark, self.path, name, arrival_col, self._slack)

    def _for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        return self._launch(stream_df.writeStream.foreachBatch(process_batch))

    def _commit(
        self, batch_id: int, update_table: Callable[[StoredTable], None]
    ) -> None:
        table = self.table()
        if table.progress is None or table.progress < batch_id:
            table.remove_unused()
            update_table(table)


class ReadingsJob(TableJob):
    """A job that merges each reading into its table exactly once, even if it is redelivered."""

    def start(self, readings: DataFrame) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.intake().admit(batch_df, batch_id) as batch:
                if batch.earliest:
                    self._handle(batch)

        return self._for_each_batch(self._needed(readings), process_batch)

    def _needed(self, readings: DataFrame) -> DataFrame:
        """Select the rows and columns of the stream that the job needs."""
        return readings

    def _handle(self, batch: MicroBatch) -> None:
        self._commit(batch.number, lambda table: self._merge(table, batch))

    @abstractmethod
    def _merge(self, table: StoredTable, batch: MicroBatch) -> None:
        """Commit the batch to the table, recording its number as the progress."""


class BoundedLatenessJob(ReadingsJob):
    """A job that accepts readings up to :data:`MAX_LATENESS` late and quarantines the rest.

    Lateness is measured per reading, against its own arrival time. It doesn't depend on batch
    boundaries, and a clock that runs far ahead can't cause other readings to be rejected.
    """

    def set_aside(self) -> StoredTable:
        """Return the quarantine table of readings with missing, too old or future timestamps."""
        return StoredTable(self.spark, f"{self.path}/set_aside", SCHEMAS["readings"])

    def _needed(self, readings: DataFrame) -> DataFrame:
        is_on_time = has_plausible_timestamp(MAX_LATENESS)
        return readings.withColumn("props", F.when(~is_on_time, F.col("props")))

    def _handle(self, batch: MicroBatch) -> None:
        is_on_time = has_plausible_timestamp(MAX_LATENESS)
        super()._handle(replace(batch, rows=batch.rows.where(is_on_time)))
        if batch.is_new_to(quarantine_table := self.set_aside()):
            quarantine_table.append(batch.rows.where(~is_on_time), batch.number)
