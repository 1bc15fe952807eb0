"""Micro-batch preprocessing for stateful streams: deduplicate rows and quarantine late ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import EPOCH, MICROSECOND, time_literal
from fleetgauge.plans.copies import distinct_rows, drop_duplicate_rows
from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.loads import Load
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.sources.tables import SCHEMAS


@dataclass(frozen=True)
class MicroBatch(Load):
    """The new rows of a micro-batch, deduplicated and read from a cache.

    ``earliest`` is their minimum arrival time, or ``None`` if there are no rows. ``clock`` is the
    stream's maximum arrival time so far. ``cutoff`` is the watermark: no later batch will contain a
    row that arrived before it.
    """

    earliest: datetime | None
    clock: datetime | None
    cutoff: datetime | None


def format_period_name(last_arrival: datetime) -> str:
    """Return the partition name for rows retained until the watermark passes ``last_arrival``."""
    return str((last_arrival - EPOCH) // MICROSECOND)


def list_periods_before(table: StoredTable, cutoff: datetime) -> list[str]:
    """List partitions (see :func:`format_period_name`) whose rows all arrived before ``cutoff``."""
    return [
        name
        for name in table.partitions()
        if int(name) < int(format_period_name(cutoff))
    ]


class BatchPreprocessor:
    """Preprocesses micro-batches of the input table ``name``, whose first column is the row ID.

    Rows may lag the latest ``arrival`` by up to ``slack``. Duplicates share an arrival time, so
    only the IDs within that window are kept in state. Older rows can't be checked for duplicates
    and are quarantined in the :meth:`overdue` table.
    """

    def __init__(
        self, spark: SparkSession, path: str, name: str, arrival: str, slack: timedelta
    ) -> None:
        self._spark = spark
        self._path = f"{path}/intake/{name}"
        self._schema = SCHEMAS[name]
        self._id = self._schema.split()[0]
        self._arrival = arrival
        self._slack = slack

    def remembered(self) -> StoredTable:
        """Return the state table of IDs that may still be redelivered, partitioned by batch."""
        schema = f"{self._id} bigint, period string"
        return StoredTable(
            self._spark, f"{self._path}/ids", schema, "period", rebalance=False
        )

    def overdue(self) -> StoredTable:
        """Return the table of rows behind the watermark; columns the job doesn't read are null."""
        return StoredTable(self._spark, f"{self._path}/overdue", self._schema)

    @contextmanager
    def admit(self, batch_df: DataFrame, batch_id: int) -> Iterator[MicroBatch]:
        """Yield the batch, then record its IDs once the ``with`` block has stored its results.

        If the job is interrupted inside the block, the replayed batch yields the same rows.
        """
        seen_ids = self.remembered()
        arrival = F.col(self._arrival)
        last_batch_id, *timestamps = seen_ids.progress or (-1, None, None)
        stream_time, watermark = (
            ts and datetime.fromisoformat(ts) for ts in timestamps
        )
        if batch_id <= last_batch_id:
            yield MicroBatch(batch_id, batch_df.limit(0), None, stream_time, watermark)
            return

        new_df = batch_df
        if seen_ids.partitions():
            new_df = lookup_join(
                batch_df, seen_ids.read().select(self._id), self._id, how="left_anti"
            )
        is_on_time = arrival >= time_literal(watermark) if watermark else F.lit(True)
        on_time_ts = F.when(is_on_time, arrival)
        new_df.persist()
        try:
            summary = new_df.agg(
                F.min(on_time_ts), F.max(on_time_ts), F.count_if(~is_on_time)
            )
            earliest, latest, n_late = summary.first()
            if n_late:
                self._set_aside(
                    Load(batch_id, drop_duplicate_rows(new_df.where(~is_on_time)))
                )
            if latest:
                stream_time = max(latest, stream_time or latest)
                watermark = max(stream_time - self._slack, watermark or datetime.min)
            with distinct_rows(new_df.where(is_on_time), self._id) as deduped_df:
                yield MicroBatch(batch_id, deduped_df, earliest, stream_time, watermark)
            if latest:
                recent_ids = (
                    new_df.where(arrival >= time_literal(watermark))
                    .select(self._id)
                    .distinct()
                )
                seen_ids.replace(
                    recent_ids.withColumn("period", F.lit(format_period_name(latest))),
                    [batch_id, stream_time.isoformat(), watermark.isoformat()],
                    list_periods_before(seen_ids, watermark),
                )
        finally:
            new_df.unpersist()

    def _set_aside(self, late_load: Load) -> None:
        if late_load.is_new_to(table := self.overdue()):
            aligned_df = table.read([]).unionByName(
                late_load.rows, allowMissingColumns=True
            )
            table.append(aligned_df, late_load.number)
