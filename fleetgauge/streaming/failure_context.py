"""Stream-stream join of failure reports with the readings that preceded them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.clock import MICROSECOND, epoch_micros, time_literal
from fleetgauge.operators.readings import MEASUREMENT_COLUMNS
from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.scratch import materialize, release
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.sources.tables import DELIVERY_SCHEMA
from fleetgauge.streaming.intake import (
    MicroBatch,
    format_period_name,
    list_periods_before,
)
from fleetgauge.streaming.job import TableJob
from fleetgauge.streaming.open_rows import (
    LOG_COLUMNS,
    OPEN,
    AffectedRows,
    read_current_rows,
    net_changes,
    update_open_rows,
)

LOOKBACK = timedelta(hours=6)

_READING_COLUMNS = (*MEASUREMENT_COLUMNS, "received_at")
_FAILURE_COLUMNS = ("work_order_id", "device_id", "opened_at")
_BUFFER_SCHEMA = f"{DELIVERY_SCHEMA}, period string"


class FailureContext(TableJob):
    """Appends each failure with every reading received from its device in the lookback window.

    Either stream may run ahead. Readings are buffered until the work order watermark passes them,
    and a failure stays open until the readings watermark passes it. An unmatched failure is visible
    immediately, but is finalized only when no matching reading can still arrive.
    """

    schema = (
        "work_order_id bigint, reading_id bigint, device_id bigint, opened_at timestamp_ntz, "
        f"metric string, ts timestamp_ntz, value double, is_shown boolean, {LOG_COLUMNS}"
    )
    partition_by = "status"
    condense = staticmethod(net_changes)

    def start(self, readings: DataFrame, work_orders: DataFrame) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            readings_df = batch_df.select(*_READING_COLUMNS).dropna(subset="reading_id")
            orders_df = batch_df.select(*_FAILURE_COLUMNS, "kind").dropna(
                subset="work_order_id"
            )
            with (
                self.intake().admit(readings_df, batch_id) as new_readings,
                self.intake("work_orders", "opened_at").admit(
                    orders_df, batch_id
                ) as new_orders,
            ):
                if new_readings.earliest or new_orders.earliest:
                    self._commit(
                        batch_id,
                        lambda table: self._match(table, new_readings, new_orders),
                    )
                    self._hold(new_readings, new_orders)

        orders = work_orders.select(*_FAILURE_COLUMNS, "kind")
        combined = readings.select(*_READING_COLUMNS).unionByName(
            orders, allowMissingColumns=True
        )
        return self._for_each_batch(combined, process_batch)

    def read(self) -> DataFrame:
        return (
            read_current_rows(self.table()).where("is_shown").drop("is_shown", "status")
        )

    def held_readings(self) -> StoredTable:
        """Return the buffer of readings that may match a future failure, partitioned by batch."""
        return StoredTable(
            self.spark, f"{self.path}/held", _BUFFER_SCHEMA, "period", rebalance=False
        )

    def _match(
        self, table: StoredTable, readings: MicroBatch, orders: MicroBatch
    ) -> None:
        new_failures = orders.rows.where("kind = 'failure'").select(*_FAILURE_COLUMNS)
        open_failures = net_changes(table.read([OPEN])).select(*_FAILURE_COLUMNS)
        pairs = _join_failures_to_readings(
            readings.rows, open_failures.union(new_failures)
        )
        if (buffer := self.held_readings()).partitions():
            pairs = pairs.unionByName(
                _join_failures_to_readings(buffer.read(), new_failures)
            )
        pairs = materialize(pairs, "context")
        matched_ids = pairs.select(
            "work_order_id", F.lit(False).alias("is_alone")
        ).distinct()

        def update_state(open_rows: DataFrame) -> DataFrame:
            return (
                open_rows.unionByName(new_failures, allowMissingColumns=True)
                .join(matched_ids, "work_order_id", "left")
                .withColumn("is_shown", F.coalesce("is_alone", "is_shown", F.lit(True)))
                .withColumn(
                    "is_final", F.col("opened_at") < time_literal(readings.cutoff)
                )
                .where("is_shown OR is_final IS NOT TRUE")
                .drop("is_alone")
                .unionByName(
                    pairs.withColumns(
                        {"is_shown": F.lit(True), "is_final": F.lit(True)}
                    )
                )
            )

        update_open_rows(
            table, AffectedRows(table.read([OPEN])), update_state, readings.number
        )
        release(pairs)

    def _hold(self, readings: MicroBatch, orders: MicroBatch) -> None:
        buffer = self.held_readings()
        df = readings.rows
        expired = []
        if orders.cutoff:
            df = df.where(
                F.col("received_at") >= time_literal(orders.cutoff - LOOKBACK)
            )
            expired = list_periods_before(buffer, orders.cutoff - LOOKBACK)
        if readings.clock and readings.is_new_to(buffer):
            period = F.lit(format_period_name(readings.clock))
            buffer.replace(df.withColumn("period", period), readings.number, expired)


def _join_failures_to_readings(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Range-join each failure to readings via the two time buckets covering its lookback window."""
    opened_at = F.col("opened_at")
    received_at = F.col("received_at")
    buckets = failures.withColumn(
        "span", F.explode(F.array(_time_bucket(opened_at) - 1, _time_bucket(opened_at)))
    )
    readings = readings.withColumn("span", _time_bucket(received_at))
    return (
        lookup_join(readings, buckets, "device_id", "span", how="inner")
        .where(received_at.between(opened_at - LOOKBACK, opened_at))
        .select("work_order_id", "opened_at", *MEASUREMENT_COLUMNS)
    )


def _time_bucket(timestamp: Column) -> Column:
    return F.floor(epoch_micros(timestamp) / (LOOKBACK // MICROSECOND))
