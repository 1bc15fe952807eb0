"""Streaming results that late readings can update: sessions, alerts and offline notices.

Each batch is merged with the open (not yet final) rows it affects, using operators that split hot
keys; see :mod:`fleetgauge.streaming.open_rows`.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import to_interval_string, time_literal
from fleetgauge.operators.activity import (
    OFFLINE_THRESHOLD,
    SESSION_GAP,
    preaggregate_spans,
    merge_spans,
)
from fleetgauge.operators.alerts import ALERT_LIMIT, crosses_above
from fleetgauge.operators.readings import (
    MEASUREMENT_COLUMNS,
    SERIES_KEY,
    SERIES_ORDER,
    filter_usable,
)
from fleetgauge.plans.ordered import order_by_key
from fleetgauge.plans.scans import Next, Previous
from fleetgauge.plans.sizing import cached
from fleetgauge.session import get_hot_key_min_rows
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.streaming.intake import MicroBatch
from fleetgauge.streaming.job import MAX_LATENESS, ReadingsJob, BoundedLatenessJob
from fleetgauge.streaming.open_rows import (
    LOG_COLUMNS,
    find_affected_rows,
    read_current_rows,
    net_changes,
    update_open_rows,
)


def _watermark(batch: MicroBatch) -> Column:
    """Return the event time before which any new reading would exceed the allowed lateness."""
    return time_literal(batch.cutoff - MAX_LATENESS)


class Sessions(BoundedLatenessJob):
    """Maintains activity sessions per device, merging sessions that a late reading connects."""

    schema = (
        "device_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, n_readings bigint, "
        f"span_id bigint, {LOG_COLUMNS}"
    )
    partition_by = "status"
    condense = staticmethod(net_changes)

    def read(self) -> DataFrame:
        return read_current_rows(self.table()).drop("span_id", "status")

    def _merge(self, table: StoredTable, batch: MicroBatch) -> None:
        is_closed = F.col("last_ts") + SESSION_GAP < _watermark(batch)
        spans = preaggregate_spans(batch.rows)
        # Regardless of volume, a device has at most one span and one open session per SESSION_GAP.
        time_range = batch.clock - min(batch.earliest, batch.cutoff) + MAX_LATENESS
        may_be_hot = 2 * time_range / SESSION_GAP > get_hot_key_min_rows(self.spark)

        def merge_sessions(sessions: DataFrame) -> DataFrame:
            merged = merge_spans(sessions.unionByName(spans), may_be_hot=may_be_hot)
            return merged.withColumn("is_final", is_closed)

        with cached(spans) if may_be_hot else nullcontext():
            update_open_rows(
                table,
                find_affected_rows(table, batch, ["device_id"], is_closed),
                merge_sessions,
                batch.number,
            )


class ThresholdAlerts(BoundedLatenessJob):
    """Tracks the readings at which a series crosses above the threshold, in event-time order.

    Alerts are emitted immediately and corrected if a late reading supersedes them. The open rows
    are readings whose predecessor may still change, plus each series' last one before the watermark.
    """

    schema = (
        "reading_id bigint, device_id bigint, metric string, ts timestamp_ntz, value double, "
        f"previous_value double, next_ts timestamp_ntz, {LOG_COLUMNS}"
    )
    partition_by = "status"
    condense = staticmethod(net_changes)

    def read(self) -> DataFrame:
        return (
            read_current_rows(self.table())
            .where(self._is_alert())
            .drop("next_ts", "status")
        )

    def _merge(self, table: StoredTable, batch: MicroBatch) -> None:
        # Once the watermark passes its successor, a reading can't become another's predecessor.
        is_final = F.coalesce(F.col("next_ts") < _watermark(batch), F.lit(False))

        def evaluate_alerts(open_rows: DataFrame) -> DataFrame:
            new_readings = filter_usable(batch.rows).select(*MEASUREMENT_COLUMNS)
            return (
                order_by_key(
                    open_rows.unionByName(new_readings, allowMissingColumns=True),
                    SERIES_KEY,
                    SERIES_ORDER,
                )
                .scan(previous=Previous("value"), next=Next("ts"))
                .rows.withColumn(
                    "previous_value", F.coalesce("previous.value", "previous_value")
                )
                .withColumn("next_ts", F.coalesce("next.ts", "next_ts"))
                .withColumn("is_final", is_final)
                .where(~is_final | self._is_alert())
            )

        update_open_rows(
            table,
            find_affected_rows(table, batch, SERIES_KEY, is_final),
            evaluate_alerts,
            batch.number,
        )

    @staticmethod
    def _is_alert() -> Column:
        return crosses_above(F.col("value"), F.col("previous_value"), ALERT_LIMIT)


class OfflineNotices(ReadingsJob):
    """Reports devices that have sent no readings for a day, and records when they are back online.

    The open rows hold each device's last arrival time. A row becomes a notice once the stream's
    clock passes its deadline, and the notice is finalized when the device reports again.
    """

    schema = (
        "device_id bigint, last_heard_at timestamp_ntz, offline_at timestamp_ntz, "
        f"back_at timestamp_ntz, is_notice boolean, {LOG_COLUMNS}"
    )
    partition_by = "status"
    condense = staticmethod(net_changes)

    def read(self) -> DataFrame:
        return (
            read_current_rows(self.table())
            .where("is_notice")
            .drop("is_notice", "status")
        )

    def _needed(self, readings: DataFrame) -> DataFrame:
        return readings.select("reading_id", "device_id", "received_at")

    def _merge(self, table: StoredTable, batch: MicroBatch) -> None:
        clock = time_literal(batch.clock)
        deadline = F.col("offline_at")
        # An offline gap can't fit in one window, so only each window's first and last arrivals matter.
        time_window = F.window("received_at", to_interval_string(OFFLINE_THRESHOLD))
        arrival_bounds = batch.rows.groupBy("device_id", time_window).agg(
            F.min("received_at").alias("since"),
            F.max("received_at").alias("last_heard_at"),
        )

        def find_offline_gaps(open_rows: DataFrame) -> DataFrame:
            device_window = Window.partitionBy("device_id").orderBy("last_heard_at")
            return (
                open_rows.selectExpr(
                    "device_id", "last_heard_at AS since", "last_heard_at"
                )
                .unionByName(arrival_bounds.drop("window"))
                .withColumn("back_at", F.lead("since").over(device_window))
                .withColumn("offline_at", F.col("last_heard_at") + OFFLINE_THRESHOLD)
                .withColumn("is_notice", F.coalesce("back_at", clock) > deadline)
                .withColumn("is_final", F.col("back_at").isNotNull())
                .where("is_notice OR NOT is_final")
            )

        is_newly_offline = ~F.col("is_notice") & (clock > deadline)
        affected = find_affected_rows(table, batch, ["device_id"], is_newly_offline)
        update_open_rows(table, affected, find_offline_gaps, batch.number)
