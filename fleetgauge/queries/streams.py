"""Streaming queries.

If ``inbox`` is set, a job processes new files in ``<inbox>/<table>/`` and resumes from its
checkpoint in ``store``. Otherwise, it replays the stored tables in arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources.scratch import new_folder
from fleetgauge.sources.tables import read_stream, read_table, read_tables
from fleetgauge.streaming.breaches import RuleBreaches
from fleetgauge.streaming.failure_context import FailureContext
from fleetgauge.streaming.ingest import Deduplicator, EventLoader
from fleetgauge.streaming.job import StreamJob
from fleetgauge.streaming.latest_state import LatestState
from fleetgauge.streaming.replay import replay
from fleetgauge.streaming.settling import OfflineNotices, Sessions, ThresholdAlerts
from fleetgauge.streaming.windows import HourlyStats


def stream_load_readings(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest incoming event files exactly once into a table with the readings schema."""
    return _run_stream_job(
        EventLoader, spark, data_dir, store, inbox, streamed=["events"]
    )


def stream_deduplicate(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Deduplicate a stream so that each reading is emitted exactly once."""
    return _run_stream_job(Deduplicator, spark, data_dir, store, inbox)


def stream_window_stats(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Compute hourly statistics per metric over a stream, accepting readings up to a day late."""
    return _run_stream_job(HourlyStats, spark, data_dir, store, inbox)


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Sessionize a stream per device, merging sessions when a late reading connects them."""
    return _run_stream_job(Sessions, spark, data_dir, store, inbox)


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Emit an alert each time a streamed series rises above 200, evaluated in event-time order."""
    return _run_stream_job(ThresholdAlerts, spark, data_dir, store, inbox)


def stream_latest_state(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain the latest reading and last valid value of each series from a stream."""
    return _run_stream_job(LatestState, spark, data_dir, store, inbox)


def stream_offline_devices(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Open an offline notice when a device is inactive for 24 hours, and close it on recovery."""
    return _run_stream_job(OfflineNotices, spark, data_dir, store, inbox)


def stream_rule_breaches(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Detect streamed readings that breach an alert rule and route them by severity."""
    return _run_stream_job(
        RuleBreaches, spark, data_dir, store, inbox, static=["devices", "alert_rules"]
    )


def stream_failure_context(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Join each incoming failure report to its device's readings from the preceding six hours."""
    return _run_stream_job(
        FailureContext, spark, data_dir, store, inbox, ["readings", "work_orders"]
    )


def _run_stream_job(
    job_type: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    store: str | None,
    inbox: str | None,
    streamed: Sequence[str] = ("readings",),
    static: Sequence[str] = (),
) -> DataFrame:
    job = job_type(spark, store or new_folder(spark, "stream"))
    static_dfs = read_tables(spark, data_dir, *static)
    if not inbox:
        return replay(
            job,
            {name: read_table(spark, data_dir, name) for name in streamed},
            static_dfs,
        )
    job.run(
        *(read_stream(spark, f"{inbox}/{name}", name) for name in streamed), *static_dfs
    )
    return job.read()
