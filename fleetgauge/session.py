"""Spark session setup and accessors for the library's configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_MIN_ROWS = "spark.fleetgauge.hotKeyMinRows"
BROADCAST_MAX_BYTES = "spark.fleetgauge.broadcastMaxBytes"
ALLOW_REPEATED_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

# All jobs also run on an externally created session. In that case, jobs that read JSON enable
# ALLOW_REPEATED_JSON_KEYS themselves, as it is the only setting here that affects results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    ALLOW_REPEATED_JSON_KEYS: "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("fleetgauge")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_hot_key_min_rows(spark: SparkSession) -> int:
    """Return the row count threshold below which a key is never split as a hot key."""
    return int(spark.conf.get(HOT_KEY_MIN_ROWS, "100000"))


def get_broadcast_max_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table to broadcast."""
    return int(spark.conf.get(BROADCAST_MAX_BYTES, str(32 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
