"""Tests that shuffle size and per-task data volume stay small relative to a job's input."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest

from fleetgauge.jobs import curation
from fleetgauge.plans import sizing
from fleetgauge.plans.copies import distinct_rows
from fleetgauge.queries.catalog import get_all_queries
from fleetgauge.session import BROADCAST_MAX_BYTES, HOT_KEY_MIN_ROWS, overridden
from fleetgauge.sources.tables import read_tables
from fleetgauge.streaming import open_rows
from tests.comparison import assert_matches_sql
from tests.rows import at, device, table, collect_tuples

QUERIES = get_all_queries()
N_WIDE, N_NARROW = 3000, 60_000
TEXT_BYTES = N_WIDE * 1024


def write_readings(spark, data_dir, n_readings, n_digests=0, seconds_apart=5):
    """Write one device and its readings, duplicating 1% and padding props with hash digests."""
    digests = "".join(
        f", sha2(concat(id, '-{part}'), 512)" for part in range(n_digests)
    )
    spark.range(n_readings).union(spark.range(0, n_readings, 100)).selectExpr(
        "id AS reading_id",
        "1L AS device_id",
        "'power' AS metric",
        f"timestamp_ntz'{at()}' + id * INTERVAL {seconds_apart} SECONDS AS ts",
        "double(id % 2 * 300) AS value",
        f"concat(''{digests}) AS props",
        "ts AS received_at",
    ).coalesce(2).write.parquet(f"{data_dir}/readings.parquet")
    table(spark, "devices", [device(1)]).write.parquet(f"{data_dir}/devices.parquet")


def run_and_measure_shuffle(spark, query_name, data_dir):
    """Run a job and return its stored result and the size in bytes of its shuffle files."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        roots = (Path(root.getPath()) for root in block_manager.localDirs())
        return {str(file) for root in roots for file in root.glob("*/shuffle_*.data")}

    before = list_shuffle_files()
    result = QUERIES[query_name](spark, str(data_dir))
    return result, sum(
        spark._jvm.java.io.File(file).length() for file in list_shuffle_files() - before
    )


@pytest.mark.parametrize("bitmap_bytes", ["0", "1000000"])
def test_distinct_rows_is_exact_despite_bitmap_collisions(spark, bitmap_bytes):
    unique_rows = [
        (None, "no id"),
        (-1, "one"),
        (-1, "other"),
        *((n, None) for n in range(300)),
    ]
    df = spark.createDataFrame(
        unique_rows + unique_rows[::3] * 2, "id bigint, text string"
    )
    with overridden(spark, {BROADCAST_MAX_BYTES: bitmap_bytes}), distinct_rows(
        df, "id"
    ) as result:
        assert collect_tuples(result) == unique_rows


def test_hot_device_readings_are_preaggregated_before_shuffle(spark, tmp_path):
    write_readings(spark, tmp_path, N_NARROW)
    result, shuffle_bytes = run_and_measure_shuffle(spark, "stream_sessions", tmp_path)
    assert collect_tuples(result) == [
        (1, at(), at(seconds=5 * (N_NARROW - 1)), N_NARROW)
    ]
    assert shuffle_bytes < 12 * N_NARROW


def test_late_changes_reassign_readings_as_aggregates(spark, tmp_path):
    write_readings(spark, tmp_path, N_NARROW)
    changes = [
        (n, 1, at(days=-1), False, n, "a1", "1.0", at(days=n)) for n in (5, 6, 7)
    ]
    table(spark, "device_changes", changes).write.parquet(
        f"{tmp_path}/device_changes.parquet"
    )
    result, shuffle_bytes = run_and_measure_shuffle(
        spark, "site_report_revisions", tmp_path
    )
    site_counts = collect_tuples(result.groupBy("site_id").sum("n_readings"))
    assert site_counts == [(site_id, N_NARROW) for site_id in (1, 5, 6, 7)]
    assert shuffle_bytes < 40 * N_NARROW


def test_finalized_alerts_are_not_shuffled_with_open_rows(spark, tmp_path):
    def net_changes_spy(log):
        final_counts.append(log.where(log.status == open_rows.FINAL).count())
        return original_net_changes(log)

    final_counts = []
    original_net_changes = open_rows.net_changes
    write_readings(spark, tmp_path, 200, seconds_apart=7200)
    with patch.object(open_rows, "net_changes", net_changes_spy):
        assert QUERIES["stream_threshold_alerts"](spark, str(tmp_path)).count() == 100
    assert set(final_counts) == {0}


def test_stream_deduplicate_shuffles_only_candidate_duplicates(spark, tmp_path):
    write_readings(spark, tmp_path, N_WIDE, n_digests=8)
    result, shuffle_bytes = run_and_measure_shuffle(
        spark, "stream_deduplicate", tmp_path
    )
    assert result.count() == N_WIDE and shuffle_bytes < TEXT_BYTES / 10


def test_curation_rebalances_only_low_volume_dates(spark, tmp_path):
    def hint_spy(df, name, *columns):
        shuffled_counts.append(df.count() if name == "rebalance" else 0)
        return original_hint(df, name, *columns)

    df_class = type(spark.range(0))
    shuffled_counts, original_hint = [], df_class.hint
    # Three dates with 144 readings each, plus a fourth with only 3.
    write_readings(spark, tmp_path, 435, seconds_apart=600)
    readings, devices = read_tables(spark, str(tmp_path), "readings", "devices")
    job = curation.Curation(spark, str(tmp_path / "store"))
    with overridden(spark, {HOT_KEY_MIN_ROWS: "50"}), patch.object(
        df_class, "hint", hint_spy
    ):
        job.update(readings, devices, at(days=4))
    assert (job.curated.read().count(), sum(shuffled_counts)) == (435, 3)


def test_hourly_estimates_are_neither_shuffled_nor_sorted(spark, sample_dir, capsys):
    QUERIES["virtual_thermometers"](spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "hashpartitioning" not in plan and "Sort" not in plan


def test_align_metrics_partition_count_scales_with_input_size(spark, sample_dir):
    input_bytes = Path(sample_dir, "readings.parquet").stat().st_size
    for n_tasks in (waves * spark.sparkContext.defaultParallelism for waves in (2, 4)):
        with patch.object(sizing, "_INPUT_BYTES_PER_TASK", input_bytes // n_tasks + 1):
            aligned = QUERIES["align_metrics"](spark, sample_dir)
        assert aligned.rdd.getNumPartitions() == n_tasks
    assert_matches_sql(aligned, "align_metrics", sample_dir)
