"""Tests for stored tables and scratch storage."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from fleetgauge.session import HOT_KEY_MIN_ROWS, overridden
from fleetgauge.sources import stored_table
from fleetgauge.sources.folders import OwnFolder
from fleetgauge.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    new_folder,
    release,
    temporary_folder,
)
from fleetgauge.sources.stored_table import StoredTable
from tests.rows import collect_tuples

SCHEMA = "day string, amount bigint"


def open_table(spark, path):
    return StoredTable(spark, str(path), SCHEMA, "day")


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA)


def add_up(amounts):
    return amounts.groupBy("day").agg(F.sum("amount").alias("amount"))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert (table.progress, collect_tuples(table.read())) == (None, [])
    table.merge(rows(spark, ("mon", 1), ("tue", 2)), add_up, "first")
    monday_dirs = table.folders(["mon"])
    tuesday_dirs = table.folders(["tue"])
    table.merge(rows(spark, ("tue", 3), ("wed", 4)), add_up, "second")

    table = open_table(spark, tmp_path)
    assert table.progress == "second"
    assert collect_tuples(table.read()) == [("mon", 1), ("tue", 5), ("wed", 4)]
    assert table.folders(["mon"]) == monday_dirs
    assert table.unused_folders() == [] and not Path(tuesday_dirs[0]).exists()


def test_unused_dirs_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    open_table(spark, tmp_path).append(rows(spark, ("mon", 1)), 1)
    monkeypatch.setattr(stored_table, "_written", defaultdict(dict))
    table = open_table(spark, tmp_path)
    previous_dirs = table.folders()
    table.replace(rows(spark, ("mon", 2)), 2)
    assert table.unused_folders() == previous_dirs and Path(previous_dirs[0]).exists()


def test_failed_cleanup_preserves_data_and_is_retried_on_next_write(spark, tmp_path):
    open_table(spark, tmp_path).append(rows(spark, ("mon", 1)), 1)
    with patch.object(OwnFolder, "remove", side_effect=OSError), pytest.raises(OSError):
        open_table(spark, tmp_path).replace(rows(spark, ("mon", 2)), 2)
    table = open_table(spark, tmp_path)
    table.append(rows(spark, ("tue", 3)), 3)
    assert (collect_tuples(table.read()), table.unused_folders()) == (
        [("mon", 2), ("tue", 3)],
        [],
    )


def test_repeated_appends_trigger_compaction(spark, tmp_path):
    table = open_table(spark, tmp_path)
    for batch_id in range(12):
        table.append(spark.sql(f"SELECT 'mon' AS day, {batch_id}L AS amount"), batch_id)
    assert (table.progress, collect_tuples(table.read())) == (
        11,
        [("mon", batch_id) for batch_id in range(12)],
    )
    assert len(list((tmp_path / "data").iterdir())) == len(table.folders()) == 4


def test_append_with_partition_overwrite_still_compacts_other_partitions(
    spark, tmp_path
):
    table = open_table(spark, tmp_path)
    for batch_id in range(9):
        batch_df = spark.sql(
            f"SELECT explode(array('mon', 'tue')) AS day, {batch_id}L AS amount"
        )
        table.append(batch_df, batch_id, replacing=["tue"])
    assert collect_tuples(table.read()) == [
        *(("mon", batch_id) for batch_id in range(9)),
        ("tue", 8),
    ]
    assert len(table.folders()) == 2


def test_staged_append_shuffles_only_fragmented_partitions(spark, tmp_path):
    day_expr = "CASE id % 50 WHEN 0 THEN 'sun' WHEN 1 THEN NULL ELSE if(id < 500, 'mon', 'tue') END"
    staged_df = spark.range(0, 1000, 1, 4).selectExpr(
        f"{day_expr} AS day", "id DIV 4 AS amount"
    )
    table = open_table(spark, tmp_path)
    with overridden(spark, {HOT_KEY_MIN_ROWS: "10"}):
        table.append(staged_df, 1, staged=True)
    assert collect_tuples(table.read()) == collect_tuples(staged_df)
    assert [len(table.read([day]).inputFiles()) for day in ("sun", "mon", "tue")] == [
        1,
        2,
        2,
    ]


def test_compaction_preserves_rows_and_progress(spark, tmp_path):
    table = open_table(spark, tmp_path)
    for batch_id in (1, 2):
        table.append(rows(spark, ("mon", batch_id), ("tue", batch_id)), batch_id)
    expected = collect_tuples(table.read())
    table.compact(["mon"])
    assert (table.progress, collect_tuples(table.read()), len(table.folders())) == (
        2,
        expected,
        3,
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    open_table(spark, tmp_path).append(rows(spark, ("mon", 1)), 1)
    failing_df = spark.range(9).selectExpr(
        "'tue' AS day", "if(id < 8, id, raise_error('lost')) amount"
    )
    with pytest.raises(SparkRuntimeException):
        open_table(spark, tmp_path).replace(failing_df, 2)
    table = open_table(spark, tmp_path)
    assert (table.progress, collect_tuples(table.read())) == (1, [("mon", 1)])


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = open_table(spark, tmp_path)
    stale_writer = open_table(spark, tmp_path)
    writer.append(rows(spark, ("mon", 1)), 1)
    with pytest.raises(FileExistsError):
        stale_writer.append(rows(spark, ("mon", 2)), 1)
    assert collect_tuples(open_table(spark, tmp_path).read()) == [("mon", 1)]


def test_table_opens_at_latest_committed_version(spark, tmp_path):
    table = open_table(spark, tmp_path)
    for version in range(1, 20):
        table.drop([])
        assert open_table(spark, tmp_path).version == version


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert collect_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in file for file in materialized_df.inputFiles()
    )


def test_release_deletes_only_materialized_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(source_df, "numbers")
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    assert all(file.exists() for file in files)
    release(materialized_df, source_df)
    assert not any(file.exists() for file in files) and source_df.count() == 3


def test_temporary_folder_deletes_only_its_own_dir_on_exit(spark):
    unrelated_df = materialize(spark.range(1), "numbers")
    with temporary_folder(spark, "numbers") as temp_dir:
        temp_dir.create_text("note", "text")
        assert temp_dir.read_text("note") == "text"
    assert not Path(temp_dir.path).exists() and collect_tuples(unrelated_df) == [(0,)]


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert new_folder(make_stub_session("local[2]"), "numbers").startswith("file://")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
            new_folder(make_stub_session(master), "numbers")
