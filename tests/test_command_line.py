"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from fleetgauge import __main__ as command_line
from fleetgauge.queries.catalog import get_all_queries
from tests.comparison import assert_matches_sql


def test_list_describes_every_job_on_one_line(capsys):
    command_line.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_result_and_persists_store(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    out, store = tmp_path / "out", tmp_path / "store"
    command_line.main(
        ["run", "registry_history", odd_dir, f"--out={out}", f"--store={store}"]
    )
    assert_matches_sql(spark.read.parquet(str(out)), "registry_history", odd_dir)
    assert list(store.rglob("*.parquet"))


def test_run_rejects_store_option_for_job_without_store(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["run", "daily_summary", "data", "--store=somewhere"])
    assert "takes no --store" in capsys.readouterr().err
