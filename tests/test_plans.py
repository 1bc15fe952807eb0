"""Check physical plans for predicate pushdown, column pruning, and scan and shuffle counts."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from fleetgauge.plans import ordered
from fleetgauge.queries.catalog import get_all_queries
from fleetgauge.session import HOT_KEY_MIN_ROWS, overridden

QUERIES = get_all_queries()
EXPECTED_SHUFFLES = {
    "latest_readings": 1,
    "enrich_readings": 1,
    "enrich_as_of": 1,
    "calibrate_readings": 1,
    "threshold_alerts": 1,
    "alert_episodes": 1,
    "resample_series": 1,
    "time_weighted_average": 1,
    "counter_consumption": 1,
    "align_metrics": 1,
    "chart_downsample": 1,
    "rolling_anomalies": 1,
    "stuck_sensors": 1,
    "level_shifts": 1,
    "device_sessions": 1,
    "battery_outlook": 1,
    "frame_loss": 1,
    "approx_heavy_senders": 1,
    "daily_summary": 1,
    "hourly_metrics_wide": 1,
    "window_stats": 2,
    "reporting_gaps": 2,
}


@pytest.fixture
def plan_of(spark, small_sample_dir, capsys):
    def explain(name):
        QUERIES[name](spark, small_sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(plan_of, name):
    nodes = re.findall(r"^\(\d+\) (\w+)", plan_of(name), re.MULTILINE)
    assert nodes.count("Exchange") == EXPECTED_SHUFFLES[name]
    assert not [
        node for node in nodes if re.search("Python|Pandas|Cartesian|NestedLoop", node)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("counter_consumption")
    assert re.search(r"PushedFilters: .*EqualTo\(metric,energy\)", plan)
    assert "props" not in plan and "received_at" not in plan
    assert "props" not in plan_of("daily_summary")


@pytest.mark.parametrize(
    "name",
    [
        "daily_summary",
        "threshold_alerts",
        "device_sessions",
        "resample_series",
        "level_shifts",
    ],
)
def test_hot_key_plan_samples_once_and_scans_once(
    spark, small_sample_dir, capsys, name
):
    with (
        overridden(
            spark, {HOT_KEY_MIN_ROWS: "4", "spark.sql.shuffle.partitions": "32"}
        ),
        patch.object(ordered, "key_sample", wraps=ordered.key_sample) as key_sample_spy,
    ):
        result_df = QUERIES[name](spark, small_sample_dir)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "_slice" in final_plan and "props" not in final_plan
    assert (
        key_sample_spy.call_count,
        final_plan.count("FileScan parquet [reading_id"),
    ) == (1, 1)
