"""Test that every exact query matches its reference SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetgauge.queries import has_sql_definition
from fleetgauge.queries.catalog import get_all_queries
from tests.comparison import assert_matches_sql

QUERIES = get_all_queries()
EXACT_QUERIES = [name for name in QUERIES if has_sql_definition(name)]
QUERIES_WITH_LARGE_SCALE_PLANS = [
    "daily_summary",
    "site_local_days",
    "enrich_readings",
    "registry_history",
    "enrich_as_of",
    "calibrate_readings",
    "firmware_impact",
    "resample_series",
    "time_weighted_average",
    "counter_consumption",
    "align_metrics",
    "smooth_series",
    "alert_episodes",
    "alerts_in_maintenance",
    "site_incidents",
    "rolling_anomalies",
    "stuck_sensors",
    "level_shifts",
    "peer_drift",
    "device_sessions",
    "device_availability",
    "site_outages",
    "delivery_lag",
    "device_health_report",
    "battery_outlook",
    "frame_loss",
    "mesh_islands",
    "mesh_routes",
    "site_tree_rollup",
    "stream_threshold_alerts",
    "stream_failure_context",
    "motor_runs",
    "alert_rule_backtest",
    "distribution_drift",
]


@pytest.fixture(scope="class")
def data_dir(odd_dir):
    return odd_dir


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Yield futures for the test class's queries, keyed by query name.

    Small queries spend most of their time waiting, so several run concurrently.
    """

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    tests = (test for test in request.session.items if test.cls is request.cls)
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, small_sample_dir):
        return small_sample_dir

    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_result(self, results, data_dir, name):
        assert_matches_sql(results[name].result(), name, data_dir)


class TestOnOddTables:
    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_result(self, results, data_dir, name):
        assert len(results[name].result()) > 0
        assert_matches_sql(results[name].result(), name, data_dir)
