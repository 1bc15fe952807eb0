"""Test that sketch estimates are within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs.active_devices import ActiveDevices
from fleetgauge.operators import sketches
from fleetgauge.queries import summaries
from fleetgauge.sources.loads import compute_load_cutoffs
from tests.comparison import run_sql
from tests.rows import collect_tuples


@pytest.fixture(scope="module")
def large_fleet(spark):
    """Return three days of skewed readings with device cardinality far above sketch capacity."""
    return spark.range(300_000).selectExpr(
        "id AS reading_id",
        "if(id % 4 = 0, bigint(sqrt(id % 25013)), id + 1000) AS device_id",
        "'power' AS metric",
        "TIMESTAMP_NTZ '2024-03-24' + id % 3 * INTERVAL 1 DAY AS received_at",
    )


def test_active_devices_per_day_and_week(spark, odd_dir):
    exact = run_sql(
        odd_dir,
        """
        SELECT metric, day, count(DISTINCT device_id) FILTER (received_at::DATE = day),
            count(DISTINCT device_id)
        FROM (SELECT DISTINCT metric, received_at::DATE AS day FROM readings)
        JOIN readings USING (metric)
        WHERE received_at::DATE BETWEEN day - 6 AND day
        GROUP BY ALL
        """,
    )
    expected = sorted(tuple(row.values()) for row in exact.to_pylist())
    assert (
        sorted(collect_tuples(summaries.approx_active_devices(spark, odd_dir)))
        == expected
    )


def test_stored_sketches_estimate_distinct_devices_for_date_range(
    spark, tmp_path, large_fleet
):
    for cutoff in compute_load_cutoffs(large_fleet, 2):
        ActiveDevices(spark, str(tmp_path)).update(large_fleet, cutoff)
    estimate_df = ActiveDevices(spark, str(tmp_path)).between(
        date(2024, 3, 25), date(2024, 3, 26)
    )
    exact = (
        large_fleet.where("reading_id % 3 > 0").select("device_id").distinct().count()
    )
    assert estimate_df.first().n_devices == pytest.approx(exact, rel=0.03)


def test_approx_quantiles_are_input_values_within_rank_error(spark, sample_dir):
    groups = run_sql(
        sample_dir,
        """
        SELECT metric, model, list(value ORDER BY value) AS ascending
        FROM (SELECT DISTINCT * FROM readings WHERE isfinite(value))
        LEFT JOIN devices USING (device_id)
        GROUP BY ALL
        """,
    )
    exact = {
        (group["metric"], group["model"]): group["ascending"]
        for group in groups.to_pylist()
    }
    estimates = summaries.approx_value_quantiles(spark, sample_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        values = exact[row.metric, row.model]
        assert row.n_readings == len(values)
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tol = 0.002 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= quantile * len(values) <= max_rank + tol
            )


def test_finds_all_heavy_hitters_and_excludes_low_volume_devices(large_fleet):
    reported = {
        row[:2]: row[2:] for row in sketches.find_heavy_hitters(large_fleet).collect()
    }
    counts_df = large_fleet.groupBy(F.to_date("received_at"), "device_id").count()
    exact = {row[:2]: row[2] for row in counts_df.where("count >= 100").collect()}
    heavy_hitters = {key for key, count in exact.items() if count > 200}
    assert heavy_hitters and heavy_hitters <= reported.keys() <= exact.keys()
    for key, (estimated_rows, day_rows) in reported.items():
        assert day_rows == 100_000 and abs(estimated_rows - exact[key]) <= 100
