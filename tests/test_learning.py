"""Validate ML results against brute-force references or held-out data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.learning import failures
from fleetgauge.learning.forecast import forecast_power
from fleetgauge.learning.load_profiles import (
    SEARCH_RADIUS,
    LoadShapeModel,
    build_daily_profiles,
)
from fleetgauge.learning.virtual_sensors import virtual_thermometers
from fleetgauge.plans.neighbors import nearest_neighbors
from fleetgauge.queries import learning
from fleetgauge.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.odd_fleet import write_tables
from tests.rows import at, column, device, reading, table, collect_tuples

PROFILES_SQL = """
    WITH hours AS (
        SELECT device_id, ts::DATE AS reading_date, hour(ts) AS hour, avg(value) AS mean
        FROM (SELECT DISTINCT * FROM readings)
        WHERE metric = 'power' AND ts IS NOT NULL AND value BETWEEN 0 AND 5000
        GROUP BY ALL
    )
    SELECT device_id, reading_date, list(mean ORDER BY hour) AS means
    FROM hours GROUP BY ALL HAVING count(*) = 24 AND avg(mean) > 0
"""
CASES_SQL = """
    SELECT device_id, received_date,
        EXISTS (FROM work_orders w WHERE w.device_id = c.device_id AND kind = 'failure'
            AND opened_at::DATE - received_date IN (1, 2)) AS failed
    FROM (SELECT DISTINCT device_id, received_at::DATE AS received_date FROM readings) c
    QUALIFY max(received_date) OVER () - received_date BETWEEN 2 AND 8
"""


@pytest.fixture(scope="module")
def profiles(sample_dir):
    rows = run_sql(sample_dir, PROFILES_SQL).to_pylist()
    return {
        (r["device_id"], r["reading_date"]): r["means"] / np.mean(r["means"])
        for r in rows
    }


def distances_to_other_owners(vectors, key):
    others = np.array(
        [vector for other_key, vector in vectors.items() if other_key[0] != key[0]]
    )
    return np.sort(np.linalg.norm(others - vectors[key], axis=1)) if len(others) else []


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def make_points_df(spark, vectors):
    rows = [(*key, vector.tolist()) for key, vector in vectors.items()]
    return spark.createDataFrame(
        rows, "owner bigint, item bigint, vector array<double>"
    )


def make_profiles_df(spark, shapes):
    rows = [
        (n, date(2024, 3, 24), [float(x) for x in shape])
        for n, shape in enumerate(shapes)
    ]
    return spark.createDataFrame(
        rows, "device_id bigint, reading_date date, profile array<double>"
    )


@pytest.mark.parametrize("n_points, n_owners", [(0, 1), (3, 1), (4, 2), (600, 40)])
def test_exact_knn_matches_brute_force_with_duplicate_vectors(
    spark, n_points, n_owners
):
    rng = np.random.default_rng(4)
    vectors = {
        (2**60 + n % n_owners, n): rng.normal(size=6) if n % 3 else np.ones(6)
        for n in range(n_points)
    }
    points_df = make_points_df(spark, vectors)
    neighbors_by_key = {key: [] for key in vectors}
    for row in (
        nearest_neighbors(points_df, k=5, block_size=30).orderBy("rank_no").collect()
    ):
        neighbors_by_key[row.owner, row.item].append(row)
    for key, neighbors in neighbors_by_key.items():
        assert len({row.other_item for row in neighbors}) == len(neighbors)
        expected = distances_to_other_owners(vectors, key)[:5]
        assert [row.distance for row in neighbors] == pytest.approx(expected)


def test_approximate_knn_has_high_recall_on_random_vectors(spark):
    noise = np.random.default_rng(6).normal(size=(3000, 24))
    vectors = {(n, 0): vector for n, vector in enumerate(noise)}
    knn_df = nearest_neighbors(
        make_points_df(spark, vectors), k=5, reach=SEARCH_RADIUS, block_size=200
    )
    rows = knn_df.collect()
    assert len(rows) == 5 * len(vectors)
    hits = [
        r.distance <= distances_to_other_owners(vectors, r[:2])[4] + 1e-6
        for r in rows[::19]
    ]
    assert 0.95 <= np.mean(hits) < 1


def test_similar_load_profiles_has_high_recall(spark, sample_dir, profiles):
    rows = learning.similar_load_profiles(spark, sample_dir).collect()
    expected_keys = [
        (*key, rank_no) for key in sorted(profiles) for rank_no in range(1, 6)
    ]
    assert sorted(row[:3] for row in rows) == expected_keys
    hits = 0
    for row in rows:
        assert row.device_id != row.other_device_id
        assert row.distance == pytest.approx(
            np.linalg.norm(profiles[row[:2]] - profiles[row[3:5]])
        )
        hits += row.distance <= distances_to_other_owners(profiles, row[:2])[4] + 1e-6
    assert hits / len(rows) >= 0.95


def test_clusters_are_compact_and_reproduced_by_saved_model(
    spark, sample_dir, tmp_path, profiles
):
    clustered_df = learning.cluster_load_profiles(spark, sample_dir, str(tmp_path))
    rows = clustered_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(profiles)
    vectors = np.array([profiles[row[:2]] for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    assert set(labels) == set(range(6))
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_dists = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_dists)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert (
        np.square(assigned_dists).sum()
        <= np.square(vectors - vectors.mean(axis=0)).sum() / 2
    )

    profiles_df = build_daily_profiles(read_table(spark, sample_dir, "readings"))
    assert_same_rows(
        LoadShapeModel(spark, str(tmp_path)).assign(profiles_df), clustered_df
    )


@pytest.mark.parametrize("n_distinct", [0, 1, 3, 6])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, tmp_path, n_distinct):
    shapes = [
        np.eye(24)[n] / 30**n
        for n in range(n_distinct)
        for _ in range(40 if n == 0 else 2)
    ]
    clustered_df = LoadShapeModel(spark, str(tmp_path)).learn(
        make_profiles_df(spark, shapes)
    )
    assert column(clustered_df.select("cluster_no").distinct(), "cluster_no") == [
        *range(n_distinct)
    ]
    assert column(clustered_df, "distance") == pytest.approx([0] * len(shapes))


def test_failure_risk_meets_min_auc_on_holdout_week(spark, sample_dir):
    predictions = learning.predict_failures(spark, sample_dir).toArrow()
    assert_same_rows(predictions.drop_columns("risk"), run_sql(sample_dir, CASES_SQL))
    risks = predictions["risk"].to_pylist()
    assert 0 <= min(risks) and max(risks) <= 1
    assert area_under_roc(risks, predictions["failed"].to_pylist()) >= 0.75


def test_failure_risk_is_defined_without_positive_labels(spark, odd_dir, tmp_path):
    model = failures.FailureModel(spark, str(tmp_path))
    readings = read_table(spark, odd_dir, "readings")
    empty_orders = table(spark, "work_orders", [])
    risks = column(
        failures.backtest(readings, empty_orders, model, test_days=3), "risk"
    )
    assert risks and all(0 <= risk <= 1 for risk in risks)


def test_failure_features_do_not_leak_future_data(spark, odd_dir):
    readings = read_table(spark, odd_dir, "readings")
    as_of_df = failures.build_case_features(
        readings.where("date(received_at) <= '2024-03-29'")
    )
    backfilled_df = failures.build_case_features(readings).where(
        "received_date <= '2024-03-29'"
    )
    assert_same_rows(as_of_df, backfilled_df)


def test_forecast_outperforms_per_meter_mean_baseline(spark, sample_dir):
    hourly = run_sql(
        sample_dir,
        """
        WITH power AS (
            SELECT DISTINCT *, (SELECT max(received_at)::DATE FROM readings) AS today FROM readings
            WHERE metric = 'power' AND value BETWEEN 0 AND 5000
        ), hours AS (
            SELECT device_id, today + to_hours(unnest(range(24))) AS hour_start, avg(value) AS mean
            FROM power WHERE ts < today AND received_at < today GROUP BY device_id, today
        )
        SELECT h.device_id, hour_start, avg(value) AS actual, mean
        FROM hours h
        LEFT JOIN power p ON p.device_id = h.device_id AND date_trunc('hour', ts) = hour_start
        GROUP BY ALL
        """,
    )
    forecasts = learning.forecast_power(spark, sample_dir).toArrow()
    assert_same_rows(forecasts.drop_columns("forecast"), hourly.drop_columns("mean"))
    assert forecasts["forecast"].null_count == 0
    mae = np.nanmean(
        np.abs(forecasts["actual"].to_numpy() - forecasts["forecast"].to_numpy())
    )
    assert mae <= 0.3 * np.nanmean(
        np.abs(hourly["actual"].to_numpy() - hourly["mean"].to_numpy())
    )


def test_forecast_ignores_readings_received_after_midnight_cutoff(spark):
    rows = [
        reading(1, at(hours=3), 100.0),
        reading(2, at(hours=4), 900.0, received_at=at(days=1)),
        reading(3, at(days=1, hours=4), 500.0),
        reading(4, at(days=1, hours=4), 500.0, device_id=2),
    ]
    forecasts_df = forecast_power(table(spark, "readings", rows), at(days=1))
    assert collect_tuples(forecasts_df) == [
        (1, at(days=1, hours=hour), 500.0 if hour == 4 else None, 100.0)
        for hour in range(24)
    ]


def test_injected_anomaly_outscores_device_with_constant_offset(spark, tmp_path):
    rng, rows = np.random.default_rng(5), []
    for device_id in range(10):
        for hour in range(14 * 24):
            is_anomaly = device_id == 3 and hour // 24 == 9
            levels = {
                "temperature": -20 if device_id == 0 else 20,
                "vibration": 3 + 4 * is_anomaly,
            }
            for metric, level in levels.items():
                value = rng.normal(level)
                rows.append(
                    reading(len(rows), at(hours=hour), value, device_id, metric)
                )
    data_dir = write_tables(
        tmp_path, {"readings": rows, "devices": [device(n) for n in range(10)]}
    )
    days = (
        learning.score_unusual_days(spark, data_dir).orderBy(F.desc("score")).collect()
    )
    assert len(days) == 10 * 14
    assert (days[0].device_id, days[0].reading_date) == (3, at(days=9).date())
    assert (days[0].top_metric, days[0].top_trait) == ("vibration", "level")


def test_anomaly_score_predicts_next_day_failure(spark, sample_dir):
    orders = run_sql(sample_dir, "FROM work_orders WHERE kind = 'failure'")
    pre_failure_days = {
        (r["device_id"], r["opened_at"].date() - timedelta(days=1))
        for r in orders.to_pylist()
    }
    days = learning.score_unusual_days(spark, sample_dir).collect()
    assert (
        area_under_roc(
            [day.score for day in days], [day[:2] in pre_failure_days for day in days]
        )
        >= 0.7
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_virtual_thermometer_halves_mae_of_device_mean_baseline(spark, samples, size):
    hourly = learning.virtual_thermometers(spark, f"{samples}/{size}").toPandas()
    assert hourly.estimate.between(-40, 125).all()
    assert hourly.filled.equals(hourly.actual.fillna(hourly.estimate))
    observed = hourly.dropna()
    by_device = observed.groupby("device_id").actual.transform
    by_date = observed.groupby(
        ["device_id", observed.hour_start.dt.date]
    ).actual.transform
    baseline = (by_device("sum") - by_date("sum")) / (
        by_device("count") - by_date("count")
    )
    mae, baseline_mae = (
        (pred - observed.actual).abs().mean() for pred in (observed.estimate, baseline)
    )
    assert mae <= baseline_mae / 2


def test_virtual_thermometer_ignores_own_same_day_readings(spark):
    def estimate_second_day(second_day_points):
        target = [
            (1, hour, 25.0 + hour % 24 / 2) for hour in (0, 6, 48, 54, 72)
        ] + second_day_points
        points = target + [(2, hour, 20.0 + hour % 24 / 2) for hour in range(0, 72, 6)]
        rows = [
            reading(n, at(hours=h), x, d, "temperature")
            for n, (d, h, x) in enumerate(points)
        ]
        devices = table(spark, "devices", [device(1), device(2)])
        hourly_df = virtual_thermometers(table(spark, "readings", rows), devices)
        return collect_tuples(
            hourly_df.where("device_id = 1"), "hour_start", "estimate"
        )[4:8]

    expected = [
        (at(hours=24 + hour), pytest.approx(25 + hour / 2)) for hour in range(0, 24, 6)
    ]
    assert (
        estimate_second_day([(1, 30, 99.9), (1, 31, -3.0)])
        == estimate_second_day([])
        == expected
    )
