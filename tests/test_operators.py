"""Unit tests for operators, using small inputs whose results can be verified by hand."""

from __future__ import annotations

import math
import statistics
from datetime import date, datetime, timedelta

import pytest

from fleetgauge.operators import (
    activity,
    alerts,
    faults,
    props,
    registry,
    series,
    summaries,
)
from fleetgauge.operators.readings import (
    deduplicate,
    get_latest_readings,
    filter_by_metric_kind,
)
from tests.rows import at, column, device, reading, table, collect_tuples


@pytest.fixture(scope="module")
def readings(spark):
    late_ts = at(days=1)
    unknown_ids = {"device_id": -1, "metric": "tilt"}
    rows = [
        reading(1, at(), 10.0, props='{"rssi": 1}'),
        reading(2, at(minutes=10), 250.0, props='{"rssi": 2}'),
        reading(2, at(minutes=10), 250.0, props='{"rssi": 2}'),
        reading(3, at(minutes=10), 300.0, props="{}"),
        reading(4, at(days=1, microseconds=-1), 200.0, props="not json"),
        reading(5, at(days=1), None),
        reading(
            6,
            at(minutes=5),
            200.0,
            props='{"rssi": 6}',
            received_at=late_ts,
            **unknown_ids,
        ),
        reading(
            7,
            at(days=1, minutes=5, microseconds=1),
            201.0,
            props='{"rssi": 7}',
            **unknown_ids,
        ),
    ]
    return table(spark, "readings", rows)


def test_daily_summary_deduplicates_redelivered_readings(readings):
    assert collect_tuples(summaries.daily_summary(readings).where("device_id = 1")) == [
        (1, at().date(), 4, 10.0, 300.0, 760.0),
        (1, at(days=1).date(), 1, None, None, None),
    ]


def test_parse_props_retains_rows_with_malformed_json(readings):
    parsed_df = props.parse_props(deduplicate(readings))
    assert column(parsed_df.where("rssi IS NULL"), "reading_id") == [3, 4, 5]
    assert column(parsed_df.where("NOT is_parsed"), "reading_id") == [4, 5]


def test_latest_readings_include_null_values(readings):
    assert column(get_latest_readings(readings), "reading_id") == [5, 7]


def test_alerts_fire_only_on_threshold_crossing(readings):
    alerts_df = alerts.threshold_alerts(readings)
    assert collect_tuples(alerts_df, "reading_id", "previous_value") == [
        (2, 10.0),
        (7, 200.0),
    ]
    assert column(alerts.threshold_alerts(readings, limit=5), "reading_id") == [1, 6]


def test_reporting_gap_is_detected_one_microsecond_over_threshold(readings):
    gaps_df = activity.reporting_gaps(readings)
    assert collect_tuples(gaps_df, "before_id", "after_id", "gap_seconds") == [
        (6, 7, 86400.000001)
    ]
    short_gaps_df = activity.reporting_gaps(readings, timedelta(minutes=9))
    assert collect_tuples(short_gaps_df, "before_id", "after_id") == [
        (1, 2),
        (3, 4),
        (6, 7),
    ]


def test_sessions_do_not_split_at_midnight_or_exact_gap_threshold(readings):
    assert column(
        activity.sessionize(readings, timedelta(minutes=10)), "n_readings"
    ) == [1, 1, 2, 3]


def test_window_stats_when_size_is_not_a_multiple_of_slide(readings):
    first_hour_df = readings.where("reading_id <= 3")
    stats_df = summaries.window_stats(
        first_hour_df, timedelta(minutes=15), timedelta(minutes=10)
    )
    assert collect_tuples(stats_df, "window_start", "n_readings", "total_value") == [
        (at(minutes=-10), 1, 10.0),
        (at(), 3, 560.0),
        (at(minutes=10), 2, 550.0),
    ]


@pytest.mark.parametrize("n_devices, n_sites", [(2, 1), (1, 2)])
def test_enrich_rejects_duplicate_registry_keys(spark, readings, n_devices, n_sites):
    devices = table(spark, "devices", [device(1)] * n_devices)
    sites = table(spark, "sites", [(1, None, "Depot", "UTC")] * n_sites)
    with pytest.raises(registry.DuplicateKeyError):
        registry.enrich(readings, devices, sites)


@pytest.mark.parametrize("n_others", [0, 2000])
def test_filter_by_metric_kind_with_small_and_large_spec_tables(
    spark, readings, n_others
):
    kinds = {"tilt": "gauge", "power": "counter"} | {
        f"m{n}": "gauge" for n in range(n_others)
    }
    specs = table(
        spark,
        "metric_specs",
        [(m, None, kind, None, None) for m, kind in kinds.items()],
    )
    assert column(filter_by_metric_kind(readings, specs, "gauge"), "reading_id") == [
        6,
        7,
    ]
    assert filter_by_metric_kind(readings, specs, "state").isEmpty()


def test_local_day_has_23_or_25_hours_on_dst_transition(spark):
    starts = [datetime(2024, 3, 30), datetime(2024, 10, 26)]
    timestamps = [
        start + timedelta(hours=hour) for start in starts for hour in range(72)
    ]
    daily_df = summaries.site_local_days(
        table(spark, "readings", [reading(i, ts) for i, ts in enumerate(timestamps)]),
        table(spark, "devices", [device(1)]),
        table(spark, "sites", [(1, None, "Depot", "Europe/Lisbon")]),
    )
    hours_by_date = dict(collect_tuples(daily_df, "local_date", "n_readings"))
    assert (hours_by_date[date(2024, 3, 31)], hours_by_date[date(2024, 10, 27)]) == (
        23,
        25,
    )


def test_resample_with_custom_interval(spark):
    points = [(5, 0.0), (25, 20.0), (30, 5.0), (70, 9.0)]
    rows = [reading(minute, at(minutes=minute), value) for minute, value in points]
    interval = timedelta(minutes=10)
    resampled_df = series.resample(
        table(spark, "readings", rows), interval, max_gap=2 * interval
    )
    assert collect_tuples(
        resampled_df, "grid_ts", "held_value", "linear_value", "is_observed"
    ) == [
        (at(minutes=10), 0.0, 5.0, False),
        (at(minutes=20), 0.0, 15.0, False),
        (at(minutes=30), 5.0, 5.0, True),
        (at(minutes=70), 9.0, 9.0, True),
    ]


def test_smoothing_includes_extreme_value_after_hundreds_of_half_lives(spark):
    points = [(-20_000, 7.0), (0, 1e300), *((day, 1.0) for day in range(1, 300, 7))]
    rows = [reading(day, at(days=day), value) for day, value in points]
    smoothed = dict(
        collect_tuples(
            series.smooth(table(spark, "readings", rows)), "reading_id", "smoothed"
        )
    )
    for as_of, _ in points:
        history = [
            (value, 0.5 ** (4 * (as_of - day))) for day, value in points if day <= as_of
        ]
        assert smoothed[as_of] == pytest.approx(
            statistics.fmean(*zip(*history)), rel=1e-9
        )


@pytest.mark.usefixtures("at_scale")
def test_baseline_stddev_is_numerically_stable_with_large_offset_and_spike(spark):
    values = [1e15] + [1e9 + hour % 3 / 100 for hour in range(1, 60)]
    rows = [
        reading(hour, at(hours=hour + 5), value) for hour, value in enumerate(values)
    ]
    scored_df = faults.rolling_anomalies(table(spark, "readings", rows), max_z=-1)
    stddevs = dict(collect_tuples(scored_df, "reading_id", "baseline_stddev"))
    expected = {
        hour: statistics.stdev(values[max(0, hour - 24) : hour])
        for hour in range(8, 60)
    }
    assert stddevs == pytest.approx(expected, rel=1e-5)


def test_zero_variance_baseline_yields_no_anomalies(spark):
    rows = [
        reading(hour, at(hours=hour), 0.1 if hour < 30 else 9.0) for hour in range(31)
    ]
    assert faults.rolling_anomalies(table(spark, "readings", rows)).isEmpty()


def test_alert_episode_stays_open_until_clear_threshold(spark):
    values = [150.0, 201.0, 180.0, math.nan, 260.0, 170.0, 190.0, 205.0]
    rows = [reading(hour, at(hours=hour), value) for hour, value in enumerate(values)]
    episodes_df = alerts.find_alert_episodes(
        table(spark, "readings", rows),
        table(spark, "devices", []),
        table(
            spark, "alert_rules", [(1, "power", None, True, 200.0, 170.0, "warning")]
        ),
    )
    assert collect_tuples(
        episodes_df, "raised_id", "cleared_at", "n_readings", "peak_value"
    ) == [
        (1, at(hours=5), 3, 260.0),
        (7, None, 1, 205.0),
    ]
