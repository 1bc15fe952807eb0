"""Edge-case tests that run each job on a few rows and check hand-computed results."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import count

import pytest

from fleetgauge.queries.catalog import get_all_queries
from tests.odd_fleet import write_tables
from tests.rows import at, device, reading, collect_tuples

QUERIES = get_all_queries()
DAY_0, DAY_1 = at().date(), at(days=1).date()
SPECS = [("power", "W", "gauge", 0.0, 100.0), ("energy", "kWh", "counter", None, None)]
EVENTS = [(1, at(microseconds=1), 7, " a", -0.5, "{")] * 2 + [
    (1, None, None, None, None, None)
]


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects the result.

    Omitted tables are empty. Doubles are rounded to six decimal places.
    """

    def run_query(query_name, **tables):
        rows = collect_tuples(
            QUERIES[query_name](spark, write_tables(tmp_path, tables))
        )
        return [
            tuple(round(x, 6) if isinstance(x, float) else x for x in row)
            for row in rows
        ]

    return run_query


@pytest.fixture
def series():
    """Return a factory that builds readings from ``(hours, value)`` pairs.

    IDs are sequential from 1. The first reading of each series is duplicated.
    """
    ids = count(1)

    def make_series(device_id, metric, *points):
        rows = [
            reading(next(ids), at(hours=hour), x, device_id, metric)
            for hour, x in points
        ]
        return rows + rows[:1]

    return make_series


def registered(device_id, model, site_id=1):
    return (device_id, site_id, model, "1.0", False, 3600)


def make_change(change_id, hours, firmware, device_id=1, site_id=1, arrival=0):
    state = (firmware is None, site_id, "a1", firmware)
    return (change_id, device_id, at(hours=hours), *state, at(hours=arrival))


def make_work_order(order_id, device_id, opened_hour, closed_hour=None, kind="failure"):
    closed_at = None if closed_hour is None else at(hours=closed_hour)
    return (order_id, device_id, kind, at(hours=opened_hour), closed_at, None)


def test_clock_offsets_detects_skew_but_ignores_buffering_and_backlogs(result_of):
    offsets_by_device = {
        1: lambda hour: [300],
        2: lambda hour: [-120],
        3: lambda hour: [-2, -399, -796],
        4: lambda hour: [-2 if hour < 3 else -9000],
        5: lambda hour: [10**8 if hour == 0 else 60],
    }
    rows, ids = [], count()
    for device_id, get_offsets in offsets_by_device.items():
        for hour in range(10):
            for ts in (
                at(hours=hour, seconds=seconds) for seconds in get_offsets(hour)
            ):
                rows.append(
                    reading(next(ids), ts, 1.0, device_id, received_at=at(hours=hour))
                )
    assert result_of("clock_offsets", readings=rows) == [(1, 10, 300), (2, 10, -120)]


def test_peak_demand_fills_missing_hour_and_ignores_implausible_timestamp(
    result_of, series
):
    rows = series(1, "power", (0, 10.0), (1, 50.0), (2, 10.0))
    rows += series(2, "power", (0, 100.0), (2, 120.0), (7, 90.0))
    rows += [reading(99, datetime(1970, 1, 1), 999.0, received_at=at())]
    assert result_of(
        "site_peak_demand", readings=rows, devices=[device(1), device(2)]
    ) == [(1, DAY_0, at(hours=1), 160, 2, 1, (110 + 160 + 130 + 90) / 4 / 160)]


def test_reliability_normalizes_model_names_and_keeps_unregistered_failures(result_of):
    devices = [registered(1, "a1"), registered(2, "A1 "), registered(3, None)]
    orders = [
        make_work_order(1, 1, 0, 2),
        make_work_order(2, 1, 24, 26),
        make_work_order(3, 1, 49, 53),
        make_work_order(4, 404, 0),
    ]
    orders += [make_work_order(5, 2, 0, 1, "cleaning"), make_work_order(6, None, 0, 1)]
    assert result_of("model_reliability", devices=devices, work_orders=orders) == [
        (None, 2, 1, 1, None),
        ("a1", 2, 1, 2, (26 + 4) / 2),
    ]


def test_gateway_coverage_counts_exclusive_reception(result_of):
    received = [
        (1, 8, 0, -60),
        (1, 9, 0, -80),
        (1, 8, 1, -70),
        (2, 9, 0, None),
        (2, 9, 0, None),
    ]
    uplinks = [
        (n, *link, at(), frame, rssi, "x")
        for n, (*link, frame, rssi) in enumerate(received)
    ]
    assert result_of("gateway_coverage", uplinks=uplinks) == [
        (8, 2, 1, -65, 1, 0),
        (9, 2, 2, -80, 1, 1),
    ]


def test_relay_load_uses_lowest_cost_routes(result_of):
    links = [
        (a, b, at(), cost)
        for a, b, cost in [(1, 2, 1), (2, 3, 1), (2, 4, 1), (4, 1, 3)]
    ]
    devices = [device(n, is_gateway=n == 1) for n in range(1, 6)]
    assert result_of("mesh_relay_load", devices=devices, radio_links=links) == [
        (1, 1, 0, 3),
        (2, 1, 1, 2),
        (3, 1, 2, 0),
        (4, 1, 2, 0),
    ]


def test_hourly_metrics_wide_does_not_forward_fill(result_of, series):
    rows = series(1, "power", (0, 1.0), (0.5, 4.0), (1, math.nan)) + series(
        1, "Power", (0, 9.0)
    )
    rows += series(1, "humidity", (1, 50.0))
    assert result_of("hourly_metrics_wide", readings=rows) == [
        (1, at(), 2, None, None, None, 2.5, None, None),
        (1, at(hours=1), 1, None, 50, None, None, None, None),
    ]


def test_rollup_distinguishes_unknown_devices_from_subtotals(result_of, series):
    rows = series(1, "m", (0, 1.0), (1, 2.0)) + series(
        404, "m", (0, 6.0), (1, math.inf)
    )
    known_stats = (1, 2, 1.5, 2)
    unknown_stats = (1, 1, 6, 6)
    assert result_of("fleet_rollup", readings=rows, devices=[device(1)]) == [
        ("fleet", "m", None, None, 2, 3, 3, 6),
        ("model", "m", None, None, *unknown_stats),
        ("model", "m", None, "a1", *known_stats),
        ("site", "m", None, None, *unknown_stats),
        ("site", "m", 1, None, *known_stats),
        ("site_model", "m", None, None, *unknown_stats),
        ("site_model", "m", 1, "a1", *known_stats),
    ]


def test_history_skips_superseded_and_noop_changes_and_closes_version_on_delete(
    result_of,
):
    changes = [
        make_change(1, 1, "9.9"),
        make_change(2, 1, "1.0"),
        make_change(3, 2, None),
        make_change(4, 3, "1.0"),
    ]
    assert result_of(
        "registry_history", devices=[device(1)], device_changes=changes * 2
    ) == [
        (1, 1, 1, "a1", "1.0", None, at(hours=2)),
        (1, 2, 1, "a1", "1.0", at(hours=3), None),
    ]


def test_firmware_impact_uses_half_open_windows_around_upgrade(result_of, series):
    rows = series(1, "m", (-49, None), (-48, 1.0), (-1, None), (0, math.nan), (48, 1.0))
    changes = [make_change(1, 0, "2.0"), make_change(2, 200, None)]
    changes += [make_change(3, 201, "3.0"), make_change(4, 300, "4")]
    assert result_of(
        "firmware_impact", readings=rows, devices=[device(1)], device_changes=changes
    ) == [("1.0", "2.0", 1, 2, 1, 0.5, 1), ("3.0", "4", 1, 0, 0, None, None)]


def test_time_weighted_average_forward_fills_up_to_six_hours_across_midnight(
    result_of, series
):
    rows = series(1, "m", (20, 99.0), (20, 10.0), (23, 2.0), (40, 7.0))
    assert result_of("time_weighted_average", readings=rows) == [
        (1, "m", DAY_0, 4 * 3600, (3 * 10 + 2) / 4),
        (1, "m", DAY_1, 5 * 3600, 2),
    ]


def test_counter_decrease_is_treated_as_reset_to_zero(result_of, series):
    rows = series(
        1, "energy", (0, 10.0), (1, 10.0), (2, -5.0), (3, 14.0), (24, 3.0), (25, 4.0)
    )
    assert result_of("counter_consumption", readings=rows, metric_specs=SPECS) == [
        (1, "energy", DAY_0, 2, 0, 4),
        (1, "energy", DAY_1, 2, 1, 4),
    ]


def test_align_metrics_breaks_ties_by_earliest_humidity_reading(result_of):
    rows = [
        reading(n, at(minutes=m), 20.0, metric="temperature")
        for n, m in [(1, 5), (2, 15.1)]
    ]
    rows += [
        reading(n, at(minutes=m), n, metric="humidity")
        for n, m in [(5, 0), (4, 0), (3, 10)]
    ]
    assert result_of("align_metrics", readings=rows) == [
        (1, 1, at(minutes=5), 20, 4, at(), 4),
        (2, 1, at(minutes=15.1), 20, None, None, None),
    ]


def test_chart_downsample_keeps_earliest_of_tied_extrema(result_of, series):
    rows = series(1, "m", (0, 1.0), (1, 9.0), (2, 9.0), (3, 1.0), (24, 5.0))
    assert [
        (row[0], *row[5:]) for row in result_of("chart_downsample", readings=rows)
    ] == [
        (1, True, False, True, False),
        (2, False, False, False, True),
        (4, False, True, False, False),
        (5, True, True, True, True),
    ]


def test_maintenance_window_includes_start_and_excludes_end(result_of, series):
    rows = (
        series(1, "a", (1, 201.0))
        + series(1, "b", (3, 201.0))
        + series(1, "c", (5, 201.0))
    )
    orders = [
        make_work_order(8, 1, 0, 3),
        make_work_order(7, 1, 1, 5, None),
        make_work_order(6, 1, 4, 2),
        make_work_order(5, None, 0),
    ]
    alerts = result_of("alerts_in_maintenance", readings=rows, work_orders=orders)
    assert [row[5:] for row in alerts] == [(2, 8, True), (1, 7, True), (0, None, False)]


def test_incident_requires_two_devices_within_30_minutes(result_of, series):
    rows = (
        series(2, "a", (0, 201.0))
        + series(1, "a", (0.5, 201.0))
        + series(1, "b", (1, 201.0))
    )
    rows += series(1, "c", (1.51, 201.0)) + series(1, "d", (1.6, 201.0))
    rows += series(2, "b", (1.6, 200.0))
    assert result_of(
        "site_incidents", readings=rows, devices=[device(1), device(2)]
    ) == [(1, at(), at(hours=1), 3, 2, 2)]


def test_top_device_share_uses_all_alerts_in_week_starting_monday(result_of, series):
    rows = [row for n in range(1, 5) for row in series(n, "a", (24, 201.0))]
    rows += series(4, "b", (25, 201.0)) + series(3, "b", (23, 201.0), (24, 300.0))
    devices = [device(n) for n in range(1, 5)]
    assert result_of("top_alerting_devices", readings=rows, devices=devices) == [
        (1, at(days=-6).date(), 1, 3, 1, 1),
        (1, DAY_1, 1, 4, 2, 0.4),
        (1, DAY_1, 2, 1, 1, 0.2),
        (1, DAY_1, 3, 2, 1, 0.2),
    ]


def test_stuck_sensor_requires_at_least_six_readings_and_six_hours(result_of, series):
    rows = series(
        1, "power", *((hour, 5.0 if hour != 3 else None) for hour in range(7))
    )
    rows += series(2, "power", *((hour, 5.0) for hour in range(6)))
    rows += series(3, "power", *((2 * hour, 5.0) for hour in range(5)))
    assert result_of("stuck_sensors", readings=rows, metric_specs=SPECS) == [
        (1, 1, "power", at(), at(hours=6), 5, 6, True)
    ]


def test_level_shift_requires_twenty_readings_on_each_side(result_of, series):
    rows = series(
        1,
        "power",
        *((hour, 0.0 if hour < 30 else 8.0) for hour in range(40)),
        (40, 101),
    )
    rows += series(2, "power", *((hour, hour) for hour in range(39)))
    assert result_of("level_shifts", readings=rows, metric_specs=SPECS) == [
        (1, "power", 40, 21, at(hours=20), 0, 4, 20 * 20 / 40 * 4**2)
    ]


def test_peer_drift_uses_median_of_at_least_three_sensors(result_of, series):
    levels_and_hours = {1: (20.0, 5), 2: (21.0, 4), 3: (22.0, 4), 4: (30.0, 5)}
    rows = [
        row
        for n, (level, n_hours) in levels_and_hours.items()
        for row in series(n, "temperature", *((hour, level) for hour in range(n_hours)))
    ]
    assert result_of(
        "peer_drift", readings=rows, devices=list(map(device, levels_and_hours))
    ) == [(4, DAY_0, 1, 4, 30 - 21.5)]


def test_correlation_requires_nonzero_variance_and_24_overlapping_hours(
    result_of, series
):
    slopes_and_hours = {1: (1, 30), 2: (2, 24), 3: (1, 23), 4: (-1, 30), 5: (0, 30)}
    rows = [
        row
        for n, (slope, n_hours) in slopes_and_hours.items()
        for row in series(
            n, "temperature", *((hour, slope * hour) for hour in range(n_hours))
        )
    ]
    devices = list(map(device, slopes_and_hours))
    assert result_of("sensor_correlation", readings=rows, devices=devices) == [
        (1, 2, 1, 24, 1)
    ]


def test_availability_counts_full_slots_and_leading_and_trailing_gaps(
    result_of, series
):
    rows = series(1, "m", (2, 1.0), (2.5, 1.0), (3, 1.0), (4, None), (10, 1.0))
    devices = [
        device(1),
        (2, 1, "a1", "1.0", False, 7 * 3600),
        (3, 1, "a1", "1.0", False, 0),
    ]
    assert result_of("device_availability", readings=rows, devices=devices) == [
        (1, 24, 3, 0.125, 13),
        (2, 3, 0, 0, 3),
    ]


def test_adjacent_outages_are_merged(result_of, series):
    report_hours = {1: (0, 90), 2: (10, 40, 64), 3: (16, 40, 70)}
    rows = [
        row
        for n, hours in report_hours.items()
        for row in series(n, "m", *((h, 1.0) for h in hours))
    ]
    assert result_of(
        "site_outages", readings=rows, devices=[device(n) for n in range(1, 5)]
    ) == [(1, at(hours=10), at(hours=70), 4, 2)]


def test_delivery_lag_percentiles_are_not_interpolated(result_of):
    times = [(10, 10), (5, 20), (30, 29), (25, 29), (900, 30)]
    rows = [
        reading(n, at(seconds=t), received_at=at(seconds=r))
        for n, (t, r) in enumerate(times)
    ]
    assert result_of("delivery_lag", readings=rows * 2) == [
        (None, DAY_0, 4, 1, 0, 15, 15)
    ]


def test_health_report_includes_registered_and_unknown_devices(result_of, series):
    rows = series(1, "m", (0, 201.0), (1, None), (26, 300.0))
    rows += series(3, "m", (25, 1.0)) + series(4, "m", (26, 1.0), (50, 1.0))
    assert result_of(
        "device_health_report", readings=rows, devices=[device(1), device(2)]
    ) == [
        (1, True, 3, 1, 1, 1, at(hours=26), "active"),
        (2, True, 0, 0, 0, 0, None, "never_seen"),
        (3, False, 1, 0, 0, 0, at(hours=25), "silent"),
        (4, False, 2, 0, 0, 0, at(hours=50), "active"),
    ]


def test_battery_outlook_starts_at_latest_battery_replacement(result_of, series):
    rows = series(
        1, "battery", (-6, 59.0), *((6 * step, 90.0 - step) for step in range(5))
    )
    rows += series(2, "battery", *((5 * step, 90.0) for step in range(5)))
    assert result_of("battery_outlook", readings=rows) == [(1, 5, at(), 86, -4, 21.5)]


def test_frame_loss_counts_gaps_across_wraparound_but_not_restarts(result_of):
    frames = [65534, 65534, 1, None, 1001, 2002]
    uplinks = [(n, 1, 9, at(), frame, -70, None) for n, frame in enumerate(frames)]
    assert result_of("frame_loss", uplinks=uplinks * 2) == [
        (1, DAY_0, 4, 1, 2 + 999, 1, round(1001 / 1005, 6))
    ]


def test_latest_state_ignores_late_and_future_readings(result_of):
    samples = [(1, 5.0, 1), (2, None, 2), (0, 7.0, 50), (99, 8.0, 98)]
    rows = [
        reading(n, at(hours=t), x, received_at=at(hours=r))
        for n, (t, x, r) in enumerate(samples)
    ]
    assert result_of("stream_latest_state", readings=rows) == [
        (1, "power", 1, at(hours=2), None, at(hours=1), 5)
    ]


def test_rule_breach_requires_strict_inequality_and_matching_model(result_of, series):
    rules = [
        (1, "m", "a1", True, 10.0, None, None),
        (2, "m", None, False, 10.0, None, "info"),
    ]
    rows = series(1, "m", (0, 11.0), (1, 10.0), (2, math.inf))
    rows += series(404, "m", (3, 9.0), (4, 11.0))
    assert result_of(
        "stream_rule_breaches", readings=rows, devices=[device(1)], alert_rules=rules
    ) == [
        (1, 1, 1, "m", at(), 11, None, 1),
        (4, 2, 404, "m", at(hours=3), 9, "info", None),
    ]


def test_adjacent_motor_runs_share_boundary_measurements(result_of, series):
    rows = series(1, "running", (0, 0.0), (1, 1.0), (2, 1.0), (3, 0.0), (3, 1.0))
    rows += series(1, "vibration", (0.5, 9.0), (1, 1.0), (2, 81.0), (3, 7.0))
    rows += series(1, "temperature", (99, 60.0))
    assert result_of("motor_runs", readings=rows) == [
        (2, 1, at(hours=1), at(hours=3), 7200, 2, 5, None),
        (5, 1, at(hours=3), None, None, 1, 7, 60),
    ]


def test_backtest_matches_failures_strictly_after_breach_and_within_two_days(
    result_of, series
):
    rules = [
        (1, "m", None, True, 10.0, None, None),
        (2, "other", None, True, 10.0, None, None),
    ]
    rows = series(1, "m", (0, 11.0), (2, 11.0), (30, 11.0), (100, 11.0)) + series(
        2, "m", (0, 10.0)
    )
    orders = [
        make_work_order(1, 1, 50),
        make_work_order(2, 1, 50),
        make_work_order(3, 1, 100),
        make_work_order(4, 2, 9),
        make_work_order(5, 3, 9),
    ]
    result = result_of(
        "alert_rule_backtest", readings=rows, alert_rules=rules, work_orders=orders
    )
    assert result == [
        (1, 3, 2, 3, 1, 0.666667, 0.333333, 48),
        (2, 0, 0, 0, 0, None, None, None),
    ]


def test_distribution_drift_uses_only_previous_seven_days_as_baseline(
    result_of, series
):
    shifts = {0: 0, 7: 15, 15: 0}
    points = ((24 * day, shift + n) for day, shift in shifts.items() for n in range(30))
    assert result_of("distribution_drift", readings=series(1, "m", *points)) == [
        ("m", None, at(days=7).date(), 30, 30, 0.5, True)
    ]


def test_only_articulation_points_on_a_cycle_are_weak_points(result_of):
    edges = [(1, 3), (2, 3), (3, 4), (4, 5), (5, 6), (6, 3), (5, 7), (8, 9)]
    devices = [device(n, is_gateway=n < 3) for n in range(1, 9)]
    links = [(a, b, at(), 1) for a, b in edges]
    weak_points = result_of("mesh_weak_points", devices=devices, radio_links=links)
    assert [row[1:] for row in weak_points] == [
        *[(True, 0, 0, None)] * 2,
        (True, 4, 0, None),
        (True, 0, 1, 3),
        (True, 1, 1, 3),
        (True, 0, 1, 3),
        (True, 0, 2, 5),
        (False, 0, 0, None),
    ]


def test_late_site_change_revises_reports_for_both_sites(result_of, series):
    rows = series(1, "m", (1, 1e300), (5, 4.0)) + series(2, "m", (1, 2.0))
    changes = [
        make_change(1, 0, "1.0", site_id=2, arrival=30),
        make_change(2, 0, None, 2, arrival=80),
    ]
    changes += [
        make_change(3, 5, "1.0", arrival=31),
        make_change(4, 9, "1.0", site_id=3, arrival=50),
    ]
    revisions = result_of(
        "site_report_revisions",
        readings=rows,
        devices=[device(1), device(2)],
        device_changes=changes,
    )
    assert [
        (site, (edition - day).days, *rest)
        for site, _, day, edition, *rest in revisions
    ] == [
        (1, 0, 1, 3, 1e300 / 3),
        (1, 1, 2, 2, 3),
        (1, 3, 3, 1, 4),
        (2, 1, 1, 1, 1e300),
    ]
