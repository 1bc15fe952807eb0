"""Tests that blockwise correlation finds the same sensor pairs as a self-join on hour."""

from __future__ import annotations

import math
import random

import pytest

from fleetgauge.functions.pair_moments import PairMoments
from fleetgauge.operators.correlation import find_correlated_sensors
from fleetgauge.sources.tables import read_tables
from tests.comparison import assert_matches_sql
from tests.odd_fleet import write_tables
from tests.rows import at, device, reading, table, collect_tuples


def temperature(rng, device_id, hour):
    if device_id == 0:
        return 20.1
    if device_id == 1:
        return 100.0 if hour >= 40 else 20 + math.sin(hour) / 1e4
    if device_id == 2:
        return 100.0 if hour >= 40 else 20 + math.sin(hour) / 1e7
    is_reported = hour < 40 and rng.random() < 0.8
    return math.sin(hour) + rng.gauss(20, device_id / 60) if is_reported else None


@pytest.mark.parametrize(
    "block_size, hours", [(1, 1024), (7, 1), (512, 16), (512, 1024)]
)
def test_pairs_are_independent_of_block_size_and_period(
    spark, tmp_path, block_size, hours
):
    rng = random.Random(3)
    tables = {
        "devices": [
            device(n, site_id=1 if n < 30 else rng.choice([2, None])) for n in range(40)
        ],
        "readings": [
            reading(
                n * 100 + hour,
                at(hours=hour),
                temperature(rng, n, hour),
                n,
                "temperature",
            )
            for n in range(40)
            for hour in range(50)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    readings, devices = read_tables(spark, data_dir, "readings", "devices")
    pairs = find_correlated_sensors(
        readings, devices, block_size=block_size, period_hours=hours
    )
    pairs = pairs.toArrow()
    assert len(pairs) > 100
    assert_matches_sql(pairs, "sensor_correlation", data_dir)


def test_matrix_width_is_bounded_for_multi_year_input(spark, monkeypatch):
    def add_with_width_check(moments, left, right):
        if left.shape[1] > 1024:
            raise MemoryError
        original_add(moments, left, right)

    original_add = PairMoments.add
    n_hours = 3 * 365 * 24
    monkeypatch.setattr(PairMoments, "add", add_with_width_check)
    rows = [
        reading(
            2 * hour + n, at(hours=hour), n * math.sin(hour / 900), n, "temperature"
        )
        for n in (1, 2)
        for hour in range(n_hours)
    ]
    devices = table(spark, "devices", [device(1), device(2)])
    pairs = find_correlated_sensors(table(spark, "readings", rows), devices)
    assert collect_tuples(pairs) == [(1, 2, 1, n_hours, pytest.approx(1))]
