"""Streaming jobs across awkward batch boundaries, restarts and crashes."""

from __future__ import annotations

import math
import os
import re
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from fleetgauge.plans import ordered
from fleetgauge.queries import streams
from fleetgauge.session import HOT_KEY_MIN_ROWS, overridden
from fleetgauge.sources.tables import read_stream
from fleetgauge.streaming.failure_context import FailureContext
from fleetgauge.streaming.ingest import Deduplicator
from fleetgauge.streaming.latest_state import LatestState
from fleetgauge.streaming.open_rows import FINAL, OPEN, read_current_rows
from fleetgauge.streaming.settling import OfflineNotices, Sessions, ThresholdAlerts
from fleetgauge.streaming.windows import HourlyStats
from tests.odd_fleet import to_arrow
from tests.rows import at, column, reading, rows_on_disk, collect_tuples


class Inbox:
    """A folder in which each delivery becomes one file, and each file one batch."""

    def __init__(self, spark, folder: Path, name: str = "readings"):
        self._folder = folder / name
        self._name = name
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_stream(spark, str(self._folder), name, max_files_per_batch=1)

    def deliver(self, *rows):
        number = next(self._numbers)
        file = self._folder / f"{number}.parquet"
        pq.write_table(to_arrow(self._name, list(rows)), file)
        os.utime(file, (1_700_000_000 + number,) * 2)
        return self.stream


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def failure(work_order_id, device_id, opened_at):
    return (work_order_id, device_id, "failure", opened_at, None, None)


def test_ids_are_remembered_across_a_restart_and_forgotten_later(spark, inbox, store):
    first = reading(1, None, received_at=at())
    Deduplicator(spark, store).run(inbox.deliver(first))
    inbox.deliver(first, reading(2, at(days=9000), received_at=at(hours=1)))
    Deduplicator(spark, store).run(inbox.deliver(reading(3, at(hours=2))))
    assert column(Deduplicator(spark, store).read(), "reading_id") == [1, 2, 3]
    assert column(
        Deduplicator(spark, store).intake().remembered().read(), "reading_id"
    ) == [3]


@pytest.mark.parametrize(
    "minutes, passed, overdue", [(10, [1, 2], [3]), (16, [1, 2, 3], [])]
)
def test_a_file_beyond_the_slack_is_set_aside(
    spark, inbox, store, minutes, passed, overdue
):
    inbox.deliver(reading(1, at(minutes=16)))
    job = Deduplicator(spark, store, slack=timedelta(minutes=minutes))
    job.run(inbox.deliver(reading(2, at(minutes=6)), reading(3, at(), props="{}")))
    assert column(job.read(), "reading_id") == passed
    assert collect_tuples(job.intake().overdue().read()) == [
        reading(n, at(), props="{}") for n in overdue
    ]


def test_a_job_follows_an_inbox_and_resumes_from_its_store(
    spark, tmp_path, inbox, store
):
    for n_sent in (1, 2):
        inbox.deliver(*(reading(number, at()) for number in range(n_sent)))
        passed = streams.stream_deduplicate(spark, "unused", store, inbox=str(tmp_path))
        assert passed.count() == n_sent


@pytest.mark.parametrize(
    "job_type", [Sessions, ThresholdAlerts, OfflineNotices, LatestState]
)
def test_a_small_batch_writes_a_small_part_of_a_large_state(
    spark, inbox, store, job_type
):
    job = job_type(spark, store)
    job.run(inbox.deliver(*(reading(n, at(), device_id=n) for n in range(2000))))
    before = set(job.table().folders())
    job.run(inbox.deliver(reading(-1, at(minutes=1), device_id=7)))
    assert rows_on_disk(f"{store}/table") > 2000
    assert 1 <= sum(map(rows_on_disk, set(job.table().folders()) - before)) <= 3


@pytest.mark.parametrize("job_type", [Sessions, ThresholdAlerts, OfflineNotices])
def test_a_large_batch_leaves_a_log_of_only_the_open_rows(
    spark, inbox, store, job_type
):
    for day in (0, 3):
        inbox.deliver(
            *(reading(1000 * day + n, at(days=day), device_id=n) for n in range(500))
        )
    job = job_type(spark, store)
    job.run(inbox.stream)
    n_open = column(read_current_rows(job.table()), "status").count(OPEN)
    assert sum(map(rows_on_disk, job.table().folders([OPEN]))) == n_open >= 500


@pytest.mark.parametrize("n_others", [0, 1000])
def test_odd_readings_raise_the_same_alerts_in_a_batch_of_any_size(
    spark, inbox, store, n_others
):
    def high(number, hour, **key):
        return reading(number, at(hours=hour), 300.0, **key)

    inbox.deliver(high(1, 2), high(2, 2, metric=None), high(3, 2, device_id=None))
    late = reading(4, at(hours=1), 250.0, received_at=at(hours=3))
    inbox.deliver(late, late, high(5, 3, metric=""))
    inbox.deliver()
    odd = [
        late,
        reading(6, at(hours=4), math.nan),
        reading(7, None, received_at=at(hours=4)),
    ]
    odd += [high(8, 5), high(9, 5, metric=None), high(10, 5, device_id=None)]
    others = [reading(100 + n, at(hours=5), device_id=100 + n) for n in range(n_others)]
    job = ThresholdAlerts(spark, store)
    job.run(inbox.deliver(*odd, *odd, *others))
    # A null key continues no series of an earlier batch.
    alerts = [(number, None) for number in (2, 3, 4, 5, 9, 10)]
    assert collect_tuples(job.read(), "reading_id", "previous_value") == alerts
    assert column(job.set_aside().read(), "reading_id") == [7]


def test_disk_use_stays_bounded_over_many_batches(spark, inbox, store):
    for hour in range(20):
        inbox.deliver(
            *(reading(100 * hour + n, at(hours=hour), device_id=n) for n in range(50))
        )
    job = LatestState(spark, store)
    job.run(inbox.stream)
    assert (
        set(column(job.read(), "ts")) == {at(hours=19)}
        and rows_on_disk(store) <= 9 * 50
    )


def test_a_flood_of_copies_shrinks_to_one_per_task_before_the_shuffle(
    spark, store, capsys
):
    flood = spark.range(0, 90_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS reading_id",
        "string(reading_id) AS props",
        "reading_id / 2 AS value",
        "timestamp_ntz'2024-03-24' AS received_at",
    )
    with Deduplicator(spark, store).intake().admit(flood, 0) as batch:
        assert batch.rows.count() == 60_001
        batch.rows.explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_first", plan
    )
    assert not re.search("Arrow|Python|SortAggregate", plan)


def test_a_job_with_an_interval_keeps_running(spark, inbox, store):
    job = Deduplicator(spark, store, every=timedelta(milliseconds=100))
    assert job.read().isEmpty()
    query = job.start(inbox.stream)
    try:
        inbox.deliver(reading(1, at()))
        query.processAllAvailable()
        assert query.isActive and column(job.read(), "reading_id") == [1]
    finally:
        query.stop()


def test_a_clock_far_ahead_costs_no_timely_reading_and_old_windows_go(
    spark, inbox, store
):
    now = at(days=3)
    inbox.deliver(reading(1, at()), reading(2, at(days=900), received_at=now))
    inbox.deliver(reading(3, at(days=3, minutes=5), received_at=now))
    inbox.deliver(reading(4, at(days=2, microseconds=-1), received_at=now))
    inbox.deliver(
        reading(5, at(days=2), received_at=now), reading(6, None, received_at=now)
    )
    job = HourlyStats(spark, store)
    job.run(inbox.stream)
    assert column(job.read(), "window_start") == [at(), at(days=2), at(days=3)]
    assert column(job.set_aside().read(), "reading_id") == [2, 4, 6]
    assert column(job.intake().remembered().read(), "reading_id") == [2, 3, 4, 5, 6]
    closed = job.table().folders([str(at().date())])
    job.run(inbox.deliver(reading(7, at(days=3, hours=1))))
    assert closed and job.table().folders([str(at().date())]) == closed


def test_arrivals_dated_before_1970_are_not_taken_for_late(spark, tmp_path, inbox):
    times = [
        datetime(1969, 12, 31, 9),
        datetime(1969, 12, 31, 23),
        datetime(1970, 1, 1),
    ]
    readings = inbox.deliver(*(reading(number, ts) for number, ts in enumerate(times)))
    failures = Inbox(spark, tmp_path, "work_orders").deliver(failure(1, 1, times[-1]))

    def result(job_type, *inputs):
        job = job_type(spark, str(tmp_path / job_type.__name__))
        job.run(*inputs)
        return job.read()

    assert column(result(Deduplicator, readings), "ts") == times
    assert column(result(HourlyStats, readings), "window_start") == times
    assert column(result(FailureContext, readings, failures), "ts") == times[1:]


def test_a_late_reading_joins_two_sessions(spark, inbox, store):
    job = Sessions(spark, store)
    job.run(
        inbox.deliver(
            reading(1, at(days=-2)), reading(2, at()), reading(3, at(hours=1))
        )
    )
    assert column(job.read(), "n_readings") == [1, 1, 1]
    job.run(
        inbox.deliver(reading(4, at(minutes=30), received_at=at(days=1, minutes=30)))
    )
    assert collect_tuples(
        read_current_rows(job.table()), "first_ts", "last_ts", "n_readings", "status"
    ) == [
        (at(days=-2), at(days=-2), 1, FINAL),
        (at(), at(hours=1), 3, OPEN),
    ]


@pytest.mark.parametrize("hot_from, n_sampled", [("100000", [0, 0]), ("4", [7, 8])])
def test_spans_are_sampled_only_if_a_device_can_be_hot(
    spark, inbox, store, hot_from, n_sampled
):
    def counted(rows, columns):
        sizes.append(rows.count())
        return key_sample(rows, columns)

    sizes, key_sample = [], ordered.key_sample
    hourly = [reading(hour, at(hours=hour), None, metric=None) for hour in range(6)]
    odd = [reading(6, at(), device_id=None), reading(7, None, received_at=at())]
    inbox.deliver(*hourly, *hourly, *odd, *odd)
    inbox.deliver()
    late = reading(8, at(minutes=30), received_at=at(hours=5))
    inbox.deliver(
        hourly[-1], late, reading(9, at(), device_id=None, received_at=at(hours=5))
    )
    job = Sessions(spark, store)
    with overridden(spark, {HOT_KEY_MIN_ROWS: hot_from}):
        with patch.object(ordered, "key_sample", counted):
            job.run(inbox.stream)
    assert collect_tuples(job.read(), "device_id", "first_ts", "n_readings") == [
        *[(None, at(), 1)] * 2,
        (1, at(), 3),
        *((1, at(hours=hour), 1) for hour in range(2, 6)),
    ]
    assert column(job.set_aside().read(), "reading_id") == [7]
    assert sizes == n_sampled


def test_a_late_reading_takes_the_place_of_an_alert(spark, inbox, store):
    job = ThresholdAlerts(spark, store)
    long_ago = [reading(n, at(days=n), 10.0 - n) for n in range(-9, -4)]
    job.run(inbox.deliver(*long_ago, reading(2, at(hours=2), 300.0)))
    assert collect_tuples(job.read(), "reading_id", "previous_value") == [(2, 15.0)]
    job.run(inbox.deliver(reading(1, at(hours=1), 250.0, received_at=at(hours=9))))
    assert collect_tuples(job.read(), "reading_id", "previous_value") == [(1, 15.0)]
    assert column(read_current_rows(job.table()), "reading_id") == [-5, 1, 2]


def test_a_notice_is_given_before_the_device_returns_and_completed_after(
    spark, inbox, store
):
    job = OfflineNotices(spark, store)
    job.run(inbox.deliver(reading(1, at()), reading(2, at(days=1), device_id=2)))
    assert collect_tuples(job.read()) == []
    job.run(inbox.deliver(reading(3, at(days=1, microseconds=1), device_id=2)))
    assert collect_tuples(job.read()) == [(1, at(), at(days=1), None)]
    job.run(inbox.deliver(reading(4, at(days=2))))
    assert collect_tuples(job.read()) == [(1, at(), at(days=1), at(days=2))]


@pytest.mark.parametrize("leader", ["readings", "work_orders"])
def test_failures_find_their_readings_whichever_stream_runs_ahead(
    spark, tmp_path, store, leader
):
    inboxes = {
        name: Inbox(spark, tmp_path, name) for name in ("readings", "work_orders")
    }
    near = [at(microseconds=-1), at(), at(hours=6), at(hours=6, microseconds=1)]
    batches = {
        "readings": [
            [reading(n, ts) for n, ts in enumerate(near)] * 2 + [reading(9, at(days=5))]
        ],
        "work_orders": [[failure(1, 1, at(hours=6)), failure(2, None, at(days=5))]],
    }
    for name, (rows,) in batches.items():
        for delivery in ([rows, [], [], []] if name == leader else [[], [], rows, []]):
            inboxes[name].deliver(*delivery)
    job = FailureContext(spark, store)
    job.run(inboxes["readings"].stream, inboxes["work_orders"].stream)
    assert collect_tuples(job.read(), "work_order_id", "reading_id") == [
        (1, 1),
        (1, 2),
        (2, None),
    ]
    assert collect_tuples(
        read_current_rows(job.table()), "work_order_id", "reading_id", "status"
    ) == [
        (1, 1, FINAL),
        (1, 2, FINAL),
        (2, None, OPEN),
    ]
    inboxes["work_orders"].deliver((3, 1, "cleaning", at(days=9), None, None))
    job.run(
        inboxes["readings"].deliver(reading(10, at(days=9))),
        inboxes["work_orders"].stream,
    )
    assert collect_tuples(job.table().read([FINAL]), "work_order_id", "reading_id")[
        2:
    ] == [(2, None)]
    assert column(job.held_readings().read(), "reading_id") == [10]
