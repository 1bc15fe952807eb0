"""Test that ordered scans over sliced keys match a sequential reference and limit partition skew."""

from __future__ import annotations

import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from fleetgauge.plans.hot_keys import find_hot_keys
from fleetgauge.plans.ordered import order_by_key
from fleetgauge.plans.scans import (
    Count,
    Max,
    Min,
    Moments,
    Nearest,
    Next,
    Previous,
    WindowFrame,
    Sum,
)
from fleetgauge.session import overridden
from tests.rows import column

pytestmark = pytest.mark.usefixtures("at_scale")

SCHEMA = "key string, time int, id int, value int"


def make_rows(n_rows=900):
    rng = random.Random(1)
    keys = ["hot"] * 40 + [None] * 30 + [f"cold {i}" for i in range(30)]
    rows = []
    for row_id in range(n_rows):
        time = rng.choice([None, 5, 5, rng.randrange(100)])
        # Rows tied on time 5 form all-null slices, so scan state must propagate across them.
        value = None if time == 5 or rng.random() < 0.3 else rng.randrange(-50, 50)
        rows.append((rng.choice(keys), time, row_id, value))
    return rows


def sort_and_group_rows(rows):
    ordered = sorted(
        set(rows), key=lambda row: (row[0] or "", row[1] is not None, row[1], row[2])
    )
    return [list(group) for _, group in groupby(ordered, key=lambda row: row[0])]


def max_partition_share(df):
    """Return the fraction of rows in the largest partition after the final shuffle."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with overridden(df.sparkSession, no_coalesce_conf):
        partition_ids = (
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("span", WindowFrame)
def test_scans_match_sequential_reference(spark, span):
    rows = make_rows()
    scanned = order_by_key(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["time", "id"]
    ).scan(
        count=Count(F.col("value") > 0, span),
        sum=Sum("value", span),
        min=Min("value", span),
        max=Max("value", span),
        nearest=Nearest("value", span),
        moments=Moments("value", span),
    )
    actual = {row.id: row[4:] for row in scanned.rows.collect()}
    assert len(actual) == len(rows)
    for group in sort_and_group_rows(rows):
        for i, row in enumerate(group):
            frame_rows = {
                WindowFrame.BEFORE: group[:i],
                WindowFrame.SO_FAR: group[: i + 1],
                WindowFrame.FROM_HERE: group[i:][::-1],
                WindowFrame.AFTER: group[i + 1 :][::-1],
                WindowFrame.WHOLE: group,
            }[span]
            values = [value for *_, value in frame_rows if value is not None]
            expected = (
                (sum(values), min(values), max(values), values[-1])
                if values
                else (None,) * 4
            )
            *results, moments = actual[row[2]]
            assert results == [sum(value > 0 for value in values), *expected]
            mean = statistics.fmean(values or [0])
            sum_squared_deviations = sum((value - mean) ** 2 for value in values)
            assert tuple(moments) == pytest.approx(
                (len(values), mean, sum_squared_deviations)
            )


@pytest.mark.parametrize("n_copies", [3, 600])
def test_distinct_scan_removes_duplicates(spark, n_copies):
    rows = make_rows()
    rows += rows[::7] + [("hot", 50, -1, 9)] * n_copies
    ordered = order_by_key(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["time", "id"], distinct=True
    )
    result_df = ordered.scan(previous=Previous("id"), next=Next("id")).rows
    actual = sorted(
        map(tuple, result_df.select("id", "previous.id", "next.id").collect())
    )
    expected = []
    for group in sort_and_group_rows(rows):
        ids = [None, *(row[2] for row in group), None]
        expected += zip(ids[1:-1], ids, ids[2:])
    assert actual == sorted(expected)


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "0 AS time", "id"
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = (
            order_by_key(df, ["key"], ["time", "id"]).scan(number=Count()).rows
        )
        assert max_partition_share(numbered_df) < 0.2


def test_chained_scans_handle_thousands_of_slices(spark):
    df = spark.range(6000).selectExpr("id DIV 5000 AS key", "id")
    with overridden(spark, {"spark.sql.shuffle.partitions": "2000"}):
        scanned = (
            order_by_key(df, ["key"], ["id"])
            .scan(number=Count())
            .scan(total=Sum("number"))
        )
        totals = column(scanned.rows.where("key = 0"), "total")
    assert totals == list(accumulate(range(1, 5001)))


def test_hot_keys_must_exceed_half_the_average_partition_size(spark):
    df = spark.range(1600).selectExpr("if(id < 101, 1, if(id < 201, 2, id)) AS key")
    assert column(df.where(find_hot_keys(df, ["key"]).condition).distinct(), "key") == [
        1
    ]
    assert find_hot_keys(spark.range(1600), ["id"]) is None
    assert find_hot_keys(spark.range(0), ["id"]) is None
