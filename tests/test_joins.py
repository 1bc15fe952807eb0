"""Tests for registry lookup joins and as-of joins."""

from __future__ import annotations

import pytest

from fleetgauge.plans.joins import as_of_join, fits_broadcast, lookup_join
from fleetgauge.plans.ordered import order_by_key
from fleetgauge.session import BROADCAST_MAX_BYTES, overridden
from tests.comparison import assert_same_rows
from tests.rows import collect_tuples


def test_string_length_counts_towards_broadcast_limit(spark):
    with overridden(spark, {BROADCAST_MAX_BYTES: "1000"}):
        assert fits_broadcast(spark.range(10).selectExpr("id", "'short' AS name"))
        assert not fits_broadcast(
            spark.range(10).selectExpr("id", "repeat('x', 100) AS name")
        )
        assert not fits_broadcast(spark.range(100))


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "how, key_type", [("left", "bigint"), ("left_semi", "bigint"), ("inner", "int")]
)
def test_lookup_join_on_large_table_matches_plain_join(spark, how, key_type):
    facts = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key", "id"
    )
    registry = spark.range(0, 900, 2).selectExpr(
        f"{key_type}(id) AS key", "string(id) AS name"
    )
    assert_same_rows(
        lookup_join(facts, registry, "key", how=how), facts.join(registry, "key", how)
    )


@pytest.mark.usefixtures("at_scale")
def test_hot_key_sampling_does_not_evaluate_expensive_input(spark):
    base_df = spark.range(900).selectExpr("id % 2 AS key", "id")
    expensive_df = base_df.where("assert_true(id < 0) IS NULL")
    registry = spark.range(2).selectExpr("id AS key", "string(id) AS name")
    joined = lookup_join(expensive_df, registry, "key", sample_from=base_df)
    assert order_by_key(joined, ["key"], ["id"], sample_from=base_df).rows.columns == [
        "key",
        "id",
        "name",
    ]


def test_as_of_join_matches_latest_version_at_or_before_each_fact(spark):
    facts = spark.createDataFrame(
        [
            (1, "a", 9),
            (2, "a", 10),
            (2, "a", 10),
            (3, "a", 25),
            (4, "a", None),
            (5, "b", 10),
        ],
        "id int, key string, time int",
    )
    versions = spark.createDataFrame(
        [
            ("a", 10, 8, "tied"),
            ("a", 10, 9, "wins"),
            ("a", 20, 2, None),
            ("c", 0, 1, "other"),
        ],
        "key string, since int, number int, label string",
    )
    joined = as_of_join(facts, versions, ["key"], ("time", "id"), ("since", "number"))
    assert collect_tuples(joined.select("id", "version.number", "version.label")) == [
        (1, None, None),
        (2, 9, "wins"),
        (3, 2, None),
        (4, None, None),
        (5, None, None),
    ]
