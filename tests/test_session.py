"""Tests for overriding and restoring Spark session configuration."""

from __future__ import annotations

import pytest

from fleetgauge.operators.props import parse_props
from fleetgauge.session import overridden
from tests.rows import table

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_overridden_settings_are_restored_after_an_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), overridden(
        spark, {SHUFFLE_PARTITIONS_KEY: "3", "spark.fleetgauge.x": "1"}
    ):
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "3"
        raise KeyError
    assert spark.conf.getAll == original_conf
