"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fleetgauge.session import (
    BROADCAST_MAX_BYTES,
    HOT_KEY_MIN_ROWS,
    build_session,
    overridden,
)
from tests import odd_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A Spark session in a time zone with DST; results must not depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="class")
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths by lowering the hot key threshold and disabling broadcasts."""
    settings = {
        HOT_KEY_MIN_ROWS: "4",
        BROADCAST_MAX_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture(scope="session")
def samples() -> str:
    """The root directory of the sample tables at all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_sample_dir(samples: str) -> str:
    """The directory of sample tables for about 15 devices."""
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(samples: str) -> str:
    """The directory of sample tables for about 150 devices."""
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(samples: str) -> str:
    """The directory of sample tables for about 1,500 devices."""
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of small tables consisting mostly of edge cases."""
    return odd_fleet.write_tables(
        tmp_path_factory.mktemp("odd"), odd_fleet.make_tables(seed=7)
    )
