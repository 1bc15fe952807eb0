"""Machine learning queries that train and apply models on the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.strict_json import allow_repeated_keys
from fleetgauge.learning import failures, forecast, unusual_days, virtual_sensors
from fleetgauge.learning.load_profiles import (
    LoadShapeModel,
    build_daily_profiles,
    find_similar_profiles,
)
from fleetgauge.operators.readings import get_last_arrival
from fleetgauge.sources.scratch import materialize, new_folder
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.sources.tables import read_table, read_tables


def similar_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each meter's daily load profile among other meters."""
    return find_similar_profiles(
        build_daily_profiles(read_table(spark, data_dir, "readings"))
    )


def cluster_load_profiles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Assign daily load profiles to six clusters and persist the model for scoring later days."""
    model = LoadShapeModel(spark, store or new_folder(spark, "load-shapes"))
    return model.learn(build_daily_profiles(read_table(spark, data_dir, "readings")))


def predict_failures(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict each device's daily risk of failing within two days, over a held-out week."""
    allow_repeated_keys(spark)
    model = failures.FailureModel(spark, store or new_folder(spark, "failure-model"))
    return failures.backtest(
        *read_tables(spark, data_dir, "readings", "work_orders"), model
    )


def forecast_power(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Forecast each meter's hourly power for the last day and persist it with the actuals."""
    readings = read_table(spark, data_dir, "readings")
    table = StoredTable(
        spark, store or new_folder(spark, "forecasts"), forecast.FORECAST_SCHEMA
    )
    table.replace(forecast.forecast_power(readings, get_last_arrival(readings)))
    return table.read()


def score_unusual_days(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute and explain daily device anomaly scores from persisted baselines per device model."""
    deviations = unusual_days.departures(
        *read_tables(spark, data_dir, "readings", "devices")
    )
    deviations = materialize(deviations, "departures")
    baselines = StoredTable(
        spark, store or new_folder(spark, "norms"), unusual_days.BASELINE_SCHEMA
    )
    baselines.replace(unusual_days.fit_baselines(deviations))
    return unusual_days.score_days(deviations, baselines.read())


def virtual_thermometers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each thermometer's hourly value from its site peers, to impute missing readings."""
    tables = read_tables(spark, data_dir, "readings", "devices")
    return virtual_sensors.virtual_thermometers(*tables)
