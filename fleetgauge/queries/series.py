"""Queries that prepare irregular time series for charting and downstream analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import series
from fleetgauge.operators.readings import filter_by_metric_kind
from fleetgauge.sources.tables import read_table, read_tables


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to an hourly grid, filling gaps of up to six hours."""
    return series.resample(read_table(spark, data_dir, "readings"))


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average per series (the duty cycle for on/off metrics)."""
    return series.time_weighted_average(read_table(spark, data_dir, "readings"))


def counter_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily consumption from cumulative meter counters, handling resets."""
    readings, specs = read_tables(spark, data_dir, "readings", "metric_specs")
    return series.counter_consumption(filter_by_metric_kind(readings, specs, "counter"))


def align_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each temperature to the same device's nearest humidity reading within five minutes."""
    return series.align(read_table(spark, data_dir, "readings"))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to its daily first, last, minimum and maximum points for charting."""
    return series.chart_downsample(read_table(spark, data_dir, "readings"))


def smooth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an exponentially weighted moving average with a six-hour half-life to gauge readings."""
    readings, specs = read_tables(spark, data_dir, "readings", "metric_specs")
    return series.smooth(filter_by_metric_kind(readings, specs, "gauge"))
