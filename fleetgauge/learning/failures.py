"""Predict near-term device failure risk from the days preceding past failures.

A *case* is a device and a date on which readings were received from it. The features capture common
failure symptoms: missing values, quality flags, diagnostic messages, signal loss, overheating and
vibration.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import utc_date
from fleetgauge.functions.quality import is_finite
from fleetgauge.operators.props import parse_props
from fleetgauge.operators.readings import (
    MEASUREMENT_COLUMNS,
    PLAUSIBLE_RANGES,
    deduplicate_by_device,
)
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.scratch import materialize

CASE = ("device_id", "received_date")
HORIZON_DAYS = 2

# Scale of one unit of drift from a device's historical mean, in dBm, degrees, mm/s and percent.
_DRIFT_UNITS = {"rssi": 3.0, "temperature": 2.0, "vibration": 1.5, "battery": 10.0}
_MAX_DRIFT = 3.0
_SYMPTOMS = ("missing", "flagged", "diagnosed")
# Pseudo-count of healthy readings that shrinks symptom rates towards 0, as small samples are noisy.
_PRIOR_READINGS = 10

FEATURES = [
    *(f"{name}_share" for name in _SYMPTOMS),
    *(f"{name}_drift" for name in _DRIFT_UNITS),
]


def build_case_features(readings: DataFrame) -> DataFrame:
    """Return one row of :data:`FEATURES` per case, using only data received by the case's date."""
    value = F.col("value")
    symptoms = {
        "missing": ~is_finite(value),
        "flagged": F.col("quality").isin("bad", "uncertain"),
        "diagnosed": F.col("reboots").isNotNull(),
    }
    daily_stats = (
        parse_props(
            deduplicate_by_device(
                readings, [*MEASUREMENT_COLUMNS, "props", "received_at"]
            )
        )
        .groupBy("device_id", utc_date(F.col("received_at")).alias("received_date"))
        .agg(
            *(
                F.sqrt(
                    F.count_if(symptoms[name]) / (F.count("*") + _PRIOR_READINGS)
                ).alias(f"{name}_share")
                for name in _SYMPTOMS
            ),
            *(F.avg(_valid_metric_value(name)).alias(name) for name in _DRIFT_UNITS),
        )
    )
    # There is one row per device and day, so window partitions stay small even for busy devices.
    history_window = (
        Window.partitionBy("device_id")
        .orderBy("received_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    drifts = {
        f"{name}_drift": _clip_drift(
            (F.col(name) - F.avg(name).over(history_window)) / unit
        )
        for name, unit in _DRIFT_UNITS.items()
    }
    return daily_stats.withColumns(drifts).select(*CASE, *FEATURES)


def _valid_metric_value(name: str) -> Column:
    if name == "rssi":
        return F.col("rssi")
    is_valid = (F.col("metric") == name) & F.col("value").between(
        *PLAUSIBLE_RANGES[name]
    )
    return F.when(is_valid, F.col("value"))


def _clip_drift(drift: Column) -> Column:
    return F.least(
        F.greatest(F.zeroifnull(drift), F.lit(-_MAX_DRIFT)), F.lit(_MAX_DRIFT)
    )


def label_cases(cases: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Add the ``failed`` label: whether a device failure was reported in the next two days."""
    opened_date = utc_date(F.col("opened_at"))
    prior_dates = F.array(
        *(F.date_sub(opened_date, days + 1) for days in range(HORIZON_DAYS))
    )
    positive_cases = (
        work_orders.where(F.col("kind") == "failure")
        .select("device_id", F.explode(prior_dates).alias("received_date"))
        .distinct()
        .withColumn("failed", F.lit(True))
    )
    return cases.join(positive_cases, list(CASE), "left").fillna({"failed": False})


class FailureModel:
    """A logistic regression stored in ``path``. Training adds a version; scoring uses the latest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._versions = Folder(spark, f"{path}/versions")

    def train(self, labeled_cases: DataFrame) -> None:
        """Fit the model to labeled cases and save it as a new version."""
        train_df = labeled_cases.select(
            *FEATURES, F.col("failed").cast("double").alias("label")
        )
        if train_df.select("label").distinct().count() < 2:
            # If a class is missing, add one all-zero example per class to keep the fit well defined.
            labels = labeled_cases.sparkSession.range(0, 2, numPartitions=1).toDF(
                "label"
            )
            placeholders = labels.withColumns(dict.fromkeys(FEATURES, F.lit(0.0)))
            train_df = train_df.unionByName(placeholders)
        stages = [
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(regParam=0.02, tol=1e-5),
        ]
        model_dir = f"models/{uuid.uuid4().hex}"
        Pipeline(stages=stages).fit(train_df).save(f"{self._path}/{model_dir}")
        self._versions.create_text(f"{len(self._versions.names()) + 1:06d}", model_dir)

    def score(self, cases: DataFrame) -> DataFrame:
        """Add ``risk``, the stored model's probability that the device fails within the horizon."""
        versions = self._versions.names()
        if not versions:
            raise ValueError(f"no model has been trained in {self._path}")
        model = PipelineModel.load(
            f"{self._path}/{self._versions.read_text(versions[-1])}"
        )
        risk = vector_to_array("probability")[1]
        return model.transform(cases).select(*cases.columns, risk.alias("risk"))


def backtest(
    readings: DataFrame, work_orders: DataFrame, model: FailureModel, test_days: int = 7
) -> DataFrame:
    """Score the last ``test_days`` with known outcomes, using a model trained on earlier data.

    A gap of one horizon between the training and test periods prevents label leakage.
    """
    cases = materialize(
        label_cases(build_case_features(readings), work_orders), "cases"
    )
    date = F.col("received_date")
    last_date = F.lit(cases.agg(F.max(date)).first()[0]).cast("date")
    test_end = F.date_sub(last_date, HORIZON_DAYS)
    test_start = F.date_sub(test_end, test_days - 1)
    model.train(cases.where(date < F.date_sub(test_start, HORIZON_DAYS)))
    test_cases = cases.where(date.between(test_start, test_end))
    return model.score(test_cases).select(*CASE, "failed", "risk")
