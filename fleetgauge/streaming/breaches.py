"""Alert rule evaluation for streaming readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.operators.alerts import is_breach, find_rule_breaches
from fleetgauge.operators.readings import MEASUREMENT_COLUMNS
from fleetgauge.plans.joins import broadcast_if_small
from fleetgauge.streaming.job import TableJob


class RuleBreaches(TableJob):
    """Appends one row per reading and breached rule, partitioned by severity."""

    # Partition paths can't distinguish empty strings from null, so rows also store the severity.
    schema = (
        "reading_id bigint, rule_id bigint, device_id bigint, metric string, ts timestamp_ntz, "
        "value double, rule_severity string, site_id bigint, severity string"
    )
    partition_by = "severity"

    def start(
        self, readings: DataFrame, devices: DataFrame, rules: DataFrame
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.intake().admit(batch_df, batch_id) as batch:
                if batch.earliest:
                    breaches = find_rule_breaches(batch.rows, devices, rules)
                    breaches = breaches.withColumn("rule_severity", F.col("severity"))
                    self._commit(
                        batch_id, lambda table: table.append(breaches, batch_id)
                    )

        # Most readings breach no rule; only the candidates need state and a registry lookup.
        thresholds = rules.select(
            F.col("metric").alias("rule_metric"), "is_upper", "raise_level"
        )
        candidates = readings.select(*MEASUREMENT_COLUMNS, "received_at").join(
            broadcast_if_small(thresholds),
            (F.col("metric") == F.col("rule_metric")) & is_breach(),
            "left_semi",
        )
        return self._for_each_batch(candidates, process_batch)

    def read(self) -> DataFrame:
        return (
            self.table()
            .read()
            .drop("severity")
            .withColumnRenamed("rule_severity", "severity")
        )
