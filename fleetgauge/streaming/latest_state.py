"""The current state of every series, kept up to date from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.quality import MAX_CLOCK_LEAD, is_finite
from fleetgauge.operators.readings import SERIES_KEY, SERIES_ORDER
from fleetgauge.streaming.job import TableJob

_POINT_TYPE = "struct<ts: timestamp_ntz, reading_id: bigint, value: double>"


class LatestState(TableJob):
    """Tracks the latest reading and the latest finite-valued reading of each series.

    Both are maxima by event time, so out-of-order and duplicate delivery don't affect the result.
    Future-dated readings are skipped, since they would mask valid ones until time caught up.
    A batch writes only the series it contains; compaction removes their older versions.
    """

    schema = (
        f"device_id bigint, metric string, last {_POINT_TYPE}, last_good {_POINT_TYPE}"
    )

    def start(self, readings: DataFrame) -> StreamingQuery:
        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            self._commit(
                batch_id, lambda table: table.append(self.condense(batch_df), batch_id)
            )

        point = F.struct(*SERIES_ORDER, "value")
        states = readings.where(
            F.col("ts") <= F.col("received_at") + MAX_CLOCK_LEAD
        ).select(
            *SERIES_KEY,
            point.alias("last"),
            F.when(is_finite(F.col("value")), point).alias("last_good"),
        )
        return self._for_each_batch(states, upsert)

    def read(self) -> DataFrame:
        return self.condense(self.table().read()).select(
            *SERIES_KEY,
            "last.reading_id",
            "last.ts",
            "last.value",
            F.col("last_good.ts").alias("good_ts"),
            F.col("last_good.value").alias("good_value"),
        )

    @staticmethod
    def condense(states: DataFrame) -> DataFrame:
        """Return the latest state for each series."""
        return states.groupBy(*SERIES_KEY).agg(
            F.max("last").alias("last"), F.max("last_good").alias("last_good")
        )
