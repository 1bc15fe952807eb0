"""Detection of correlated sensors within a site that can substitute for each other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import utc_date
from fleetgauge.functions.pair_moments import PairMoments
from fleetgauge.operators.readings import deduplicate_by_device, filter_plausible
from fleetgauge.operators.registry import join_device_sites
from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.scratch import materialize

# Correlation is treated as undefined if a sensor varies less than this over the overlapping hours.
_MIN_SPAN = 1e-6

_TILE_KEY = ("site_id", "low_block", "high_block")
_PAIR_SCHEMA = "device_a bigint, device_b bigint, site_id bigint, n_hours bigint, correlation double"


def find_correlated_sensors(
    readings: DataFrame,
    devices: DataFrame,
    metric: str = "temperature",
    min_hours: int = 24,
    min_correlation: float = 0.8,
    block_size: int = 512,
    period_hours: int = 1024,
) -> DataFrame:
    """Find device pairs within a site whose hourly means correlate over their overlapping hours.

    Block matrix multiplication avoids a self-join on hour. A site's sensors are hashed into blocks
    of about ``block_size``, and time is split into periods. Each task multiplies two blocks, one
    period at a time. Tasks stay small regardless of site size or history length, and only
    qualifying pairs are emitted as rows.
    """
    epoch_hour = F.unix_date(utc_date(F.col("ts"))) * 24 + F.hour("ts")
    point = F.struct(F.pmod("hour", F.lit(period_hours)).alias("hour"), "mean")
    hourly_series = (
        deduplicate_by_device(filter_plausible(readings, metric))
        .groupBy("device_id", epoch_hour.alias("hour"))
        .agg(F.avg("value").alias("mean"))
        .groupBy("device_id", F.floor(F.col("hour") / period_hours).alias("period"))
        .agg(F.collect_list(point).alias("curve"))
    )
    hourly_series = materialize(join_device_sites(hourly_series, devices), "curves")
    n_blocks = F.ceil(F.count_distinct("device_id") / block_size).alias("n_blocks")

    def correlate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrays = (
            [column.to_numpy(zero_copy_only=False) for column in batch]
            for batch in batches
        )
        rows = (row for columns in arrays for row in zip(*columns))
        for tile_key, tile_rows in groupby(rows, itemgetter(0, 1, 2)):
            yield _correlate_tile(
                *tile_key, (row[3:] for row in tile_rows), min_hours, min_correlation
            )

    return (
        lookup_join(
            hourly_series, hourly_series.groupBy("site_id").agg(n_blocks), "site_id"
        )
        .withColumn("block", F.pmod(F.xxhash64("device_id"), F.col("n_blocks")))
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        .withColumn("low_block", F.least("block", "other_block"))
        .withColumn("high_block", F.greatest("block", "other_block"))
        .select(*_TILE_KEY, "period", "block", "device_id", "curve.hour", "curve.mean")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "period")
        .mapInArrow(correlate_partition, _PAIR_SCHEMA)
    )


def _correlate_tile(
    site_id: int,
    low_block: int,
    high_block: int,
    hourly_series: Iterable[tuple],
    min_hours: int,
    min_correlation: float,
) -> pa.RecordBatch:
    row_index = {low_block: {}, high_block: {}}
    moments = PairMoments(_MIN_SPAN)
    for _, period_rows in groupby(hourly_series, itemgetter(0)):
        _, blocks, device_ids, hours, means = zip(*period_rows)
        for block, device_id in zip(blocks, device_ids):
            row_index[block].setdefault(device_id, len(row_index[block]))
        unique_hours = np.unique(np.concatenate(hours))
        matrices = {
            block: np.full((len(row_index[block]), len(unique_hours)), np.nan)
            for block in row_index
        }
        for block, device_id, device_hours, device_means in zip(
            blocks, device_ids, hours, means
        ):
            matrices[block][
                row_index[block][device_id], np.searchsorted(unique_hours, device_hours)
            ] = device_means
        moments.add(matrices[low_block], matrices[high_block])

    correlation = moments.correlations()
    pair_mask = (moments.n >= min_hours) & (correlation >= min_correlation)
    i, j = np.nonzero(np.triu(pair_mask, 1) if low_block == high_block else pair_mask)
    left_ids, right_ids = (
        np.fromiter(row_index[block], np.int64) for block in (low_block, high_block)
    )
    return pa.record_batch(
        {
            "device_a": np.minimum(left_ids[i], right_ids[j]),
            "device_b": np.maximum(left_ids[i], right_ids[j]),
            "site_id": np.full(len(i), site_id, np.int64),
            "n_hours": moments.n[i, j].astype(np.int64),
            "correlation": correlation[i, j],
        }
    )
