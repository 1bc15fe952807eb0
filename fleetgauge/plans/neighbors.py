"""k-nearest-neighbor search for every vector in a table, without comparing all pairs.

A two-level index partitions the space into regions by coarse centroid, and each region into cells
by residual centroid. With ``m`` centroids per level there are ``m * m`` cells, so a trillion vectors
need fewer than a thousand per level. An initial search in a vector's own cell gives a radius that
contains its neighbors; only cells that intersect that radius are then probed. Large cells are
split into blocks, so a task never holds more than one block of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.vectors import (
    border_distances,
    nearest_center,
    nearest_neighbors_across_owners,
    row_chunks,
)
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.tables import create_empty_df

_SAMPLED_PER_CENTER = 256

_PAIR_SCHEMA = (
    "owner bigint, item bigint, other_owner bigint, other_item bigint, distance double"
)


def nearest_neighbors(
    points: DataFrame, k: int, reach: float = 1.0, block_size: int = 20_000
) -> DataFrame:
    """Find and rank the ``k`` nearest vectors of other owners for each ``(owner, item, vector)``.

    A cell is probed if its boundary lies within ``reach`` times the initial radius. At 1 the search
    is exact; lower values skip cells that barely intersect the radius. Distances are always exact.
    """
    spark = points.sparkSession
    points = materialize(points.select("owner", "item", "vector"), "points")
    n_points = points.count()
    if not n_points:
        return create_empty_df(spark, f"{_PAIR_SCHEMA}, rank_no int")

    n_centers = math.ceil(n_points**0.25 / math.sqrt(2))
    sample = points.sample(min(1.0, n_centers * _SAMPLED_PER_CENTER / n_points), seed=3)
    centers = _k_means(sample, n_centers)
    residual_centers = _k_means(_compute_residuals(sample, centers), n_centers)
    members = materialize(
        _assign_cells(points, centers, residual_centers), "cells", replacing=[points]
    )
    block_counts = F.broadcast(
        members.groupBy("cell").agg(F.ceil(F.count("*") / block_size).alias("n_blocks"))
    )
    members = members.join(block_counts, "cell").select(
        *members.columns,
        F.pmod(F.xxhash64("owner", "item"), F.col("n_blocks")).alias("block"),
    )
    # A vector with k exact duplicates in its own block doesn't need to probe other blocks.
    blocks_to_probe = F.when(F.col("radius") == 0, F.array("block")).otherwise(
        F.sequence(F.lit(0), F.col("n_blocks") - 1)
    )
    queries = (
        _plan_probes(members, centers, residual_centers, k, reach)
        .withColumn("cell", F.explode("cells"))
        .join(block_counts, "cell")
        .select(
            "cell", F.explode(blocks_to_probe).alias("block"), *points.columns, "radius"
        )
    )
    rank_window = Window.partitionBy("owner", "item").orderBy(
        "distance", "other_owner", "other_item"
    )
    return (
        _search_blocks(members, queries, k)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= k)
    )


def _k_means(points: DataFrame, n_centers: int) -> np.ndarray:
    """Fit distinct centroids that follow the density of ``points``; convergence isn't required."""
    k_means = KMeans(k=max(2, n_centers), initMode="random", maxIter=5, seed=3)
    model = k_means.fit(points.select(array_to_vector("vector").alias("features")))
    return np.unique(model.clusterCenters(), axis=0)


def _compute_residuals(points: DataFrame, centers: np.ndarray) -> DataFrame:
    @F.pandas_udf("array<double>")
    def subtract_nearest_center(column: pd.Series) -> pd.Series:
        vectors = np.stack(column)
        return pd.Series(list(vectors - centers[nearest_center(vectors, centers)]))

    return points.select(subtract_nearest_center("vector").alias("vector"))


def _assign_cells(
    points: DataFrame, centers: np.ndarray, residual_centers: np.ndarray
) -> DataFrame:
    @F.pandas_udf("bigint")
    def compute_cell_id(column: pd.Series) -> pd.Series:
        vectors = np.stack(column)
        region = nearest_center(vectors, centers)
        return pd.Series(
            region * len(residual_centers)
            + nearest_center(vectors - centers[region], residual_centers)
        )

    return points.withColumn("cell", compute_cell_id("vector"))


def _find_nearest(
    queries: pd.DataFrame, members: pd.DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    return nearest_neighbors_across_owners(
        np.stack(queries["vector"]),
        queries["owner"].to_numpy(),
        np.stack(members["vector"]),
        members["owner"].to_numpy(),
        k,
    )


def _plan_probes(
    members: DataFrame,
    centers: np.ndarray,
    residual_centers: np.ndarray,
    k: int,
    reach: float,
) -> DataFrame:
    """Add each member's search ``radius``, computed in its own block, and the ``cells`` to probe."""

    def find_probe_cells(
        vectors: np.ndarray, radii: np.ndarray, own_cell: int
    ) -> list[list[int]]:
        is_near = border_distances(vectors, centers) < radii[:, None]
        cells = [{own_cell} for _ in vectors]
        for region in np.flatnonzero(is_near.any(axis=0)):
            (query_indices,) = is_near[:, region].nonzero()
            distances = border_distances(
                vectors[query_indices] - centers[region], residual_centers
            )
            for query_idx, probe_mask in zip(
                query_indices, distances < radii[query_indices, None]
            ):
                cells[query_idx].update(
                    region * len(residual_centers) + np.flatnonzero(probe_mask)
                )
        return list(map(sorted, cells))

    def plan_block_probes(block: pd.DataFrame) -> pd.DataFrame:
        own_cell = block["cell"].iat[0]
        vectors = np.stack(block["vector"])
        radius = _find_nearest(block, block, k)[1].max(axis=1)
        cells = []
        for chunk in row_chunks(len(block), len(centers) + len(residual_centers)):
            cells += find_probe_cells(vectors[chunk], reach * radius[chunk], own_cell)
        return block.drop(columns="cell").assign(radius=radius, cells=cells)

    schema = "owner bigint, item bigint, vector array<double>, block bigint"
    return members.groupBy("cell", "block").applyInPandas(
        plan_block_probes, f"{schema}, radius double, cells array<bigint>"
    )


def _search_blocks(members: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find each query's nearest members within its radius, buffering members and streaming queries."""

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        member_buffer, current_block = [], None
        for batch in batches:
            for (*block, is_query), rows in batch.groupby(
                ["cell", "block", "is_visitor"]
            ):
                if block != current_block:
                    member_buffer, current_block = [], block
                if not is_query:
                    member_buffer.append(rows)
                elif member_buffer:
                    yield _find_pairs_within_radius(rows, pd.concat(member_buffer), k)

    return (
        members.unionByName(queries, allowMissingColumns=True)
        .withColumn("is_visitor", F.col("radius").isNotNull())
        .repartition("cell", "block")
        .sortWithinPartitions("cell", "block", "is_visitor")
        .mapInPandas(search_partition, _PAIR_SCHEMA)
    )


def _find_pairs_within_radius(
    queries: pd.DataFrame, members: pd.DataFrame, k: int
) -> pd.DataFrame:
    neighbor_indices, distances = _find_nearest(queries, members, k)
    max_distance = queries["radius"].to_numpy()[:, None] + 1e-6
    query_idx, neighbor_pos = np.nonzero(
        np.isfinite(distances) & (distances <= max_distance)
    )
    member_idx = neighbor_indices[query_idx, neighbor_pos]
    return pd.DataFrame(
        {
            "owner": queries["owner"].to_numpy()[query_idx],
            "item": queries["item"].to_numpy()[query_idx],
            "other_owner": members["owner"].to_numpy()[member_idx],
            "other_item": members["item"].to_numpy()[member_idx],
            "distance": distances[query_idx, neighbor_pos],
        }
    )
