"""Exact link counts and dense cluster bridges for the nodes of :mod:`fleetgauge.llm.nn_descent`."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import find_run_offsets
from fleetgauge.llm.nn_descent import split_into_even_blocks, to_unit_vectors
from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.scratch import materialize, release

_ROWS_AT_ONCE = 1024
_ROUNDING_TOLERANCE = 1e-9
_LINK_SCHEMA = "node bigint, neighbor bigint, cosine double"


def find_dense_cluster_bridges(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return one link ``(node, neighbor, cosine)`` per dense cluster and linked outside component.

    ``nodes`` holds all nodes, with ``is_crowded`` and ``component``; an isolated node is its own
    component. A *dense cluster* is the set of ``is_crowded`` nodes in a component. It is compared,
    in bounded-size tiles, with every outside node in range, so no link to a dense node is missed.
    """
    dense_nodes = nodes.where("is_crowded")
    if dense_nodes.isEmpty():
        return nodes.selectExpr(
            "node", "node AS neighbor", "double(1) AS cosine"
        ).limit(0)
    dense_nodes = materialize(dense_nodes, "crowded")
    candidates = _find_bridge_candidates(nodes, dense_nodes, threshold)
    outside_nodes = candidates.join(
        nodes.selectExpr("node", "vector", "component AS home"), "node"
    )
    members = dense_nodes.selectExpr("node", "component", "vector", "component AS home")

    def find_best_links(tile: pa.Table) -> pa.Table:
        rows, columns, cosines = _compute_tile_cosines(tile)
        links = rows.select(["component", "home", "node"])
        links = links.append_column(
            "neighbor", columns["node"].take(cosines.argmax(axis=1))
        )
        max_cosines = cosines.max(axis=1)
        return links.append_column("cosine", pa.array(max_cosines)).filter(
            max_cosines >= threshold
        )

    bridges = (
        _group_into_tiles(outside_nodes, members, "component")
        .applyInArrow(find_best_links, f"component bigint, home bigint, {_LINK_SCHEMA}")
        .groupBy("component", "home")
        .agg(F.max(F.struct("cosine", "node", "neighbor")).alias("link"))
        .select("link.node", "link.neighbor", "link.cosine")
    )
    return materialize(bridges, "bridges", replacing=[dense_nodes, candidates])


def count_dense_cluster_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return partial weighted counts ``(node, n_links)`` of the links that involve a dense node.

    Sum the rows by node to get totals. ``members`` holds nodes with ``component`` and
    ``is_crowded``. The *core* of a dense cluster lies within half the threshold angle of its
    centroid, so all core nodes are linked to each other. The component's remaining nodes are
    compared with the cluster in bounded-size tiles.
    """
    dense_nodes = members.where("is_crowded")
    weight = F.col("weight")
    if dense_nodes.isEmpty():
        return dense_nodes.select("node", weight.alias("n_links"))
    centroids = materialize(_compute_centroids(dense_nodes), "centers")
    core_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    is_near_centroid = _dot(_normalize(F.col("vector")), F.col("center")) > core_cosine
    members = lookup_join(members, centroids, "component", how="inner")
    members = members.withColumn(
        "is_core", (F.col("is_crowded") & is_near_centroid).eqNullSafe(True)
    )
    sizes = members.groupBy("component").agg(
        F.sum(F.when(F.col("is_core"), weight)).alias("core_weight"),
        F.ceil(F.count_if(~F.col("is_core")) / _ROWS_AT_ONCE).alias("n_rows"),
        F.ceil(F.count_if("is_crowded") / _ROWS_AT_ONCE).alias("n_columns"),
    )
    members = lookup_join(
        members.drop("center"), materialize(sizes, "crowds"), "component"
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        col_names = ("node", "weight", "is_row", "is_crowded", "is_core")
        node, weights, is_row, is_dense, is_core = (
            tile[name].to_numpy() for name in col_names
        )
        vectors = to_unit_vectors(tile["vector"].combine_chunks())
        is_linked = vectors[is_row] @ vectors[~is_row].T >= threshold
        is_linked &= node[is_row, None] != node[~is_row]
        n_links = np.zeros(len(node), np.int64)
        n_links[is_row] = is_linked @ weights[~is_row]
        # Avoid double counting: a non-core dense node also counts its dense neighbors as a row.
        is_linked &= ~is_dense[is_row, None] | is_core[~is_row]
        n_links[~is_row] = weights[is_row] @ is_linked
        return pa.table({"node": node, "n_links": n_links})

    tiles = F.concat(
        _assign_tiles(~F.col("is_core"), is_row=True),
        _assign_tiles(F.col("is_crowded"), False),
    )
    return (
        members.select("*", F.inline(tiles))
        .groupBy("component", "row", "column")
        .applyInArrow(count_tile_links, "node bigint, n_links bigint")
        .union(members.where("is_core").select("node", F.col("core_weight") - weight))
    )


def count_links_exactly(
    nodes: DataFrame, probes: pa.Table, threshold: float
) -> DataFrame:
    """Compute each linked probe's weighted link count ``n_true`` by brute force over all nodes."""
    probes = probes.sort_by("space").combine_chunks()
    spaces = probes["space"].to_numpy()
    ids = probes["node"].to_numpy()
    vectors = probes["vector"].combine_chunks()
    probes_by_space = nodes.sparkSession.sparkContext.broadcast(
        {
            spaces[start]: (ids[start:stop], to_unit_vectors(vectors[start:stop]))
            for start, stop in pairwise(find_run_offsets(spaces))
        }
    )

    def count_probe_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_into_even_blocks(
                batch.sort_by("space"), ["space"], _ROWS_AT_ONCE
            ):
                if space_probes := probes_by_space.value.get(block["space"][0].as_py()):
                    probe_ids, probe_vectors = space_probes
                    is_linked = (
                        probe_vectors @ to_unit_vectors(block["vector"]).T >= threshold
                    )
                    is_linked &= probe_ids[:, None] != block["node"].to_numpy()
                    n_true = is_linked @ block["weight"].to_numpy()
                    yield pa.record_batch({"node": probe_ids, "n_true": n_true}).filter(
                        n_true > 0
                    )

    counts = nodes.mapInArrow(count_probe_links, "node bigint, n_true bigint")
    return counts.groupBy("node").agg(F.sum("n_true").alias("n_true"))


def _find_bridge_candidates(
    nodes: DataFrame, dense_nodes: DataFrame, threshold: float
) -> DataFrame:
    """Pair each dense cluster's ``component`` with every outside ``node`` that could link to it.

    By the triangle inequality, a candidate's angle to the centroid is at most the cluster radius
    plus the threshold angle. If the centroid is undefined, the cluster's whole space is in range.
    """
    centroids = materialize(_compute_centroids(dense_nodes), "centers")
    centroid_cosine = F.coalesce(
        _dot(_normalize(F.col("vector")), F.col("center")), F.lit(-1.0)
    )
    radius = F.acos(
        F.greatest(F.min(centroid_cosine) - _ROUNDING_TOLERANCE, F.lit(-1.0))
    )
    max_angle = F.least(radius + math.acos(threshold), F.lit(math.pi))
    bounds = (
        lookup_join(dense_nodes, centroids, "component")
        .groupBy("space", "component")
        .agg((F.cos(max_angle) - _ROUNDING_TOLERANCE).alias("min_cosine"))
    )
    centroid = F.transform("center", lambda x: F.coalesce(x, F.lit(1.0))).alias(
        "vector"
    )
    clusters = bounds.join(centroids.select("component", centroid), "component")
    clusters = materialize(clusters, "reaches", replacing=[centroids])

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        rows, columns, cosines = _compute_tile_cosines(tile)
        source = rows["component"].to_numpy()[:, None]
        target = columns["component"].to_numpy()
        # Each pair of dense clusters only needs to be compared in one direction.
        is_eligible = np.where(
            rows["is_crowded"].to_numpy()[:, None], source < target, source != target
        )
        row, column = np.nonzero(
            is_eligible & (cosines >= columns["min_cosine"].to_numpy())
        )
        return pa.table({"node": rows["node"].take(row), "component": target[column]})

    tiles = _group_into_tiles(nodes.drop("weight"), clusters, "space")
    candidates = tiles.applyInArrow(
        find_tile_candidates, "node bigint, component bigint"
    )
    return materialize(candidates, "nearby", replacing=[clusters])


def _group_into_tiles(rows: DataFrame, columns: DataFrame, key: str) -> GroupedData:
    """Group into bounded-size tiles that cover each row-column pair with the same ``key`` once."""
    is_row = F.col("is_row")
    combined = rows.withColumn("is_row", F.lit(True)).unionByName(
        columns.withColumn("is_row", F.lit(False)), allowMissingColumns=True
    )
    block_counts = combined.groupBy(key).agg(
        F.ceil(F.count_if(is_row) / _ROWS_AT_ONCE).alias("n_rows"),
        F.ceil(F.count_if(~is_row) / _ROWS_AT_ONCE).alias("n_columns"),
    )
    tiles = F.concat(
        _assign_tiles(is_row, is_row=True), _assign_tiles(~is_row, is_row=False)
    )
    return (
        lookup_join(combined, materialize(block_counts, "tiles"), key)
        .select(*combined.drop("is_row").columns, F.inline(tiles))
        .groupBy(key, "row", "column")
    )


def _compute_tile_cosines(tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a tile's rows, its columns, and their cosine similarity matrix."""
    is_row = tile["is_row"].to_numpy()
    vectors = to_unit_vectors(tile["vector"].combine_chunks())
    return (
        tile.filter(is_row),
        tile.filter(~is_row),
        vectors[is_row] @ vectors[~is_row].T,
    )


def _compute_centroids(dense_nodes: DataFrame) -> DataFrame:
    """Compute each component's unit centroid, with null coordinates if the vectors cancel out."""
    return (
        dense_nodes.select(
            "component", F.posexplode(_normalize(F.col("vector"))).alias("axis", "x")
        )
        .groupBy("component", "axis")
        .agg(F.sum("x").alias("x"))
        .groupBy("component")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "x"))).alias("axes"))
        .select("component", _normalize(F.col("axes.x")).alias("center"))
    )


def _assign_tiles(is_included: Column, is_row: bool) -> Column:
    """Hash a node to a row or column block and return one tile per block on the other axis."""
    count_col, other_count_col = (
        ("n_rows", "n_columns") if is_row else ("n_columns", "n_rows")
    )
    block = F.pmod(F.xxhash64("node"), F.col(count_col))

    def build_tile(other_block: Column) -> Column:
        row, column = (block, other_block) if is_row else (other_block, block)
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_row).alias("is_row")
        )

    other_blocks = F.when(
        is_included & (F.col(other_count_col) > 0),
        F.sequence(F.lit(0), F.col(other_count_col) - 1),
    )
    return F.transform(other_blocks.otherwise(F.array()), build_tile)


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _normalize(vector: Column) -> Column:
    def divide_by_norm(norm: Column) -> Column:
        return F.transform(vector, lambda x: F.try_divide(x, norm))

    return F.aggregate(
        vector, F.lit(0.0), lambda norm, x: F.hypot(norm, x), divide_by_norm
    )
