"""Build a cosine nearest-neighbor graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbor of a neighbor is likely to be a neighbor. Each iteration compares a sample of every
node's neighbors pairwise and keeps the best candidates per node. Blocks of nodes with similar
random projections initialize the neighbor lists and supply new candidates in every iteration.

A neighbor at or above the threshold is a *link*. A list that fills up with links is *saturated*
and doubles in capacity, so that no link is evicted. A node that saturates the maximum capacity is
*crowded*; its list is then a sample, and :mod:`fleetgauge.llm.link_counts` compares it exactly with
every node that could be linked with it.

``nodes`` have a unique ``node``, a ``vector``, a ``weight`` (the number of copies it represents)
and a ``space``; only nodes in the same space are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import find_run_offsets, normalize_rows

_CANDIDATE_SCHEMA = "node bigint, neighbor bigint, cosine double"
_SEED_BLOCK_ROWS = 512
_CODE_BITS = 48


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings: ``threshold`` defines a link, and the rest control search effort.

    List capacity grows from ``neighbors`` to ``max_neighbors``. Each iteration uses ``seed_tables``
    projections and samples ``sample`` neighbors per node, and twice as many reverse neighbors.
    """

    threshold: float = 0.98
    neighbors: int = 8
    max_neighbors: int = 64
    sample: int = 4
    seed_tables: int = 4


def refine_neighbors(
    nodes: DataFrame, graph: DataFrame | None, descent: NNDescentConfig, step: int
) -> DataFrame:
    """Run one iteration and return ``(node, neighbor, cosine, is_new, is_crowded, floor)`` rows.

    ``is_new`` marks edges added in this iteration. ``floor`` is the cosine a candidate must exceed.
    """
    candidates = _seed_offers(nodes, descent, step).withColumn("is_new", F.lit(True))
    if graph is not None:
        two_hop_edges = _join_neighbors_of_neighbors(
            nodes, graph, descent, step
        ).withColumn("is_new", F.lit(True))
        existing_edges = graph.select(
            "node", "neighbor", "cosine", F.lit(False).alias("is_new")
        )
        candidates = candidates.union(two_hop_edges).union(existing_edges)

    cosine = F.col("cosine")
    node_window = Window.partitionBy("node")
    is_link = cosine >= descent.threshold
    # Keep a crowded node's weakest links, since those are the ones that connect dense clusters.
    rank_window = node_window.orderBy(
        F.when(is_link, cosine).asc_nulls_last(), cosine.desc(), "neighbor"
    )
    doublings = F.ceil(F.log2((F.col("n_links") + 1) / descent.neighbors))
    required_capacity = descent.neighbors * F.pow(2, F.greatest(doublings, F.lit(0)))
    is_full = F.count("*").over(node_window) >= F.col("capacity")
    return (
        candidates.repartition("node")
        .groupBy("node", "neighbor")
        .agg(F.max("cosine").alias("cosine"), F.bool_and("is_new").alias("is_new"))
        .withColumn("n_links", F.count_if(is_link).over(node_window))
        .withColumn(
            "capacity", F.least(required_capacity, F.lit(descent.max_neighbors))
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .where("rank <= capacity")
        .withColumn("is_crowded", F.col("n_links") >= descent.max_neighbors)
        .withColumn(
            "floor", F.when(is_full, F.min("cosine").over(node_window)).otherwise(-2.0)
        )
        .select("node", "neighbor", "cosine", "is_new", "is_crowded", "floor")
    )


def to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    return normalize_rows(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _seed_offers(nodes: DataFrame, descent: NNDescentConfig, step: int) -> DataFrame:
    """Generate candidates within blocks of nodes sorted by random-projection hash.

    Similar nodes tend to share a block. Blocks are slices of range partitions, which avoids skew
    even when hash codes are identical.
    """

    @F.arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        codes = np.zeros((len(vectors), descent.seed_tables), np.int64)
        for dim in np.unique(dims):
            unit_vectors = to_unit_vectors(vectors.filter(dims == dim))
            for table in range(descent.seed_tables):
                planes = np.random.default_rng([step, table]).normal(
                    size=(dim, _CODE_BITS)
                )
                codes[dims == dim, table] = (unit_vectors @ planes > 0) @ (
                    1 << np.arange(_CODE_BITS)
                )
        return pa.array(list(codes), pa.list_(pa.int64()))

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_into_even_blocks(
                batch, ["space", "table"], _SEED_BLOCK_ROWS
            ):
                vectors = to_unit_vectors(block["vector"])
                yield _select_top_neighbors(
                    block["node"].to_numpy()[None], (vectors @ vectors.T)[None], descent
                )

    sort_keys = ("space", "table", "code", "node")
    return (
        nodes.select(
            "space",
            "node",
            "vector",
            F.posexplode(hash_vectors("vector")).alias(*sort_keys[1:3]),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(find_candidates, _CANDIDATE_SCHEMA)
    )


def _join_neighbors_of_neighbors(
    nodes: DataFrame, graph: DataFrame, descent: NNDescentConfig, step: int
) -> DataFrame:
    """Generate candidates by comparing each pivot's sampled neighbors pairwise (the local join).

    Sampling both directions bounds the group size and the number of groups per node. Links and new
    edges are sampled first, and pivots with neither are skipped.
    """
    is_link = F.col("cosine") >= descent.threshold
    sample_order = (
        is_link.desc(),
        F.desc("is_new"),
        F.xxhash64("node", "neighbor", F.lit(step)),
    )
    sampled = graph.where("NOT is_crowded")
    for endpoint, limit in (("node", descent.sample), ("neighbor", 2 * descent.sample)):
        rank = F.row_number().over(Window.partitionBy(endpoint).orderBy(*sample_order))
        sampled = sampled.withColumn("rank", rank).where(F.col("rank") <= limit)
    groups = (
        sampled.withColumn("is_wanted", F.col("is_new") | is_link)
        .selectExpr(
            "stack(2, node, neighbor, neighbor, node) AS (pivot, node)", "is_wanted"
        )
        .groupBy("pivot")
        .agg(
            F.collect_set("node").alias("members"),
            F.bool_or("is_wanted").alias("is_wanted"),
        )
        .where("is_wanted AND size(members) > 1")
        .select("pivot", F.explode("members").alias("node"))
    )
    cosine_floors = graph.groupBy("node").agg(
        F.max(F.expr("if(is_crowded, 2, floor)")).alias("floor")
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, "pivot"):
            offsets = find_run_offsets(batch["pivot"].to_numpy())
            shapes = np.c_[
                np.diff(offsets),
                batch["vector"].value_lengths().to_numpy()[offsets[:-1]],
            ]
            for shape in np.unique(shapes, axis=0):
                rows = offsets[:-1][(shapes == shape).all(axis=1), None] + np.arange(
                    shape[0]
                )
                vectors = to_unit_vectors(batch["vector"].take(rows.ravel())).reshape(
                    -1, *shape
                )
                cosines = vectors @ vectors.transpose(0, 2, 1)
                cosines[cosines <= batch["floor"].to_numpy()[rows, None]] = -np.inf
                yield _select_top_neighbors(
                    batch["node"].to_numpy()[rows], cosines, descent
                )

    return (
        groups.join(cosine_floors, "node")
        .join(nodes.select("node", "vector"), "node")
        .repartition("pivot")
        .sortWithinPartitions("pivot")
        .mapInArrow(find_candidates, _CANDIDATE_SCHEMA)
    )


def _select_top_neighbors(
    ids: np.ndarray, cosines: np.ndarray, descent: NNDescentConfig
) -> pa.RecordBatch:
    """Select each node's top candidates within its group, for a batch of equal-sized groups."""
    group_size = ids.shape[1]
    cosines[:, np.arange(group_size), np.arange(group_size)] = -np.inf
    is_link = cosines >= descent.threshold
    top_k = np.minimum(is_link.sum(axis=2) + descent.neighbors, descent.max_neighbors)
    ranked_indices = np.argsort(np.where(is_link, cosines - 4, -cosines), axis=2)
    group, member, rank = np.nonzero(
        np.arange(min(group_size, top_k.max())) < top_k[..., None]
    )
    neighbor = ranked_indices[group, member, rank]
    top_cosines = cosines[group, member, neighbor]
    candidates = {
        "node": ids[group, member],
        "neighbor": ids[group, neighbor],
        "cosine": top_cosines,
    }
    return pa.record_batch(candidates).filter(top_cosines > -np.inf)


def split_into_even_blocks(
    batch: pa.RecordBatch, keys: list[str], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split each run of equal ``keys`` into evenly sized blocks of at most ``max_rows`` rows."""
    for start, stop in pairwise(
        find_run_offsets(*(batch[key].to_numpy() for key in keys))
    ):
        offsets = np.linspace(
            start, stop, 1 - (start - stop) // max_rows, dtype=np.int64
        )
        yield from (
            batch[block_start:block_stop]
            for block_start, block_stop in pairwise(offsets)
        )


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no key is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_run_start = find_run_offsets(batch[key].to_numpy())[-2]
        pending = [batch[last_run_start:]]
        if last_run_start:
            yield batch[:last_run_start]
    yield from pending
