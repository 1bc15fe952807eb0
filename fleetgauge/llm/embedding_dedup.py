"""Cluster near-duplicate embeddings into connected components by cosine similarity.

Identical vectors are collapsed into one weighted node. NN-descent
(:mod:`fleetgauge.llm.nn_descent`) then searches for links between nodes until a recall audit
against brute force passes. Every link is verified in double precision, so false negatives are the
only possible error. Nodes whose links overflow their neighbor list are compared exactly
(:mod:`fleetgauge.llm.link_counts`), so none of their links are missed.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.examples import hash_sample
from fleetgauge.llm.link_counts import (
    count_dense_cluster_links,
    count_links_exactly,
    find_dense_cluster_bridges,
)
from fleetgauge.llm.nn_descent import NNDescentConfig, refine_neighbors
from fleetgauge.plans.graphs import connected_components
from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.scratch import shuffle_cleanup, materialize, release

_DIGEST_COLUMNS = ("digest_a", "digest_b")


@dataclass(frozen=True)
class RecallAuditConfig:
    """Settings for the audit, which requires a mean link recall of at least ``min_recall``.

    Recall is measured on ``n_probes`` hash-sampled nodes once a pass adds almost no new links. If
    the audit still fails after ``max_passes``, the result is returned with a warning.
    """

    n_probes: int = 4096
    min_recall: float = 0.99
    max_passes: int = 12


@dataclass(frozen=True)
class EmbeddingDuplicates:
    """Cluster assignments for all vectors, the underlying links, and the audited recall.

    ``classes`` has ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id``
    (smallest id in the connected component) and ``kept``. ``links`` has ``node``, ``neighbor`` and
    ``cosine``, with identical vectors represented by their smallest id. Within a dense cluster, it
    holds only a subset of links that keeps the cluster connected.
    """

    classes: DataFrame
    links: DataFrame
    recall: float


def find_embedding_duplicates(
    embeddings: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    audit: RecallAuditConfig = RecallAuditConfig(),
) -> EmbeddingDuplicates:
    """Find near-duplicate ``(vec_id, embedding, label)`` rows by cosine similarity.

    Only rows with the same label and dimension are compared. Every input row, including repeated
    ones, produces one output row. A row has no links if its id or label is null, or if its vector
    is null, empty or zero or contains a null or non-finite value. Rows with the same id count as
    one vector; if they differ, one is selected by hash. Other columns are ignored, and empty input
    produces empty output.
    """
    with shuffle_cleanup(embeddings.sparkSession):
        return _search_duplicates(embeddings, config, audit)


def _search_duplicates(
    embeddings: DataFrame, config: NNDescentConfig, audit: RecallAuditConfig
) -> EmbeddingDuplicates:
    membership, nodes = _deduplicate_embeddings(embeddings)
    probes = hash_sample(nodes, "node", audit.n_probes).toArrow()
    ground_truth = materialize(
        count_links_exactly(nodes, probes, config.threshold), "truth"
    )

    graph = None
    is_link = F.col("cosine") >= config.threshold
    for step in range(audit.max_passes):
        stale = [] if graph is None else [graph]
        graph = materialize(
            refine_neighbors(nodes, graph, config, step), "graph", replacing=stale
        )
        is_last_pass = step + 1 == audit.max_passes
        if not is_last_pass and not (
            step and _has_converged(graph.where(is_link), audit)
        ):
            continue
        clusters, bridges = _assign_components(
            nodes, graph.where(is_link), config.threshold
        )
        recall = _compute_recall(clusters, ground_truth)
        if is_last_pass or recall >= audit.min_recall:
            break
        release(clusters, bridges)
    if recall < audit.min_recall:
        warnings.warn(
            f"only {recall:.1%} of the audited links were found", stacklevel=2
        )
    release(nodes, ground_truth)

    assignments = lookup_join(membership, clusters, "node").select(
        "vec_id",
        (F.col("weight") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    assignments = materialize(
        assignments.where("n_links > 0"), "linked", [membership, clusters]
    )
    result = lookup_join(
        embeddings.select(F.col("vec_id").cast("bigint")), assignments, "vec_id"
    )
    result = result.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )
    links = graph.where(is_link).select("node", "neighbor", "cosine").union(bridges)
    return EmbeddingDuplicates(result, links, recall)


def _deduplicate_embeddings(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a mapping of each valid ``vec_id`` to its ``node`` and ``weight``, and the nodes."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_df = embeddings.select("vec_id", "embedding", "label").dropna()
    valid_df = valid_df.where(is_finite & F.exists(vector, lambda x: x != 0)).select(
        F.col("vec_id").cast("bigint"),
        F.xxhash64("label", F.size(vector)).alias("space"),
        vector.alias("vector"),
        *(
            F.xxhash64(F.lit(name), "label", vector).alias(name)
            for name in _DIGEST_COLUMNS
        ),
    )
    digests = valid_df.groupBy("vec_id").agg(
        F.min(F.struct(*_DIGEST_COLUMNS)).alias("digest")
    )
    digests = materialize(digests.select("vec_id", "digest.*"), "digests")
    duplicates = digests.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight")
    )
    duplicates = materialize(duplicates.where("weight > 1"), "copies")
    membership = lookup_join(digests, duplicates, *_DIGEST_COLUMNS).selectExpr(
        "vec_id",
        *_DIGEST_COLUMNS,
        "coalesce(node, vec_id) AS node",
        "coalesce(weight, 1) AS weight",
    )
    membership = materialize(membership, "membership", replacing=[digests, duplicates])
    nodes = (
        valid_df.join(membership.where("vec_id = node"), ["vec_id", *_DIGEST_COLUMNS])
        .dropDuplicates(["vec_id", *_DIGEST_COLUMNS])
        .select("node", "space", "weight", "vector")
    )
    return membership, materialize(nodes, "nodes")


def _has_converged(links: DataFrame, audit: RecallAuditConfig) -> bool:
    """Check whether the fraction of links added by the last pass is at most ``1 - min_recall``."""
    new_fraction = (
        links.where("NOT is_crowded").agg(F.avg(F.col("is_new").cast("int"))).first()[0]
    )
    return (new_fraction or 0) <= 1 - audit.min_recall


def _assign_components(
    nodes: DataFrame, links: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Compute the ``component_id`` and weighted link count ``n_links`` of each linked ``node``.

    Also return the bridges: links out of dense clusters that are missing from ``links`` but are
    needed to complete the components.
    """
    id_cols = ("node", "neighbor")
    edges = links.select(
        F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b"), "is_crowded"
    )
    components = connected_components(edges.select("a", "b").distinct())
    dense_nodes = links.where("is_crowded").select("node", "is_crowded").distinct()
    dense_nodes = materialize(dense_nodes, "crowded")
    nodes = lookup_join(nodes, dense_nodes, "node").fillna(False, "is_crowded")
    assigned_nodes = lookup_join(nodes, components, "node")
    assigned_nodes = assigned_nodes.withColumn(
        "component", F.coalesce("component", "node")
    )
    bridges = find_dense_cluster_bridges(assigned_nodes, threshold)
    if not bridges.isEmpty():
        merged_edges = components.select("node", "component").union(
            bridges.select("node", "neighbor")
        )
        stale = components
        components = connected_components(merged_edges.toDF("a", "b"))
        release(stale)
    members = lookup_join(nodes, components, "node", how="inner")
    members = materialize(members, "members", replacing=[components, dense_nodes])

    sparse_nodes = members.where("NOT is_crowded")
    pairs = edges.where("NOT is_crowded").selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbor)"
    )
    sparse_counts = (
        pairs.distinct()
        .join(
            sparse_nodes.selectExpr("node AS neighbor", "weight AS n_links"), "neighbor"
        )
        .join(sparse_nodes, "node", "left_semi")
        .select("node", "n_links")
    )
    partial_counts = sparse_counts.union(count_dense_cluster_links(members, threshold))
    totals = partial_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    min_ids = members.groupBy("component").agg(F.min("node").alias("component_id"))
    assignments = lookup_join(
        members.select("node", "component"), min_ids, "component"
    ).drop("component")
    return (
        materialize(assignments.join(totals, "node"), "classes", replacing=[members]),
        bridges,
    )


def _compute_recall(clusters: DataFrame, ground_truth: DataFrame) -> float:
    """Return the mean recall over the probes that have links, or 1 if there are none."""
    n_probes = ground_truth.count()
    recall_sum = clusters.join(F.broadcast(ground_truth), "node").agg(
        F.sum(F.expr("n_links / n_true"))
    )
    return (recall_sum.first()[0] or 0) / n_probes if n_probes else 1.0
