"""Connected components and shortest paths, computed with iterative joins and aggregations.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a
lost executor to one iteration. The neighbors of a high-degree node are never collected in one task:
aggregations reduce them before the shuffle, and joins keep them spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetgauge.plans.joins import lookup_join
from fleetgauge.session import get_broadcast_max_bytes
from fleetgauge.sources.scratch import materialize, release

_PATH_COLUMNS = ("cost", "hops", "target", "next_node", "is_new")
_BYTES_PER_PATH = 64
# Below this count, keeping settled nodes in the working set is cheaper than pruning them.
_MIN_SETTLED = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row for each node of the undirected edges ``(a, b)``.

    A component is identified by one of its nodes. Each iteration merges every node with its
    lowest-hash neighbor and contracts each group into a single node. The graph shrinks by a
    constant factor, so the number of iterations is logarithmic in its size, even for a long chain.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    contractions = []
    while True:
        neighbors = materialize(
            _find_min_neighbors(edges, seed=len(contractions)), "lowest"
        )
        groups = materialize(
            _propagate_labels(neighbors, neighbors), "groups", replacing=[neighbors]
        )
        contractions.append(groups)
        edges = materialize(_contract_edges(edges, groups), "edges", replacing=[edges])
        if edges.isEmpty():
            break
    release(edges)
    labels = contractions.pop()
    for groups in reversed(contractions):
        labels = materialize(
            _propagate_labels(groups, labels), "labels", replacing=[groups, labels]
        )
    return labels


def _find_min_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(end: str) -> Column:
        return F.struct(
            F.xxhash64(end, F.lit(seed)).alias("hash"), F.col(end).alias("node")
        )

    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(build_sort_key("a"), build_sort_key("b")).alias("lower"),
        )
        .groupBy("node")
        .agg(F.min_by("lower.node", "lower.hash").alias("component"))
    )


def _propagate_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Remap each label through ``next_labels``, leaving unmatched labels unchanged."""
    return lookup_join(
        labels, next_labels.toDF("component", "onward"), "component"
    ).select("node", F.coalesce("onward", "component").alias("component"))


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    group_columns = ("group_a", "group_b")
    for end in ("a", "b"):
        edges = lookup_join(edges, groups.toDF(end, f"group_{end}"), end, how="inner")
    return (
        edges.where("group_a != group_b")
        .select(
            F.least(*group_columns).alias("a"), F.greatest(*group_columns).alias("b")
        )
        .distinct()
    )


def shortest_paths(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Find shortest paths over undirected edges ``(a, b, cost)`` to any of ``targets`` ``(node)``.

    Costs must be positive. Each node that reaches a target gets its minimum
    ``(cost, hops, target, next_node)``. Each iteration relaxes the edges of the *frontier*, the
    nodes whose path just improved, until convergence and with no hop limit. A frontier with a small
    enough row count is broadcast to avoid shuffling the edges.

    A path that costs no more than any in the frontier is *settled*. Once most paths are settled,
    they and their edges are pruned from the working set, so a few long chains don't cause the whole
    graph to be reprocessed in every iteration.
    """
    steps = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbor)", "cost AS step_cost"
    )
    steps = materialize(steps, "steps")
    outdated = []
    settled_paths = []
    min_cost = 0
    paths = targets.selectExpr("node", "0L", "0", "node", "bigint(NULL)", "true")
    paths = paths.toDF("node", *_PATH_COLUMNS)
    while True:
        observation = Observation()
        is_settled = ~F.col("is_new") & (F.col("cost") <= min_cost)
        paths = paths.observe(
            observation,
            F.count("*").alias("n_paths"),
            F.count_if("is_new").alias("n_new"),
            F.count_if(is_settled).alias("n_settled"),
            F.min(F.when(F.col("is_new"), F.col("cost"))).alias("least_cost"),
        )
        paths = materialize(paths, "paths", replacing=outdated)
        metrics, outdated = observation.get, [paths]
        if not metrics["n_new"]:
            release(steps)
            return reduce(DataFrame.union, settled_paths, paths).drop("is_new")
        if metrics["n_settled"] >= max(_MIN_SETTLED, metrics["n_paths"] / 2):
            settled_paths.append(materialize(paths.where(is_settled), "settled"))
            settled = settled_paths[-1].selectExpr("node AS neighbor")
            steps = materialize(
                lookup_join(steps, settled, "neighbor", how="anti"), "steps", [steps]
            )
            paths = paths.where(~is_settled)
        min_cost = metrics["least_cost"]
        candidates = _offers(steps, paths.where("is_new"), metrics["n_new"])
        # Ties keep the existing path, because is_new = false sorts first.
        best_path = F.min(F.struct(*_PATH_COLUMNS)).alias("path")
        all_paths = paths.withColumn("is_new", F.lit(False)).union(candidates)
        paths = all_paths.groupBy("node").agg(best_path).select("node", "path.*")


def _offers(steps: DataFrame, frontier: DataFrame, n_nodes: int) -> DataFrame:
    if n_nodes * _BYTES_PER_PATH <= get_broadcast_max_bytes(steps.sparkSession):
        joined = steps.join(F.broadcast(frontier), "node")
    else:
        joined = lookup_join(steps, frontier, "node", how="inner")
    return joined.selectExpr(
        "neighbor", "cost + step_cost", "hops + 1", "target", "node", "true"
    )
