"""Cut nodes: those on every path from a node to a set of targets in an undirected graph.

Uses the biconnectivity algorithm of Tarjan and Vishkin (1985) on a breadth-first tree. Each node
represents the tree edge to its parent, and edges on a common cycle form a *block* (biconnected
component). Every path from a block to a target passes through the block's parent node, and no
other node of the block is unavoidable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.graphs import connected_components, shortest_paths
from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.scratch import materialize, release


def find_nearest_cut_nodes(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest ``cut_node`` of each ``node`` that reaches a target over edges ``(a, b)``.

    ``cut_node`` is null if removing any one other node can't disconnect the node from the targets.
    The number of iterations grows with the maximum hop count to a target.
    """
    pairs = materialize(edges.select("a", "b"), "edges")
    tree = shortest_paths(pairs.withColumn("cost", F.lit(1)), targets)
    tree = tree.select("node", "hops", "next_node")

    # A non-tree edge closes a cycle. Walk its endpoints up the tree until they share a parent.
    cycle_pairs, input_edges = [], pairs
    while True:
        for end in ("a", "b"):
            pairs = lookup_join(
                pairs, tree.toDF(end, f"hops_{end}", f"above_{end}"), end, how="inner"
            )
        cycle_pairs.append(
            materialize(pairs.where("NOT (above_a <=> b OR above_b <=> a)"), "cycles")
        )
        if cycle_pairs[-1].isEmpty():
            break
        active_pairs = _advance_to_parents(cycle_pairs[-1]).where(
            "NOT above_a <=> above_b"
        )
        pairs = active_pairs.selectExpr(
            "least(up_a, up_b) AS a", "greatest(up_a, up_b) AS b"
        )
        pairs = pairs.distinct()

    auxiliary_edges = _advance_to_parents(
        reduce(DataFrame.unionByName, cycle_pairs)
    ).selectExpr("stack(3, a, b, a, up_a, b, up_b) AS (a, b)")
    blocks = connected_components(auxiliary_edges.where("a != b").distinct())
    release(input_edges, *cycle_pairs)
    members = tree.join(blocks, "node", "left").withColumn(
        "block", F.coalesce("component", "node")
    )
    members = materialize(members, "blocks", replacing=[blocks])
    cut_nodes = members.groupBy("block").agg(
        F.min_by("next_node", "hops").alias("cut_node")
    )
    return lookup_join(members, cut_nodes, "block").select("node", "cut_node")


def _advance_to_parents(pairs: DataFrame) -> DataFrame:
    """Advance the deeper endpoint to its parent (both on a tie), unless they share a parent."""
    return pairs.selectExpr(
        "*",
        "if(hops_a < hops_b OR above_a <=> above_b, a, above_a) AS up_a",
        "if(hops_b < hops_a OR above_a <=> above_b, b, above_b) AS up_b",
    )
