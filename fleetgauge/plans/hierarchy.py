"""Subtree totals for a parent-child table of any depth, including tables with cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.scratch import materialize


def compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each node and all of its descendants.

    ``nodes`` contains ``node``, ``parent`` (null or a node) and the integer measures. The result
    contains ``node``, ``root``, ``depth`` and the totals; root and depth are null if the node's
    ancestor chain leads into a cycle.

    Uses pointer jumping: each node points to an ancestor, and each iteration doubles the distance.
    A node's sum over the top ``n`` levels of its subtree is added to its ``n``-th ancestor, which
    then covers ``2n`` levels. This needs one row per node and a logarithmic number of iterations.
    """
    initial_state = nodes.select(
        "node",
        F.col("parent").alias("ancestor"),
        F.when(F.col("parent").isNull(), F.col("node")).alias("root"),
        F.when(F.col("parent").isNull(), 0).alias("depth"),
        F.col("node").alias("least_on_path"),
        *measures,
    )
    state = initial_state = materialize(initial_state, "ancestors")
    distance = 1
    n_ancestors = _get_ancestors(state).count()
    while n_ancestors:
        outdated = [] if state is initial_state else [state]
        state = materialize(
            _jump_pointers(state, distance, measures), "ancestors", replacing=outdated
        )
        distance = 2 * distance
        n_previous = n_ancestors
        n_ancestors = _get_ancestors(state).count()
        # Once the ancestor set stops shrinking, it contains exactly the nodes on cycles.
        if n_ancestors == n_previous and distance >= n_ancestors:
            state = _add_cycle_totals(state, initial_state, measures)
            break
    return state.select("node", "root", F.col("depth").cast("int"), *measures)


def _get_ancestors(state: DataFrame) -> DataFrame:
    return state.select(F.col("ancestor").alias("node")).dropna().distinct()


def _jump_pointers(
    state: DataFrame, distance: int, measures: Sequence[str]
) -> DataFrame:
    ancestor_state = state.select(
        "node", "ancestor", "root", "depth", "least_on_path"
    ).toDF("ancestor", "next_ancestor", "root_above", "depth_above", "least_above")
    descendant_totals = state.groupBy(F.col("ancestor").alias("node")).agg(
        *(F.sum(name).alias(f"{name}_below") for name in measures)
    )
    # Sums accumulated around a cycle may overflow; they are replaced at the end.
    totals = (
        F.try_add(name, F.zeroifnull(f"{name}_below")).alias(name) for name in measures
    )
    return (
        lookup_join(state, ancestor_state, "ancestor")
        .join(descendant_totals, "node", "left")
        .select(
            "node",
            F.col("next_ancestor").alias("ancestor"),
            F.coalesce("root", "root_above").alias("root"),
            F.coalesce("depth", F.col("depth_above") + distance).alias("depth"),
            F.least("least_on_path", "least_above").alias("least_on_path"),
            *totals,
        )
    )


def _add_cycle_totals(
    state: DataFrame, initial_state: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Assign each node on a cycle the total of all nodes whose ancestor chain reaches that cycle."""
    cycle_nodes = state.join(_get_ancestors(state), "node", "left_semi").select(
        "node", F.col("least_on_path").alias("loop")
    )
    cycle_totals = (
        lookup_join(
            state.select("node", "ancestor"),
            cycle_nodes.toDF("ancestor", "loop"),
            "ancestor",
        )
        .join(initial_state.select("node", *measures), "node")
        .groupBy("loop")
        .agg(*(F.sum(name).alias(f"{name}_of_loop") for name in measures))
    )
    cycle_nodes = lookup_join(cycle_nodes, materialize(cycle_totals, "loops"), "loop")
    return state.join(cycle_nodes, "node", "left").withColumns(
        {name: F.coalesce(f"{name}_of_loop", name) for name in measures}
    )
