"""Graph analyses of the device radio mesh and the site hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.readings import deduplicate_by_device
from fleetgauge.plans.cut_nodes import find_nearest_cut_nodes
from fleetgauge.plans.graphs import connected_components, shortest_paths
from fleetgauge.plans.hierarchy import compute_subtree_totals
from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.scratch import materialize

MAX_GOOD_LINK_COST = 30


def get_current_links(radio_links: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one edge ``(a, b, cost)`` with ``a < b`` per pair of neighboring registered devices.

    The cost comes from the latest observation in either direction; ties go to the lowest cost.
    """
    endpoints = ("device_id", "neighbor_id")
    links = (
        radio_links.where("link_cost > 0 AND device_id != neighbor_id")
        .groupBy(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .agg(
            F.max_by("link_cost", F.struct("seen_at", -F.col("link_cost"))).alias(
                "cost"
            )
        )
    )
    for endpoint in ("a", "b"):
        links = lookup_join(
            links,
            devices.select(F.col("device_id").alias(endpoint)),
            endpoint,
            how="left_semi",
        )
    return links


def mesh_islands(
    devices: DataFrame, radio_links: DataFrame, max_cost: int = MAX_GOOD_LINK_COST
) -> DataFrame:
    """Assign each device to its connected component (island) over links up to ``max_cost``."""
    good_links = get_current_links(radio_links, devices).where(
        F.col("cost") <= max_cost
    )
    components = connected_components(good_links).withColumnRenamed("node", "device_id")
    members = devices.join(components, "device_id", "left").select(
        "device_id",
        "is_gateway",
        F.coalesce("component", "device_id").alias("component"),
    )
    members = materialize(members, "island-members")
    islands = members.groupBy("component").agg(
        F.min("device_id").alias("island_id"),
        F.count("*").alias("n_devices"),
        F.count_if("is_gateway").alias("n_gateways"),
    )
    return lookup_join(members, islands, "component").drop("component", "is_gateway")


def mesh_routes(devices: DataFrame, radio_links: DataFrame) -> DataFrame:
    """Find each device's lowest-cost route to any gateway; route columns are null if it has none.

    Ties are broken by fewest hops, then lowest gateway id, then lowest next-hop id.
    """
    gateways = devices.where("is_gateway").select(F.col("device_id").alias("node"))
    routes = shortest_paths(get_current_links(radio_links, devices), gateways).toDF(
        "device_id", "total_cost", "n_hops", "gateway_id", "next_hop_id"
    )
    return devices.select("device_id").join(routes, "device_id", "left")


def compute_relay_load(routes: DataFrame) -> DataFrame:
    """For each device with a route, count the devices that reach their gateway through it."""
    nodes = routes.where("gateway_id IS NOT NULL").selectExpr(
        "device_id AS node", "next_hop_id AS parent", "1L AS n"
    )
    return compute_subtree_totals(nodes, ["n"]).selectExpr(
        "node AS device_id",
        "root AS gateway_id",
        "depth AS n_hops",
        "n - 1 AS n_dependents",
    )


def mesh_weak_points(devices: DataFrame, radio_links: DataFrame) -> DataFrame:
    """Count each device's dependents and its single points of failure (weak points).

    A weak point lies on every path from a dependent device to any gateway. A device's nearest weak
    point is its parent in the dominator tree, so its dependents are its descendants and its weak
    points are its ancestors.
    """
    gateways = devices.where("is_gateway").select(F.col("device_id").alias("node"))
    tree = find_nearest_cut_nodes(get_current_links(radio_links, devices), gateways)
    totals = compute_subtree_totals(
        tree.selectExpr("node", "cut_node AS parent", "1L AS n"), ["n"]
    )
    reachable = tree.join(totals, "node").withColumnRenamed("node", "device_id")
    return devices.join(reachable, "device_id", "left").selectExpr(
        "device_id",
        "n IS NOT NULL AS is_served",
        "coalesce(n - 1, 0) AS n_dependents",
        "coalesce(bigint(depth), 0) AS n_weak_points",
        "cut_node AS nearest_weak_id",
    )


def site_tree_rollup(
    sites: DataFrame, devices: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return each site's root and depth, and the site, device and reading counts of its subtree.

    A site whose parent is unknown is a root. Root and depth are null if its ancestry has a cycle.
    """
    deduplicated = deduplicate_by_device(readings, ["reading_id", "device_id"])
    per_device = deduplicated.groupBy("device_id").agg(F.count("*").alias("n"))
    per_site = (
        devices.join(per_device, "device_id", "left")
        .groupBy("site_id")
        .agg(F.count("*").alias("n_devices"), F.sum("n").alias("n_readings"))
    )
    known_parents = sites.selectExpr("site_id AS parent_id", "site_id AS parent")
    nodes = (
        lookup_join(sites, known_parents, "parent_id")
        .join(per_site, "site_id", "left")
        .select(
            F.col("site_id").alias("node"),
            "parent",
            F.lit(1).cast("bigint").alias("n_sites"),
            F.zeroifnull("n_devices").alias("n_devices"),
            F.zeroifnull("n_readings").alias("n_readings"),
        )
    )
    totals = compute_subtree_totals(nodes, ["n_sites", "n_devices", "n_readings"])
    return totals.withColumnsRenamed({"node": "site_id", "root": "root_id"})
