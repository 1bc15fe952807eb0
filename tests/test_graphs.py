"""Tests for connected components, shortest paths and subtrees on deep, wide and cyclic graphs."""

from __future__ import annotations

import heapq
import random
from itertools import pairwise

from fleetgauge.operators.topology import mesh_islands, mesh_routes
from fleetgauge.plans import graphs
from fleetgauge.plans.hierarchy import compute_subtree_totals
from fleetgauge.queries.fleet import mesh_weak_points
from tests.comparison import assert_matches_sql
from tests.odd_fleet import write_tables
from tests.rows import at, device, table, collect_tuples


def links(spark, edges):
    return table(spark, "radio_links", [(a, b, at(), cost) for a, b, cost in edges])


def test_long_chain_and_star_each_form_one_component(spark):
    chain = random.Random(1).sample(range(1000), 1000)
    edges = [(a, b, 30) for a, b in pairwise(chain)]
    edges += [(1500, leaf, 1) for leaf in range(1000, 1500)]
    devices = table(
        spark, "devices", [device(n, is_gateway=n == 7) for n in range(1502)]
    )
    islands = mesh_islands(devices, links(spark, [*edges, (0, 1500, 31)]))
    assert collect_tuples(
        islands.groupBy("island_id", "n_devices", "n_gateways").count()
    ) == [
        (0, 1000, 1, 1000),
        (1000, 501, 0, 501),
        (1501, 1, 0, 1),
    ]


def test_routes_prefer_lower_cost_over_fewer_hops(spark):
    edges = [(a, b, 1) for a, b in pairwise(range(31))] + [(0, 30, 31)]
    devices = table(spark, "devices", [device(n, is_gateway=n == 0) for n in range(32)])
    assert collect_tuples(mesh_routes(devices, links(spark, edges))) == [
        (0, 0, 0, 0, None),
        *((n, n, n, 0, n - 1) for n in range(1, 31)),
        (31, None, None, None, None),
    ]


def test_each_iteration_joins_only_frontier_edges(spark, monkeypatch):
    def offers_spy(edges_df, frontier, n_nodes):
        candidates = original_offers(edges_df, frontier, n_nodes)
        sizes.append((n_nodes, candidates.count()))
        return candidates

    original_offers, sizes = graphs._offers, []
    monkeypatch.setattr(graphs, "_offers", offers_spy)
    edges = [(0, 1, 1), (1, 2, 1)] + [(a, b, 1) for a, b in pairwise(range(3, 500))]
    devices = table(
        spark, "devices", [device(n, is_gateway=n == 0) for n in range(500)]
    )
    mesh_routes(devices, links(spark, edges))
    assert sizes == [(1, 1), (1, 2), (1, 1)]


def test_pruning_settled_nodes_preserves_shortest_paths(spark, monkeypatch):
    def offers_spy(edges_df, frontier, n_nodes):
        edge_counts.append(edges_df.count())
        return original_offers(edges_df, frontier, n_nodes)

    rng = random.Random(4)
    original_offers = graphs._offers
    edge_counts = []
    monkeypatch.setattr(graphs, "_offers", offers_spy)
    monkeypatch.setattr(graphs, "_MIN_SETTLED", 20)
    edges = [(*rng.sample(range(200), 2), rng.randint(1, 4)) for _ in range(900)]
    edges += [(a, b, 3) for a, b in pairwise([0, *range(200, 210)])]
    directed_edges = edges + [(b, a, cost) for a, b, cost in edges]

    best_paths = {}
    heap = [(0, 0, target, None, target) for target in range(8)]
    while heap:
        cost, hops, target, _, node = path = heapq.heappop(heap)
        if best_paths.setdefault(node, path) is path:
            for _, neighbor, edge_cost in (
                edge for edge in directed_edges if edge[0] == node
            ):
                heapq.heappush(
                    heap, (cost + edge_cost, hops + 1, target, node, neighbor)
                )

    graph = spark.createDataFrame(edges, "a bigint, b bigint, cost int")
    result = graphs.shortest_paths(graph, spark.range(8).toDF("node"))
    assert collect_tuples(result) == [
        (node, *best_paths[node][:4]) for node in sorted(best_paths)
    ]
    assert (
        edge_counts[0] == len(directed_edges)
        and edge_counts[-1] < len(directed_edges) / 10
    )


def test_routes_break_cost_ties_by_hops_then_gateway_id_then_next_hop(spark):
    edges = [(2, 3, 5), (1, 4, 5), (1, 5, 5), (3, 6, 5), (5, 6, 5), (4, 6, 5)]
    edges += [(4, 7, 5), (2, 7, 10)]
    devices = table(
        spark, "devices", [device(n, is_gateway=n < 3) for n in range(1, 8)]
    )
    routes = mesh_routes(devices, links(spark, edges)).where("device_id >= 6")
    assert collect_tuples(routes) == [(6, 10, 2, 1, 4), (7, 10, 1, 2, 2)]


def test_weak_points_match_brute_force_device_removal(spark, tmp_path):
    rng = random.Random(3)
    edges = [(n, rng.randrange(max(0, n - 25), n)) for n in range(1, 150)]
    edges += [(n, n - rng.randint(1, 20)) for n in rng.sample(range(20, 150), 14)]
    tables = {
        "devices": [device(n, is_gateway=n in (0, 1, 40)) for n in range(152)],
        "radio_links": [(a, b, at(), 1) for a, b in edges],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(mesh_weak_points(spark, data_dir), "mesh_weak_points", data_dir)


def test_subtree_totals_match_brute_force_ancestor_traversal(spark):
    rng = random.Random(2)
    parents = {0: None} | {node: node - 1 for node in range(1, 70)}
    parents |= {100 + offset: 100 + (offset + 1) % 11 for offset in range(11)} | {
        200: 200
    }
    for node in range(300, 500):
        parents[node] = rng.choice(list(parents))
    weights = {node: rng.randrange(10) for node in parents}

    roots_and_depths = {}
    totals = dict.fromkeys(parents, 0)
    for node in parents:
        path = [node]
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
        roots_and_depths[node] = (
            (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
        )
        for ancestor in path:
            totals[ancestor] += weights[node]

    rows = [(node, parent, weights[node]) for node, parent in parents.items()]
    nodes = spark.createDataFrame(rows, "node bigint, parent bigint, weight bigint")
    expected = [
        (node, *roots_and_depths[node], totals[node]) for node in sorted(parents)
    ]
    assert collect_tuples(compute_subtree_totals(nodes, ["weight"])) == expected
