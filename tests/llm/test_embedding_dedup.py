"""Test that embedding deduplication matches brute force and NN-Descent improves recall."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetgauge.llm import link_counts, nn_descent
from fleetgauge.llm.embedding_dedup import RecallAuditConfig, find_embedding_duplicates
from fleetgauge.llm.nn_descent import NNDescentConfig, refine_neighbors
from fleetgauge.sources.scratch import materialize
from tests.llm.corpus import make_df, sort_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
NODES_SCHEMA = "node bigint, vector array<double>, space bigint"


def cosine_similarity_matrix(vectors):
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def reference_classes(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (cosine_similarity_matrix(vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = ids
    while not np.array_equal(
        component_ids,
        min_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1),
    ):
        component_ids = min_ids
    columns = (ids, adjacency.sum(axis=1) - 1, component_ids, component_ids == ids)
    return list(zip(*(column.tolist() for column in columns)))


def test_duplicate_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(link_counts, "_ROWS_AT_ONCE", 100)
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(500, 16)))
    # Pairs, groups that exceed the initial neighbor lists, and large clusters from noisy to identical.
    large_clusters = [(330, 0.13), (150, 0.08), (200, 0.001), (400, 0)]
    for size, noise in [(2, 0.1)] * 30 + [(20, 0.05), (45, 0.05)] + large_clusters:
        vectors += list(rng.normal(size=16) + rng.normal(0, noise, (size, 16)))
    vectors += [
        np.r_[np.cos(angle), np.sin(angle), [0] * 14] for angle in np.arange(12) * 0.15
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    expected = reference_classes(rows)

    base_vector = rows[-1][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        *([value, *base_vector[1:]] for value in (None, math.nan, -math.inf)),
    ]
    singletons = (
        [(vector, 0) for vector in invalid_vectors * 2]
        + [(base_vector, None)] * 2
        + [(base_vector[:2], 0)]
    )
    rows += [(-i, *row) for i, row in enumerate(singletons, start=10)]
    expected += [(-i, 0, -i, True) for i, _ in enumerate(singletons, start=10)]
    rows += [
        (-1, [1e300, 1e300], 5),
        (-2, [1e-300, 1e-300], 5),
        rows[600],
        (None, base_vector, 0),
    ]
    expected += [
        (-1, 1, -2, False),
        (-2, 1, -2, True),
        expected[600],
        (None, 0, None, True),
    ]

    result = find_embedding_duplicates(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), audit=RecallAuditConfig(min_recall=1)
    )
    assert sort_rows(result.classes) == sort_rows(expected)
    max_neighbors = max(
        row["count"] for row in result.links.groupBy("node").count().collect()
    )
    assert (result.recall, max_neighbors) == (1, 64)


def test_finds_bridge_edges_from_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(link_counts, "_ROWS_AT_ONCE", 300)
    monkeypatch.setattr(nn_descent, "_SEED_BLOCK_ROWS", 40)
    rng, radius, gap, vectors = (
        np.random.default_rng(4),
        0.02,
        math.acos(0.98) - 1e-4,
        [],
    )
    # A chain of dense clusters. Each has one edge to the next and one to each of ten outliers.
    for angle in np.arange(4) * (2 * radius + gap):
        center = np.r_[np.cos(angle), np.sin(angle), [0] * 46]
        tangent = np.r_[-np.sin(angle), np.cos(angle), [0] * 46]
        directions = np.c_[np.zeros((400, 2)), rng.normal(size=(400, 46))]
        directions = np.r_[
            directions / np.linalg.norm(directions, axis=1, keepdims=True),
            [tangent, -tangent],
        ]
        vectors += list(np.cos(radius) * center + np.sin(radius) * directions)
        vectors += list(
            np.cos(radius + gap) * center + np.sin(radius + gap) * directions[:10]
        )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    rows.append((len(rows), rows[-1][1], 1))
    expected = reference_classes(rows)
    assert {row[2] for row in expected} == {0, len(vectors)}

    result = find_embedding_duplicates(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    assert result.classes.where("kept").count() == 2
    assert sort_rows(result.classes) == sort_rows(expected)
    assert {node for edge in result.links.collect() for node in edge[:2]} == set(
        range(len(vectors))
    )


def test_nn_descent_improves_recall_of_poor_initial_graph(spark, monkeypatch):
    original_seed_fn = nn_descent._seed_offers
    monkeypatch.setattr(nn_descent, "_SEED_BLOCK_ROWS", 10)
    vectors = np.random.default_rng(2).normal(size=(600, 6))
    nodes = make_df(
        spark,
        [(node, vector.tolist(), 0) for node, vector in enumerate(vectors)],
        NODES_SCHEMA,
    )
    exact_neighbors = set(
        enumerate(np.argsort(-cosine_similarity_matrix(vectors))[:, 1].tolist())
    )

    def compute_recall(graph):
        return (
            len(
                exact_neighbors
                & set(map(tuple, graph.select("node", "neighbor").collect()))
            )
            / 600
        )

    config = NNDescentConfig(sample=8, seed_tables=2)
    graph = materialize(refine_neighbors(nodes, None, config, 0), "graph")
    recalls = [compute_recall(graph)]
    monkeypatch.setattr(
        nn_descent, "_seed_offers", lambda *args: original_seed_fn(*args).limit(0)
    )
    for step in range(1, 6):
        graph = materialize(refine_neighbors(nodes, graph, config, step), "graph")
        recalls.append(compute_recall(graph))
    assert recalls == sorted(recalls) and recalls[0] < 0.7 and recalls[-1] > 0.95


def test_warns_when_recall_audit_fails(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "_SEED_BLOCK_ROWS", 2)
    vectors = 1 + np.random.default_rng(3).normal(0, 0.01, (21, 8))
    embeddings = make_df(
        spark,
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    with pytest.warns(UserWarning, match="audited links"):
        result = find_embedding_duplicates(
            embeddings, NNDescentConfig(seed_tables=1), RecallAuditConfig(max_passes=1)
        )
    assert result.recall == pytest.approx(
        np.mean([row[1] / 20 for row in result.classes.collect()])
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(
            make_df(spark, [], EMBEDDINGS_SCHEMA)
        ).classes.collect()
        == []
    )
