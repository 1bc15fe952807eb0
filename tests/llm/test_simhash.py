"""Tests that SimHash near-duplicate classes match a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.simhash import (
    connect_fingerprints,
    drop_near_duplicates,
    fingerprint,
    simhash_classes,
)
from tests.llm.corpus import make_df, make_random_words, sort_rows


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_close_pairs(fingerprints, max_distance=2):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [None, "", " \t\n", "One", "one", "Ä b", "ä B", "a b c " * 9000]
    for _ in range(5):
        words = make_random_words(rng, 500)
        for _ in range(8):
            words[rng.randrange(500)] = "changed"
            texts += [" ".join(words)] * rng.randint(1, 2)
    base_rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    edge_cases = [
        (None, "without an id"),
        (None, "another one without"),
        (None, "ONE"),
        (-99, "twice"),
    ]
    return base_rows + edge_cases + [(-99, "twice"), base_rows[20]]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_components(fingerprints, find_close_pairs(fingerprints))
    assert max(map(len, components.values())) > 2

    def get_min_doc_id(fp):
        member_ids = (
            row[0]
            for row, other_fp in zip(rows, fingerprints)
            if other_fp in components[fp]
        )
        return min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )

    return [
        (doc_id, f"{fp:016x}", get_min_doc_id(fp))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


@settings(deadline=None, database=None)
@given(st.text("aAbZÄä \t\n\x0b\x0c\r\x1c\x85\xa0🔧"))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"same " * 140_000) == reference_fingerprint("same same same")


def test_classes_match_brute_force(spark, rows, expected):
    assert sort_rows(simhash_classes(make_df(spark, rows))) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(
    spark, rows, expected
):
    docs = make_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    representatives = {
        row
        for row, (doc_id, _, min_doc_id) in zip(rows, expected)
        if doc_id == min_doc_id
    }
    assert sort_rows(deduplicated.select("doc_id", "text", "row")) == sort_rows(
        [(*row, "row") for row in representatives]
    )


@pytest.mark.parametrize("max_distance, max_bucket", [(2, 40), (3, 1024)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, max_distance, max_bucket
):
    rng = random.Random(2)
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 4)))
        for center in (-5, 1 << 62)
        for _ in range(400)
    }
    fingerprints_df = make_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = connect_fingerprints(fingerprints_df, max_distance, max_bucket).collect()
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []
