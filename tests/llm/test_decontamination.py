"""Test benchmark leak detection against brute-force tiling of every document-item pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import decontamination
from fleetgauge.llm.decontamination import (
    find_benchmark_leaks,
    drop_contaminated,
    flag_contaminated,
)
from fleetgauge.llm.tiling import find_greedy_tiles
from fleetgauge.sources.scratch import materialize
from tests.llm.corpus import make_df, make_random_words, make_random_text, sort_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        longest = (0, 0, 0)
        for i, token in enumerate(item):
            for j in (j for j, text_token in enumerate(text) if text_token == token):
                n = 0
                while (
                    i + n < len(item)
                    and j + n < len(text)
                    and item[i + n] == text[j + n]
                ):
                    n += 1
                longest = max(longest, (i, j, n), key=lambda tile: tile[2])
        i, j, n = longest
        if n < min_match:
            return tiles
        tiles.append(longest)
        item[i : i + n], text[j : j + n] = ["marked in item"] * n, [
            "marked in text"
        ] * n


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@settings(deadline=None, database=None, max_examples=200)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
def test_karp_rabin_tiling_matches_naive_greedy_tiling(item, text, min_match):
    arrays = (np.array(tokens, np.int64) for tokens in (item, text))
    assert find_greedy_tiles(*arrays, min_match) == reference_tiles(
        item, text, min_match
    )


def test_tiling_handles_long_repetitive_input():
    text = np.ones(300_000, np.int64)
    text[::101] = 2
    assert [
        tile.length for tile in find_greedy_tiles(np.ones(250, np.int64), text, 4)
    ] == [100, 100, 50]


def test_leaks_match_brute_force(spark):
    rng = random.Random(1)
    boilerplate = "which of the following is the".split()
    items = [
        boilerplate + make_random_words(rng, rng.randint(2, 24)) for _ in range(10)
    ]
    texts = [
        None,
        "",
        "too short",
        make_random_text(rng, 400) + " " + " ".join(items[0]),
    ]
    for _ in range(80):
        item, chunk_size = rng.choice(items), rng.randint(3, 8)
        chunks = [
            item[start : start + chunk_size]
            for start in range(0, len(item), chunk_size)
        ]
        chunks = rng.sample(chunks, rng.randint(1, len(chunks))) + [
            make_random_words(rng, 9)
        ]
        rng.shuffle(chunks)
        texts.append(
            ", ".join(rng.choice("- \n").join(chunk).upper() for chunk in chunks)
        )
    doc_rows = [*enumerate(texts), (3, texts[3]), (None, " ".join(items[1]))]
    item_rows = [*enumerate(map(" ".join, items)), (50, None), (51, "too short")]
    item_rows += [item_rows[0], (None, item_rows[2][1])]

    expected = []
    for doc_id, text in set(doc_rows):
        for item_id, item in set(item_rows):
            tiles = reference_tiles(tokenize_words(item), tokenize_words(text), 4)
            coverage = sum(length for *_, length in tiles) / max(
                1, len(tokenize_words(item))
            )
            if coverage >= 0.5:
                expected.append((doc_id, item_id, coverage, len(tiles)))
    assert any(n_tiles > 2 for *_, n_tiles in expected)
    leaks = find_benchmark_leaks(
        make_df(spark, doc_rows), make_df(spark, item_rows, BENCHMARK_SCHEMA)
    )
    assert sort_rows(leaks) == sort_rows(expected)


@pytest.fixture
def docs(spark):
    texts = [
        "E f g h! Then: a b c d.",
        "a b c d",
        "a b c x e f g x",
        None,
        "nothing of it",
    ]
    return make_df(
        spark, [*enumerate(texts), (1, "a b c d"), (None, "no id"), (None, "e f g h")]
    )


def test_flags_each_row_with_best_matching_item(spark, docs):
    items = make_df(
        spark, [(7, "a b c d e f g h"), (8, "a b c d i j k l m")], BENCHMARK_SCHEMA
    )
    no_match = (False, 0, 0.0, None)
    half_match = (True, 1, 0.5, 7)
    assert sort_rows(flag_contaminated(docs, items)) == sort_rows(
        [(0, True, 1, 1.0, 7), (1, *half_match), (1, *half_match), (None, *half_match)]
        + [(doc_id, *no_match) for doc_id in (2, 3, 4, None)]
    )


def test_preserves_clean_rows_and_all_columns(spark, docs):
    clean_docs = drop_contaminated(
        docs, make_df(spark, [(7, "a b c d e f g h")], BENCHMARK_SCHEMA)
    )
    assert sort_rows(clean_docs) == sort_rows(
        docs.where("doc_id > 1 OR text = 'no id'")
    )


def test_boilerplate_does_not_inflate_candidate_pairs(spark, monkeypatch):
    def materialize_and_count(rows, purpose, **options):
        materialized = materialize(rows, purpose, **options)
        row_counts[purpose] = materialized.count()
        return materialized

    rng, row_counts = random.Random(2), {}
    monkeypatch.setattr(decontamination, "materialize", materialize_and_count)
    rows = [
        (n, f"which of the following is true {make_random_text(rng, 4)}")
        for n in range(200)
    ]
    find_benchmark_leaks(
        make_df(spark, rows[:100]), make_df(spark, rows[100:], BENCHMARK_SCHEMA)
    )
    assert (row_counts["excerpts"], row_counts["leaks"]) == (100, 0) and row_counts[
        "pairs"
    ] < 10


def test_detects_every_item_in_full_benchmark_dump(spark):
    rng = random.Random(3)
    items = [(item_id, make_random_text(rng, 3)) for item_id in range(3000)]
    dump = make_df(spark, [(1, "\n".join(text for _, text in items[::-1]))])
    leaks = find_benchmark_leaks(dump, make_df(spark, items, BENCHMARK_SCHEMA))
    assert sorted(leaks.collect()) == [(1, item_id, 1.0, 1) for item_id in range(3000)]


def test_empty_input_returns_no_leaks(spark, docs):
    assert sort_rows(
        drop_contaminated(docs, make_df(spark, [], BENCHMARK_SCHEMA))
    ) == sort_rows(docs)
    assert flag_contaminated(
        make_df(spark, []), make_df(spark, [(1, "a b c d")], BENCHMARK_SCHEMA)
    ).isEmpty()
