"""Tests for context vectors, pooling and the calibrated quality classifier's held-out accuracy."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.arrays import sigmoid
from fleetgauge.llm.network import fit_temperature, fit_network
from fleetgauge.llm.quality import fit_quality
from fleetgauge.llm.random_indexing import (
    compute_context_vectors,
    build_index_vectors,
    pool_word_vectors,
    get_word_row_indices,
)
from fleetgauge.llm.words import TokenizedTexts
from tests.llm.corpus import LABELS_SCHEMA, make_df, make_random_text


def text_to_rows(text):
    return get_word_row_indices(TokenizedTexts.of(pa.array([text or ""])))


def test_context_vectors_equal_sum_of_neighbor_index_vectors(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "one",
        " A, b! ",
        *(make_random_text(rng, 3) for _ in range(30)),
        "",
        "a b",
        "a b",
    ]
    index_vectors = build_index_vectors()
    expected = np.zeros_like(index_vectors)
    for text in texts:
        for row_indices in text_to_rows(text):
            for left, right in pairwise(row_indices):
                expected[left] += index_vectors[right]
                expected[right] += np.roll(index_vectors[left], 1)
    assert np.array_equal(
        compute_context_vectors(make_df(spark, list(enumerate(texts)))), expected
    )


def test_pooling_includes_all_words_of_long_text():
    text = make_random_text(random.Random(2), 5000)
    vectors = build_index_vectors().astype(np.float32)
    word_vectors = np.hstack(
        [vectors[row_indices] for row_indices in text_to_rows(text)]
    )
    words = text.split()
    count_features = [np.log1p(len(words)), len(set(words)) / len(words)]
    expected = np.r_[
        word_vectors.mean(axis=0),
        (word_vectors[1:] * word_vectors[:-1]).sum(axis=0) / len(word_vectors),
        count_features,
    ]
    empty, pooled = pool_word_vectors(pa.array(["", text]), vectors)
    assert not empty.any() and pooled == pytest.approx(expected, abs=1e-6)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    predicted = (
        fit_network(points[:2000], labels[:2000]).probabilities(points[2000:]) > 0.5
    )
    assert np.mean(predicted == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_edge_case_rows_are_scored_by_text_only(spark):
    rng = random.Random(3)
    rows = [
        (n, make_random_text(rng, 8).replace(" ", " " if n % 2 else "!! "))
        for n in range(120)
    ]
    labels = [(n, n % 2) for n in range(80)] + [
        (None, 1),
        (80, None),
        (1, 1),
        (200, 0),
        (999, 1),
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (None, rows[1][1]),
        rows[1],
        (203, make_random_text(rng, 20_000)),
    ]
    docs = make_df(spark, rows + edge_cases)
    model = fit_quality(docs, make_df(spark, labels, LABELS_SCHEMA))
    scored = docs.select("doc_id", model.score()).collect()
    score_by_id = dict(scored)
    assert len(scored) == len(rows + edge_cases) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert [score_by_id[n] > 0.5 for n in range(80, 120)] == [False, True] * 20
    assert (score_by_id[200], score_by_id[None]) == pytest.approx(
        (score_by_id[201], score_by_id[1])
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert make_df(spark, []).select(model.score()).collect() == []
    assert make_df(spark, [(1, "any text")]).select(model.score()).first()[0] == 0.5


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = queries.read_corpus_table(spark, sample_dir, "labels").toPandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    labels.assign(quality=labels.quality ^ is_held_out.astype("int32")).to_parquet(
        tmp_path / "labels.parquet"
    )
    scores, flipped_label_scores = (
        queries.quality_scores(spark, folder).toPandas()
        for folder in (sample_dir, str(tmp_path))
    )
    assert scores.equals(flipped_label_scores)
    holdout = scores.merge(labels[is_held_out])
    assert (
        holdout.held_out.all() and (holdout.predicted == holdout.quality).mean() > 0.95
    )
