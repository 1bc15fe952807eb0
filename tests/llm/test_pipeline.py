"""Test that packed sequences reflect every pipeline stage. All text and credentials are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import make_df, make_random_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, data_dir, texts, items):
    docs = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in texts
    ]
    make_df(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    make_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.usefixtures("either_plan")
def test_drops_or_redacts_dirty_documents_and_keeps_clean_ones(
    spark, tmp_path, ids_of, monkeypatch
):
    def spy_on_stage(stage):
        def wrapper(spark, docs, data_dir):
            input_stats.append(
                (docs.dtypes, docs.where("n_chars != length(text)").count())
            )
            return stage(spark, docs, data_dir)

        return wrapper

    input_stats, rng = [], random.Random(1)
    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    clean_docs = {doc_id: make_random_text(rng, 12) for doc_id in range(20)}
    clean_docs |= {
        20: make_random_text(rng, 3000),
        21: None,
        None: make_random_text(rng, 3),
    }
    question = make_random_text(rng, 2)
    answer = make_random_text(rng, 2)
    dirty_docs = [
        (30, f"{make_random_text(rng, 9)} You stupid m0ron."),
        (31, clean_docs[3].upper()),
        (32, f"{clean_docs[20]} Indeed."),
        (33, ""),
        (34, f"{answer} {make_random_text(rng, 9)} {question}"),
        (35, "Set password = 'hunter22' first."),
        (5, clean_docs[5]),
    ]
    items = [(1, f"{question} {answer}")]
    data_dir = write_tables(spark, tmp_path, [*clean_docs.items(), *dirty_docs], items)

    reconstructed = defaultdict(list)
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        reconstructed[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected_docs = clean_docs | {35: "Set password = '[REDACTED]' first."}
    assert reconstructed == {
        doc_id: ids_of(text) for doc_id, text in expected_docs.items()
    }
    assert input_stats == [(input_stats[0][0], 0)] * 5


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
