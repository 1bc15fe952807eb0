"""Test that packed pieces reconstruct the tokenized documents and that cuts minimize cost."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm import queries
from fleetgauge.llm.packing import (
    CutCosts,
    find_optimal_cuts,
    pack,
    build_padded_sequences,
)
from fleetgauge.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import make_df, make_random_text, sort_rows

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "\xa0",
    "One. Two! \xa0",
    "IT'S e\u0301 \u0301x ΑΣ İ 12.5 a\u2003b\x1cc\x85d \0 🔧 漢字。",
    "<|endoftext|> a<|startoftext|>b.",
    "x" * 3000,
    ". . .",
]


def unpacked(octets, id_type="<u4"):
    return np.frombuffer(octets, id_type).tolist()


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(file):
    vocabulary = Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file), 1
    )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoder = Encoder(vocabulary)
    for texts in (
        EDGE_CASE_TEXTS,
        [""],
        [make_random_text(random.Random(1), 200), *EDGE_CASE_TEXTS[::-1]],
    ):
        ids, _ = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [unpacked(id_bytes, "<u2") for id_bytes in ids.to_pylist()] == expected
    _, sentence_ends = encoder.encode(
        pa.array(["", "one two. three! four five.", "", "six", "a. b"])
    )
    assert list(map(unpacked, sentence_ends.to_pylist())) == [[], [3, 5], [], [], [2]]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("aAsStßÿÉİΣ1 .,'\"!<|>\n\xa0\u0301\u0338=") | st.text())
def test_per_word_encoding_matches_reference_for_any_text(encoder, ids_of, text):
    (id_bytes,), _ = encoder.encode(pa.array([text]))
    assert encoder._is_wordwise and unpacked(id_bytes.as_py(), "<u2") == ids_of(text)


def test_token_ids_are_correct_after_word_cache_eviction(encoder, ids_of, monkeypatch):
    monkeypatch.setattr("fleetgauge.llm.tokens._MAX_REMEMBERED_WORDS", 60)
    rng = random.Random(5)
    sentences = ["", " ", *(make_random_text(rng, 2) for _ in range(12))]
    for texts in (rng.choices(sentences, k=2) for _ in range(40)):
        encoded = encoder.encode(pa.array(texts))[0].to_pylist()
        assert [unpacked(id_bytes, "<u2") for id_bytes in encoded] == list(
            map(ids_of, texts)
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_monotonic_queue_matches_naive_dynamic_programming(steps):
    positions = list(accumulate(step for step, _ in steps))
    penalties = dict(zip(positions, (penalty for _, penalty in steps)))

    def compute_cost(start, end):
        return 10 - (end - start) + penalties[end]

    min_cost = {0: 0}
    for end in positions:
        min_cost[end] = min(
            min_cost[start] + compute_cost(start, end)
            for start in min_cost
            if end - start <= 10
        )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 10
    assert (
        sum(compute_cost(*window) for window in pairwise(cuts))
        == min_cost[positions[-1]]
    )


def test_pieces_reconstruct_documents_in_order_and_fill_sequences(
    spark, vocabulary, ids_of
):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, None, make_random_text(rng, 900), "no end " * 700]
    texts += [make_random_text(rng, rng.randint(1, 30)) for _ in range(80)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[-1], (None, "Without an id.")]
    docs = make_df(spark, rows)
    packed = pack(docs, vocabulary, window=256, docs_per_run=32)
    pieces = sorted(
        packed.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    reconstructed = []
    for piece in pieces:
        if not piece.start:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.start, piece.length) == (
            len(reconstructed[-1][2]),
            len(piece.ids) // 4,
        )
        reconstructed[-1][2].extend(unpacked(piece.ids))
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    assert reconstructed == [
        (doc_id, len(ids_of(text)), ids_of(text)) for doc_id, text in sorted_rows
    ]

    sequence_lengths = []
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) <= 256 and np.mean(sequence_lengths) > 0.9 * 256
    repacked = pack(docs.repartition(5), vocabulary, window=256, docs_per_run=32)
    assert sort_rows(repacked) == sort_rows(pieces)


def test_splits_at_sentence_boundary_only_when_savings_exceed_penalty(
    spark, vocabulary
):
    docs = make_df(spark, [(1, "a b c d e"), (2, "a b c. d e f"), (3, "a b c d e")])

    def get_offsets_and_padding(costs):
        sequences = build_padded_sequences(
            pack(docs, vocabulary, 10, costs), 10, pad_id=7
        )
        rows = sorted(sequences.collect())
        return [(row.offsets, unpacked(row.ids)[row.n_tokens :]) for row in rows]

    assert get_offsets_and_padding(CutCosts(between_sentences=9)) == [
        ([0, 6], []),
        ([0, 4], []),
    ]
    # The second document has eight tokens, a power of two, so it needs no padding.
    assert get_offsets_and_padding(CutCosts(between_sentences=11)) == [
        ([0], [7] * 4),
        ([0], []),
        ([0], [7] * 4),
    ]


def test_rows_with_duplicate_ids_are_distributed_across_runs(spark, vocabulary):
    rows = [([None, 5, n][n % 3], f"text {n}") for n in range(900)]
    pieces = pack(make_df(spark, rows), vocabulary, docs_per_run=32).collect()
    assert (
        len(pieces) == 900
        and max(Counter(row.sequence_id for row in pieces).values()) < 100
    )


def test_packs_entire_sample_corpus_with_little_padding(
    spark, small_sample_dir, ids_of
):
    docs = queries.read_corpus_table(spark, small_sample_dir, "documents").collect()
    token_ids = {doc.doc_id: np.array(ids_of(doc.text), "<u4") for doc in docs}
    pieces = queries.packed_pieces(spark, small_sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert n_tokens > 0.97 * 2048 * len({piece.sequence_id for piece in pieces})


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack(make_df(spark, []), vocabulary).collect() == []
