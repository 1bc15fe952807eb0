"""Learn word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000).

Each word has a fixed, sparse, random *index vector*. Its *context vector* is the sum of its
neighbors' index vectors over all occurrences, so training takes a single pass over the corpus.
Words are hashed to a fixed number of rows, which bounds the table regardless of vocabulary size.
A word has two rows: one for its letters and one for its shape (case, length and punctuation), which
also provides features for out-of-vocabulary words.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetgauge.llm.arrays import mix64, normalize_rows
from fleetgauge.llm.words import TokenizedTexts, chunk_texts

_LETTER_ROWS, _SHAPE_ROWS = 1 << 15, 1 << 12
N_ROWS = _LETTER_ROWS + _SHAPE_ROWS
VECTOR_DIM = 32
POOLED_DIM = 4 * VECTOR_DIM + 2
_NONZEROS = 4
_ROWS_PER_BLOCK = 64
_WORDS_PER_BATCH = 1 << 14


def build_index_vectors() -> np.ndarray:
    """Build each row's index vector: four entries of 1 or -1, determined by the row index."""
    positions, signs = _index_entries()
    vectors = np.zeros((N_ROWS, VECTOR_DIM), np.int64)
    vectors[np.arange(N_ROWS), positions] = signs
    return vectors


def get_word_row_indices(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the letter and shape row indices for each word occurrence."""
    vocabulary = words.vocabulary
    stripped = pc.utf8_trim(vocabulary, string.punctuation)
    word_hashes = TokenizedTexts(
        pc.utf8_lower(stripped), words.codes, words.bounds
    ).hashes()

    lengths = pc.utf8_length(stripped).to_numpy()
    n_punctuation = pc.utf8_length(vocabulary).to_numpy() - lengths
    trailing_punctuation = pc.index_in(
        pc.utf8_slice_codeunits(vocabulary, -1),
        pa.array(list(string.punctuation), vocabulary.type),
    )
    predicates = (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    )
    shape_codes = np.zeros(len(vocabulary), np.uint64)
    for feature in (
        *(
            predicate(stripped).to_numpy(zero_copy_only=False)
            for predicate in predicates
        ),
        np.searchsorted([1, 2, 4, 8, 16, 32], lengths, "right"),
        np.minimum(n_punctuation, 4),
        trailing_punctuation.fill_null(len(string.punctuation)).to_numpy(),
    ):
        shape_codes = shape_codes * np.uint64(64) + feature.astype(np.uint64)
    return (
        (word_hashes % _LETTER_ROWS).astype(np.int32)[words.codes],
        (_LETTER_ROWS + mix64(shape_codes) % _SHAPE_ROWS).astype(np.int32)[words.codes],
    )


def compute_context_vectors(docs: DataFrame) -> np.ndarray:
    """Sum the index vectors of each word's immediate neighbors across all texts.

    The left neighbor's vector is rotated by one position to distinguish it from the right one's.
    Each task computes partial sums, which are merged by block. The sums are exact integers.
    """

    def to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        sums = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
        return pa.record_batch(
            {"block": pa.array(list(blocks), pa.int32()), "sums": sums}
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, (positions, signs) = (
            np.zeros(N_ROWS * VECTOR_DIM, np.int64),
            _index_entries(),
        )
        rotated = (positions + 1) % VECTOR_DIM
        for texts in chunk_texts(batch["text"] for batch in batches):
            words = TokenizedTexts.of(texts)
            has_previous = np.ones(len(words.codes) + 1, bool)
            has_previous[words.bounds] = False
            for rows in get_word_row_indices(words):
                left = rows[has_previous[1:]]
                right = rows[has_previous[:-1]]
                for target, neighbor, entry_positions in (
                    (left, right, positions),
                    (right, left, rotated),
                ):
                    for position, sign in zip(entry_positions, signs):
                        np.add.at(
                            sums,
                            target * VECTOR_DIM + position[neighbor],
                            sign[neighbor],
                        )
        blocks = enumerate(sums.reshape(-1, _ROWS_PER_BLOCK * VECTOR_DIM))
        yield to_record_batch(
            {block_id: block for block_id, block in blocks if block.any()}
        )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = defaultdict(int)
        for batch in batches:
            for block_id, sums in zip(*batch.to_pydict().values()):
                blocks[block_id] += np.frombuffer(sums, np.int64)
        yield to_record_batch(blocks)

    schema = "block int, sums binary"
    partial_sums = docs.select("text").mapInArrow(compute_partial_sums, schema)
    table = np.zeros(
        (N_ROWS // _ROWS_PER_BLOCK, _ROWS_PER_BLOCK * VECTOR_DIM), np.int64
    )
    for block_id, sums in (
        partial_sums.repartition("block").mapInArrow(merge_blocks, schema).collect()
    ):
        table[block_id] = np.frombuffer(sums, np.int64)
    return table.reshape(N_ROWS, VECTOR_DIM)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return the sum of each row's normalized index and context vectors, trained on ``docs``."""
    return (
        normalize_rows(build_index_vectors())
        + normalize_rows(compute_context_vectors(docs))
    ).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool word vectors into one feature row per text; texts without words get zeros.

    The features are the mean word vector, the mean element-wise product of adjacent word vectors
    (which captures word order), the text's log length and its fraction of distinct words.
    """
    words = TokenizedTexts.of(texts)
    row_indices = np.column_stack(get_word_row_indices(words))
    pooled = np.zeros((len(words), POOLED_DIM), np.float32)
    for features, (start, stop) in zip(pooled, pairwise(words.bounds.tolist())):
        if start == stop:
            continue
        for batch_start in range(start, stop, _WORDS_PER_BATCH):
            # Include one extra word to cover the pair that crosses the batch boundary.
            batch_rows = row_indices[
                batch_start : min(stop, batch_start + _WORDS_PER_BATCH + 1)
            ]
            word_vectors = vectors.take(batch_rows, axis=0).reshape(len(batch_rows), -1)
            features[: 2 * VECTOR_DIM] += word_vectors[:_WORDS_PER_BATCH].sum(axis=0)
            features[2 * VECTOR_DIM : -2] += np.einsum(
                "ij,ij->j", word_vectors[1:], word_vectors[:-1]
            )
        features[-1] = 1 + np.count_nonzero(np.diff(np.sort(words.codes[start:stop])))
        features /= stop - start
        features[-2] = np.log1p(stop - start)
    return pooled


def _index_entries() -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of each row's nonzero entries, one per vector segment."""
    hashes = mix64(np.arange(1, _NONZEROS * N_ROWS + 1, dtype=np.uint64)).reshape(
        _NONZEROS, N_ROWS
    )
    segment_size = VECTOR_DIM // _NONZEROS
    positions = (hashes % segment_size).astype(np.int64) + segment_size * np.arange(
        _NONZEROS
    )[:, None]
    return positions, np.where(hashes >> np.uint64(63), 1, -1)
