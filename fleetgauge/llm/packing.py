"""Pack documents into training windows, preserving their order.

The documents' tokens form one stream, and a dynamic program chooses where to cut it. A window's
cost is its padding, plus a penalty if it ends inside a document. The best previous cut for each
position is a sliding-window minimum, computed in linear time with a monotonic queue.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import sizes_to_offsets, concat_ranges
from fleetgauge.llm.tokens import (
    Document,
    Vocabulary,
    to_binary_array,
    map_runs,
    batch_documents,
)

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
_ID_TYPE = np.dtype("<u4")
# Packing batch size, measured in windows. Each batch starts a new sequence.
_WINDOWS_PER_BATCH = 2048
_CUTS_PER_WINDOW = 128


@dataclass(frozen=True)
class CutCosts:
    """Penalties for cuts inside a document, in padding tokens; cuts between documents are free.

    Only sentences longer than ``inside_sentence`` can be cut, at intervals of 1/128 of a window.
    """

    between_sentences: int = 16
    inside_sentence: int = 128


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 2048,
    costs: CutCosts = CutCosts(),
    docs_per_run: int = 1024,
) -> DataFrame:
    """Split ``docs`` into pieces and pack them into sequences of at most ``window`` tokens.

    A piece has its ``doc_id`` and that document's ``doc_tokens``, its ``start`` in the document,
    its ``length`` and ``ids`` (unsigned 32-bit, little-endian), and its ``sequence_id`` and
    ``offset`` in that sequence. Sequence ids increase with ``doc_id``, with gaps between runs. The
    cuts are optimal within each run of about ``docs_per_run`` documents.

    A null or empty text yields one piece containing the end token, and long texts span multiple
    pieces. Duplicate rows are each packed, null ids sort first, other columns are ignored, and
    empty input gives an empty result.
    """

    def pack_run(
        run_id: int, documents: Iterator[Document]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = run_id << 32
        for batch in batch_documents(documents, window * _WINDOWS_PER_BATCH):
            doc_offsets = sizes_to_offsets(
                np.array([len(document.ids) for document in batch])
            )
            cuts = find_optimal_cuts(
                *_find_candidate_cuts(batch, doc_offsets, window, costs), window
            )
            yield _build_pieces(batch, doc_offsets, np.array(cuts), next_sequence_id)
            next_sequence_id += len(cuts) - 1

    return map_runs(docs, vocabulary, pack_run, _PIECE_SCHEMA, docs_per_run)


def build_padded_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate :func:`pack` output into ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``.

    ``offsets`` mark where pieces begin, for attention masks. ``ids`` are padded to ``window``,
    unless the token count is a power of two: such sequences can be batched by length unpadded.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padding = F.lit(np.array(pad_id, _ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.rpad(ids, (padded_length * _ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the cuts from 0 to the last position that minimize padding plus penalties.

    ``positions`` must be ascending, with gaps of at most ``window``. Ties go to the later cut.
    """
    # The total token count is fixed, so charging the full window size also minimizes padding.
    # Entries are (cost, position, previous entry), queued in order of increasing cost.
    queue = deque([(0, 0, None)])
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - window:
            queue.popleft()
        cost = queue[0][0] + window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, queue[0]))
    cuts, entry = [], queue[-1]
    while entry:
        _, position, entry = entry
        cuts.append(position)
    return cuts[::-1]


def _find_candidate_cuts(
    batch: list[Document], doc_offsets: np.ndarray, window: int, costs: CutCosts
) -> tuple[list[int], list[int]]:
    sentence_ends = np.concatenate(
        [start + document.sentence_ends for start, document in zip(doc_offsets, batch)]
    )
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_ends]))
    lengths = np.diff(boundaries)
    step = max(1, window // _CUTS_PER_WINDOW)
    cut_counts = np.where(
        lengths > min(window, costs.inside_sentence), (lengths - 1) // step, 0
    )
    mid_sentence_cuts = np.repeat(boundaries[:-1], cut_counts) + step * concat_ranges(
        np.ones_like(lengths), cut_counts
    )

    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[mid_sentence_cuts] = costs.inside_sentence
    penalties[sentence_ends] = costs.between_sentences
    penalties[doc_offsets[1:]] = 0
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _build_pieces(
    batch: list[Document],
    doc_offsets: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    ids = np.concatenate([document.ids for document in batch], dtype=_ID_TYPE)
    return pa.record_batch(
        {
            "doc_id": pa.array(
                [document.doc_id for document in batch], pa.int64()
            ).take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(ids, piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
        }
    )
