"""Tokenize documents and stream their tokens in ``doc_id`` order.

Documents are range-partitioned into *runs* of consecutive ids, which are processed in parallel.
Run boundaries depend only on the ids, so results are independent of the input partitioning.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgauge.llm.arrays import to_list_array, sizes_to_offsets
from fleetgauge.llm.words import TokenizedTexts, chunk_texts
from fleetgauge.llm.workers import returning_memory

# Beyond this limit runs grow in size, not number, which bounds the ids sampled and broadcast.
_MAX_RUNS = 1 << 18
_SAMPLED_IDS_PER_RUN = 8
_MAX_REMEMBERED_WORDS = 700_000
_SENTENCE_END = r"[.!?…。！？][\"'”’»)\]]*\s*$"
# Latin-1 letters, which never combine with each other under Unicode composition.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_ONLY_LETTERS = f"^[{_LETTERS}]+$"
_PROBE_TEXT = 'It\'s  a\n\tSMALL test, 12 34 ( Größe ) ... ? ok!? "yes". no%$ x-ray'
_ENCODED_SCHEMA = "run bigint, doc_id bigint, ids binary, sentence_ends binary"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition in ``tokenizers`` JSON format and its end-of-sequence (EOS) id."""

    definition: str
    end_id: int
    id_type: str

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Vocabulary:
        """Load a tokenizer on the driver; executors do not need a copy of the file."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, "<u2" if max_id < 1 << 16 else "<u4")


class Document(NamedTuple):
    """A document's token ids, including EOS, and the token offsets of its sentence boundaries."""

    run: int
    doc_id: int | None
    ids: np.ndarray
    sentence_ends: np.ndarray


def map_runs(
    docs: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[int, Iterator[Document]], Iterable[pa.RecordBatch]],
    schema: str,
    docs_per_run: int,
) -> DataFrame:
    """Tokenize ``docs`` and call ``func`` with each run's index and its sorted documents.

    Texts are read once and only their tokens are shuffled. Null text is treated as empty and yields
    only the EOS id. Null ``doc_id`` values sort first, and ties are ordered by token ids.
    """
    sc = docs.sparkSession.sparkContext
    end_id = vocabulary.end_id
    id_type = vocabulary.id_type
    sort_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias(
        "place"
    )
    salt = F.xxhash64("text").alias("draw")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", sort_key, salt)
    definition = sc.broadcast(vocabulary.definition)
    run_starts = sc.broadcast(_compute_run_boundaries(docs, docs_per_run))

    @returning_memory
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(definition.value, end_id, id_type))
        for batch in batches:
            sort_keys, sides = batch["place"].to_numpy(), ("left", "right")
            first_run, last_run = (
                np.searchsorted(run_starts.value, sort_keys, side) for side in sides
            )
            runs = first_run + batch["draw"].to_numpy() % (last_run - first_run + 1)
            doc_ids = batch["doc_id"]
            for texts in chunk_texts([batch["text"]]):
                columns = [
                    runs[: len(texts)],
                    doc_ids[: len(texts)],
                    *encoder.encode(texts),
                ]
                runs = runs[len(texts) :]
                doc_ids = doc_ids[len(texts) :]
                yield pa.record_batch(columns, list(Document._fields))

    @returning_memory
    def process_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            Document(
                run, doc_id, np.frombuffer(ids, id_type), np.frombuffer(ends, "<u4")
            )
            for batch in batches
            for run, doc_id, ids, ends in zip(*batch.to_pydict().values())
        )
        for run, run_documents in groupby(documents, attrgetter("run")):
            yield from func(run, run_documents)

    return (
        docs.mapInArrow(encode_batches, _ENCODED_SCHEMA)
        .repartition("run")
        .sortWithinPartitions("run", "doc_id", "ids")
        .mapInArrow(process_runs, schema)
    )


def batch_documents(
    documents: Iterable[Document], min_tokens: int
) -> Iterator[list[Document]]:
    """Yield in-order batches of at least ``min_tokens`` tokens; the last may be smaller."""
    batch, n_tokens = [], 0
    for document in documents:
        batch.append(document)
        n_tokens += len(document.ids)
        if n_tokens >= min_tokens:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each row's bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _compute_run_boundaries(docs: DataFrame, docs_per_run: int) -> np.ndarray:
    """Return the sorted ids at which runs start. A heavily duplicated id starts several runs."""
    stride = max(
        1, max(docs_per_run, docs.count() // _MAX_RUNS) // _SAMPLED_IDS_PER_RUN
    )
    n_samples = F.expr(f"(count + pmod(xxhash64(place), {stride})) DIV {stride}").alias(
        "times"
    )
    sampled = (
        docs.groupBy("place")
        .count()
        .select("place", n_samples)
        .where("times > 0")
        .toArrow()
    )
    ids = np.sort(np.repeat(sampled["place"].to_numpy(), sampled["times"].to_numpy()))
    return ids[_SAMPLED_IDS_PER_RUN::_SAMPLED_IDS_PER_RUN]


class Encoder:
    """Encodes texts as token ids and sentence boundaries.

    Some tokenizers ignore case, drop whitespace and never merge a word with its punctuation. For
    those, a text's ids are the concatenation of its words' ids, so each distinct word is tokenized
    once and cached, which is much faster. A probe text detects this case; other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._id_type = np.dtype(vocabulary.id_type)
        self._forget()
        self._as_model_spells = {
            ord(letter): self._prepared(letter) for letter in _LETTERS
        }
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [_PROBE_TEXT, _LETTERS, *(f"{token} x{token}x." for token in added_tokens)]
        )
        probe_ids = (
            encode(probe)[0] for encode in (self._word_by_word, self._text_by_text)
        )
        self._is_wordwise = np.array_equal(*probe_ids)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids with EOS appended, and its 32-bit sentence end offsets."""
        encode = self._word_by_word if self._is_wordwise else self._text_by_text
        ids, offsets, ends = encode(texts)
        text_indices = np.searchsorted(offsets, ends) - 1
        # Drop boundaries at the end of a text so that EOS stays with the last sentence.
        is_interior = (ends > 0) & (ends < offsets[text_indices + 1])
        ends = ends[is_interior]
        text_indices = text_indices[is_interior]
        return (
            to_binary_array(
                np.insert(ids, offsets[1:], self._end_id),
                offsets + np.arange(len(offsets)),
            ),
            to_binary_array(
                (ends - offsets[text_indices]).astype("<u4"),
                np.searchsorted(ends, offsets),
            ),
        )

    def _word_by_word(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(texts)
        parts = TokenizedTexts.of(_split_trailing_punctuation(words.vocabulary))
        encoded = self._look_up(parts.vocabulary)
        values = encoded.flatten().to_numpy().astype(self._id_type)
        values, part_offsets = parts.expand(
            values, sizes_to_offsets(encoded.value_lengths().to_numpy())
        )
        ids, word_offsets = words.expand(values, part_offsets[parts.bounds])
        ends = word_offsets[1:][_ends_sentence(words.vocabulary)[words.codes]]
        return ids, word_offsets[words.bounds], ends

    def _forget(self) -> None:
        # Store the cache in Arrow arrays, which use a fraction of the memory of a dict.
        self._known = pa.array([], pa.string())
        self._ids_of_known = pa.array([], pa.list_(pa.from_numpy_dtype(self._id_type)))

    def _look_up(self, parts: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``parts``, tokenizing only the cache misses."""
        if len(self._known) > _MAX_REMEMBERED_WORDS:
            self._forget()
        parts = parts.cast(pa.string())
        part_indices = pc.index_in(self._known, parts)
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices.drop_null().to_numpy()] = np.flatnonzero(
            part_indices.is_valid()
        )
        misses = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, misses])
        self._ids_of_known = pa.concat_arrays(
            [self._ids_of_known, self._tokenize(misses)]
        )
        return self._ids_of_known.take(cache_indices)

    def _tokenize(self, parts: pa.Array) -> pa.ListArray:
        alpha_mask = pc.match_substring_regex(parts, _ONLY_LETTERS).to_numpy(
            zero_copy_only=False
        )
        model = self._tokenizer.model
        ids = array(self._id_type.char)
        offsets = array("i", [0])
        for part, is_alpha in zip(
            parts.to_numpy(zero_copy_only=False), alpha_mask.tolist()
        ):
            if is_alpha:
                # Normalization and pre-tokenization dominate runtime; letter-only parts skip both.
                tokens = model.tokenize(part.translate(self._as_model_spells))
                ids.fromlist([token.id for token in tokens])
            else:
                ids.fromlist(self._tokenizer.encode(part, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return to_list_array(np.asarray(ids), np.asarray(offsets))

    def _text_by_text(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, is_end = [], []
        for text in texts.to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            token_texts = [text[start:end] for start, end in encoding.offsets]
            ids.append(encoding.ids)
            is_end.append(_ends_sentence(pa.array(token_texts, pa.string())))
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
        ends = np.flatnonzero(np.concatenate(is_end)) + 1
        return np.fromiter(chain.from_iterable(ids), self._id_type), offsets, ends

    def _prepared(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        parts = (
            pre_tokenizer.pre_tokenize_str(letter)
            if pre_tokenizer
            else [(letter, None)]
        )
        return "".join(part for part, _ in parts)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Lowercase alphabetic words and split off trailing punctuation; leave other words as is."""
    stripped = pc.ascii_rtrim(words, string.punctuation)
    is_alpha = pc.match_substring_regex(stripped, _ONLY_LETTERS)
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    separated = pc.binary_join_element_wise(
        pc.utf8_lower(stripped), punctuation, pa.scalar(" ", words.type)
    )
    return pc.if_else(is_alpha, separated, words)


def _ends_sentence(tokens: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(tokens, _SENTENCE_END).to_numpy(
        zero_copy_only=False
    )
