"""Fuzzy matching of possibly misspelled words against a lexicon.

Each word has a Levenshtein automaton, simulated with one bitmask per edit distance (Wu and Manber,
1992). The automaton traverses a trie of the terms, pruning a branch as soon as it has no active
states. Each step is vectorized across all words in a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm.arrays import sizes_to_offsets, concat_ranges

MAX_EDITS = 2
MAX_TERM_LENGTH = 60
NO_TERM = -1
# Leetspeak characters and the letters each one matches at no edit cost.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_MASKS_PER_BATCH = 1 << 18
_ROOT = 0


def allowed_edits(term: str) -> int:
    """Return how many insertions, deletions, substitutions or transpositions ``term`` allows."""
    return min(MAX_EDITS, len(term) // 5)


class Lexicon:
    """An array-backed trie of distinct terms, with each node's children stored contiguously."""

    def __init__(self, terms: Sequence[str]) -> None:
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"terms must have 1 to {MAX_TERM_LENGTH} characters")
        self.terms = list(terms)
        edit_limits = {"": 0}
        for term in terms:
            for prefix in (term[:end] for end in range(len(term) + 1)):
                edit_limits[prefix] = max(
                    edit_limits.get(prefix, 0), allowed_edits(term)
                )
        prefixes = sorted(edit_limits, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [-1, *(node_ids[prefix[:-1]] for prefix in prefixes[1:])], np.int64
        )
        letters = sorted({prefix[-1] for prefix in prefixes[1:]})
        symbol_ids = {letter: symbol for symbol, letter in enumerate(letters)}

        self._n_symbols = len(letters)
        self._widest_level = int(
            np.bincount([len(prefix) for prefix in prefixes]).max()
        )
        self._children = np.searchsorted(parents, np.arange(len(prefixes) + 1))
        self._symbol = np.array(
            [symbol_ids.get(prefix[-1:], len(letters)) for prefix in prefixes]
        )
        self._reach = np.array([edit_limits[prefix] for prefix in prefixes], np.int64)
        self._term = np.full(len(prefixes), NO_TERM)
        self._term[[node_ids[term] for term in terms]] = np.arange(len(terms))
        self._allowed = np.array([allowed_edits(term) for term in terms], np.int64)
        self._longest = max(
            (len(term) + allowed_edits(term) for term in terms), default=0
        )
        # Map each code point to the symbols it can match; len(letters) is the no-match sentinel.
        n_code_points = max(map(ord, [*letters, *LOOKALIKES])) + 2
        self._readings = np.full((3, n_code_points), len(letters), np.int32)
        for char in {*letters, *LOOKALIKES}:
            for variant, letter in enumerate(char + LOOKALIKES.get(char, "")):
                self._readings[variant, ord(char)] = symbol_ids.get(
                    letter, len(letters)
                )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (or :data:`NO_TERM`) and its edit distance.

        Edit cost is independent of position in the word. Ties go to the term that comes first in
        the lexicon.
        """
        term_ids = np.full(len(words), NO_TERM)
        edits = np.zeros(len(words), np.int64)
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        candidates = np.flatnonzero((lengths > 0) & (lengths <= self._longest))
        batch_size = max(
            1, _MASKS_PER_BATCH // max(self._n_symbols + 1, self._widest_level)
        )
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            masks = self._masks(words.take(batch), lengths[batch])
            nearest = self._walk(masks, lengths[batch].astype(np.uint64))
            n_edits, term_id = np.divmod(nearest, len(self.terms))
            is_match = n_edits <= MAX_EDITS
            term_ids[batch[is_match]], edits[batch[is_match]] = (
                term_id[is_match],
                n_edits[is_match],
            )
        return term_ids, edits

    def _masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build a bitmask per word and symbol, with bit ``i`` set if character ``i`` matches."""
        joined_words = "".join(words.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4")
        word_indices = np.repeat(np.arange(len(words)), lengths)
        positions = (
            np.arange(len(code_points)) - sizes_to_offsets(lengths)[word_indices]
        )
        bits = np.uint64(2) << positions.astype(np.uint64)
        masks = np.zeros((len(words), self._n_symbols + 1), np.uint64)
        for symbols in self._readings.take(code_points, axis=1, mode="clip"):
            np.add.at(masks.ravel(), word_indices * masks.shape[1] + symbols, bits)
        return masks

    def _walk(self, masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each word's best match, encoded as ``edits * len(terms) + term``.

        Bit ``i`` of ``states[e]`` is set if ``e`` edits turn the word's first ``i`` characters into
        the node's prefix. ``transpositions[e]`` tracks transpositions whose first half has matched.
        """
        one = np.uint64(1)
        nearest = np.full(len(masks), (MAX_EDITS + 1) * len(self.terms))
        word = np.arange(len(masks))
        node = np.full(len(masks), _ROOT)
        initial_states = np.array(
            [(2 << edits) - 1 for edits in range(MAX_EDITS + 1)], np.uint64
        )
        states = np.repeat(initial_states[:, None], len(word), axis=1)
        transpositions = np.zeros_like(states[1:])
        while len(word):
            terminals = np.flatnonzero(self._term[node] != NO_TERM)
            term = self._term[node[terminals]]
            accepts = states[:, terminals] >> lengths[word[terminals]] & one
            edits = MAX_EDITS + 1 - accepts.sum(axis=0).astype(np.int64)
            is_match = edits <= self._allowed[term]
            np.minimum.at(
                nearest,
                word[terminals[is_match]],
                (edits * len(self.terms) + term)[is_match],
            )

            length_mask = (np.uint64(2) << lengths[word]) - one
            is_active = (
                states[self._reach[node], np.arange(len(word))] & length_mask
            ) != 0
            n_children = (self._children[node + 1] - self._children[node]) * is_active
            parent = np.repeat(np.arange(len(word)), n_children)
            word = word[parent]
            node = concat_ranges(self._children[node], n_children)
            mask = masks[word, self._symbol[node]]
            prev_states = states.take(parent, axis=1)
            shifted = prev_states << one
            states = shifted & mask
            for edits, pending in enumerate(transpositions):
                transposed = pending[parent] & (mask << one)
                edited = prev_states[edits] | shifted[edits] | (states[edits] << one)
                states[edits + 1] |= edited | transposed
            transpositions = (shifted[:-1] << one) & mask
        return nearest
