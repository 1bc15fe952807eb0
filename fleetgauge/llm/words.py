"""Dictionary-encode the words in a chunk of texts, so each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetgauge.llm.arrays import sizes_to_offsets, concat_ranges, slices_by_size

_CHUNK_BYTES = 4 << 20


def chunk_texts(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield chunks of a few megabytes without splitting any text. Nulls become empty strings."""
    for texts in batches:
        texts = texts.fill_null("")
        for chunk_slice in slices_by_size(
            pc.binary_length(texts).to_numpy(), _CHUNK_BYTES
        ):
            yield texts[chunk_slice]


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split ``texts`` on ASCII whitespace."""
        return cls._from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def _from_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        words = word_lists.flatten()
        offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        if not is_nonempty.all():
            words = words.filter(is_nonempty)
            offsets -= np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def refined(self, split: Callable[[pa.Array], pa.ListArray]) -> TokenizedTexts:
        """Replace each word with the non-empty parts returned by ``split``."""
        parts = self._from_lists(split(self.vocabulary))
        codes, word_offsets = self.expand(parts.codes, parts.bounds)
        return TokenizedTexts(parts.vocabulary, codes, word_offsets[self.bounds])

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand a ragged array from one row per distinct word to one row per occurrence."""
        sizes = np.diff(offsets)[self.codes]
        return values[concat_ranges(offsets[self.codes], sizes)], sizes_to_offsets(
            sizes
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each distinct word."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given position in ``codes``."""
        return np.searchsorted(self.bounds, positions, "right") - 1
