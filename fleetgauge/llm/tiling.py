"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on hashed tokens."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fleetgauge.llm.arrays import sizes_to_offsets

# The base must be odd to be invertible modulo 2**64, where unsigned arithmetic wraps around.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class Tile(NamedTuple):
    """A span of ``length`` tokens that occurs in both the item and the text."""

    item_start: int
    text_start: int
    length: int


def find_greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest match among unmarked tokens, down to length ``min_match``.

    Tiles never overlap in either sequence but may appear in any order. Ties are broken by earliest
    position in the item, then in the text. Runtime is nearly linear per distinct tile length, even
    if both sequences repeat a single token.
    """
    sequences, tiles = (_HashedSequence(item), _HashedSequence(text)), []

    def has_match(length: int) -> bool:
        return np.isin(
            sequences[1].windows(length)[1], sequences[0].windows(length)[1]
        ).any()

    high = min(len(item), len(text))
    while high >= min_match and has_match(min_match):
        # The whole item usually matches, so try the upper bound before the binary search.
        low = high if has_match(high) else min_match
        while low < high:
            mid = (low + high + 1) // 2
            low, high = (mid, high) if has_match(mid) else (low, mid - 1)
        tiles += _mark_matches(*sequences, high)
        high = min(high - 1, len(item) - sum(tile.length for tile in tiles))
    return tiles


class _HashedSequence:
    """Tokens with a mask of marked positions and prefix sums for constant-time window hashes."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.is_marked = np.zeros(len(tokens), bool)
        powers, self._inverse_powers = (
            np.full(len(tokens), base, np.uint64).cumprod()
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens.view(np.uint64) * powers, out=self._sums[1:])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and Karp-Rabin hashes of all windows of ``length`` unmarked tokens."""
        n_marked = sizes_to_offsets(self.is_marked)
        starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
        sums = self._sums[starts + length] - self._sums[starts]
        return starts, sums * self._inverse_powers[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is unmarked.

        Checking the endpoints is enough because no existing tile is shorter than the window.
        """
        return not (self.is_marked[start] or self.is_marked[start + length - 1])


def _mark_matches(
    item: _HashedSequence, text: _HashedSequence, length: int
) -> Iterator[Tile]:
    (item_starts, item_hashes), (text_starts, text_hashes) = item.windows(
        length
    ), text.windows(length)
    is_shared = np.isin(text_hashes, item_hashes)
    starts_by_hash: dict[int, list[int]] = {}
    for start, window_hash in zip(
        text_starts[is_shared][::-1].tolist(), text_hashes[is_shared][::-1].tolist()
    ):
        starts_by_hash.setdefault(window_hash, []).append(start)
    for item_start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        candidates = (
            starts_by_hash.get(window_hash, [])
            if item.is_free(item_start, length)
            else []
        )
        while candidates and not text.is_free(candidates[-1], length):
            candidates.pop()
        item_span = slice(item_start, item_start + length)
        for start in reversed(candidates):
            text_span = slice(start, start + length)
            if text.is_free(start, length) and np.array_equal(
                item.tokens[item_span], text.tokens[text_span]
            ):
                item.is_marked[item_span] = text.is_marked[text_span] = True
                yield Tile(item_start, start, length)
                break
