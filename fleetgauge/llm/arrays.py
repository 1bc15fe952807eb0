"""Array helpers for the numpy code that runs inside tasks.

A ragged array is a flat array of values and its ``bounds``: row ``i`` holds the values from
``bounds[i]`` up to ``bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive rows of the given sizes: their running total, starting at 0."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the stretches over which all ``keys`` stay the same."""
    changes = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(np.r_[True, changes, len(keys[0]) > 0])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each start, it and the following numbers, as many as its size; all in one array."""
    bounds = sizes_to_offsets(sizes)
    numbers = np.repeat(starts - bounds[:-1], sizes)
    numbers += np.arange(bounds[-1])
    return numbers


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most; a larger row gets its own."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit numbers one to one, by the last step of the SplitMix64 generator."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The probabilities that have these log-odds."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """``matrix`` with each row scaled to length 1; rows of zeros stay as they are."""
    # Scaling by the peak first keeps the squares from overflowing or vanishing.
    peaks = np.abs(matrix).max(axis=-1, keepdims=True)
    scaled = matrix / np.where(peaks > 0, peaks, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=-1, keepdims=True), 1)
