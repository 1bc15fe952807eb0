"""Keyed pseudorandom permutation of a range of any size, without a lookup table or a sort."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from fleetgauge.llm.arrays import mix64


class FeistelPermutation:
    """A permutation of ``range(size)`` determined by ``key``. Not cryptographically secure.

    A Feistel network operates on the smallest even bit width that covers the range. Out-of-range
    results are permuted again until they are in range (cycle-walking), which takes fewer than four
    iterations on average.
    """

    def __init__(self, size: int, key: str) -> None:
        self._size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._half_mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._subkeys = np.frombuffer(hashlib.blake2b(key.encode()).digest(), "<u8")

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Apply the permutation to each value."""
        return self._walk(values, lambda bits: self._network(bits, self._subkeys))

    def backward(self, values: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each value."""
        return self._walk(values, lambda bits: self._network(bits, self._subkeys[::-1]))

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        results = np.asarray(values).astype(np.uint64)
        if (results >= self._size).any():
            raise ValueError(f"only numbers from 0 to below {self._size} are permuted")
        pending = np.arange(len(results))
        while len(pending):
            results[pending] = permute(results[pending])
            pending = pending[results[pending] >= self._size]
        return results.astype(np.int64)

    def _network(self, bits: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        left = bits >> self._half_bits
        right = bits & self._half_mask
        for subkey in subkeys:
            left, right = right, left ^ (mix64(right ^ subkey) & self._half_mask)
        # Undo the final swap so that reversing the subkeys inverts the network.
        return (right << self._half_bits) | left
