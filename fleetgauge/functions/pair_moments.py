"""Pairwise Pearson correlation between the rows of two matrices, updated in column batches."""

from __future__ import annotations

import numpy as np

from fleetgauge.functions.vectors import row_chunks


class PairMoments:
    """Running moments for each (left row, right row) pair, over the columns present in both.

    ``n`` counts those columns. A leading axis of size two indexes the left and right sides.
    """

    def __init__(self, min_span: float) -> None:
        self._min_span = min_span
        self.n, self._products = np.zeros((2, 0, 0))
        self._means, self._squares, self._lows, self._highs = np.zeros((4, 2, 0, 0))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add a batch of columns, with NaN for missing values. New rows may follow existing ones.

        Moments are merged using the pairwise update of Chan, Golub and LeVeque (1979).
        """
        self._grow(len(left), len(right))
        n, products, means, squares, mins, maxs = _compute_moments(
            left, right, self._min_span
        )
        deltas = means - self._means
        weight = n / np.maximum(1, self.n + n)
        self._products += products + deltas[0] * deltas[1] * self.n * weight
        self._squares += squares + deltas * deltas * self.n * weight
        self._means += deltas * weight
        self.n += n
        self._lows, self._highs = np.minimum(self._lows, mins), np.maximum(
            self._highs, maxs
        )

    def correlations(self) -> np.ndarray:
        """Return r per pair; NaN if either side spans less than ``min_span`` in shared columns."""
        has_variation = (self._highs - self._lows >= self._min_span).all(axis=0)
        denominator = np.sqrt(
            np.where(has_variation, self._squares.prod(axis=0), np.nan)
        )
        return (self._products / denominator).clip(-1, 1)

    def _grow(self, n_left: int, n_right: int) -> None:
        padding = [
            (0, 0),
            (0, n_left - self.n.shape[0]),
            (0, n_right - self.n.shape[1]),
        ]
        self.n, self._products = np.pad([self.n, self._products], padding)
        self._means, self._squares = np.pad(self._means, padding), np.pad(
            self._squares, padding
        )
        self._lows = np.pad(self._lows, padding, constant_values=np.inf)
        self._highs = np.pad(self._highs, padding, constant_values=-np.inf)


def _compute_moments(
    left: np.ndarray, right: np.ndarray, min_span: float
) -> tuple[np.ndarray, ...]:
    """Compute moments via matrix products. Pairs that clearly vary get infinite min/max bounds."""
    (mask_x, mean_x, x), (mask_y, mean_y, y) = _center_rows(left), _center_rows(right)
    n = mask_x @ mask_y.T
    means = np.stack([x @ mask_y.T, mask_x @ y.T]) / np.maximum(1, n)
    raw_squares = np.stack([(x * x) @ mask_y.T, mask_x @ (y * y).T])
    squares = raw_squares - n * means**2
    products = x @ y.T - n * means[0] * means[1]
    is_low_variance = (squares - 1e-6 * raw_squares < n * min_span**2).any(axis=0)
    means[0] += mean_x[:, None]
    means[1] += mean_y
    maxs = np.where([n > 0, n > 0], np.inf, -np.inf)
    mins = -maxs

    # Recompute pairs with a near-constant side directly to avoid catastrophic cancellation.
    low_variance_pairs = np.argwhere(is_low_variance)
    for chunk in row_chunks(len(low_variance_pairs), 4 * left.shape[1]):
        i, j = low_variance_pairs[chunk].T
        values = np.stack([left[i], right[j]])
        is_shared = np.isfinite(left[i] + right[j])
        means[:, i, j] = values.mean(axis=2, where=is_shared)
        mins[:, i, j] = values.min(axis=2, where=is_shared, initial=np.inf)
        maxs[:, i, j] = values.max(axis=2, where=is_shared, initial=-np.inf)
        deviations = np.where(is_shared, values - means[:, i, j, None], 0)
        squares[:, i, j] = (deviations * deviations).sum(axis=2)
        products[i, j] = deviations.prod(axis=0).sum(axis=1)
    return n, products, means, squares, mins, maxs


def _center_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    is_present = np.isfinite(values).astype(float)
    filled = np.nan_to_num(values)
    row_means = filled.sum(axis=1) / np.maximum(1, is_present.sum(axis=1))
    return is_present, row_means, (filled - row_means[:, None]) * is_present
