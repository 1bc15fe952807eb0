"""Window aggregates over the rows that share a key; see :mod:`fleetgauge.plans.ordered`.

Each scan is associative: a key can be split into slices that are computed independently, and each
slice only needs the partial aggregates of the others.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from enum import Enum, auto

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


class WindowFrame(Enum):
    """Frame bounds within a key, relative to the current row."""

    BEFORE = auto()
    SO_FAR = auto()
    FROM_HERE = auto()
    AFTER = auto()
    WHOLE = auto()

    @property
    def looks_ahead(self) -> bool:
        """Whether the frame extends forward from the current row to the end of the key."""
        return self in (WindowFrame.FROM_HERE, WindowFrame.AFTER)

    def window(self, keys: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
        """Build the window spec for this frame.

        Forward-looking frames use a descending sort: Spark evaluates a growing frame in linear
        time, but a shrinking one in quadratic time.
        """
        frame_ends = {
            WindowFrame.BEFORE: -1,
            WindowFrame.AFTER: -1,
            WindowFrame.WHOLE: Window.unboundedFollowing,
        }
        direction = F.desc if self.looks_ahead else F.asc
        return (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order_cols))
            .rowsBetween(
                Window.unboundedPreceding, frame_ends.get(self, Window.currentRow)
            )
        )


class Scan(ABC):
    """Base class for aggregates over the non-null values in a window frame."""

    def __init__(
        self, value: Column | str, span: WindowFrame = WindowFrame.SO_FAR
    ) -> None:
        self.value = F.col(value) if isinstance(value, str) else value
        self.span = span

    def over(self, keys: Sequence[str], order_cols: Sequence[str]) -> Column:
        """Evaluate the aggregate over a window partitioned by ``keys``."""
        return self.accumulate(self.value, self.span.window(keys, order_cols))

    def carry(self, partial_agg: Column, keys: Sequence[str], slice_col: str) -> Column:
        """Compute a slice's carry-in value from the partial aggregates of its key's slices."""
        exclusive_frames = {
            WindowFrame.SO_FAR: WindowFrame.BEFORE,
            WindowFrame.FROM_HERE: WindowFrame.AFTER,
        }
        span = exclusive_frames.get(self.span, self.span)
        return self.accumulate(partial_agg, span.window(keys, [slice_col]))

    def with_carry(self, slice_result: Column, carry_in: Column) -> Column:
        """Combine the within-slice result with the carry-in to get the result over the key."""
        return (
            carry_in
            if self.span is WindowFrame.WHOLE
            else self.merge(slice_result, carry_in)
        )

    @abstractmethod
    def summary(self, position: Column) -> Column:
        """Return the partial aggregate expression for an entire slice."""

    @abstractmethod
    def accumulate(self, partials: Column, window: WindowSpec) -> Column:
        """Combine the partial results in a window."""

    @staticmethod
    @abstractmethod
    def merge(nearer: Column, further: Column) -> Column:
        """Combine two partial results."""


class Sum(Scan):
    """Sum of the non-null values, or null if there are none."""

    def summary(self, position: Column) -> Column:
        return F.sum(self.value)

    def accumulate(self, partials: Column, window: WindowSpec) -> Column:
        return F.sum(partials).over(window)

    @staticmethod
    def merge(nearer: Column, further: Column) -> Column:
        return F.coalesce(further + nearer, nearer, further)


class Count(Sum):
    """Row count, optionally restricted to rows matching ``condition``."""

    def __init__(
        self, condition: Column | bool = True, span: WindowFrame = WindowFrame.SO_FAR
    ) -> None:
        super().__init__(F.when(F.lit(condition), 1), span)

    def accumulate(self, partials: Column, window: WindowSpec) -> Column:
        return F.coalesce(super().accumulate(partials, window), F.lit(0))


class Max(Scan):
    """Maximum of the non-null values, or null if there are none."""

    def summary(self, position: Column) -> Column:
        return F.max(self.value)

    def accumulate(self, partials: Column, window: WindowSpec) -> Column:
        return F.max(partials).over(window)

    merge = staticmethod(F.greatest)


class Min(Scan):
    """Minimum of the non-null values, or null if there are none."""

    def summary(self, position: Column) -> Column:
        return F.min(self.value)

    def accumulate(self, partials: Column, window: WindowSpec) -> Column:
        return F.min(partials).over(window)

    merge = staticmethod(F.least)


class Nearest(Scan):
    """Non-null value closest to the current row, or null if there is none.

    With ``WindowFrame.WHOLE``, this is the key's last non-null value.
    """

    def summary(self, position: Column) -> Column:
        agg_func = F.min_by if self.span.looks_ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), position))

    def accumulate(self, partials: Column, window: WindowSpec) -> Column:
        return F.last(partials, ignorenulls=True).over(window)

    merge = staticmethod(F.coalesce)


class Previous(Nearest):
    """Struct of the given columns from the previous row (lag); null for a key's first row."""

    def __init__(self, *columns: str) -> None:
        super().__init__(F.struct(*columns), WindowFrame.BEFORE)

    def over(self, keys: Sequence[str], order_cols: Sequence[str]) -> Column:
        return F.lag(self.value).over(Window.partitionBy(*keys).orderBy(*order_cols))


class Next(Nearest):
    """Struct of the given columns from the next row (lead); null for a key's last row."""

    def __init__(self, *columns: str) -> None:
        super().__init__(F.struct(*columns), WindowFrame.AFTER)

    def over(self, keys: Sequence[str], order_cols: Sequence[str]) -> Column:
        return F.lead(self.value).over(Window.partitionBy(*keys).orderBy(*order_cols))


class Moments(Scan):
    """Struct of the count ``n``, ``mean`` and ``squares``; all 0 if there are no values.

    ``squares`` is the sum of squared deviations from the mean, exactly 0 if all values are equal.
    Raw squares are never subtracted, which avoids catastrophic cancellation when the variance is
    small relative to the mean.
    """

    def over(self, keys: Sequence[str], order_cols: Sequence[str]) -> Column:
        window = self.span.window(keys, order_cols)
        return self._from(lambda agg_func: agg_func(self.value).over(window))

    def summary(self, position: Column) -> Column:
        return self._from(lambda agg_func: agg_func(self.value))

    def accumulate(self, partials: Column, window: WindowSpec) -> Column:
        # Center the means on the first one, which every frame of the window includes.
        origin = F.first(
            F.when(partials["n"] > 0, partials["mean"]), ignorenulls=True
        ).over(window)
        delta = F.coalesce(partials["mean"] - origin, F.lit(0.0))
        n = F.sum(partials["n"]).over(window)
        delta_sum = F.sum(partials["n"] * delta).over(window)
        sum_squares = F.sum(partials["squares"] + partials["n"] * delta * delta).over(
            window
        )
        mean_shift = F.try_divide(delta_sum, n)
        return _moments_struct(
            n, origin + mean_shift, sum_squares - delta_sum * mean_shift
        )

    @staticmethod
    def merge(nearer: Column, further: Column) -> Column:
        """Merge two sets of moments with the pairwise update of Chan, Golub and LeVeque (1979)."""
        n = nearer["n"] + further["n"]
        delta = further["mean"] - nearer["mean"]
        mean_shift = delta * F.try_divide(further["n"], n)
        sum_squares = (
            nearer["squares"] + further["squares"] + nearer["n"] * delta * mean_shift
        )
        return _moments_struct(n, nearer["mean"] + mean_shift, sum_squares)

    @staticmethod
    def _from(apply_agg: Callable[[Callable[[Column], Column]], Column]) -> Column:
        n = apply_agg(F.count)
        variance = apply_agg(F.var_pop)
        mean = F.when(variance == 0, apply_agg(F.min)).otherwise(apply_agg(F.avg))
        return _moments_struct(n, mean, variance * n)


def _moments_struct(n: Column, mean: Column, sum_squares: Column) -> Column:
    fields = {"n": n, "mean": mean, "squares": sum_squares}
    return F.struct(
        *(F.coalesce(field, F.lit(0)).alias(name) for name, field in fields.items())
    )
