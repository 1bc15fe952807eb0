"""Mean and variance over a trailing time window, in linear time regardless of row density.

Spark recomputes a sliding ``RANGE`` frame for every row, which is quadratic for a high-volume
device, and subtracting running sums loses all precision after one huge value. Instead, time is
bucketed into blocks of one period. A row's window is then a suffix of the previous block plus a
prefix of its own: two running aggregates that need no subtraction.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import MICROSECOND, epoch_micros
from fleetgauge.plans.ordered import order_by_key
from fleetgauge.plans.scans import Moments, Nearest, Next, WindowFrame


def with_trailing_moments(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: tuple[str, str],
    value_col: str,
    period: timedelta,
) -> DataFrame:
    """Add a ``trailing`` column with the per-key :class:`Moments` over ``[t - period, t)``.

    ``order_cols`` names the timestamp column ``t`` and an ID column. Rows with the same ID are
    duplicates and are counted once.
    """
    time_col, id_col = order_cols
    period_micros = period // MICROSECOND
    micros = F.col("_micros")
    is_own_block = F.col("_is_own")
    # Emit each row in its own block and, shifted by one period, in the next. Blocks are sorted in
    # reverse time order, so preceding rows are later in the block and following rows are earlier.
    exploded_df = (
        df.withColumn("_micros", epoch_micros(F.col(time_col)))
        .withColumn("_until_end", F.pmod(-micros, period_micros))
        .withColumn("_is_own", F.explode(F.lit([False, True])))
        .withColumn(
            "_end",
            micros
            + F.col("_until_end")
            + F.when(is_own_block, 0).otherwise(period_micros),
        )
    )
    is_last_at_timestamp = ~F.col("_until_end").eqNullSafe(F.col("_next._until_end"))
    return (
        order_by_key(
            exploded_df,
            [*keys, "_end"],
            ["_until_end", "_is_own", id_col],
            distinct=True,
        )
        .scan(
            _old=Moments(F.when(~is_own_block, F.col(value_col))),
            _next=Next("_until_end"),
        )
        .where(is_own_block)
        .scan(_to_come=Moments(value_col, WindowFrame.AFTER))
        .scan(
            _recent=Nearest(
                F.when(is_last_at_timestamp, F.col("_to_come")), WindowFrame.FROM_HERE
            )
        )
        .rows.withColumn("trailing", Moments.merge(F.col("_recent"), F.col("_old")))
        .select(*df.columns, "trailing")
    )
