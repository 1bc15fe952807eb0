"""Incremental loading of a growing table, in arrival order.

A load contains the rows that arrived after the previous load, up to a cutoff. A single scan of the
source stages all new loads in the job's directory; the job's tables then read the deduplicated rows
from there. Retrying a load, changing the cutoffs or resuming after an interruption therefore never
ingests a row twice, and all tables of a job see identical rows.

More rows may still appear with an arrival time equal to the last cutoff. The IDs at that timestamp
are therefore retained, and the next scan includes it again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import time_literal
from fleetgauge.plans.copies import distinct_rows
from fleetgauge.sources.stored_table import StoredTable

ARRIVAL = "received_at"
ARRIVAL_DATE = "received_date"

# Load numbers start at 1. Partition 0 holds the rows that arrived exactly at the last cutoff.
_AT_CUTOFF = "0"


@dataclass(frozen=True)
class Load:
    """Rows to be added to a job's tables, each of which commits them with ``number``."""

    number: int
    rows: DataFrame

    def is_new_to(self, table: StoredTable) -> bool:
        """Return False if ``table`` already committed this load before the job was interrupted."""
        return table.progress is None or table.progress < self.number


def compute_load_cutoffs(df: DataFrame, n_loads: int = 3) -> list[datetime]:
    """Return the upper bounds of ``n_loads`` equal arrival-time ranges; empty for empty input."""
    start, end = df.agg(F.min(ARRIVAL), F.max(ARRIVAL)).first()
    if start is None:
        return []
    return sorted({start + (end - start) * i // n_loads for i in range(1, n_loads + 1)})


def filter_by_arrival(
    df: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return the rows that arrived between ``start`` and ``end``, inclusive.

    Spark doesn't push ``timestamp_ntz`` predicates down to Parquet, so partition large sources by
    ``received_date`` to enable partition pruning.
    """
    if ARRIVAL_DATE in df.columns:
        start_date = start.date() if start else date.min
        df = df.where(F.col(ARRIVAL_DATE).between(str(start_date), str(end.date())))
    df = df.where(F.col(ARRIVAL) <= time_literal(end))
    return df.where(F.col(ARRIVAL) >= time_literal(start)) if start else df


class Loads:
    """Incremental loads of one source. ``schema`` lists the staged columns, ID column first."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._id = schema.split()[0]
        self.staged = StoredTable(
            spark, path, f"{schema}, load bigint", "load", rebalance=False
        )

    @property
    def through(self) -> datetime | None:
        """The latest staged cutoff (high-water mark)."""
        return self.staged.progress and datetime.fromisoformat(
            self.staged.progress["through"]
        )

    @property
    def n_loads(self) -> int:
        """The number of loads so far, including empty ones."""
        return self.staged.progress["n_loads"] if self.staged.progress else 0

    def take(
        self,
        source: DataFrame,
        cutoffs: Iterable[datetime],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Iterator[Load]:
        """Yield any pending loads from an interrupted run, then one load per new cutoff.

        ``transform`` adds columns, row by row, before staging. Each load is deduplicated. It is
        marked complete, and its files are released, when the next one is requested.
        """
        last_cutoff = self.through
        if cutoffs := sorted(
            {ts for ts in cutoffs if not last_cutoff or ts >= last_cutoff}
        ):
            new_df = filter_by_arrival(source, last_cutoff, cutoffs[-1])
            if last_cutoff:
                new_df = new_df.join(
                    self.staged.read([_AT_CUTOFF]), self._id, "left_anti"
                )
            if cutoffs != [last_cutoff] or not new_df.isEmpty():
                self._stage(transform(new_df), cutoffs)
        for partition in sorted(set(self.staged.partitions()) - {_AT_CUTOFF}, key=int):
            with distinct_rows(
                self.staged.read([partition]).drop("load"), self._id
            ) as deduped_df:
                yield Load(int(partition), deduped_df)
            self.staged.drop([partition])

    def _stage(self, df: DataFrame, cutoffs: list[datetime]) -> None:
        n_previous = self.staged.progress["n_loads"] if self.staged.progress else 0
        earlier_cutoffs = F.filter(
            F.array(*map(time_literal, cutoffs)), lambda ts: ts < F.col(ARRIVAL)
        )
        is_at_cutoff = F.col(ARRIVAL) == time_literal(cutoffs[-1])
        load_ids = F.array(
            n_previous + 1 + F.size(earlier_cutoffs),
            F.when(is_at_cutoff, int(_AT_CUTOFF)),
        )
        self.staged.replace(
            df.withColumn("load", F.explode(load_ids)).dropna(subset="load"),
            {"through": cutoffs[-1].isoformat(), "n_loads": n_previous + len(cutoffs)},
            partitions=[] if cutoffs[-1] == self.through else [_AT_CUTOFF],
        )
