"""Incrementally updated tables that stay consistent if a job is interrupted.

Spark writes each update to a new folder. A small commit file then records the active folders and
the job's progress, so data and progress are updated atomically::

    data/write=3f2a.../reading_date=2024-03-18/part-....parquet
    commits/1.json

Nothing is overwritten. Unreferenced folders are deleted if the current process wrote them;
:meth:`StoredTable.unused_folders` lists those from earlier runs for their owner to clean up.
A table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.plans.sizing import bounded_tasks, rebalance_for_write
from fleetgauge.sources.folders import Folder, OwnFolder
from fleetgauge.sources.scratch import materialize, release
from fleetgauge.sources.tables import create_empty_df

_UNPARTITIONED = ""
_MAX_SMALL_FOLDERS = 8
_LARGE_FOLDER_BYTES = 1 << 30

# Per table, maps each folder that this process wrote and hasn't deleted to the write that made it.
_written: dict[str, dict[str, OwnFolder]] = defaultdict(dict)


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    progress: Any = None
    partition_of_folder: dict[str, str] = field(default_factory=dict)


class StoredTable:
    """A snapshot of a table when it was opened, plus the changes made through this instance.

    Partitions are named by their value as a string, such as ``"2024-03-18"``. ``progress`` is any
    JSON value that a job uses to track what it has committed. With ``rebalance``, a shuffle before
    each write produces one file per small partition and spreads large ones over many tasks.
    With ``tidy``, each commit deletes the folders that it leaves unreferenced.

    A partition's small folders are compacted as appends accumulate. ``condense`` can pre-aggregate
    rows during compaction, provided that the table's readers apply the same aggregation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        rebalance: bool = True,
        tidy: bool = True,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._data = f"{path}/data"
        self._schema = schema
        self._partition_by = partition_by
        self._rebalance = rebalance
        self._tidy = tidy
        self._condense = condense
        self._columns = StructType.fromDDL(schema).names
        self._commits = Folder(spark, f"{path}/commits")
        self._current = self._last_commit()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._current.version

    @property
    def progress(self) -> Any:
        """The progress recorded by the last commit; ``None`` for a new table."""
        return self._current.progress

    def partitions(self) -> list[str]:
        """List the non-empty partitions."""
        return sorted(set(self._current.partition_of_folder.values()))

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the active folder paths, optionally limited to ``partitions``."""
        return [f"{self._data}/{folder}" for folder in self._folders_in(partitions)]

    def unused_folders(self) -> list[str]:
        """List paths of replaced, dropped and uncommitted data. Call while no job is writing."""
        return [
            f"{self._data}/{folder}"
            for write_name in Folder(self._spark, self._data).names()
            for folder in self._folders_of(write_name)
            if folder not in self._current.partition_of_folder
        ]

    def remove_unused(self) -> None:
        """Delete unreferenced folders written by this process. Only the writer should call this."""
        owned = _written[self._data]
        active = self._last_commit().partition_of_folder
        active_writes = {
            write_dir for folder, write_dir in owned.items() if folder in active
        }
        for folder in owned.keys() - active.keys():
            write_dir = owned[folder]
            write_dir.remove(
                folder.partition("/")[2] if write_dir in active_writes else None
            )
            del owned[folder]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``."""
        return self._read(self._folders_in(partitions))

    def append(
        self,
        rows: DataFrame,
        progress: Any,
        staged: bool = False,
        replacing: Collection[str] = (),
    ) -> None:
        """Append ``rows`` and drop the existing rows of the partitions in ``replacing``.

        Set ``staged`` if the rows are cheap to re-read. They are then counted first, and large
        partitions whose rows are already co-located are written without a shuffle.
        """
        added = self._write(rows, staged)
        self._commit(added, self._folders_in(replacing), progress)
        n_folders = Counter(self._current.partition_of_folder.values())
        fragmented = (
            name for name in set(added.values()) if n_folders[name] > _MAX_SMALL_FOLDERS
        )
        self._rewrite(
            [folder for name in fragmented for folder in self._worth_merging(name)]
        )

    def replace(
        self,
        rows: DataFrame,
        progress: Any = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Replace the whole table, or the given partitions, with ``rows``."""
        self._commit(self._write(rows), self._folders_in(partitions), progress)

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], progress: Any
    ) -> None:
        """Upsert ``rows`` by applying ``combine`` to the old and new rows of affected partitions.

        Other partitions are neither read nor written.
        """
        with self._touching(rows) as (rows, affected):
            self.replace(
                combine(self.read(affected).unionByName(rows)), progress, affected
            )

    def append_unseen(self, rows: DataFrame, key: Sequence[str], progress: Any) -> None:
        """Append the ``rows`` whose ``key`` doesn't already exist in their partition."""
        with self._touching(rows) as (rows, affected):
            self.append(
                rows.join(self.read(affected), list(key), "left_anti"), progress
            )

    def drop(self, partitions: Collection[str]) -> None:
        """Drop the given partitions from the table."""
        self._commit({}, self._folders_in(partitions), self.progress)

    def compact(self, partitions: Collection[str] | None = None) -> None:
        """Rewrite all partitions, or those given, as one folder each without changing the data."""
        self._rewrite(self._folders_in(partitions))

    def _folders_in(self, partitions: Collection[str] | None) -> list[str]:
        folders = self._current.partition_of_folder.items()
        return [
            folder
            for folder, name in folders
            if partitions is None or name in partitions
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.option("basePath", self._data)
        paths = [f"{self._data}/{folder}" for folder in folders]
        return reader.load(paths, "parquet", f"{self._schema}, write string").select(
            *self._columns
        )

    def _rewrite(self, folders: Sequence[str]) -> None:
        if folders:
            rows = self._read(folders)
            rows = self._condense(rows) if self._condense else rows
            self._commit(self._write(rows), folders, self.progress)

    def _worth_merging(self, partition: str) -> list[str]:
        """Select folders for size-tiered compaction.

        Takes the smallest folders, up to the largest one that is at most twice the combined size
        of all smaller ones. A row is only rewritten into a folder at least 1.5 times as large,
        which limits write amplification.
        """
        sizes = sorted(
            (Folder(self._spark, f"{self._data}/{folder}").size(), folder)
            for folder in self._folders_in([partition])
        )
        if not self._condense:
            sizes = [
                (size, folder) for size, folder in sizes if size < _LARGE_FOLDER_BYTES
            ]
        running_totals = accumulate(size for size, _ in sizes)
        is_eligible = [
            3 * size <= 2 * total for (size, _), total in zip(sizes, running_totals)
        ]
        n_to_merge = max(
            (i for i, eligible in enumerate(is_eligible, 1) if eligible), default=0
        )
        return [folder for _, folder in sizes[:n_to_merge]]

    @contextmanager
    def _touching(self, rows: DataFrame) -> Iterator[tuple[DataFrame, Collection[str]]]:
        """Yield ``rows``, computed only once, and the partitions that they affect."""
        if not self._partition_by or not self.partitions():
            yield rows, self.partitions()
            return
        rows = materialize(rows, "update")
        partitions_df = rows.select(rows[self._partition_by].cast("string")).distinct()
        yield rows, {name for (name,) in partitions_df.collect()}
        release(rows)

    def _write(self, rows: DataFrame, staged: bool = False) -> dict[str, str]:
        write_dir = OwnFolder(self._spark, self._data, "write=")
        owned = _written[self._data]
        owned[write_dir.name] = write_dir
        rows = rows.select(*self._columns)
        with bounded_tasks(rows):
            if (key := self._partition_by) and self._rebalance:
                rows = (
                    rebalance_for_write(rows, key)
                    if staged
                    else rows.hint("rebalance", key)
                )
            rows.write.parquet(
                write_dir.path, partitionBy=self._partition_by, compression="zstd"
            )
        folders = self._folders_of(write_dir.name)
        del owned[write_dir.name]
        # An empty write has no partitions, so its whole directory is unreferenced.
        owned.update(dict.fromkeys(folders or [write_dir.name], write_dir))
        return folders

    def _folders_of(self, write_name: str) -> dict[str, str]:
        if not self._partition_by:
            return {write_name: _UNPARTITIONED}
        names = Folder(self._spark, f"{self._data}/{write_name}").names()
        return {f"{write_name}/{name}": name.partition("=")[2] for name in names}

    def _commit(
        self, added: dict[str, str], removed: Collection[str], progress: Any
    ) -> None:
        removed = set(removed)
        active = self._current.partition_of_folder.items()
        retained = {
            folder: partition for folder, partition in active if folder not in removed
        }
        commit = _Commit(self.version + 1, progress, retained | added)
        self._commits.create_text(f"{commit.version}.json", json.dumps(asdict(commit)))
        self._current = commit
        if self._tidy:
            self.remove_unused()

    def _last_commit(self) -> _Commit:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        version, step = 0, 1
        while step:
            if self._commits.has(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return _Commit()
        return _Commit(**json.loads(self._commits.read_text(f"{version}.json")))
