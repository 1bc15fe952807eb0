"""Scratch space on storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterable
from contextlib import AbstractContextManager, suppress
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.session import is_single_machine, overridden
from fleetgauge.sources.folders import OwnFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_folder_by_result: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()
_unreleased_folders: set[OwnFolder] = set()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a folder of its own below ``spark.checkpoint.dir``."""
    return f"{_get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a new shared scratch folder that is deleted when its ``with`` block exits."""
    return OwnFolder(spark, _get_shared_root(spark), f"{prefix}-")


def materialize(
    rows: DataFrame, prefix: str, replacing: Iterable[DataFrame] = ()
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage of a result that is reused or built iteratively. Unlike a cache, it
    survives executor loss and gives the optimizer accurate size statistics. The files are kept
    until they are released or the process exits. The earlier results in ``replacing`` are released
    as soon as the write completes.
    """
    spark = rows.sparkSession
    folder = temporary_folder(spark, prefix)
    _unreleased_folders.add(folder)
    rows.write.parquet(folder.path, compression="zstd")
    result = spark.read.schema(rows.schema).parquet(folder.path)
    _folder_by_result[result] = folder
    release(*replacing)
    return result


def release(*results: DataFrame) -> None:
    """Delete the files backing results of :func:`materialize`; other DataFrames are ignored."""
    for result in results:
        if folder := _folder_by_result.pop(result, None):
            _unreleased_folders.discard(folder)
            folder.remove()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a query's shuffle files as soon as it finishes.

    Otherwise they accumulate until garbage collection. Use it where every step is materialized.
    """
    return overridden(spark, _SHUFFLE_CLEANUP_SETTINGS)


@atexit.register
def _release_all() -> None:
    # The JVM may already have shut down.
    with suppress(Py4JError, ConnectionError):
        while _unreleased_folders:
            _unreleased_folders.pop().remove()


def _get_shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return f"{root.rstrip('/')}/fleetgauge"
    if not is_single_machine(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return f"file://{_get_local_root().name}"


@functools.cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="fleetgauge-", ignore_cleanup_errors=True)
