"""Release unused Python worker memory between tasks.

Spark reuses Python workers, and their allocators retain the peak memory of the largest task.
In a job with several operators, idle workers would otherwise hold memory that active ones need.
"""

from __future__ import annotations

import ctypes
import functools
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

PartitionFunction = Callable[[Iterator], Iterator]


def returning_memory(work: PartitionFunction) -> PartitionFunction:
    """Wrap a partition function to release freed memory to the OS after its last batch."""

    @functools.wraps(work)
    def wrapper(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        # malloc_trim is only available in glibc.
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)

    return wrapper
