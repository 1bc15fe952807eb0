"""Tests that workers release freed memory to the OS after a task."""

from __future__ import annotations

import platform
import resource
from pathlib import Path

import pytest

from fleetgauge.llm.workers import returning_memory


def resident_megabytes():
    return (
        int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize()
        >> 20
    )


@pytest.mark.skipif(platform.libc_ver()[0] != "glibc", reason="needs the GNU C library")
def test_releases_freed_memory_from_fragmented_heap():
    @returning_memory
    def fragment_heap(batches):
        for n_buffers in batches:
            yield [b"x" * size for size in [50_000] * n_buffers][::100]

    baseline_mb = resident_megabytes()
    (retained_buffers,) = fragment_heap(iter([4000]))
    assert len(retained_buffers) == 40 and resident_megabytes() - baseline_mb < 50
