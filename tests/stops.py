"""Fault injection for simulating a job crash at a chosen commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from fleetgauge.sources.folders import Folder


@contextmanager
def stopped_at_commit(number: int, after_it: bool = False) -> Iterator[None]:
    """Inject a failure just before or after commit ``number`` and assert that the block raises."""
    original_create_text = Folder.create_text
    commit_counter = count(1)

    def commit_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = next(commit_counter) == number
        if after_it or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise OSError("stopped on purpose")

    with patch.object(Folder, "create_text", commit_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
