"""Catalog of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetgauge.queries import (
    alerts,
    fleet,
    ingest,
    learning,
    registry,
    series,
    streams,
    summaries,
)

_MODULES = (ingest, summaries, registry, series, alerts, fleet, streams, learning)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
