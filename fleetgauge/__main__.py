"""CLI entry point: ``python -m fleetgauge list`` and ``python -m fleetgauge run JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from fleetgauge.queries.catalog import get_all_queries
from fleetgauge.session import build_session


def main(
    argv: Sequence[str] | None = None,
    queries: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """List the jobs (telemetry jobs by default), or run one and show or write its result."""
    queries = queries or get_all_queries()
    parser = argparse.ArgumentParser(
        prog="fleetgauge", description="Telemetry analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs and what they return")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=queries, metavar="job")
    run_parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    run_parser.add_argument(
        "--out", help="write the result to this new folder instead of showing it"
    )
    run_parser.add_argument(
        "--store", help="folder in which the job keeps its tables or its model"
    )
    run_parser.add_argument(
        "--inbox", help="for a stream, where new files land in a folder per table"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in queries.items():
            print(f"{name:<24} {inspect.getdoc(query)}")
        return

    query = queries[args.job]
    path_kwargs = {
        name: path for name in ("store", "inbox") if (path := getattr(args, name))
    }
    for name in path_kwargs.keys() - inspect.signature(query).parameters.keys():
        parser.error(f"{args.job} takes no --{name}")
    result = query(build_session(), args.data_dir, **path_kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
