"""Built-in queries, each a function of a Spark session and the directory of input tables.

Queries that persist data also take ``store``, the output directory. It defaults to a new directory
under ``spark.checkpoint.dir``; passing the same one again resumes the job.

The ``sql`` directory holds the DuckDB reference queries that the tests compare results against.
"""

from __future__ import annotations

from importlib import resources

_SQL_FOLDER = resources.files(__name__) / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has reference SQL; approximate and ML queries have no equivalent."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def get_sql_definition(name: str) -> str:
    """Return the DuckDB reference SQL for ``name``, which reads views named after the tables."""
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
