"""Row keys and key-based filtering for document tables ``(doc_id, text, ...)``.

Filtering decisions are made on small key tables, which are then joined back to the documents. The
key covers both the id and the text, so rows with a null id are still evaluated individually, and
duplicate rows get the same decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.joins import lookup_join

ROW_KEY = ("id_key", "text_key")


def text_or_empty(column_name: str = "text") -> Column:
    """Return the given column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column_name), F.lit(""))


def row_key() -> list[Column]:
    """Return the non-null column expressions for :data:`ROW_KEY`."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id_key"),
        F.xxhash64("doc_id", text_or_empty()).alias("text_key"),
    ]


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``keys``, preserving all columns."""
    return _join_on_row_key(docs, keys, "left_anti").select("row.*")


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each key in ``keys``, preserving all columns."""
    return (
        _join_on_row_key(docs, keys, "left_semi")
        .dropDuplicates(list(ROW_KEY))
        .select("row.*")
    )


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    # Nest the original columns in a struct to avoid name collisions with the join key.
    keyed_docs = docs.select(*row_key(), F.struct("*").alias("row"))
    return lookup_join(keyed_docs, keys.select(*ROW_KEY), *ROW_KEY, how=how)
