"""An inverted index from trigrams to documents, built and searched with SQL functions alone.

A trigram's postings are bitmaps, one for each block of 64 consecutive ids. However common the
trigram is, no row is large, and postings are intersected by bitwise operations within a block.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.trigram_query import AllOf, Query, trigrams_in


def indexed_id() -> Column:
    """The id that a row is indexed under. Rows that share one are candidates together."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0))


def build_index(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """The postings ``(trigram, block, bitmap)`` of the bytes of all lower-cased texts.

    Index all trigrams to serve any later search, or ``only`` those that known queries ask about.
    """
    texts = docs.select(
        indexed_id().alias("id"), F.lower("text").cast("binary").alias("octets")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.length("octets") - 2, F.lit(1)))
    # Bytes are found by their offset, while characters would be counted from the text's start.
    trigrams = texts.select("*", F.explode(starts).alias("start")).selectExpr(
        "string(substring(octets, start, 3)) AS trigram", "id"
    )
    is_wanted = (
        F.octet_length("trigram") == 3 if only is None else F.col("trigram").isin(*only)
    )
    return (
        trigrams.where(is_wanted)
        .groupBy("trigram", F.shiftright("id", 6).alias("block"))
        .agg(F.expr("bit_or(shiftleft(1L, int(id & 63))) AS bitmap"))
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Each ``id`` that satisfies any of ``queries``, with the ``names`` of those that it does.

    Every query must ask for some trigram.
    """
    wanted = sorted(set().union(*map(trigrams_in, queries.values())))
    bitmaps = F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap")))
    hits = [
        F.struct(
            F.lit(name).alias("name"),
            _evaluate(query, F.col("bitmaps")).alias("bitmap"),
        )
        for name, query in queries.items()
    ]
    names = F.filter("hits", lambda hit: F.getbit(hit["bitmap"], F.col("bit")) == 1)[
        "name"
    ]
    return (
        index.where(F.col("trigram").isin(wanted))
        .groupBy("block")
        .agg(bitmaps.alias("bitmaps"))
        .select(
            "block",
            F.filter(F.array(*hits), lambda hit: hit["bitmap"] != 0).alias("hits"),
        )
        .withColumn(
            "bit",
            F.explode(F.when(F.size("hits") > 0, F.sequence(F.lit(0), F.lit(63)))),
        )
        .select(
            (F.shiftleft("block", 6) + F.col("bit")).alias("id"), names.alias("names")
        )
        .where(F.size("names") > 0)
    )


def _evaluate(query: Query, bitmaps: Column) -> Column:
    if isinstance(query, str):
        return F.coalesce(bitmaps[query], F.lit(0))
    parts = (_evaluate(part, bitmaps) for part in query.parts)
    if isinstance(query, AllOf):
        return reduce(lambda left, right: left.bitwiseAND(right), parts)
    return reduce(lambda left, right: left.bitwiseOR(right), parts)
