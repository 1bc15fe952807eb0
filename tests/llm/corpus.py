"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row id id_key text_key fingerprint component_id first count run ids names spans score label "
    "words draw tokens seeds item item_id host recurring node vector weight part n_turns a.b"
).split()


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame from ``rows``, with extra columns to expose name collisions."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [[] for _ in struct_type]
    df = spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(struct_type)), struct_type
    )
    extra_columns = (
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns).coalesce(3)


def make_random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words of two or three syllables."""
    syllables = [consonant + vowel for consonant in "bdfgknprtv" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    ]


def make_random_text(rng: random.Random, n_sentences: int) -> str:
    """Generate sentences of random words."""
    sentences = (
        " ".join(make_random_words(rng, rng.randint(3, 14))) for _ in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def sort_rows(rows: DataFrame | Sequence[tuple]) -> list[tuple]:
    """Return rows as tuples in a null-safe sort order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
