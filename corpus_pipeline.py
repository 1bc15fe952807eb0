"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema,
and each result is materialized to shared storage before the next stage reads it. Handling of nulls,
duplicate rows and empty tables is documented on the operator that each stage calls; extra columns
pass through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import (
    decontamination,
    packing,
    queries,
    secret_scan,
    simhash,
    toxicity,
)
from fleetgauge.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are treated as non-toxic."""
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.SCORE_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept; null texts stay null."""
    redacted = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    is_redacted = F.col("text").contains(secret_scan.REDACTION_MARKER)
    return redacted.withColumn(
        "n_chars", F.when(is_redacted, text_length).otherwise(F.col("n_chars"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of 2048-token sequences. Null text yields only the EOS id."""
    return packing.pack(docs, queries.load_default_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the ``documents`` table in ``sf_dir``; return the packed segments."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, replacing=[docs])
    return docs
