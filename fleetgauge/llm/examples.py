"""Size-limited sampling, e.g. of labeled documents for training a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.documents import text_or_empty
from fleetgauge.sources.scratch import materialize


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` string modulo ``n_folds`` is ``fold``."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest hash of the unique ``key``, adding it as ``draw``.

    A hash threshold filters out most rows first, so only a small multiple of ``size`` is sorted.
    """
    fraction = min(1.0, (2 * size + 100) / max(1, df.count()))
    hashed_df = df.withColumn("draw", F.xxhash64(key))
    return (
        hashed_df.where(F.col("draw") <= (fraction - 0.5) * 2.0**64)
        .orderBy("draw")
        .limit(size)
    )


def sample_labeled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize up to ``max_examples`` rows ``(draw, label, text)`` in the shared directory.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and the maximum
    is used if a document has several. ``draw``, a hash of the id, selects and orders the sample.
    Texts are deduplicated by MinHash within each label so that a heavily duplicated document
    can't dominate the sample.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    trigram_hashes = F.transform(
        "words",
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(hash_sample(valid_labels, "doc_id", max_examples)), "doc_id")
        .withColumn("words", F.split("text", " "))
        .groupBy("label", F.array_min(trigram_hashes).alias("min_hash"))
        .agg(F.min(F.struct("draw", "text")).alias("first"))
        .select("first.draw", "label", "first.text")
    )
    return materialize(examples, "examples")
