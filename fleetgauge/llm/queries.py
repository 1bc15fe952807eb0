"""Predefined corpus jobs. Each takes a Spark session and a directory containing these tables:

documents      doc_id, text and any additional columns
labels         doc_id, quality, toxic: 0 or 1, for a subset of the documents
benchmark      item_id, text
embeddings     vec_id, embedding, label
pages          page_id, url, html
conversations  conv_id, turn, role, text
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import (
    chat,
    decontamination,
    packing,
    secret_scan,
    simhash,
    site_templates,
)
from fleetgauge.llm.embedding_dedup import find_embedding_duplicates
from fleetgauge.llm.examples import is_in_fold
from fleetgauge.llm.quality import fit_quality
from fleetgauge.llm.shards import write_shards
from fleetgauge.llm.tokens import Vocabulary
from fleetgauge.llm.toxicity import ToxicityModel, fit_toxicity
from fleetgauge.sources.scratch import new_folder

SCORE_THRESHOLD = 0.3
# Holdout folds whose labels are excluded from training, as (fold, number of folds).
_QUALITY_HOLD_OUT = (0, 5)
_TOXICITY_HOLD_OUT = (2, 4)
_TOKENIZER_FILE, _END_ID = "word_bpe_49k.json", 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {_TOKENIZER_FILE}"
        )
    return Vocabulary.from_file(os.path.join(resolved_dir, _TOKENIZER_FILE), _END_ID)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled ``docs`` outside the holdout fold."""
    labels = _read_training_labels(
        docs.sparkSession, data_dir, "toxic", _TOXICITY_HOLD_OUT
    )
    return fit_toxicity(docs, labels)


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document it nearly duplicates."""
    return simhash.simhash_classes(read_corpus_table(spark, data_dir, "documents"))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label and flag which ones to keep."""
    result = find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))
    return result.classes.withColumn("audited_recall", F.lit(round(result.recall, 4)))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return each piece's position."""
    pieces = packing.pack(
        read_corpus_table(spark, data_dir, "documents"), load_default_vocabulary()
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def training_shards(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write binary token shards in shuffled training order, then read back each slot."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = store or new_folder(spark, "shards")
    shards = write_shards(docs, load_default_vocabulary(), output_dir, key="epoch 0")
    stored_slots = (
        shards.read(spark).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return stored_slots.join(shards.index(spark), "slot")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site template boilerplate."""
    texts = site_templates.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_parts")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans and counts by kind.

    An assignment's span runs from its name to the end of its value.
    """

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", *map(span.getField, fields))
        )
        return F.array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        replace(rule, spans_match=rule.kind in base_kinds) for rule in secret_scan.RULES
    ]
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents"), rules
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labeled documents and predict each document's probability of good quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality", _QUALITY_HOLD_OUT)
    )
    return _score_documents(docs, model.score(), _QUALITY_HOLD_OUT)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item and report the item with the highest coverage."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(*tables)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a lexicon expanded from the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _score_documents(
        docs, train_toxicity_model(docs, data_dir).score(), _TOXICITY_HOLD_OUT
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML and include the spans of the assistant's messages."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return chat.format_conversations(turns, chat.chat_ml())


JOBS = (
    page_texts,
    quality_scores,
    toxicity_scores,
    simhash_classes,
    embedding_classes,
    contaminated_documents,
    secret_findings,
    packed_pieces,
    training_shards,
    formatted_conversations,
)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, hold_out: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_in_fold(*hold_out))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _score_documents(
    docs: DataFrame, score: Column, hold_out: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", is_in_fold(*hold_out).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
