"""Score document quality with a small neural network over pooled random-indexing vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import to_list_array
from fleetgauge.llm.examples import sample_labeled_examples
from fleetgauge.llm.network import Network, fit_network
from fleetgauge.llm.random_indexing import (
    POOLED_DIM,
    pool_word_vectors,
    learn_word_vectors,
)
from fleetgauge.llm.words import chunk_texts
from fleetgauge.sources.scratch import release


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier and its broadcast word vectors (under 5 MB for any corpus)."""

    vectors: Broadcast
    network: Network

    def score(self, text: Column | str = "text") -> Column:
        """Return the calibrated probability of label 1, based only on the full text.

        Scoring needs no shuffle and never returns null: null text is scored as an empty string.
        Identical texts get identical scores.
        """

        @F.arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in chunk_texts(batches):
                yield pa.array(
                    self.network.probabilities(
                        pool_word_vectors(texts, self.vectors.value)
                    )
                )

        return quality(text)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Learn word vectors from all ``docs`` and fit the network on ``labels`` ``(doc_id, label)``.

    The network is trained on at most ``max_examples`` deduplicated, labeled documents, excluding
    rows with a null id or label. Other columns are ignored. Unless both classes are present, every
    text scores the smoothed positive rate (0.5 for empty tables).
    """
    vectors = docs.sparkSession.sparkContext.broadcast(learn_word_vectors(docs))

    @F.arrow_udf("array<float>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunk_texts(batches):
            pooled = pool_word_vectors(texts, vectors.value)
            yield to_list_array(pooled.ravel(), np.arange(len(pooled) + 1) * POOLED_DIM)

    examples = sample_labeled_examples(docs, labels, max_examples)
    sample = examples.select(
        "draw", "label", extract_features("text").alias("features")
    ).toArrow()
    release(examples)
    sample = sample.sort_by("draw")
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, POOLED_DIM)
    )
    return QualityModel(vectors, fit_network(features, sample["label"].to_numpy()))
