"""Score documents for toxicity by fuzzy matching against a lexicon of abusive terms.

Levenshtein automata match the terms (:mod:`fleetgauge.llm.lexicon`), and each mention's context
window distinguishes abuse from quotation (:mod:`fleetgauge.llm.mentions`). Labeled documents are
used to learn terms in any language, estimate the confidence in each term and its misspellings, and
fit the weights that map a text's mentions to a probability. Without labels, the defaults are used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import to_list_array, sigmoid
from fleetgauge.llm.examples import sample_labeled_examples
from fleetgauge.llm.lexicon import MAX_TERM_LENGTH, Lexicon
from fleetgauge.llm.mentions import find_mentions, tokenize_with_quotes
from fleetgauge.llm.words import chunk_texts
from fleetgauge.llm.workers import returning_memory
from fleetgauge.sources.scratch import release

# Default seed terms: common English insults.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dimwit",
    "dumbass",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "nitwit",
    "scum",
    "scumbag",
    "stupid",
)
# Allowlist of benign words within edit distance 1 of a seed term.
INNOCENT_WORDS = (
    "aitch",
    "batch",
    "birch",
    "boron",
    "botch",
    "bustard",
    "butch",
    "closer",
    "ditch",
    "fitch",
    "hitch",
    "idiom",
    "itch",
    "laser",
    "loner",
    "looser",
    "lose",
    "loses",
    "lover",
    "lower",
    "mitch",
    "mormon",
    "morn",
    "morton",
    "pitch",
    "poser",
    "titch",
    "witch",
)

# Fraction of texts containing a truly abusive term that are labeled toxic.
_TERM_PRECISION = 0.95
# Prior log-odds that a seed term, or a misspelling of a term, is abusive.
_GIVEN_LOG_ODDS, _MISSPELLING_LOG_ODDS = 40.0, 1.5
# Minimum log-odds for a word to count as a term, and the log-odds at which confidence is 0.5.
_MIN_LOG_ODDS, _HALF_TRUST_LOG_ODDS = -1.5, 5.0
# Weights for the intercept, abuse, addressed abuse and quotations. Text length is not a feature,
# so benign text cannot dilute an abusive passage.
_DEFAULT_WEIGHTS = np.array([-3.5, 5.5, 2.0, 0.0])
_TALLY_COLUMNS = ("form", "abuse", "addressed", "quoted")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, per-term confidence (``trust``) for exact and fuzzy matches, and ``weights``."""

    lexicon: Lexicon
    trust: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, based only on its full content.

        Scoring is deterministic and requires no shuffle. The result is never null: null text is
        scored as an empty string.
        """

        @F.arrow_udf("double")
        @returning_memory
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in chunk_texts(batches):
                counts = _MentionCounts(_count_mentions(texts, self.lexicon))
                features = counts.features(self.trust.ravel()[counts.form])
                yield pa.array(sigmoid(features @ self.weights))

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    terms: Sequence[str] = INSULTS,
    innocent_words: Sequence[str] = INNOCENT_WORDS,
    max_examples: int = 30_000,
    max_learned_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a model from lowercase seed ``terms`` and ``labels`` ``(doc_id, label)``.

    ``innocent_words`` are never matched as misspellings. Training uses at most ``max_examples``
    labeled documents and learns at most ``max_learned_terms`` new terms. Rows with a null id or
    label are skipped, duplicate rows count once, and other columns are ignored. If either class is
    missing (e.g. with empty tables), the model uses the seed terms and default weights.
    """
    seed_priors = dict.fromkeys(innocent_words, -np.inf) | dict.fromkeys(
        terms, _GIVEN_LOG_ODDS
    )
    examples = sample_labeled_examples(docs, labels, max_examples)
    n_examples, toxic_rate = examples.agg(F.count("*"), F.avg("label")).first()
    if toxic_rate in (None, 0, 1):
        release(examples)
        priors = np.array(list(seed_priors.values()))
        return _build_model(
            list(seed_priors),
            _compute_term_confidence(priors, _MISSPELLING_LOG_ODDS),
            _DEFAULT_WEIGHTS,
            seed_priors,
        )

    # Log-likelihood ratios (LLRs) that a clean and a toxic example add to their words' log-odds.
    base_rate = min(toxic_rate, 0.5)
    label_llrs = np.log(
        [(1 - _TERM_PRECISION) / (1 - base_rate), _TERM_PRECISION / base_rate]
    )
    # Lower the prior for larger samples, where more rare words occur in toxic examples by chance.
    candidate_prior = np.log(min(0.01, 3 / n_examples))
    candidates = _find_candidate_terms(
        examples, label_llrs, candidate_prior, max_learned_terms
    )
    priors = dict.fromkeys(candidates, candidate_prior) | seed_priors
    lexicon = Lexicon(sorted(priors, key=priors.get, reverse=True))
    counts, is_toxic = _count_example_mentions(examples, lexicon)
    release(examples)

    entry_llrs = label_llrs[is_toxic[counts.text]]
    log_odds = np.array(
        [(priors[term], _MISSPELLING_LOG_ODDS) for term in lexicon.terms]
    )
    log_odds = log_odds.reshape(-1, 2)
    np.add.at(log_odds.ravel(), counts.form, entry_llrs)
    # Use leave-one-out log-odds to avoid label leakage, so each example is scored like unseen text.
    term, is_misspelled = np.divmod(counts.form, 2)
    loo_log_odds = log_odds[term] - entry_llrs[:, None] * np.eye(2)[is_misspelled]
    loo_confidence = _compute_term_confidence(*loo_log_odds.T)[
        np.arange(len(term)), is_misspelled
    ]
    weights = _fit_weights(counts.features(loo_confidence), is_toxic)
    return _build_model(
        lexicon.terms, _compute_term_confidence(*log_odds.T), weights, seed_priors
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of ``docs`` whose text scores below ``threshold``, keeping all columns."""
    return docs.where(model.score() < threshold)


class _MentionCounts:
    """The output of :func:`_count_mentions` as parallel arrays, one entry per text and form."""

    def __init__(self, counts: pa.ListArray) -> None:
        self._n_texts = len(counts)
        self.text = pc.list_parent_indices(counts).to_numpy()
        self.form, *self._amounts = (
            field.to_numpy() for field in counts.flatten().flatten()
        )

    def features(self, confidence: np.ndarray) -> np.ndarray:
        """Build one confidence-weighted feature row per text, in :data:`_DEFAULT_WEIGHTS` order."""
        totals = (
            np.bincount(self.text, confidence * amount, self._n_texts)
            for amount in self._amounts
        )
        return np.column_stack([np.ones(self._n_texts), *map(np.log1p, totals)])


def _count_mentions(texts: pa.Array, lexicon: Lexicon) -> pa.ListArray:
    """Aggregate each text's mentions by *form*, encoded as ``2 * term_index + is_misspelled``."""
    words = tokenize_with_quotes(texts)
    mentions = find_mentions(words, lexicon)
    n_forms = 2 * len(lexicon.terms) + 1
    keys = mentions.text * n_forms + 2 * mentions.term + mentions.is_misspelled
    keys, group_indices = np.unique(keys, return_inverse=True)
    text_indices, forms = np.divmod(keys, n_forms)
    amounts = (
        mentions.abuse,
        mentions.abuse * mentions.is_addressed,
        1 - mentions.abuse,
    )
    totals = (
        np.bincount(group_indices, amount).astype(np.float64) for amount in amounts
    )
    return to_list_array(
        pa.StructArray.from_arrays([forms, *totals], _TALLY_COLUMNS),
        np.searchsorted(text_indices, np.arange(len(words) + 1)),
    )


def _count_example_mentions(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[_MentionCounts, np.ndarray]:
    @F.arrow_udf(
        "array<struct<form: bigint, abuse: double, addressed: double, quoted: double>>"
    )
    @returning_memory
    def count_mentions_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_count_mentions(texts, lexicon) for texts in chunk_texts(batches))

    sample = examples.select(
        "draw", "label", count_mentions_udf("text").alias("tally")
    ).toArrow()
    sample = sample.sort_by("draw")
    return _MentionCounts(sample["tally"].combine_chunks()), sample["label"].to_numpy()


def _find_candidate_terms(
    examples: DataFrame, label_llrs: np.ndarray, prior: float, limit: int
) -> list[str]:
    """Return the top words that reach the minimum log-odds, ignoring one clean example per word."""

    @returning_memory
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in chunk_texts(
                    [batch["text"].filter(pc.equal(batch["label"], label))]
                ):
                    words = tokenize_with_quotes(texts)
                    vocab_size = len(words.vocabulary)
                    text_indices = np.repeat(
                        np.arange(len(words)), np.diff(words.bounds)
                    )
                    pairs = np.sort(text_indices * vocab_size + words.codes)
                    doc_freqs = np.bincount(
                        pairs[np.diff(pairs, prepend=-1) > 0] % max(1, vocab_size)
                    )
                    columns = [
                        words.vocabulary,
                        doc_freqs * (1 - label),
                        doc_freqs * label,
                    ]
                    yield pa.record_batch(columns, ["word", "n_clean", "n_toxic"])

    clean_llr, toxic_llr = map(float, label_llrs)
    n_clean = F.greatest(F.sum("n_clean") - 1, F.lit(0))
    ranked = (
        examples.mapInArrow(count_words, "word string, n_clean bigint, n_toxic bigint")
        .where(F.length("word").between(2, MAX_TERM_LENGTH))
        .groupBy("word")
        .agg((clean_llr * n_clean + toxic_llr * F.sum("n_toxic")).alias("votes"))
        .where(F.col("votes") >= float(_MIN_LOG_ODDS - prior))
        .orderBy(F.desc("votes"), "word")
    )
    return [row.word for row in ranked.take(limit)]


def _compute_term_confidence(
    term_log_odds: np.ndarray, misspelling_log_odds: np.ndarray | float
) -> np.ndarray:
    """Return each term's confidence, from 0 to 1, for exact and fuzzy matches.

    Confidence grows more slowly than the odds, which a few correlated examples can inflate.
    """
    evidence = np.where(
        term_log_odds >= _MIN_LOG_ODDS, np.logaddexp(0, term_log_odds), 0
    )
    exact_confidence = evidence / (evidence + _HALF_TRUST_LOG_ODDS)
    return np.column_stack(
        [exact_confidence, exact_confidence * sigmoid(misspelling_log_odds)]
    )


def _build_model(
    terms: list[str],
    confidence: np.ndarray,
    weights: np.ndarray,
    seed_priors: dict[str, float],
) -> ToxicityModel:
    # Sort so that edit distance ties resolve to the term with the highest confidence.
    order = np.argsort(-confidence[:, 0], kind="stable")
    selected = [i for i in order if confidence[i, 0] or terms[i] in seed_priors]
    return ToxicityModel(
        Lexicon([terms[i] for i in selected]), confidence[selected], weights
    )


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, L2-regularized toward the defaults."""
    weights = _DEFAULT_WEIGHTS.copy()
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - labels) + weights - _DEFAULT_WEIGHTS
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(features @ step).max() / 2)
    return weights
