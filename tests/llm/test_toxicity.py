"""Tests for toxicity scoring: fuzzy matching, quotation handling and learning terms from labels.

All abusive texts in this module are synthetic test data.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.lexicon import NO_TERM, Lexicon, allowed_edits
from fleetgauge.llm.mentions import find_mentions, tokenize_with_quotes
from fleetgauge.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.corpus import LABELS_SCHEMA, make_df, make_random_text, sort_rows


def edit_distance(a, b):
    distances = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1)}
    for i, j in sorted(distances):
        if i and j:
            substitution_cost = distances[i - 1, j - 1] + (a[i - 1] != b[j - 1])
            distances[i, j] = min(
                distances[i - 1, j] + 1, distances[i, j - 1] + 1, substitution_cost
            )
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                distances[i, j] = min(distances[i, j], distances[i - 2, j - 2] + 1)
    return distances[len(a), len(b)]


def score_texts(spark, model, texts):
    docs = make_df(spark, list(enumerate(texts)))
    return [
        score for _, score in sorted(docs.select("doc_id", model.score()).collect())
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=13), unique=True, max_size=8),
    st.randoms(),
)
def test_lexicon_automata_match_brute_force(terms, rng):
    words = ["", "z", "a" * 70]
    for term in terms * 4:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(term) + 1)
            replacement = rng.choice(["", "a", "zb", term[pos : pos + 2][::-1]])
            term = term[:pos] + replacement + term[pos + rng.randint(0, 2) :]
        words.append(term)
    for word, *actual in zip(words, *Lexicon(terms).match(pa.array(words))):
        candidates = [
            (edits, term_index)
            for term_index, term in enumerate(terms)
            if (edits := edit_distance(word, term)) <= allowed_edits(term)
        ]
        assert tuple(actual[::-1]) == min(candidates, default=(0, NO_TERM))


def test_lookalike_characters_do_not_count_as_edits():
    terms, edits = Lexicon(["idiot", "scum"]).match(
        pa.array(["1d10t", "$cum", "id*ot", "scam"])
    )
    assert (list(terms), list(edits)) == ([0, 1, 0, NO_TERM], [0, 0, 1, 0])


@pytest.mark.parametrize(
    "text, n_mentions",
    [
        ("IIIDIOOOOOT!!!", 1),
        ("scuuuuum", 1),
        ("an i.d.i.o.t. and (s-c-u-m)", 2),
        ("1_d_1_0_t", 1),
        ("idi" + "o" * 100_000 + "t", 1),
        ("soooo good, www.example.org, a.s.a.p. 10.0.0.1 i.d.", 0),
    ],
    ids=lambda value: str(value)[:20],
)
def test_detects_terms_with_repeated_or_separated_letters(text, n_mentions):
    mentions = find_mentions(
        tokenize_with_quotes(pa.array([text])), Lexicon(["idiot", "scum"])
    )
    assert len(mentions.term) == n_mentions


def test_mention_context_window_stops_at_document_boundary():
    texts = ['He said "', "idiot", '" you', "a 'real idiot', she"]
    texts += ['You "fool", idiot "x"', "'idiot"]
    mentions = find_mentions(tokenize_with_quotes(pa.array(texts)), Lexicon(["idiot"]))
    assert list(zip(mentions.text, mentions.abuse, mentions.is_addressed)) == [
        (1, 1.0, False),
        (3, 0.2, False),
        (4, 1.0, True),
        (5, 1.0, False),
    ]


def test_flags_misspelled_abuse_but_not_quotations(spark, untrained):
    abusive = [
        "You idiot!",
        "what an idoit",
        "STUP1D,m0ron",
        "scum$$$",
        "a " * 300_000 + "imbecil",
    ]
    harmless = [
        None,
        "",
        "a lower idiom",
        'She was called "an idiot".',
        "The word “moron” is old.",
    ]
    predictions = [
        score >= 0.3 for score in score_texts(spark, untrained, abusive + harmless)
    ]
    assert predictions == [True] * len(abusive) + [False] * len(harmless)


def test_detects_terms_with_first_letter_edits(spark, untrained):
    abusive = ["you diiot", "you ztupid", "you xmoron", "you mbecile"]
    harmless = ["you come closer", "your pitch", "you itch", "your ditch", "your boron"]
    predictions = [
        score >= 0.3 for score in score_texts(spark, untrained, abusive + harmless)
    ]
    assert predictions == [True] * len(abusive) + [False] * len(harmless)


def test_drop_toxic_keeps_clean_rows_and_preserves_columns(spark, untrained):
    rows = [
        (1, "fine"),
        (1, "fine"),
        (2, "you moron"),
        (None, "you moron"),
        (None, None),
    ]
    docs = make_df(spark, rows)
    clean_docs = docs.where("NOT text <=> 'you moron'")
    assert sort_rows(drop_toxic(docs, untrained)) == sort_rows(clean_docs)


def test_learns_terms_from_labels_but_not_incidental_words_in_duplicates(spark):
    rng = random.Random(1)
    rows = [
        (n, make_random_text(rng, 5) + " zorblax zorblax" * (n % 8 == 0))
        for n in range(400)
    ]
    rows += [(n, rows[0][1] + " bystander") for n in range(400, 1200, 8)]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (2, 7),
        (8, 1),
    ]
    docs = make_df(spark, [*rows, rows[8], (None, "zorblax"), (3, None)])
    model = fit_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))
    suffixes = [
        "zorblax zorblax",
        "zorbalx zorblaxx",
        "idiot moron",
        "bystander bystander",
        "",
    ]
    scores = score_texts(
        spark, model, [f"{make_random_text(rng, 5)} {suffix}" for suffix in suffixes]
    )
    assert [score >= 0.3 for score in scores] == [True, True, True, False, False]
    assert (
        score_texts(spark, model, ["harmless " * 100_000 + suffixes[0]]) == scores[:1]
    )


def test_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    labels = queries.read_corpus_table(spark, large_sample_dir, "labels")
    scored = (
        queries.toxicity_scores(spark, large_sample_dir)
        .join(labels, "doc_id")
        .toPandas()
    )
    holdout = scored[scored.held_out]
    assert 0.2 < len(holdout) / len(scored) < 0.3 and scored.score.between(0, 1).all()
    assert holdout[holdout.predicted == 1].toxic.mean() > 0.95
    # Exclude low-quality texts from recall: some are so garbled that their toxic terms are lost.
    assert holdout[(holdout.toxic == 1) & (holdout.quality == 1)].predicted.mean() > 0.9
