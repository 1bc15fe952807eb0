"""Find mentions of lexicon terms in texts and distinguish direct use from quotation."""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm.lexicon import NO_TERM, Lexicon
from fleetgauge.llm.words import TokenizedTexts

_OPENS, _CLOSES = "“", "”"
# Words that introduce reported speech or talk about a word.
_REPORTED_SPEECH_WORDS = (
    "called",
    "calling",
    "calls",
    "insult",
    "phrase",
    "quote",
    "quoted",
    "said",
    "says",
    "shouted",
    "slur",
    "term",
    "word",
    "words",
    "writes",
    "wrote",
)
# Words that address the reader.
_SECOND_PERSON_WORDS = ("u", "ur", "you", "your", "yours", "yourself", "yourselves")
_QUOTE_WINDOW, _CUE_WINDOW = 24, 4
# Abuse score multipliers for mentions that are quoted or follow a reported-speech word.
_QUOTED_SHARE, _REPORTED_SHARE = 0.2, 0.5
# Obfuscations that defeat edit-distance matching: repeated letters and separated letters.
_REPEATED_LETTERS_PATTERN = "|".join(
    f"{letter}{{3,}}" for letter in string.ascii_lowercase
)
_SEPARATED_LETTERS_PATTERN = r"\b[a-z0-9](?:[-._*][a-z0-9]){3,}\b"


class Mentions(NamedTuple):
    """Parallel arrays, one entry per mention; ``abuse`` is 1 for direct use, near 0 if quoted."""

    text: np.ndarray
    term: np.ndarray
    is_misspelled: np.ndarray
    abuse: np.ndarray
    is_addressed: np.ndarray


def tokenize_with_quotes(texts: pa.Array) -> TokenizedTexts:
    """Split ``texts`` into lowercase words, keeping opening and closing quotes as tokens."""
    return TokenizedTexts.of(texts).refined(_split_tokens)


def find_mentions(words: TokenizedTexts, lexicon: Lexicon) -> Mentions:
    """Find lexicon terms and score each mention from its context window within the same text."""
    term_ids, edit_distances = lexicon.match(words.vocabulary)
    positions = np.flatnonzero((term_ids != NO_TERM)[words.codes])
    text_indices = words.text_at(positions)

    def cue_distances(cues: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from each mention to the nearest preceding and following cue."""
        is_cue = pc.is_in(words.vocabulary, pa.array(cues, words.vocabulary.type))
        cue_positions = np.flatnonzero(
            is_cue.to_numpy(zero_copy_only=False)[words.codes]
        )
        cue_positions = np.r_[-1, cue_positions, len(words.codes)]
        next_indices = np.searchsorted(cue_positions, positions)
        prev_cue = cue_positions[next_indices - 1]
        next_cue = cue_positions[next_indices]
        return (
            np.where(
                prev_cue >= words.bounds[text_indices], positions - prev_cue, np.inf
            ),
            np.where(
                next_cue < words.bounds[text_indices + 1], next_cue - positions, np.inf
            ),
        )

    (since_open, _), (since_close, to_close) = cue_distances((_OPENS,)), cue_distances(
        (_CLOSES,)
    )
    is_quoted = (since_open < since_close) & (
        np.maximum(since_open, to_close) <= _QUOTE_WINDOW
    )
    is_reported = cue_distances(_REPORTED_SPEECH_WORDS)[0] <= _CUE_WINDOW + np.where(
        is_quoted, since_open, 0
    )
    return Mentions(
        text=text_indices,
        term=term_ids[words.codes[positions]],
        is_misspelled=edit_distances[words.codes[positions]] > 0,
        abuse=np.where(is_quoted, _QUOTED_SHARE, 1)
        * np.where(is_reported, _REPORTED_SHARE, 1),
        is_addressed=np.minimum(*cue_distances(_SECOND_PERSON_WORDS)) <= _CUE_WINDOW,
    )


def _split_tokens(spelled: pa.Array) -> pa.ListArray:
    words = _deobfuscate(pc.utf8_rtrim(pc.utf8_lower(spelled), ".,;:!?"))
    has_symbols = pc.invert(pc.utf8_is_alnum(words))
    symbol_words = words.filter(has_symbols)
    for pattern, replacement in (
        # A quotation mark opens if no letter precedes it in its word, and closes if none follows.
        (r"^[^\pL\pN]*[\"'‘“„«]([^\pL\pN]*[\pL\pN])", "\n\\1"),
        (r"[\"'’“”»][^\pL\pN]*$", "\t"),
        # Keep symbols that substitute for letters (@, $, *), except at the end of a word.
        (r"[@$*]*(?:[^\pL\pN\pM@$*\n\t]|$)|^\*+", " "),
        (r"\n", f" {_OPENS} "),
        (r"\t", f" {_CLOSES} "),
    ):
        symbol_words = pc.replace_substring_regex(symbol_words, pattern, replacement)
    return pc.ascii_split_whitespace(
        pc.replace_with_mask(words, has_symbols, symbol_words)
    )


def _deobfuscate(words: pa.Array) -> pa.Array:
    """Normalize obfuscated spellings, e.g. ``looooser`` and ``l.o.s.e.r`` to ``loser``."""

    def normalize_word(word: str) -> str:
        word = re.sub(_SEPARATED_LETTERS_PATTERN, lambda match: match[0][::2], word)
        return re.sub(_REPEATED_LETTERS_PATTERN, lambda match: match[0][0], word)

    is_obfuscated = pc.match_substring_regex(
        words, f"{_REPEATED_LETTERS_PATTERN}|{_SEPARATED_LETTERS_PATTERN}"
    )
    normalized = [
        normalize_word(word) for word in words.filter(is_obfuscated).to_pylist()
    ]
    return pc.replace_with_mask(words, is_obfuscated, pa.array(normalized, words.type))
