"""Derive the trigrams that a text must contain to match a regular expression (Cox, 2012).

A query is a trigram, or an AND or OR of subqueries. Trigrams are lowercase ASCII. All other
constraints are left to the regex itself, so a query is a prefilter with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as syntax

# Maximum number of literal strings to enumerate for one segment of a pattern.
_MAX_EXPANSIONS = 32
_MAX_UNROLLED = 3


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of subqueries. Always true when empty."""

    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of subqueries."""

    parts: frozenset[Query]


Query = str | AllOf | AnyOf
ALWAYS = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that all matching texts satisfy; :data:`ALWAYS` if no trigram is required."""
    return _build_sequence_query(syntax.parse(pattern))


def min_match_length(pattern: str) -> int:
    """Return the minimum length of a match, in characters."""
    return syntax.parse(pattern).getwidth()[0]


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by ``query``."""
    if isinstance(query, str):
        return {query}
    return set().union(*map(trigrams_in, query.parts))


def _build_sequence_query(elements: Iterable[tuple]) -> Query:
    clauses, expansions = [], {""}
    for opcode, args in elements:
        alternatives = _expand_sequence([(opcode, args)])
        if alternatives is None:
            clauses += [
                _build_literals_query(expansions),
                _build_element_query(opcode, args),
            ]
            expansions = {""}
        elif (extended := _concat_expansions(expansions, alternatives)) is not None:
            expansions = extended
        else:
            clauses.append(_build_literals_query(expansions))
            expansions = (
                _concat_expansions({text[-2:] for text in expansions}, alternatives)
                or alternatives
            )
    return _all_of([*clauses, _build_literals_query(expansions)])


def _build_element_query(opcode: object, args: tuple) -> Query:
    if opcode is ops.SUBPATTERN:
        return _build_sequence_query(args[-1])
    if opcode is ops.BRANCH:
        return _any_of(map(_build_sequence_query, args[-1]))
    if opcode in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        min_repeats, _, body = args
        return _build_sequence_query(list(body) * min(min_repeats, _MAX_UNROLLED))
    return ALWAYS


def _expand_sequence(elements: Iterable[tuple]) -> set[str] | None:
    """Return all strings ``elements`` can match, lowercased, or ``None`` if there are too many."""
    expansions = {""}
    for opcode, args in elements:
        alternatives = _expand_element(opcode, args)
        expansions = alternatives and _concat_expansions(expansions, alternatives)
        if not expansions:
            return None
    return expansions


def _expand_element(opcode: object, args: tuple | int) -> set[str] | None:
    if opcode in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
        return {""}
    if opcode in (ops.LITERAL, ops.RANGE):
        first, last = (args, args) if opcode is ops.LITERAL else args
        return (
            {chr(codepoint).lower() for codepoint in range(first, last + 1)}
            if last < 128
            else None
        )
    if opcode is ops.SUBPATTERN:
        return _expand_sequence(args[-1])
    if opcode is ops.IN:
        return _union(_expand_element(*member) for member in args)
    if opcode is ops.BRANCH:
        return _union(map(_expand_sequence, args[-1]))
    if opcode in (ops.MAX_REPEAT, ops.MIN_REPEAT) and args[1] <= _MAX_UNROLLED:
        min_repeats, max_repeats, body = args
        return _union(
            _expand_sequence(list(body) * n)
            for n in range(min_repeats, max_repeats + 1)
        )
    return None


def _union(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    return None if None in alternatives else set().union(*alternatives)


def _concat_expansions(prefixes: set[str], suffixes: set[str]) -> set[str] | None:
    if len(prefixes) * len(suffixes) > _MAX_EXPANSIONS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _build_literals_query(literals: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    )


def _all_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts) - {ALWAYS}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    if ALWAYS in parts:
        return ALWAYS
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
