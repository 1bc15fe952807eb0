"""Find and redact credentials without running Python on the executors.

Each rule's pattern is compiled to a Boolean trigram query. The queries are evaluated against an
inverted index, and a pattern is run only on the documents that satisfy its query. A rule without
required trigrams is run on all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.documents import text_or_empty
from fleetgauge.llm.trigram_index import build_index, indexed_id, search_index
from fleetgauge.llm.trigram_query import (
    ALWAYS,
    min_match_length,
    build_trigram_query,
    trigrams_in,
)
from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.scratch import materialize

REDACTION_MARKER = "[REDACTED]"
_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one ``kind`` of secret; ``pattern`` must be valid in Java and Python.

    Matches are leftmost and non-overlapping. The secret is the whole match, or a capture ``group``
    that ends the match. Secrets shorter than ``min_length`` characters are dropped. A span covers
    the secret, or the whole match if ``spans_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False

    def __post_init__(self) -> None:
        if not min_match_length(self.pattern):
            raise ValueError(f"the pattern for {self.kind} matches the empty text")


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with publicly documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----|[A-Za-z0-9+/=\r\n]*)",
    ),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
    ),
    Rule("bearer", r"Bearer +([A-Za-z0-9._~+/=-]{20,})", group=1),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start`` and ``end``).

    Positions are zero-based code point offsets with exclusive ends. Spans are sorted by start, then
    by rule order; spans from different rules may overlap. Pass a stored ``index`` of the same
    documents to try new rules without reindexing.

    Null and empty texts have no spans. Duplicate rows and rows with a null id are each scanned,
    other columns are ignored, and empty input gives an empty result.
    """
    scanned = _scan(docs.select("doc_id", "text"), rules, index)
    spans = F.transform("spans", lambda span: span.dropFields("rank"))
    return scanned.select("row.doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each span from :func:`find_secrets` with ``marker``, keeping all rows and columns.

    Overlapping spans share one marker. Null texts and texts without secrets are unchanged.
    """
    text = F.col("row.text")
    redacted = F.when(
        F.size("spans") > 0, _redact_spans(text, F.col("spans"), marker)
    ).otherwise(text)
    rows = _scan(docs, rules, index).select(
        F.col("row").withField("text", redacted).alias("row")
    )
    return rows.select("row.*")


def _scan(docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None) -> DataFrame:
    """Return each ``row`` with its ``spans``; ``row`` is a struct to avoid column name clashes."""
    queries = {
        str(rank): build_trigram_query(rule.pattern) for rank, rule in enumerate(rules)
    }
    queries = {name: query for name, query in queries.items() if query != ALWAYS}
    rows = docs.select(indexed_id().alias("id"), F.struct("*").alias("row"))
    if queries:
        if index is None:
            index = build_index(
                docs, sorted(set().union(*map(trigrams_in, queries.values())))
            )
        rows = lookup_join(
            rows, materialize(search_index(index, queries), "candidates"), "id"
        )

    text = text_or_empty("row.text")
    empty_spans = F.array().cast(_SPANS_TYPE)
    spans_per_rule = []
    for rank, rule in enumerate(rules):
        is_candidate = (
            F.array_contains("names", str(rank))
            if str(rank) in queries
            else F.lit(True)
        )
        matched_spans = F.when(text.rlike(rule.pattern), _find_spans(text, rule, rank))
        spans_per_rule.append(
            F.coalesce(F.when(is_candidate, matched_spans), empty_spans)
        )
    return rows.select(
        "row", F.sort_array(F.concat(empty_spans, *spans_per_rule)).alias("spans")
    )


def _find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Compute spans from cumulative lengths, since no SQL function returns all match positions."""
    gaps = F.split(text, rule.pattern)
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    offset_deltas = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )
    lengths = F.zip_with(
        matches,
        F.regexp_extract_all(text, pattern, rule.group),
        lambda match, secret: F.when(
            F.length(secret) >= rule.min_length,
            F.length(match if rule.spans_match else secret),
        ),
    )
    spans = F.zip_with(
        _prefix_scan(F.array_compact(offset_deltas), lambda left, right: left + right),
        lengths,
        lambda end, length: F.struct(
            (end - length).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    )
    return F.filter(spans, lambda span: span["start"].isNotNull())


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    def build_redacted_text(characters: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            start = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            segment = F.concat(slice_text(start, span["start"]), F.lit(marker))
            return F.when(span["start"] >= start, segment)

        suffix = slice_text(F.element_at(running_max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    # Zip single-element arrays to bind both values to lambda variables, so each is evaluated once.
    running_max_ends = _prefix_scan(
        spans["end"], lambda left, right: F.greatest(left, right)
    )
    return F.zip_with(
        F.array(F.split(text, "")), F.array(running_max_ends), build_redacted_text
    )[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of non-negative values in ``O(n log n)`` by doubling strides."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        def combine_previous(value: Column, i: Column) -> Column:
            return combine(F.coalesce(F.get(acc, i - stride), F.lit(0)), value)

        return F.when(
            stride < F.size(acc), F.transform(acc, combine_previous)
        ).otherwise(acc)

    strides = ", ".join(str(2**power) for power in range(31))
    return F.aggregate(F.expr(f"array({strides})"), values, apply_stride)
