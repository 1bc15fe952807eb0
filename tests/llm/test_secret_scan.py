"""Tests that the indexed secret scan matches a brute-force regex scan.

All credentials in this module are fake.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
from fleetgauge.llm.trigram_index import build_index, search_index
from fleetgauge.llm.trigram_query import ALWAYS, AllOf, AnyOf, build_trigram_query
from tests.llm.corpus import make_df, sort_rows

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "X7" * 8
TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "token",
        "api_key",
        "APIKEY",
        "ſecret",
        "İ",
        "🔧",
        "é",
    ),
    *(
        " ",
        " ",
        "=",
        "=",
        ":",
        '"',
        "'",
        "\n",
        "abc",
        "abcdef",
        HEX,
        HEX[1:],
        ACCESS,
        ACCESS[:-1],
    ),
    *(
        "https://me:hunter2@host",
        "Bearer " + "t" * 20,
        "ghp_" + "A" * 36,
        "xoxb-" + "1" * 10,
    ),
    *(
        "eyJa.eyJb.c",
        "-----BEGIN RSA PRIVATE KEY-----\nQUJD\n-----END RSA PRIVATE KEY-----",
    ),
]


def reference_spans(text, rules=RULES):
    matches = sorted(
        (match.start(rule.group), rank, rule.kind, match.end(rule.group))
        for rank, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(start, end, kind) for start, _, kind, end in matches]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(300)
    ]
    texts += [None, "", "ab", "secret: token = abcdefg", f"é token={HEX} " * 5000]
    base_rows = list(zip(range(-900, 900, 3), texts))
    return [
        *base_rows,
        base_rows[5],
        (None, ACCESS),
        (None, "clean"),
        (2**63 - 1, ACCESS),
    ]


def test_builds_trigram_query_from_literals_alternations_and_repetitions():
    assert build_trigram_query("Abcd.*xyz") == AllOf(
        frozenset({build_trigram_query("abcd"), "xyz"})
    )
    assert build_trigram_query("ab[cd]") == AnyOf(frozenset({"abc", "abd"}))
    assert build_trigram_query("(?:abc)+") == "abc"
    for pattern in ("[0-9a-f]{24,}", "(?:abc)*x", "abc|de", "a[^b]c", "äbc"):
        assert build_trigram_query(pattern) == ALWAYS
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == ALWAYS
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    [
        "(ab|cd)?e{2,3}f(gh)+i",
        "a[b-z]c[d-w]ef[0-9]",
        "x(yz|.+abc)w{5}",
        r"\bab_?c\d+(de|f)gh$",
    ],
)
@settings(deadline=None, database=None, max_examples=40)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern))
    )


def test_prebuilt_index_returns_only_documents_matching_query(spark):
    texts = {-65: "xAbCdx", -1: "abc bcd", 0: "abc", 63: "éabd", 64: "ab", 65: None}
    docs = make_df(spark, list(texts.items()))
    index = build_index(docs)
    trigram_queries = {
        pattern: build_trigram_query(pattern) for pattern in ("abcd", "ab[de]")
    }
    query_names_by_id = dict(search_index(index, trigram_queries).collect())
    assert query_names_by_id == {-65: ["abcd"], -1: ["abcd"], 63: ["ab[de]"]}
    # Only candidates are verified, so documents missing from the index are not scanned.
    findings = find_secrets(docs, [Rule("abc", "abc")], index.where("block = 0"))
    assert [row.doc_id for row in findings.collect() if row.spans] == [0]


def test_spans_match_brute_force_without_python_udfs(spark, rows, capsys):
    findings = find_secrets(make_df(spark, rows))
    actual = [(row.doc_id, list(map(tuple, row.spans))) for row in findings.collect()]
    assert sort_rows(actual) == sort_rows(
        [(doc_id, reference_spans(text)) for doc_id, text in rows]
    )
    assert {kind for _, spans in actual for *_, kind in spans} == {
        rule.kind for rule in RULES
    }
    findings.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_redacts_all_spans_and_preserves_other_content(spark, rows):
    def reference_redact(text):
        parts, redacted_end = [], 0
        for start, end, _ in reference_spans(text):
            if start >= redacted_end:
                parts += [text[redacted_end:start], "[REDACTED]"]
            redacted_end = max(redacted_end, end)
        return text and "".join(parts) + text[redacted_end:]

    docs = make_df(spark, rows)
    result = redact_secrets(docs)
    assert result.columns == docs.columns
    assert sort_rows(result.select("doc_id", "text", "spans")) == sort_rows(
        [(doc_id, reference_redact(text), "spans") for doc_id, text in rows]
    )


def test_findings_include_counts_and_span_hash(spark, tmp_path):
    text = f"é Token = '{HEX}' {ACCESS} secret=short //me:pw@x a://me:pw@x"
    make_df(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:2:35,hex:11:35,access:37:57"
    assert sort_rows(queries.secret_findings(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},url_password:88:90",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_reports_full_assignment_but_validates_and_redacts_only_value(spark, tmp_path):
    docs = make_df(spark, [(1, '🔧 password=12345 "API_KEY" : "123456"')])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (finding,) = queries.secret_findings(spark, str(tmp_path)).collect()
    assert (finding.n_assign, finding.spans) == (1, "assign:18:36")
    assert (
        redact_secrets(docs).first().text
        == '🔧 password=12345 "API_KEY" : "[REDACTED]"'
    )


def test_handles_empty_input_and_rejects_rules_matching_empty_string(spark):
    assert redact_secrets(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        Rule("anything", "a*")
