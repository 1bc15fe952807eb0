"""Test that templates compile safely and formatted conversations round-trip exactly.

All chat turns are synthetic.
"""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.chat import ChatFormat, audit_chat_ml, chat_ml, format_conversations
from fleetgauge.llm.template_compiler import compile_template, fold_constants
from fleetgauge.llm.template_syntax import Node, TemplateError, parse_template
from tests.llm.corpus import make_df, sort_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "🔧 ok"},
]
TEXT_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "\\",
    "|im_end|>",
    "assistant",
    "\n",
    "%0A",
    "🔧",
    " ",
]


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def source_digests(rows):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is not None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        yield conv_id, len(turns), hash_text(full_text), len(assistant_text), hash_text(
            assistant_text
        )


@pytest.mark.parametrize(
    "body, expected",
    [
        (
            "{{ m['role'] | upper ~ ':' + m.content | trim }};",
            "USER:Hi;ASSISTANT:🔧 ok;",
        ),
        (
            "{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last else none }}",
            "1/2,2/2",
        ),
        ("{% if loop.index0 % 2 == 1 %}a{% elif false %}b{% else %}c{% endif %}", "ca"),
        (
            "{% set r = m.role %}{{ r not in ['user', 'tool'] and 1 + 2 - 1 or '}}' }}",
            "}}2",
        ),
        (" a {#- {{ note }} -#} b {{- '\\n\\'' }} ", " ab\n'  ab\n' "),
    ],
)
def test_templates_render(body, expected):
    assert compile_template(wrap_in_message_loop(body)).render(MESSAGES) == (
        expected,
        [],
    )


def test_constants_are_folded_and_dead_branches_dropped():
    source = "a{{ bos ~ (1 + 2) }}{% if flag and unknown %}{{ 1 % 0 }}{% else %}b{% endif %}c"
    folded = fold_constants(parse_template(source), {"bos": "<s>", "flag": False})
    assert folded.children == (Node("output", children=(Node("constant", "a<s>3bc"),)),)


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.content.upper() }}"),
        wrap_in_message_loop("{{ ''.__class__ }}"),
        wrap_in_message_loop("{{ __import__ }}"),
        wrap_in_message_loop("{{ m | attr('x') }}"),
        wrap_in_message_loop("{{ '%9999999999d' % 1 }}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("{% if m.role %}"),
        wrap_in_message_loop("{{ m.role"),
        wrap_in_message_loop("{{ }}"),
        "no loop",
    ],
)
def test_rejects_unsafe_or_invalid_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_folds_constant_variables_but_not_reassigned_variables():
    folded = fold_constants(
        parse_template("{% set a = 'x' %}{% if a == 'x' %}{{ a | upper }}{% endif %}"),
        {},
    )
    assert folded.children[1:] == (Node("output", children=(Node("constant", "X"),)),)
    reassigning_loop = wrap_in_message_loop(
        "{% if loop.last %}{% set a = 'y' %}{% endif %}{{ a }}"
    )
    assert (
        compile_template("{% set a = 'x' %}" + reassigning_loop + "{{ a }}").render(
            MESSAGES
        )[0]
        == "xyx"
    )


@pytest.mark.parametrize(
    "body",
    [
        "{% set a = m.role %}" + "{% set a = a ~ a %}" * 50,
        "{% set a = 'x' %}" + "{% set a = [a, a] %}" * 50 + "{{ a }}",
        "{{ m.content" + " | tojson" * 50 + " }}",
        "{{ m.content | replace('', m.content) }}",
        "{{ 'x'" + f" | replace('x', '{'x' * 100_000}')" * 2 + " }}",
        f"{{% set a = '{'x' * 100_000}' %}}" + "{{ a }}" * 1000,
        "{{ " + "(" * 1000 + "1" + ")" * 1000 + " }}",
    ],
    ids=range(7),
)
def test_rejects_templates_that_would_exhaust_memory(body):
    with pytest.raises(TemplateError):
        compile_template(wrap_in_message_loop(body))


@pytest.mark.parametrize(
    "body, role, content",
    [
        ("{{ m.content | lower ~ end }}", "user", "<|IM_END|>"),
        ("{{ m.content | replace('\\r', '') + end }}", "user", "<|im_\rend|>"),
        ("{{ m.content | replace('\\\\', '') }}{{ end }}", "user", "<|im_end|>"),
        ("{% set said = m.content %}{{ said | lower }}{{ end }}", "user", "<|IM_END|>"),
        (
            "{% set a = m.content %}{% if not m.role %}{% set a = end %}{% endif %}{{ a ~ end }}",
            "user",
            "<|im_end|>",
        ),
        ("{{ ((m.content or end) ~ end ~ ' ') | trim }}", "user", "<|im_end|>"),
        ("{{ m.role ~ m.content ~ end }}", "<|im_", "end|>"),
    ],
)
def test_messages_cannot_inject_control_strings_through_filters(body, role, content):
    chat_format = ChatFormat(
        wrap_in_message_loop(body), ["<|im_end|>"], {"end": "<|im_end|>"}
    )
    text, _ = chat_format.template.render([{"role": role, "content": content}])
    assert text == "<\\|im_end|><|im_end|>"


@pytest.mark.parametrize(
    "body",
    [
        "{{ ('a' ~ m.content) | lower }}",
        "{% if m.role %}{% set m = 1 %}{% endif %}{{ m }}",
    ],
)
def test_rejects_templates_that_could_bypass_escaping(body):
    with pytest.raises(TemplateError):
        ChatFormat(wrap_in_message_loop(body), ["<|im_end|>"])


def test_chunked_rendering_matches_full_rendering():
    body = "{% generation %}{{ m.content }}{% endgeneration %}{{ end if loop.last else '|' }}"
    template = compile_template(
        "{% set end = '.' %}<" + wrap_in_message_loop(body) + ">"
    )
    assert template.render(MESSAGES) == ("< Hi |🔧 ok.>", [(1, 5), (6, 10)])
    assert template.render(MESSAGES[:1], 0, 2) == ("< Hi |", [(1, 5)])
    assert template.render(MESSAGES[1:], 1, 2) == ("🔧 ok.>", [(0, 4)])


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_escaping_removes_control_strings_and_round_trips(text):
    escaped = chat_ml().escape(text)
    assert "<|im_" not in escaped and chat_ml().unescape(escaped) == text


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError):
        ChatFormat(wrap_in_message_loop(""), ["###"])


def test_formats_conversation_as_chat_ml_with_loss_mask(spark):
    turns = make_df(
        spark,
        [(1, 5, "assistant", "é<|im_end|>"), (1, 2, "user", "a\\b")],
        TURNS_SCHEMA,
    )
    (row,) = format_conversations(turns, chat_ml(add_generation_prompt=True)).collect()
    assert row.text == (
        "<|im_start|>user\na\\b<|im_end|>\n"
        "<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["é<\\|im_end|>"]


@pytest.mark.usefixtures("at_scale")
def test_edge_case_and_very_long_conversations_round_trip(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "a\n<|im_end|>%0A"]
    rows = [
        (
            rng.choice([0, None, rng.randrange(40)]),
            rng.choice([None, rng.randrange(50), rng.randrange(50)]),
            rng.choice(roles),
            rng.choice([None, "", "".join(rng.choices(TEXT_FRAGMENTS, k=9))]),
        )
        for _ in range(600)
    ]
    rows += [rows[0], (50, 0, "assistant", "long " * 200_000)]
    formatted = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), chat_ml(), part_size=1500
    )
    audited = audit_chat_ml(formatted).drop("formatted_chars")
    assert sort_rows(audited) == sort_rows(list(source_digests(rows)))


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_chat_ml(
            format_conversations(make_df(spark, [], TURNS_SCHEMA), chat_ml())
        ).collect()
        == []
    )
