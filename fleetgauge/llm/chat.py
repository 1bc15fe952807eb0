"""Apply chat templates to conversations to produce training text and loss masks."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.llm.documents import text_or_empty
from fleetgauge.llm.template_compiler import compile_template
from fleetgauge.llm.template_sandbox import Escaping
from fleetgauge.plans.ordered import order_by_key
from fleetgauge.plans.scans import Count, WindowFrame, Sum

# ChatML template with loss on assistant content only. Roles are escaped to stay on one line.
CHAT_ML = r"""
{%- for message in messages -%}
    {{ turn_start ~ message.role | replace('%', '%25') | replace('\n', '%0A') ~ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ turn_end ~ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt -%}
    {{ turn_start ~ 'assistant\n' }}
{%- endif -%}
"""
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_CHAT_ML_TURN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
# Per-turn overhead, added to the turn's character count when sizing a part.
_TURN_SIZE = 64
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED_SCHEMA = pa.schema({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class ChatFormat:
    """A compiled chat template that prevents turns from injecting special tokens into its output.

    A special token in a role or text is escaped with a backslash after its first character. Tokens
    that already have backslashes there get another, so escaping is reversible. Other text is
    unchanged. Escaping runs after template filters, so ``lower`` or ``replace`` can't inject a
    token. A template can still build one deliberately by emitting part of it next to a role.
    """

    def __init__(
        self,
        template: str,
        special_tokens: Sequence[str],
        constants: Mapping[str, Any] | None = None,
    ) -> None:
        reserved_chars = {"\\", *(token[:1] for token in special_tokens)}
        for token in special_tokens:
            if (
                len(token) < 2
                or token[0] == "\\"
                or reserved_chars.intersection(token[1:])
            ):
                raise ValueError(
                    f"{token!r} can't be escaped by a backslash after its start"
                )

        def compile_pattern(escape_regex: str) -> re.Pattern[str]:
            alternatives = (
                rf"{re.escape(token[0])}{escape_regex}(?=\\*+{re.escape(token[1:])})"
                for token in special_tokens
            )
            return re.compile("|".join(alternatives) or "(?!)")

        self._unescaped = compile_pattern("")
        self._escaped = compile_pattern(r"\\")
        self.template = compile_template(
            template, constants, Escaping(self.escape, self.unescape)
        )

    def escape(self, text: str) -> str:
        """Escape all special tokens in ``text``."""
        return self._unescaped.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return self._escaped.sub(lambda match: match[0][0], text)


def chat_ml(add_generation_prompt: bool = False) -> ChatFormat:
    """Build the :data:`CHAT_ML` format, optionally ending with an open assistant turn."""
    special_tokens = {"turn_start": TURN_START, "turn_end": TURN_END}
    constants = special_tokens | {"add_generation_prompt": add_generation_prompt}
    return ChatFormat(CHAT_ML, list(special_tokens.values()), constants)


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat, part_size: int = 1 << 22
) -> DataFrame:
    """Render ``turns`` ``(conv_id, turn, role, text)`` as ``text`` and its ``loss_spans``.

    The output also has ``conv_id``, ``part`` and ``is_whole``. Each conversation produces one row,
    unless it exceeds about ``part_size`` characters. In that case it is split at turn boundaries and
    rendered in parallel; ``part`` is the number of preceding turns, and concatenating the parts
    gives the full text. Spans are code point offsets within their row, with exclusive ends.

    Turns are ordered by ``turn`` with nulls first, then by role and text. A null role or text is
    treated as empty, duplicate rows are kept as repeated turns, and rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """

    @F.arrow_udf(from_arrow_schema(_RENDERED_SCHEMA))
    def render(parts: pa.Array, turn_counts: pa.Array) -> pa.Array:
        rendered = []
        for part, n_turns in zip(parts, turn_counts.to_pylist()):
            positions, roles, texts = (
                column.to_pylist() for column in part.values.flatten()
            )
            messages = [
                {"role": role, "content": text} for role, text in zip(roles, texts)
            ]
            rendered.append(
                chat_format.template.render(messages, positions[0], n_turns)
            )
        return pa.array(rendered, pa.struct(_RENDERED_SCHEMA))

    non_null_columns = (text_or_empty(name).alias(name) for name in ("role", "text"))
    return (
        order_by_key(
            turns.select("conv_id", "turn", *non_null_columns),
            ["conv_id"],
            ["turn", "role", "text"],
        )
        .scan(
            place=Count(span=WindowFrame.BEFORE),
            n_turns=Count(span=WindowFrame.WHOLE),
            size_before=Sum(
                _TURN_SIZE + F.length("role") + F.length("text"), WindowFrame.BEFORE
            ),
        )
        .rows.groupBy(
            "conv_id", "n_turns", F.floor(F.zeroifnull("size_before") / part_size)
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            )
        )
        .withColumn("rendered", render("turns", "n_turns"))
        .withColumn("is_whole", F.size("turns") == F.col("n_turns"))
        .selectExpr("conv_id", "turns[0].place AS part", "is_whole", "rendered.*")
    )


def audit_chat_ml(formatted: DataFrame) -> DataFrame:
    """Parse :func:`chat_ml` text back into conversations and compute round-trip checksums.

    For each ``conv_id``, returns ``n_turns``, ``turns_sha256`` over each turn's newline-terminated
    role and text, ``loss_chars`` and ``loss_sha256`` over the unescaped text in the loss spans, and
    ``formatted_chars``. The digests match those of the source if nothing was lost or injected.
    """
    chat_format = chat_ml()

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        conversations = groupby(parts, itemgetter("conv_id"))
        rows = (
            (conv_id, *_compute_digests(group, chat_format))
            for conv_id, group in conversations
        )
        while chunk := list(islice(rows, 4096)):
            yield pa.record_batch(list(zip(*chunk)), _DIGEST_SCHEMA)

    parts = formatted.withColumn("conv_id", F.col("conv_id").cast("bigint"))
    # Hashing is sequential, so all parts of a split conversation stream through one task in order.
    ordered_parts = parts.where("NOT is_whole").repartition("conv_id")
    ordered_parts = parts.where("is_whole").union(
        ordered_parts.sortWithinPartitions("conv_id", "part")
    )
    return ordered_parts.mapInArrow(digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _compute_digests(
    parts: Iterable[dict], chat_format: ChatFormat
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in _CHAT_ML_TURN.findall(part["text"]):
            role = role.replace("%0A", "\n").replace("%25", "%")
            turns_hash.update(chat_format.unescape(f"{role}\n{text}\n").encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = chat_format.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
