"""Parse chat templates, written in a small subset of Jinja, into an abstract syntax tree (AST).

    {{ expression }}    {# comment #}    {% set name = expression %}
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}
    {% generation %} text the model is trained to generate {% endgeneration %}

Expressions support literals, lists, names, fields (``a.b`` or ``a['b']``), filters (``a | trim``),
``% + - ~``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if b else c``. A ``-`` just
inside a tag's delimiters strips adjacent whitespace. Calls, imports and macros are not supported.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import Any, NamedTuple

_STRING = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_TAG = re.compile(
    rf"\{{#.*?#\}}|\{{\{{(?:{_STRING}|[^'\"])*?\}}\}}|\{{%(?:{_STRING}|[^'\"])*?%\}}",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
)
_COMPARISON_LEVEL = 2


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not support."""


class Node(NamedTuple):
    """An AST node with a ``kind``, an optional ``value`` and ``children``.

    Expressions are ``constant``, ``name``, ``field``, ``apply`` (an operator or filter) and ``if``.
    Statements are ``block``, ``output``, ``set``, ``if``, ``for`` and ``generation``.
    """

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


def parse_template(source: str) -> Node:
    """Parse a template into a single ``block`` node containing its statements."""
    block, _ = _parse_block(_tokenize_template(source), ends=(None,))
    return block


class _TagParser:
    """Recursive descent expression parser over the tokens of a single tag."""

    def __init__(self, source: str) -> None:
        self._source = source.strip()
        self._left = deque(_TOKEN.findall(source))

    def take(self, *accepted: str | None) -> str | None:
        return (
            self._left.popleft() if self._left and self._left[0] in accepted else None
        )

    def expect(self, expected: str) -> None:
        if not self.take(expected):
            raise self.error(f"expected {expected!r}")

    def name(self) -> str:
        if not self._left or not self._left[0].isidentifier():
            raise self.error("expected a name")
        return self._left.popleft()

    def finish(self) -> None:
        if self._left:
            raise self.error(f"unexpected {self._left[0]!r}")

    def error(self, message: str) -> TemplateError:
        return TemplateError(f"{message} in {self._source!r}")

    def last_expression(self) -> Node:
        expression = self._expression()
        self.finish()
        return expression

    def _expression(self) -> Node:
        value = self._binary(0)
        if not self.take("if"):
            return value
        condition = self._binary(0)
        self.expect("else")
        return Node("if", children=(condition, value, self._expression()))

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._suffixed()
        if level == _COMPARISON_LEVEL and self.take("not"):
            return Node("apply", "not", (self._binary(level),))
        left = self._binary(level + 1)
        if level == _COMPARISON_LEVEL and self.take("not"):
            self.expect("in")
            return Node(
                "apply", "not", (Node("apply", "in", (left, self._binary(level + 1))),)
            )
        while operator := self.take(*_PRECEDENCE_LEVELS[level]):
            left = Node("apply", operator, (left, self._binary(level + 1)))
        return left

    def _suffixed(self) -> Node:
        value = self._atom()
        while operator := self.take(".", "[", "|"):
            if operator == "|":
                name = self.name()
                value = Node(
                    "apply",
                    name,
                    (value, *(self._items(")") if self.take("(") else ())),
                )
            elif operator == ".":
                value = Node("field", self.name(), (value,))
            else:
                key = self._atom()
                if key.kind != "constant":
                    raise self.error("expected a field's name in quotes")
                self.expect("]")
                value = Node("field", key.value, (value,))
        return value

    def _atom(self) -> Node:
        if self.take("("):
            inner = self._expression()
            self.expect(")")
            return inner
        if self.take("["):
            return Node("apply", "list", self._items("]"))
        token = self._left[0] if self._left else ""
        if token.isdecimal():
            return Node("constant", int(self._left.popleft()))
        if len(token) > 1 and token[0] in "'\"":
            text = re.sub(
                r"\\(.)",
                lambda match: _ESCAPES.get(match[1], match[1]),
                self._left.popleft(),
            )
            return Node("constant", text[1:-1])
        name = self.name()
        is_literal = name.lower() in _LITERALS
        return (
            Node("constant", _LITERALS[name.lower()])
            if is_literal
            else Node("name", name)
        )

    def _items(self, closing_token: str) -> tuple[Node, ...]:
        items = []
        while not self.take(closing_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)


def _tokenize_template(source: str) -> Iterator[Node | _TagParser]:
    """Yield ``output`` nodes for text and ``{{ }}`` tags, and a parser for each ``{% %}`` tag."""
    tags = ["", *_TAG.findall(source), ""]
    for prev_tag, text, tag in zip(tags, _TAG.split(source), tags[1:]):
        if unclosed := re.search(r"\{[{%#].*", text):
            raise TemplateError(f"unclosed tag {unclosed[0]!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        text = text.rstrip() if tag[2:3] == "-" else text
        yield Node("output", children=(Node("constant", text),))
        parser = _TagParser(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith("{{"):
            yield Node("output", children=(parser.last_expression(),))
        elif tag.startswith("{%"):
            yield parser


def _parse_block(
    tags: Iterator[Node | _TagParser], ends: tuple[str | None, ...]
) -> tuple[Node, Any]:
    """Parse up to one of ``ends``; return the block and its end keyword or ``elif`` condition."""
    statements = []
    for tag in tags:
        if isinstance(tag, Node):
            statements.append(tag)
        elif terminator := tag.take(*ends):
            condition = tag.last_expression() if terminator == "elif" else tag.finish()
            return Node("block", children=tuple(statements)), condition or terminator
        else:
            statements.append(_parse_statement(tag, tags))
    if None not in ends:
        raise TemplateError(f"missing {ends[-1]!r}")
    return Node("block", children=tuple(statements)), None


def _parse_statement(tag: _TagParser, tags: Iterator[Node | _TagParser]) -> Node:
    if tag.take("if"):
        return _parse_if_branches(tag.last_expression(), tags)
    if tag.take("set"):
        name = tag.name()
        tag.expect("=")
        return Node("set", name, (tag.last_expression(),))
    if tag.take("for"):
        name = tag.name()
        tag.expect("in")
        tag.expect("messages")
        tag.finish()
        return Node("for", name, (_parse_block(tags, ("endfor",))[0],))
    if tag.take("generation"):
        tag.finish()
        return Node("generation", children=(_parse_block(tags, ("endgeneration",))[0],))
    raise tag.error("unknown statement")


def _parse_if_branches(condition: Node, tags: Iterator[Node | _TagParser]) -> Node:
    then_branch, terminator = _parse_block(tags, ("elif", "else", "endif"))
    if terminator == "endif":
        else_branch = Node("block")
    elif terminator == "else":
        else_branch, _ = _parse_block(tags, ("endif",))
    else:
        else_branch = _parse_if_branches(terminator, tags)
    return Node("if", children=(condition, then_branch, else_branch))
