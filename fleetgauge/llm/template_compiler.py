"""Compile a chat template's syntax tree to Python closures.

Constants are folded first, so settings and dead branches add no per-turn cost. The closures act as
a sandbox: they can only access plain values and the allowlisted functions, never Python object
attributes, and nothing is passed to ``eval``. The only loop iterates once over ``messages``, and no
state carries over between turns, so any slice of a conversation can be rendered independently.
:mod:`fleetgauge.llm.template_sandbox` enforces value size limits and inserts escaping.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from fleetgauge.llm.template_sandbox import (
    Escaping,
    binds_name,
    check_size,
    apply_sandbox,
)
from fleetgauge.llm.template_syntax import Node, TemplateError, parse_template

_MESSAGE_FIELDS = ("role", "content")
_LOOP_FIELDS = ("index0", "index", "first", "last", "length")


def _as_text(value: Any) -> str:
    return "" if value is None else str(value)


_FUNCTIONS: dict[str, Callable[..., Any]] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _as_text(left) + _as_text(right),
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "and": lambda left, right: left and right,
    "or": lambda left, right: left or right,
    "list": lambda *items: items,
    "capitalize": str.capitalize,
    "length": len,
    "lower": str.lower,
    "replace": str.replace,
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "trim": str.strip,
    "upper": str.upper,
}


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code point spans of ``generation`` blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


Closure = Callable[[dict[str, Any], RenderBuffer], Any]


@dataclass(frozen=True)
class CompiledTemplate:
    """Compiled closures for the statements before, inside and after the message loop."""

    _opening: Closure
    _message_name: str
    _turn: Closure
    _closing: Closure

    def render(
        self,
        messages: Sequence[Mapping[str, str]],
        start_turn: int = 0,
        n_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the text and generation spans for turns from ``start_turn`` out of ``n_turns``.

        Concatenating the text of consecutive slices gives the text of the whole conversation.
        """
        n_turns = start_turn + len(messages) if n_turns is None else n_turns
        scope, out = {}, RenderBuffer()
        self._opening(scope, RenderBuffer() if start_turn else out)
        for index, message in enumerate(messages, start=start_turn):
            loop_values = (index, index + 1, index == 0, index + 1 == n_turns, n_turns)
            loop_scope = {
                self._message_name: message,
                "loop": dict(zip(_LOOP_FIELDS, loop_values)),
            }
            self._turn(scope | loop_scope, out)
        if start_turn + len(messages) == n_turns:
            self._closing(scope, out)
        return "".join(out.parts), out.spans


def compile_template(
    source: str,
    constants: Mapping[str, Any] | None = None,
    escaping: Escaping = Escaping(),
) -> CompiledTemplate:
    """Compile a template with exactly one loop over ``messages``, at the top level.

    ``constants`` are plain values the template can reference, such as ``bos_token``. Unknown names,
    fields and filters, and values that could grow unbounded, raise :class:`TemplateError` at
    compile time, before any job starts. Turn text in the output is escaped with ``escaping``.
    """
    try:
        return _compile(
            apply_sandbox(
                fold_constants(parse_template(source), constants or {}), escaping
            ).children
        )
    except RecursionError as error:
        raise TemplateError("the template is nested too deeply") from error


def _compile(statements: tuple[Node, ...]) -> CompiledTemplate:
    loop_indices = [
        index for index, statement in enumerate(statements) if statement.kind == "for"
    ]
    if len(loop_indices) != 1:
        raise TemplateError("a template needs one loop over messages at its top level")
    (loop_index,), symbols = loop_indices, {}
    prologue = _compile_node(Node("block", children=statements[:loop_index]), symbols)
    _, loop_var, (body,) = statements[loop_index]
    loop_body = _compile_node(
        body, symbols | {loop_var: _MESSAGE_FIELDS, "loop": _LOOP_FIELDS}
    )
    epilogue = _compile_node(
        Node("block", children=statements[loop_index + 1 :]), symbols
    )
    return CompiledTemplate(prologue, loop_var, loop_body, epilogue)


def fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal text."""
    kind, value, children = node
    if kind in ("set", "for") and value in constants:
        raise TemplateError(f"{value!r} is a constant")
    if kind == "name" and value in constants:
        return Node("constant", constants[value])
    if (
        kind == "if"
        and (condition := fold_constants(children[0], constants)).kind == "constant"
    ):
        return fold_constants(children[1 if condition.value else 2], constants)
    if kind == "if":
        return Node(
            "if",
            children=(
                condition,
                *(fold_constants(child, constants) for child in children[1:]),
            ),
        )
    if kind == "block":
        return Node("block", children=_joined(_fold_statements(children, constants)))

    children = tuple(fold_constants(child, constants) for child in children)
    if kind == "apply" and all(child.kind == "constant" for child in children):
        return Node("constant", _evaluate(value, [child.value for child in children]))
    if kind == "apply" and value in ("and", "or") and children[0].kind == "constant":
        return children[1 if bool(children[0].value) == (value == "and") else 0]
    return Node(kind, value, children)


def _fold_statements(
    statements: Sequence[Node], constants: Mapping[str, Any]
) -> Iterator[Node]:
    """Fold each statement, propagating constants that are not reassigned later in the block."""
    for next_index, statement in enumerate(statements, start=1):
        kind, name, children = folded = fold_constants(statement, constants)
        is_constant = kind == "set" and children[0].kind == "constant"
        if is_constant and not any(
            binds_name(node, name) for node in statements[next_index:]
        ):
            constants = {**constants, name: children[0].value}
        yield folded


def _evaluate(name: str, arguments: list[Any]) -> Any:
    function = _get_function(name)
    check_size(name, arguments)
    try:
        return function(*arguments)
    except (TypeError, ArithmeticError) as error:
        raise TemplateError(f"{name!r} can't be applied to {arguments!r}") from error


def _joined(statements: Iterable[Node]) -> tuple[Node, ...]:
    def get_literal_text(statement: Node) -> str | None:
        is_literal = (
            statement.kind == "output" and statement.children[0].kind == "constant"
        )
        return _as_text(statement.children[0].value) if is_literal else None

    merged = []
    for node in statements:
        for statement in node.children if node.kind == "block" else [node]:
            text = get_literal_text(statement)
            if text and merged and (previous_text := get_literal_text(merged[-1])):
                combined = Node("constant", _evaluate("~", [previous_text, text]))
                merged[-1] = Node("output", children=(combined,))
            elif text != "":
                merged.append(statement)
    return tuple(merged)


def _get_function(name: str) -> Callable[..., Any]:
    if name not in _FUNCTIONS:
        raise TemplateError(f"unknown filter {name!r}")
    return _FUNCTIONS[name]


def _compile_node(node: Node, symbols: dict[str, tuple[str, ...]]) -> Closure:
    """Compile a node to a closure. ``symbols`` maps each name defined so far to its fields."""
    kind, value, children = node
    if kind == "for":
        raise TemplateError(
            "the loop over messages can't stand inside another statement"
        )
    closures = [_compile_node(child, symbols) for child in children]
    match kind, closures:
        case "constant", []:
            return lambda scope, out: value
        case "name", []:
            if value not in symbols:
                raise TemplateError(f"unknown name {value!r}")
            return lambda scope, out: scope.get(value)
        case "field", [target]:
            if children[0].kind != "name" or value not in symbols[children[0].value]:
                raise TemplateError(f"unknown field {value!r}")
            return lambda scope, out: target(scope, out)[value]
        case "apply", [left, right] if value == "and":
            return lambda scope, out: left(scope, out) and right(scope, out)
        case "apply", [left, right] if value == "or":
            return lambda scope, out: left(scope, out) or right(scope, out)
        case "apply", _:
            function = _get_function(value)
            return lambda scope, out: function(
                *[argument(scope, out) for argument in closures]
            )
        case "call", [argument]:
            return lambda scope, out: (text := argument(scope, out)) and value(
                str(text)
            )
        case "if", [condition, if_true, if_false]:
            return lambda scope, out: (if_true if condition(scope, out) else if_false)(
                scope, out
            )
        case "set", [expression]:
            symbols[value] = ()
            return lambda scope, out: scope.update({value: expression(scope, out)})
        case "output", [expression]:
            return _make_output_closure(expression)
        case "generation", [body]:
            return _make_generation_closure(body)
    return _make_block_closure(closures)


def _make_output_closure(expression: Closure) -> Closure:
    def write_output(scope: dict[str, Any], out: RenderBuffer) -> None:
        text = _as_text(expression(scope, out))
        out.parts.append(text)
        out.length += len(text)

    return write_output


def _make_generation_closure(body: Closure) -> Closure:
    def record_span(scope: dict[str, Any], out: RenderBuffer) -> None:
        start, n_prior_spans = out.length, len(out.spans)
        body(scope, out)
        # Merge nested generation spans into the enclosing span.
        out.spans[n_prior_spans:] = [(start, out.length)]

    return record_span


def _make_block_closure(statements: Sequence[Closure]) -> Closure:
    def run_block(scope: dict[str, Any], out: RenderBuffer) -> None:
        for statement in statements:
            statement(scope, out)

    return run_block
