"""Enforce escaping and size limits on chat templates statically, before any job starts.

Turn text is escaped after filters are applied, so no filter can transform it into a control string.
Every value also gets an upper size bound that is linear in the turn size, so repeated doubling
cannot exhaust executor memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from enum import Enum, auto
from typing import Any, NamedTuple

from fleetgauge.llm.template_syntax import Node, TemplateError

# Size estimates assume a turn of _TURN_SIZE characters. A template can therefore output about a
# megabyte of literal text, or about 1,000 times the turn's text, regardless of its actual length.
_TURN_SIZE, _MAX_SIZE = 1 << 10, 1 << 20
_NUMBER_SIZE = 20
_NON_TEXT_FUNCTIONS = frozenset("== != < <= > >= in not length".split())
# Maximum output characters per input character for each function.
_GROWTH_FACTORS = {"capitalize": 3, "lower": 2, "upper": 3, "tojson": 6, "list": 10}
_REWRITING_FUNCTIONS = frozenset("capitalize lower replace tojson upper".split())


class Escaping(NamedTuple):
    """Functions that escape and unescape control strings; both are no-ops by default."""

    escape: Callable[[str], str] = str
    unescape: Callable[[str], str] = str


class _Origin(Enum):
    TEMPLATE = auto()
    TURN = auto()
    # Template text combined with escaped turn text.
    BOTH = auto()


class _Value(NamedTuple):
    node: Node
    origin: _Origin
    size: int


def apply_sandbox(template: Node, escaping: Escaping) -> Node:
    """Insert an escape ``call`` wherever the folded ``template`` combines turn and other text.

    Raises :class:`TemplateError` if a value could exceed the size limit, or if a filter rewrites
    text that must already be escaped.
    """
    return _SandboxTransformer(escaping).visit(template, {}).node


def check_size(function_name: str, constants: Sequence[Any]) -> None:
    """Raise :class:`TemplateError` if the result for these arguments could be too large."""
    _estimate_result_size(function_name, [_constant(value) for value in constants])


class _SandboxTransformer:
    def __init__(self, escaping: Escaping) -> None:
        self._escaping = escaping

    def visit(self, node: Node, scope: dict[str, _Value]) -> _Value:
        """Transform a node. ``scope`` maps each name to a value covering all its assignments."""
        kind, value, children = node
        if kind == "constant":
            return _constant(value)
        if kind == "name":
            return scope.get(value, _Value(node, _Origin.TEMPLATE, 0))
        if kind == "for":
            if binds_name(children[0], value) or binds_name(children[0], "loop"):
                raise TemplateError(
                    "the loop can't be nested, and its names can't be set"
                )
            origins = {value: _Origin.TURN, "loop": _Origin.TEMPLATE}
            loop_scope = {
                name: _Value(Node("name", name), origins[name], _TURN_SIZE)
                for name in origins
            }
            scope = scope | loop_scope

        operands = [self.visit(child, scope) for child in children]
        if kind == "field":
            return _rebuild_value(node, operands, operands[0].origin, operands[0].size)
        if kind == "apply":
            return self._applied(node, operands)
        if kind == "if":
            merged = self._joined(
                node, operands[1:], max(branch.size for branch in operands[1:])
            )
            return merged._replace(
                node=Node("if", children=(operands[0].node, *merged.node.children))
            )
        if kind == "set":
            scope[value] = self._stored(
                value, [*operands, scope.get(value, operands[0])]
            )
        size = (
            0
            if kind == "set"
            else _enforce_size_limit(sum(operand.size for operand in operands))
        )
        return _rebuild_value(
            node, [self._escaped(operand) for operand in operands], _Origin.BOTH, size
        )

    def _applied(self, node: Node, arguments: list[_Value]) -> _Value:
        size = _estimate_result_size(node.value, arguments)
        if node.value in _NON_TEXT_FUNCTIONS:
            return _rebuild_value(node, arguments, _Origin.TEMPLATE, size)
        if node.value in _REWRITING_FUNCTIONS and arguments[0].origin is _Origin.BOTH:
            raise TemplateError(
                f"apply {node.value!r} to a turn's text before it meets other text"
            )
        if node.value in _REWRITING_FUNCTIONS or node.value == "trim":
            return _rebuild_value(node, arguments, arguments[0].origin, size)
        return self._joined(node, arguments, size)

    def _joined(self, node: Node, operands: list[_Value], size: int) -> _Value:
        if node.value == "list" or _common_origin(operands) is _Origin.BOTH:
            operands = [self._escaped(operand) for operand in operands]
        return _rebuild_value(node, operands, _common_origin(operands), size)

    def _stored(self, name: str, assigned_values: list[_Value]) -> _Value:
        """Build a variable lookup. Text is stored escaped; pure turn text is unescaped on read."""
        node = Node("name", name)
        origin = _common_origin(assigned_values)
        if origin is _Origin.TURN:
            node = Node("call", self._escaping.unescape, (node,))
        return _Value(node, origin, max(value.size for value in assigned_values))

    def _escaped(self, value: _Value) -> _Value:
        if value.origin is not _Origin.TURN:
            return value
        return _Value(
            Node("call", self._escaping.escape, (value.node,)), _Origin.BOTH, value.size
        )


def binds_name(node: Node, name: str) -> bool:
    """Return whether ``node`` or any of its descendants binds ``name``."""
    bound_names = {"set": (node.value,), "for": (node.value, "loop")}.get(node.kind, ())
    return name in bound_names or any(
        binds_name(child, name) for child in node.children
    )


def _constant(value: Any) -> _Value:
    return _Value(Node("constant", value), _Origin.TEMPLATE, len(str(value)))


def _rebuild_value(
    node: Node, operands: Sequence[_Value], origin: _Origin, size: int
) -> _Value:
    return _Value(
        node._replace(children=tuple(operand.node for operand in operands)),
        origin,
        size,
    )


def _common_origin(values: Sequence[_Value]) -> _Origin:
    origins = {value.origin for value in values} or {_Origin.TEMPLATE}
    return origins.pop() if len(origins) == 1 else _Origin.BOTH


def _estimate_result_size(function_name: str, arguments: Sequence[_Value]) -> int:
    sizes = [argument.size for argument in arguments]
    if function_name in _NON_TEXT_FUNCTIONS:
        return _NUMBER_SIZE
    if function_name != "replace":
        return _enforce_size_limit(
            _GROWTH_FACTORS.get(function_name, 1) * (sum(sizes) + len(sizes))
        )
    if len(sizes) < 3 or any(
        argument.node.kind != "constant" for argument in arguments[1:]
    ):
        raise TemplateError("'replace' takes two fixed texts")
    text_size, old_size, new_size = sizes[:3]
    return _enforce_size_limit(
        text_size
        + math.ceil((text_size + 1) / max(1, old_size)) * max(0, new_size - old_size)
    )


def _enforce_size_limit(size: int) -> int:
    if size > _MAX_SIZE:
        raise TemplateError("a value could grow too long")
    return size
