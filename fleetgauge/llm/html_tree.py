"""Parse possibly malformed HTML into a flat tree with subtree hashes.

The parser uses no recursion or backtracking, so it runs in linear time for any nesting or markup.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import xxhash

# Standard HTML tags, grouped by how they affect text flow.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta source track wbr".split()
)
# Start tag -> (open tags it implicitly closes, container tags that limit the scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "a": (("a",), ()),
}

# Matches text followed by non-rendered markup, a tag, or the end of the input.
_TEXT_AND_MARKUP = re.compile(
    r"""((?:[^<]++|<(?![a-z/!?]))*+)
    (?: <!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|iframe)(?=[\s>])(?![^>]*/>).*?(?:</\2[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[^>]*+>?
      | \Z
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass(eq=False)
class Element:
    """An HTML element. Block elements that contain text have a ``digest`` of their subtree.

    The digest covers block tag names and text but excludes attributes and inline markup, so a menu
    hashes the same on every page regardless of which link is marked as active.
    """

    tag: str
    attributes: str
    parent: Element | None
    digest: int | None = None


@dataclass
class Tree:
    """Elements in preorder, and text runs ``(block number, element, text)`` in document order."""

    elements: list[Element]
    runs: list[tuple[int, Element, str]]


def parse(markup: str) -> Tree:
    """Parse a page, decoding character references and skipping scripts, styles and comments."""
    builder = _TreeBuilder()
    for text, _, slash, tag, attributes in _TEXT_AND_MARKUP.findall(markup):
        if text:
            builder.add_text(
                html.unescape(_shorten_char_references(text)) if "&" in text else text
            )
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.close_from(1)
    return builder.tree


def _shorten_char_references(text: str) -> str:
    """Truncate decimal references to fit Python's int digit limit; code points need at most 7."""
    return re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text


class _TreeBuilder:
    def __init__(self) -> None:
        root = Element("html", "", None)
        self.tree = Tree([root], [])
        self._open = [root]
        self._depths_of: dict[str, list[int]] = defaultdict(list)
        # Stack of open blocks as (depth, digest inputs).
        self._blocks: list[tuple[int, list[str]]] = [(0, [])]
        self._block_number = 0

    def add_text(self, text: str) -> None:
        self.tree.runs.append((self._block_number, self._open[-1], text))
        if content := text.strip():
            self._blocks[-1][1].append(content)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            close_depth, container_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > (
                container_depth if tag in BLOCK_TAGS else self._blocks[-1][0]
            ):
                self.close_from(close_depth)
        if tag in BLOCK_TAGS:
            self._block_number += 1
            if paragraph_depths := self._depths_of["p"]:
                self.close_from(paragraph_depths[-1])
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        element = Element(tag, attributes, self._open[-1])
        depth = len(self._open)
        self.tree.elements.append(element)
        self._open.append(element)
        self._depths_of[tag].append(depth)
        if tag in BLOCK_TAGS:
            self._blocks.append((depth, []))

    def end(self, tag: str) -> None:
        depths = self._depths_of.get(tag)
        # An inline end tag never closes a block element.
        if depths and (tag in BLOCK_TAGS or depths[-1] > self._blocks[-1][0]):
            self.close_from(depths[-1])

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths_of[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self._block_number += 1
                if content := self._blocks.pop()[1]:
                    element.digest = hash_text("\0".join([element.tag, *content]))
                    self._blocks[-1][1].append(str(element.digest))

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths_of[tag][-1] for tag in tags if self._depths_of[tag]),
            default=0,
        )


def hash_text(text: str) -> int:
    """Return a non-negative hash of ``text`` that fits in a signed 64-bit integer."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
