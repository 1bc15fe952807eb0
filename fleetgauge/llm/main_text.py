"""Extract a page's main text by removing the site template and boilerplate elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from itertools import groupby
from operator import itemgetter

from fleetgauge.llm.html_tree import Element, Tree

# Tags, ARIA roles and common class and id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav noscript object select svg "
    "template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply search share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_PROSE_TAGS = frozenset(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre td th tr ul".split()
)
_TITLE_TAGS = frozenset("h1 h2 h3 h4 h5 h6 th thead".split())
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN_PATTERN = re.compile(
    r"""^(?:"[^"]*"|[^"])*?\shidden(?![\w-])|display\s*:\s*none"""
)
_MAX_LINK_SHARE = 0.8
_MIN_CONTENT_SHARE = 0.25


def extract_main_blocks(
    tree: Tree,
    recurring_digests: Collection[int] = (),
    site_wide_digests: Collection[int] = (),
) -> tuple[list[str], int]:
    """Return the article's text blocks and the number of template subtrees removed.

    Subtrees that match ``recurring_digests`` are removed. A recurring paragraph within the page's
    own content is more likely a stock phrase, so it is removed only if it also matches
    ``site_wide_digests``. Even then it is kept if such paragraphs make up most of the page, as on a
    duplicate page. Ads and comments vary between pages, so elements whose markup indicates
    boilerplate are removed as well.
    """
    protected = set(
        _iter_self_and_ancestors(
            _find_semantic_headline(tree) or _find_page_wrapper(tree)
        )
    )
    code_roots = {
        element for element in tree.elements if element.tag in ("code", "pre")
    }
    code = _with_descendants(tree, code_roots)
    flagged = {
        element
        for element in tree.elements
        if _is_boilerplate(element, element in code)
    }
    boilerplate = _with_descendants(tree, flagged - protected)
    article = _find_semantic_article(tree, boilerplate, protected)
    protected.update(_iter_self_and_ancestors(article))

    repeated = {
        element for element in tree.elements if element.digest in recurring_digests
    } - protected
    stock_phrases = _find_stock_phrases(tree, repeated, article)
    template = _with_descendants(tree, repeated - stock_phrases)
    sizes = _compute_text_sizes(tree, template | boilerplate)
    content = article or _infer_article(tree, sizes)
    if site_phrases := {
        element for element in stock_phrases if element.digest in site_wide_digests
    }:
        expanded_template = _with_descendants(tree, template | site_phrases)
        if (
            2 * _compute_text_sizes(tree, expanded_template | boilerplate)[content]
            >= sizes[content]
        ):
            template = expanded_template

    retained = _with_descendants(tree, {content}) - template - boilerplate
    links = (
        set() if article else {element for element in retained if element.tag == "a"}
    )
    blocks = list(_blocks(tree, retained, _with_descendants(tree, links)))
    return blocks, sum(element.parent not in template for element in template)


def _is_boilerplate(element: Element, is_code: bool) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return True
    if not element.attributes or element.tag in ("html", "body", "main"):
        return False
    if _HIDDEN_PATTERN.search(element.attributes.lower()):
        return True
    # Inside code, classes such as "comment" come from syntax highlighting and aren't boilerplate.
    return not is_code and not _BOILERPLATE_WORDS.isdisjoint(
        _extract_attribute_words(element)
    )


def _extract_attribute_words(element: Element) -> set[str]:
    """Return the words in the element's class, id and role attributes.

    For titles, skip "header", which is legitimate there, and the id, which only repeats the text.
    """
    is_title = element.tag in _TITLE_TAGS or element.parent.tag in _TITLE_TAGS
    attributes = _NAME_ATTRIBUTE_PATTERN.findall(element.attributes.lower())
    attribute_text = " ".join(
        value for name, value in attributes if name != "id" or not is_title
    )
    return set(re.findall("[a-z0-9]+", attribute_text)) - (
        {"header"} if is_title else set()
    )


def _find_semantic_headline(tree: Tree) -> Element | None:
    """Return the first ``h1`` in an ``article`` or ``main``, falling back to ``main`` itself."""
    containers = [
        element for element in tree.elements if element.tag in ("article", "main")
    ]
    descendants = _with_descendants(tree, set(containers))
    headlines = (
        element
        for element in tree.elements
        if element.tag == "h1" and element in descendants
    )
    return next(
        headlines,
        next((element for element in containers if element.tag == "main"), None),
    )


def _find_page_wrapper(tree: Tree) -> Element | None:
    """Return the headline's nearest ancestor that holds most of the text, whatever its markup."""
    sizes = _compute_text_sizes(tree, set())
    headline = next((element for element in tree.elements if element.tag == "h1"), None)
    ancestors = _iter_self_and_ancestors(headline and headline.parent)
    return next(
        (
            element
            for element in ancestors
            if 2 * sizes[element] > sizes[tree.elements[0]]
        ),
        None,
    )


def _find_semantic_article(
    tree: Tree, boilerplate: set[Element], protected: set[Element]
) -> Element | None:
    """Return the headline's nearest ``article`` or ``main`` ancestor, or the one with most text."""
    candidates = [
        element
        for element in tree.elements
        if element.tag in ("article", "main") and element not in boilerplate
    ]
    if headline_ancestors := [
        element for element in candidates if element in protected
    ]:
        return headline_ancestors[-1]
    return max(
        candidates, key=_compute_text_sizes(tree, boilerplate).__getitem__, default=None
    )


def _infer_article(tree: Tree, sizes: Counter[Element]) -> Element:
    """Return the headline's nearest ancestor with enough of the remaining text, or the root."""
    root = tree.elements[0]
    headlines = (
        element for element in tree.elements if element.tag == "h1" and sizes[element]
    )
    headline = next(headlines, None)
    min_size = sizes[headline] + _MIN_CONTENT_SHARE * (sizes[root] - sizes[headline])
    return next(
        (
            element
            for element in _iter_self_and_ancestors(headline)
            if sizes[element] > min_size
        ),
        root,
    )


def _find_stock_phrases(
    tree: Tree, repeated: set[Element], article: Element | None
) -> set[Element]:
    if not repeated:
        return set()
    prose = [
        element
        for element in tree.elements
        if element.tag in _PROSE_TAGS and element.digest
    ]
    if article:
        containers = _with_descendants(tree, {article})
    else:
        containers = {element.parent for element in prose if element not in repeated}
    return {
        element
        for element in prose
        if element in repeated and element.parent in containers
    }


def _blocks(tree: Tree, retained: set[Element], links: set[Element]) -> Iterator[str]:
    for _, runs in groupby(
        (run for run in tree.runs if run[1] in retained), itemgetter(0)
    ):
        runs = list(runs)
        text = " ".join("".join(text for _, _, text in runs).split())
        n_link_chars = sum(
            len(text.strip()) for _, element, text in runs if element in links
        )
        if n_link_chars < _MAX_LINK_SHARE * len(text):
            yield text


def _compute_text_sizes(tree: Tree, excluded: set[Element]) -> Counter[Element]:
    sizes = Counter()
    for _, element, text in tree.runs:
        if element not in excluded:
            sizes[element] += len(text.strip())
    for element in tree.elements[:0:-1]:
        if element in sizes:
            sizes[element.parent] += sizes[element]
    return sizes


def _with_descendants(tree: Tree, elements: set[Element]) -> set[Element]:
    result = set(elements)
    if result:
        for element in tree.elements:
            if element.parent in result:
                result.add(element)
    return result


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
