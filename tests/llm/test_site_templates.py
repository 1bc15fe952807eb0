"""Tests for article extraction and site template removal. All pages are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.html_tree import parse
from fleetgauge.llm.main_text import extract_main_blocks
from fleetgauge.llm.site_templates import extract_main_text, find_site_templates
from tests.llm.corpus import make_df, make_random_text, sort_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def parse_main_blocks(markup):
    return extract_main_blocks(parse(markup))[0]


def make_unmarked_page(paragraphs, current=0):
    """Build a page with no tag or class names that distinguish the article from boilerplate."""
    article_html = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f'<body><div class="c{current}"><div>Welcome to our site</div><div>Open daily</div></div>'
        f"<div>{article_html}<div>Tell your friends</div></div><div><p>We keep your data.</p></div>"
    )


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<p>a &amp;lt;\n\t b&nbsp;&#x1F527;&#0065;</p> c<br>d",
            ["a &lt; b 🔧A", "c d"],
        ),
        (
            "<p><b>one<br><p>t<i>w</i>o</b> too</p></p>three",
            ["one", "two too", "three"],
        ),
        (
            "<title>x</title><script>s='</p><p>x'</script><style>x</style><!-- <p>x -->a",
            ["a"],
        ),
        (
            '<P title="a>b">1 < 2 <3</P><ul><li>x<li>y</ul><td>v<td>w',
            ["1 < 2 <3", *"xyvw"],
        ),
        (
            "<nav>x</nav><header>x</header>a<aside>x</aside><form>x</form><footer>x",
            ["a"],
        ),
        ('<p class="top-ad">x<p hidden>x<p class="load" title="a hidden ad">a', ["a"]),
        ("<p>a<div id=comments><article>a much longer one</article></div>", ["a"]),
        (
            "x<article><h1>a</h1><div class='share'>x</div><p>b</article><p>x",
            ["a", "b"],
        ),
        (
            '<form class="has-sidebar"><article><header><h1>a</h1></header>b</article>',
            ["a", "b"],
        ),
        ("<article>short</article><article>the longer</article>", ["the longer"]),
        ("<div><a>x</a> <a>xxxx</a></div><p>See <a>this</a> page", ["See this page"]),
        ("<div><h1>a</h1><p>the text</div><div><p>a reader's</div>", ["a", "the text"]),
        ('<form class="has-sidebar"><h1>a</h1><p>b<aside>x</aside></form>', ["a", "b"]),
        ("a<script>never closed", ["a"]),
    ],
)
def test_parses_markup_like_a_browser(markup, expected):
    assert parse_main_blocks(markup) == expected


@pytest.mark.parametrize(
    "markup, expected",
    [
        ('<h2 id="related-work">Related work</h2><p id="related">x', ["Related work"]),
        (
            '<h2><span id="Social_life">Social life</span><a class="share">x</a>',
            ["Social life"],
        ),
        ('<h2 class="section-header">a</h2><h3 class="comments-title">x</h3>', ["a"]),
        (
            '<table><thead><tr class="header"><th>Year</thead><tr><td id="sidebar">x',
            ["Year"],
        ),
        (
            '<pre>a <span class="token comment"># why</span><button>x</button></pre>',
            ["a # why"],
        ),
        ('<p>a<div class="comment"><pre>x</pre></div><pre hidden>x</pre>', ["a"]),
    ],
)
def test_headings_and_code_are_not_misclassified_as_boilerplate_by_id_or_class(
    markup, expected
):
    assert parse_main_blocks(f"<article>{markup}</article>") == expected


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>", "<", '<a x="', "<!--", "</p>", "<li><p>", "<script ", "&#1", "1"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert parse_main_blocks("<p>a</p>&#" + piece * 50_000)[0] == "a"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / p h1 article main a li ' \" = &#0; !-- x".split() + [" "]
        )
    )
)
def test_blocks_are_nonempty_and_whitespace_normalized(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in parse_main_blocks("".join(fragments))
    )


@pytest.mark.usefixtures("either_plan")
def test_removes_templates_per_host_and_preserves_articles(spark):
    rng, rows, expected = random.Random(1), [], []

    def add_page(url, markup, expected_blocks):
        rows.append((len(rows), url, markup))
        expected.append((len(expected), url, "\n".join(expected_blocks)))

    for i in range(30):
        paragraphs = [
            make_random_text(rng, 6),
            *["A stock phrase."] * (i < 8),
            make_random_text(rng, 3),
        ]
        for copy in range(40 if i == 0 else 1):
            markup = make_unmarked_page([*paragraphs, "Subscribe today."], current=i)
            add_page(f"HTTPS://me@Big.Example:80/{i}?copy={copy}", markup, paragraphs)
    for i in range(6):
        paragraphs = [
            make_random_text(rng, 2000 if i == 0 else 5),
            "Open daily" * (i == 0) or str(i),
        ]
        markup = "<article><p>{}<p>{}<div>Print this page</div></article>".format(
            *paragraphs
        )
        add_page(f"http://other.example/{i}", markup, paragraphs)
    unfiltered_blocks = [
        "Welcome to our site",
        "Open daily",
        "Own text.",
        "Tell your friends",
    ]
    for url in ("http://lonely.example/", None, None, None, "no address"):
        add_page(
            url,
            make_unmarked_page(["Own text."]),
            [*unfiltered_blocks, "We keep your data."],
        )
    add_page("http://big.example/null", None, [])
    add_page("http://big.example/empty", "", [])
    rows += [rows[50], (None, *rows[51][1:])]
    expected += [expected[50], (None, *expected[51][1:])]

    texts = extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).collect()
    assert sort_rows([row[:3] for row in texts]) == sort_rows(expected)
    assert {row.n_template_parts for row in texts if "Big" in (row.url or "")} == {4}


@pytest.mark.parametrize("is_stored", [False, True])
def test_removes_boilerplate_from_small_section_of_large_host(spark, is_stored):
    rows, expected = [], []
    for i in range(2000):
        notice = "<div>More from the garden section</div>" * (i < 80)
        paragraphs = [f"The text of article {i}, which no other page has.", f"Part {i}"]
        paragraphs += ["A stock phrase."] * (i % 25 == 0)
        markup = f"<article><p>{'<p>'.join(paragraphs)}{notice}</article>"
        rows.append((i, f"http://big.example/{i}", markup))
        expected.append((i, "\n".join(paragraphs), int(i < 80)))
    pages = make_df(spark, rows, PAGES_SCHEMA)
    texts = extract_main_text(pages, find_site_templates(pages) if is_stored else None)
    assert sort_rows(texts.select("page_id", "text", "n_template_parts")) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).collect() == []
