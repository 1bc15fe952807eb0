"""Extract the main text of web pages by removing each site's template.

Menus, footers and notices repeat across a host's pages, regardless of how their markup is named.
The first pass hashes each page's subtrees, Spark counts the hashes per host, and the second pass
removes recurring subtrees. Counts are partially aggregated before the shuffle, and each page
receives only the template entries it matches, so a host with most of the pages causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.html_tree import hash_text, parse
from fleetgauge.llm.main_text import extract_main_blocks
from fleetgauge.llm.words import chunk_texts
from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.scratch import materialize, release

# Sentinel digest added to every page, so its count is the number of pages.
_ANY_PAGE = -1
# Join key made of two hashes of the host and markup, since ids may be null or duplicated.
_PAGE_KEY = ("page_a", "page_b")
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"


@dataclass(frozen=True)
class FrequencyThreshold:
    """Require a subtree on at least ``min_pages`` and ``min_share`` of a host's distinct pages.

    If ``enough_pages`` is set, reaching that count waives the ``min_share`` requirement.
    """

    min_pages: int
    min_share: float
    enough_pages: int | None = None

    def is_reached(self) -> Column:
        """Return whether a row's ``count`` meets the threshold for its ``n_pages``."""
        required_count = F.least(
            self.min_share * F.col("n_pages"), F.lit(self.enough_pages)
        )
        return F.col("count") >= F.greatest(required_count, F.lit(self.min_pages))


_RECURRING = FrequencyThreshold(3, 0.05, enough_pages=50)
_SITE_WIDE = FrequencyThreshold(5, 0.6)


def find_site_templates(
    pages: DataFrame,
    recurring: FrequencyThreshold = _RECURRING,
    site_wide: FrequencyThreshold = _SITE_WIDE,
) -> DataFrame:
    """Return ``(host, digest, is_site_wide)`` for each subtree meeting the ``recurring`` threshold.

    Pages are deduplicated by their longest block, so an article served at many URLs isn't
    mistaken for part of the template.
    """
    outlines = _extract_outlines(pages)
    templates = _find_templates(outlines, recurring, site_wide)
    release(outlines)
    return templates


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return the id, URL and main ``text`` for each ``(page_id, url, html)`` row in ``pages``.

    Whitespace within a block is collapsed to one space, and blocks are joined with newlines.
    ``n_template_parts`` counts the template subtrees removed. Pass precomputed ``templates`` from
    an earlier crawl to apply them to new pages.

    Null or empty HTML produces empty text. Pages whose URL is null or has no host have no template,
    so only boilerplate identified by their markup is removed. Duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """

    @F.arrow_udf("text string, n_template_parts bigint")
    def extract_text(
        markups: pa.Array, recurring: pa.Array, site_wide: pa.Array
    ) -> pa.Array:
        texts, removed_counts = [], []
        for markup, *digests in zip(
            markups, _iter_digest_sets(recurring), _iter_digest_sets(site_wide)
        ):
            blocks, n_removed = extract_main_blocks(
                parse(markup.as_py() or ""), *digests
            )
            texts.append("\n".join(blocks))
            removed_counts.append(n_removed)
        return pa.StructArray.from_arrays(
            [texts, removed_counts], ["text", "n_template_parts"]
        )

    outlines = _extract_outlines(pages)
    intermediates = [outlines]
    if templates is None:
        templates = _find_templates(outlines, _RECURRING, _SITE_WIDE)
        intermediates.append(templates)
    matches = materialize(
        _match_page_templates(outlines, templates), "parts", replacing=intermediates
    )
    return (
        lookup_join(
            _with_page_key(pages.select("page_id", "url", "html")), matches, *_PAGE_KEY
        )
        .select(
            "page_id",
            "url",
            extract_text("html", "recurring", "site_wide").alias("main"),
        )
        .select("page_id", "url", "main.*")
    )


def _extract_outlines(pages: DataFrame) -> DataFrame:
    """Return each page's key, ``host``, ``signature`` and subtree ``digests``."""

    @F.arrow_udf("signature bigint, digests array<bigint>")
    def parse_outlines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_texts(batches):
            signatures, digests = zip(*map(_parse_outline, chunk.to_pylist()))
            yield pa.StructArray.from_arrays(
                [signatures, digests], ["signature", "digests"]
            )

    pages_with_host = _with_page_key(pages.select("url", "html")).where(
        "host IS NOT NULL"
    )
    outlines = pages_with_host.withColumn("page", parse_outlines("html")).select(
        *_PAGE_KEY, "host", "page.*"
    )
    return materialize(outlines, "outlines")


def _find_templates(
    outlines: DataFrame, recurring: FrequencyThreshold, site_wide: FrequencyThreshold
) -> DataFrame:
    counts = (
        outlines.groupBy("host", "signature")
        .agg(F.min("digests").alias("digests"))
        .select("host", F.explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .count()
    )
    counts = materialize(
        counts.where(F.col("count") >= recurring.min_pages), "subtrees"
    )
    is_total = F.col("digest") == _ANY_PAGE
    host_totals = counts.where(is_total).select("host", F.col("count").alias("n_pages"))
    templates = (
        lookup_join(counts.where(~is_total), host_totals, "host", how="inner")
        .where(recurring.is_reached())
        .select("host", "digest", site_wide.is_reached().alias("is_site_wide"))
    )
    return materialize(templates, "templates", replacing=[counts])


def _match_page_templates(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the ``recurring`` and ``site_wide`` subtree digests for each page key."""
    subtrees = outlines.select(*_PAGE_KEY, "host", F.explode("digests").alias("digest"))
    return (
        lookup_join(subtrees, templates, "host", "digest", how="inner")
        .groupBy(*_PAGE_KEY)
        .agg(
            F.collect_set("digest").alias("recurring"),
            F.collect_set(F.when(F.col("is_site_wide"), F.col("digest"))).alias(
                "site_wide"
            ),
        )
    )


def _with_page_key(pages: DataFrame) -> DataFrame:
    key_columns = {name: F.xxhash64(F.lit(name), "host", "html") for name in _PAGE_KEY}
    return pages.select("*", _extract_host()).withColumns(key_columns)


def _extract_host() -> Column:
    return F.nullif(
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")
    ).alias("host")


def _parse_outline(markup: str) -> tuple[int, list[int]]:
    tree = parse(markup)
    digests = {element.digest for element in tree.elements} - {None}
    blocks, _ = extract_main_blocks(tree)
    return hash_text("\n".join(sorted(blocks, key=len)[-1:])), [
        _ANY_PAGE,
        *sorted(digests),
    ]


def _iter_digest_sets(digest_lists: pa.Array) -> Iterator[set[int]]:
    for digests in digest_lists.to_numpy(zero_copy_only=False):
        yield set() if digests is None else set(digests.tolist())
