"""Detect documents that leak benchmark items, even when their passages are reordered.

A *seed* is the hash of an n-gram of ``min_match`` words. Documents are joined to items on shared
seeds, and greedy string tiling measures how much of each item the document covers.
Full texts are never shuffled: a Bloom filter of the benchmark's seeds first reduces each document
to the excerpts that could be part of a tile, and most documents have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import to_list_array, concat_ranges, mix64
from fleetgauge.llm.documents import ROW_KEY, row_key, text_or_empty, drop_rows_by_key
from fleetgauge.llm.tiling import find_greedy_tiles
from fleetgauge.llm.words import TokenizedTexts, chunk_texts
from fleetgauge.llm.workers import returning_memory
from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.scratch import materialize

_EXCERPT_SCHEMA = "tokens array<bigint>, seeds array<bigint>"
_GAP_TOKEN = 0
_ITEMS_PER_BATCH = 1024
# Maximum Bloom filter size in 64-bit cells (32 MiB). Overfilling it only adds false positives.
_MAX_CELLS = 1 << 22
# A seed's low bits select a cell; the six bits at each of these offsets select a bit in that cell.
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class TilingConfig:
    """An item is leaked if tiles of ``min_match`` words or more cover ``min_coverage`` of it.

    Words are lowercased runs of letters and digits.
    """

    min_match: int = 4
    min_coverage: float = 0.5


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``n_tiles`` for each item a document leaks.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Null texts are treated as empty, and
    items shorter than ``min_match`` words are never reported. Both inputs are deduplicated, rows
    with a null ID are processed normally, and other columns are ignored. If either input is empty,
    the result is empty.
    """
    return _find_leaks(docs, benchmark, config).drop(*ROW_KEY)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and leak statistics for each row of ``docs``.

    ``n_items`` counts the items reported by :func:`find_benchmark_leaks`. ``coverage`` and
    ``item_id`` describe the item with the highest coverage, with ties broken by the smallest
    ``item_id``; they are 0 and null for a clean document.
    """
    best_match = F.min(F.struct((-F.col("coverage")).alias("rank"), "item_id"))
    leak_stats = (
        _find_leaks(docs, benchmark, config)
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            best_match["item_id"].alias("item_id"),
        )
    )
    flagged = lookup_join(docs.select("doc_id", *row_key()), leak_stats, *ROW_KEY)
    return flagged.fillna(0, ["n_items", "coverage"]).selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "coverage", "item_id"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` reported by :func:`find_benchmark_leaks`, keeping all columns."""
    return drop_rows_by_key(
        docs, _find_leaks(docs, benchmark, config).select(*ROW_KEY).distinct()
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig
) -> DataFrame:
    items = materialize(_items(benchmark, config.min_match), "items")
    seed_counts = (
        items.select(F.explode(F.array_distinct("seeds")).alias("seed"))
        .groupBy("seed")
        .count()
    )
    seed_counts = materialize(seed_counts, "seeds")
    excerpts = materialize(
        _extract_excerpts(docs, _build_bloom_filter(seed_counts), config.min_match),
        "excerpts",
    )
    distinctive_seeds = materialize(
        _select_distinctive_seeds(items, seed_counts, config),
        "telling",
        replacing=[seed_counts],
    )

    doc_seeds = excerpts.select(
        *ROW_KEY, F.explode(F.array_distinct("seeds")).alias("seed")
    )
    pairs = (
        lookup_join(doc_seeds, distinctive_seeds, "seed", how="inner")
        .drop("seed")
        .distinct()
    )
    pairs = materialize(pairs, "pairs", replacing=[distinctive_seeds])
    leaks = _tile_pairs(pairs, items, excerpts, config.min_match)
    leaks = leaks.where(F.col("coverage") >= config.min_coverage)
    return materialize(leaks, "leaks", replacing=[items, excerpts, pairs])


def _tile_pairs(
    pairs: DataFrame, items: DataFrame, excerpts: DataFrame, min_match: int
) -> DataFrame:
    """Compute the coverage and tile count of each candidate document-item pair.

    Each document's items are batched to avoid skew, even if it contains the entire benchmark.
    """

    @F.arrow_udf("array<array<bigint>>")
    def compute_tile_lengths(item_batches: pa.Array, texts: pa.Array) -> pa.Array:
        tile_lengths = [
            list(
                _tile_batch(
                    batch.values.to_numpy(zero_copy_only=False), text, min_match
                )
            )
            for batch, text in zip(item_batches, texts.to_numpy(zero_copy_only=False))
        ]
        return pa.array(tile_lengths, pa.list_(pa.list_(pa.int64())))

    batch_counts = pairs.groupBy(*ROW_KEY).agg(
        F.ceil(F.count("*") / _ITEMS_PER_BATCH).alias("n_lots")
    )
    pairs = lookup_join(
        lookup_join(pairs, batch_counts, *ROW_KEY),
        items.drop("seeds"),
        "item",
        sample_from=pairs,
    )
    item_batches = pairs.groupBy(*ROW_KEY, F.pmod("item", "n_lots").alias("lot")).agg(
        F.collect_list(F.struct("item_id", "tokens")).alias("items")
    )
    batch_ids = F.explode(F.sequence(F.lit(0), F.col("n_lots") - 1))
    replicated_excerpts = (
        excerpts.drop("seeds")
        .join(batch_counts, list(ROW_KEY))
        .withColumn("lot", batch_ids)
    )
    n_covered = F.aggregate(
        "tiles", F.lit(0).cast("bigint"), lambda total, length: total + length
    )
    return (
        item_batches.join(replicated_excerpts, [*ROW_KEY, "lot"])
        .hint("rebalance")
        # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter.
        .withColumn(
            "tiles", compute_tile_lengths.asNondeterministic()("items.tokens", "tokens")
        )
        .select(*ROW_KEY, "doc_id", F.inline(F.arrays_zip("items", "tiles")))
        .withColumns(
            {"coverage": n_covered / F.size("items.tokens"), "n_tiles": F.size("tiles")}
        )
        .select(*ROW_KEY, "doc_id", "items.item_id", "coverage", "n_tiles")
    )


def _tile_batch(
    items: np.ndarray, text: np.ndarray, min_match: int
) -> Iterator[list[int]]:
    """Yield each item's tile lengths, using only the tokens of ``text`` covered by shared seeds."""
    text_seeds = _hash_seeds(text, min_match)
    sort_order = np.argsort(text_seeds)
    for item in items:
        item_seeds, sides = np.unique(_hash_seeds(item, min_match)), ("left", "right")
        starts, ends = (
            np.searchsorted(text_seeds, item_seeds, side, sort_order) for side in sides
        )
        positions = np.unique(
            sort_order[concat_ranges(starts, ends - starts), None]
            + np.arange(min_match)
        )
        shared_tokens = np.insert(
            text[positions], np.flatnonzero(np.diff(positions) > 1) + 1, _GAP_TOKEN
        )
        yield [
            tile.length for tile in find_greedy_tiles(item, shared_tokens, min_match)
        ]


def _hash_seeds(tokens: np.ndarray, min_match: int) -> np.ndarray:
    seeds = np.zeros(max(0, len(tokens) - min_match + 1), np.uint64)
    for offset in range(min_match):
        seeds *= np.uint64(0x9E3779B97F4A7C15)
        seeds += tokens[offset : offset + len(seeds)].view(np.uint64)
    return mix64(seeds)


def _items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return each item's join key ``item``, ``item_id``, and ordered ``tokens`` and ``seeds``."""

    @F.arrow_udf(_EXCERPT_SCHEMA)
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _extract_excerpt_batch(texts, min_match, None)
            for texts in chunk_texts(batches)
        )

    return (
        benchmark.select("item_id", text_or_empty().alias("text"))
        .distinct()
        .select(
            F.xxhash64("item_id", "text").alias("item"),
            "item_id",
            tokenize("text").alias("all"),
        )
        .select("item", "item_id", "all.*")
    )


def _extract_excerpts(docs: DataFrame, cells: np.ndarray, min_match: int) -> DataFrame:
    broadcast_cells = docs.sparkSession.sparkContext.broadcast(cells)

    @F.arrow_udf(_EXCERPT_SCHEMA)
    @returning_memory
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _extract_excerpt_batch(texts, min_match, broadcast_cells.value)
            for texts in chunk_texts(batches)
        )

    return (
        docs.select(
            "doc_id", *row_key(), extract.asNondeterministic()("text").alias("found")
        )
        .where(F.size("found.seeds") > 0)
        .select(*ROW_KEY, "doc_id", "found.*")
        .distinct()
    )


def _extract_excerpt_batch(
    texts: pa.Array, min_match: int, cells: np.ndarray | None
) -> pa.StructArray:
    """Return each text's seeds that pass the Bloom filter and the tokens they cover.

    Gap tokens mark omitted words.
    """
    words = TokenizedTexts.of(texts).refined(_split_alphanumeric)
    tokens = words.hashes()[words.codes]
    seeds = _hash_seeds(tokens, min_match)
    starts = (
        np.arange(len(seeds)) if cells is None else _probe_bloom_filter(seeds, cells)
    )
    starts = starts[words.text_at(starts) == words.text_at(starts + min_match - 1)]
    is_covered = np.zeros(len(tokens), bool)
    for offset in range(min_match):
        is_covered[starts + offset] = True
    follows_covered = np.r_[False, is_covered]
    follows_covered[words.bounds] = False
    excerpt_indices = np.flatnonzero(is_covered | follows_covered[:-1])
    excerpts = np.where(
        is_covered[excerpt_indices], tokens[excerpt_indices].view(np.int64), _GAP_TOKEN
    )
    columns = [
        to_list_array(excerpts, np.searchsorted(excerpt_indices, words.bounds)),
        to_list_array(
            seeds[starts].view(np.int64), np.searchsorted(starts, words.bounds)
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["tokens", "seeds"])


def _split_alphanumeric(spelled: pa.Array) -> pa.ListArray:
    words = pc.utf8_rtrim(pc.utf8_lower(spelled), ".,")
    needs_split = pc.invert(pc.utf8_is_alnum(words))
    space_separated = pc.replace_substring_regex(
        words.filter(needs_split), r"[^\pL\pN\pM]+", " "
    )
    return pc.ascii_split_whitespace(
        pc.replace_with_mask(words, needs_split, space_separated)
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    cells = np.zeros(min(_MAX_CELLS, 4 << seeds.count().bit_length()), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    cell_index = F.col("seed").bitwiseAND(len(cells) - 1).alias("cell")
    cell_masks = (
        seeds.groupBy(cell_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    cell_values = cells[seeds.view(np.int64) & (len(cells) - 1)]
    starts = np.flatnonzero(cell_values)
    for shift in _BLOOM_BIT_SHIFTS:
        bit = seeds[starts] >> np.uint64(shift) & np.uint64(63)
        starts = starts[(cell_values[starts] >> bit & np.uint64(1)) != 0]
    return starts


def _select_distinctive_seeds(
    items: DataFrame, seed_counts: DataFrame, config: TilingConfig
) -> DataFrame:
    """Select seeds for each ``item`` such that any document leaking it contains at least one.

    This is prefix filtering: the seeds most frequent across items are dropped as long as their
    combined coverage stays below ``min_coverage``. It keeps a boilerplate phrase from joining
    every item that contains it to every document that contains it.
    """

    def select_item_seeds(ranked_seeds: list[dict]) -> list[int]:
        is_covered = np.zeros(len(ranked_seeds) + config.min_match - 1, bool)
        for n_dropped, entry in enumerate(ranked_seeds):
            is_covered[entry["start"] : entry["start"] + config.min_match] = True
            if np.count_nonzero(is_covered) / len(is_covered) >= config.min_coverage:
                return list({entry["seed"] for entry in ranked_seeds[n_dropped:]})
        return []

    @F.arrow_udf("array<bigint>")
    def select_seeds(batch: pa.Array) -> pa.Array:
        return pa.array(
            [select_item_seeds(entries.as_py()) for entries in batch],
            pa.list_(pa.int64()),
        )

    seed_positions = items.select("item", F.posexplode("seeds").alias("start", "seed"))
    seeds_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "start", "seed")), asc=False
    )
    return (
        lookup_join(seed_positions, seed_counts, "seed", how="inner")
        .groupBy("item")
        .agg(seeds_by_frequency.alias("ranked"))
        .select("item", F.explode(select_seeds("ranked")).alias("seed"))
    )
