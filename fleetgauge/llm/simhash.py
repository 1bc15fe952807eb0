"""Near-duplicate document detection using SimHash fingerprints and pigeonhole blocking.

When split into ``b`` blocks, two fingerprints that differ in at most ``d`` bits match on at least
``b - d`` blocks (Manku, Jain and Das Sarma, 2007). Distinct fingerprints are bucketed by every such
combination of blocks, and the Hamming distance is verified within each bucket. Oversized buckets
are split the same way on their remaining bits, which bounds bucket size without losing matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.documents import (
    ROW_KEY,
    select_one_row_per_key,
    row_key,
    drop_rows_by_key,
)
from fleetgauge.llm.words import chunk_texts
from fleetgauge.llm.workers import returning_memory
from fleetgauge.plans.graphs import connected_components
from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.scratch import materialize, release

_SEED = 42
_BITS = 64
# At Hamming distance 2, using three of five blocks gives keys of about 38 bits, so unrelated
# documents rarely share a bucket, even among tens of billions.
_BLOCKS_PER_KEY = 3
_BUCKET_KEY = ("mask", "masked")
_SHINGLES_PER_BATCH = 60_000


def simhash_classes(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Fingerprints match if they differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in a document's connected component. ``max_bucket_size`` only affects performance.

    Null and blank texts have fingerprint zero and are matched normally. Duplicate rows produce
    duplicate results. Rows with a null id are matched too, but never supply a component id. Other
    columns are ignored, and empty input produces empty output.
    """
    members = _assign_components(docs, shingle_words, max_distance, max_bucket_size)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), _BITS // 4, "0"))
    return members.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Deduplicate to one row per :func:`simhash_classes` component, preserving all columns.

    Keeps a single copy of the row with the smallest id. A row with a null id is kept only if all
    ids in its component are null.
    """
    members = _assign_components(docs, shingle_words, max_distance, max_bucket_size)
    is_canonical = F.struct(*ROW_KEY) == F.col("first.key")
    duplicate_keys = materialize(
        members.groupBy(*ROW_KEY, is_canonical.alias("is_first"))
        .count()
        .where("count > 1 OR NOT is_first"),
        "surplus",
    )
    unique_docs = drop_rows_by_key(docs, duplicate_keys)
    keys_to_restore = duplicate_keys.where("is_first")
    return (
        unique_docs
        if keys_to_restore.isEmpty()
        else unique_docs.union(select_one_row_per_key(docs, keys_to_restore))
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        hash_bytes = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def connect_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Build edges ``(a, b)`` between distinct fingerprints, preserving match graph connectivity.

    Each bucket emits a spanning forest of its matches, so it never has more edges than members.
    """
    # Above this size, a bucket's members differ in enough bits to split it again.
    max_bucket_size = max(max_bucket_size, 2**max_distance)
    masks = _refine_masks(0, max_distance + _BLOCKS_PER_KEY, max_distance)
    bucketed = _with_bucket_keys(fingerprints, _to_long_array(masks))
    finalized = []
    oversized = []
    while True:
        sizes = bucketed.groupBy(*_BUCKET_KEY).count()
        oversized.append(
            materialize(sizes.where(F.col("count") > max_bucket_size), "crowded")
        )
        masks = [mask for (mask,) in oversized[-1].select("mask").distinct().collect()]
        if not masks:
            break
        finalized.append(
            lookup_join(bucketed, oversized[-1], *_BUCKET_KEY, how="left_anti")
        )
        refined_masks = (
            _to_long_array(_refine_masks(mask, max_distance + 1, max_distance))
            for mask in masks
        )
        bucketed = _with_bucket_keys(
            lookup_join(bucketed, oversized[-1], *_BUCKET_KEY, how="left_semi"),
            F.map_from_arrays(_to_long_array(masks), F.array(*refined_masks))[
                F.col("mask")
            ],
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["members"].to_numpy(zero_copy_only=False)
            roots = [
                _label_bucket_components(members, max_distance) for members in buckets
            ]
            yield pa.record_batch(
                [np.concatenate(roots), batch["members"].flatten()], ["a", "b"]
            )

    edges = (
        reduce(DataFrame.unionByName, finalized, bucketed)
        .groupBy(*_BUCKET_KEY)
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .mapInArrow(build_edges, "a bigint, b bigint")
    )
    return materialize(edges.where("a != b").distinct(), "links", replacing=oversized)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's id, key and fingerprint with its component's canonical row (``first``)."""

    @F.arrow_udf("bigint")
    @returning_memory
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_texts(batches):
            texts = chunk.cast(pa.binary()).to_pylist()
            hashes = np.array(
                [fingerprint(text, shingle_words) for text in texts], np.uint64
            )
            yield pa.array(hashes.view(np.int64))

    hashed_docs = docs.select(
        "doc_id", *row_key(), compute_fingerprints("text").alias("fingerprint")
    )
    hashed_docs = materialize(hashed_docs, "fingerprints")
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", F.struct(*ROW_KEY).alias("key")
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )

    edges = connect_fingerprints(fingerprints, max_distance, max_bucket_size)
    components = connected_components(edges)
    release(edges)
    labeled = lookup_join(
        fingerprints, components.toDF("fingerprint", "component"), "fingerprint"
    )
    canonical_rows = (
        labeled.dropna(subset="component").groupBy("component").agg(F.min("first"))
    )
    canonical_rows = materialize(
        canonical_rows.toDF("component", "first_linked"), "firsts"
    )
    assignments = lookup_join(labeled, canonical_rows, "component").select(
        "fingerprint", F.coalesce("first_linked", "first").alias("first")
    )
    assignments = materialize(
        assignments, "classes", replacing=[fingerprints, components, canonical_rows]
    )
    return lookup_join(hashed_docs, assignments, "fingerprint")


def _with_bucket_keys(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _refine_masks(mask: int, n_blocks: int, max_distance: int) -> list[int]:
    """Extend ``mask`` with each combination of all but ``max_distance`` blocks of unused bits."""
    unused_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
    blocks = [sum(unused_bits[offset::n_blocks]) for offset in range(n_blocks)]
    return [
        mask | sum(selected)
        for selected in combinations(blocks, n_blocks - max_distance)
    ]


def _to_long_array(bit_patterns: Sequence[int]) -> Column:
    sign_bit = 1 << (_BITS - 1)
    signed_values = (
        (bits + sign_bit) % (2 * sign_bit) - sign_bit for bits in bit_patterns
    )
    return F.array(*(F.lit(value).cast("bigint") for value in signed_values))


def _label_bucket_components(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each fingerprint in a bucket with the first member of its connected component."""
    bits = members.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = adjacency.argmax(axis=1)
    while labels.any():
        min_labels = np.where(adjacency, labels, len(members)).min(axis=1)
        if np.array_equal(min_labels, labels):
            break
        labels = min_labels[min_labels]
    return members[labels]
