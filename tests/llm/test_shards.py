"""Tests that shards store each token once, in permuted order, and support resuming at any slot."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

from fleetgauge.llm.feistel import FeistelPermutation
from fleetgauge.llm.shards import Shards, write_shards
from tests.llm.corpus import make_df, make_random_text

LAYOUT = {"sequence_length": 64, "sequences_per_shard": 20, "docs_per_run": 16}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        None,
        "",
        make_random_text(rng, 300),
        *(make_random_text(rng, rng.randint(1, 9)) for _ in range(60)),
    ]
    return [(None, "Without an id."), *enumerate(texts), (len(texts) - 1, texts[-1])]


@pytest.fixture(scope="module")
def shards(spark, vocabulary, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("token shards"))
    return write_shards(
        make_df(spark, rows[::-1]), vocabulary, folder, "first", **LAYOUT
    )


def read_shard_files(shards):
    return [file.read_bytes() for file in sorted(Path(shards.folder).glob("*.bin"))]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_for_any_size(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert list(permutation.backward(slots)) == list(range(size))


def test_permutation_is_uncorrelated_across_keys_and_supports_large_ranges():
    indices = np.arange(5000)
    orders = [FeistelPermutation(5000, key).forward(indices) for key in ("a", "b")]
    assert np.abs(np.corrcoef([indices, *orders]) - np.eye(3)).max() < 0.05
    large_permutation = FeistelPermutation(2**62 + 1, "a")
    assert list(large_permutation.backward(large_permutation.forward(indices))) == list(
        indices
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a").forward([5])


def test_inverting_permutation_restores_documents(spark, shards, rows, ids_of):
    sequences = np.concatenate(list(Shards.open(shards.folder).batches(7)))
    index = sorted(shards.index(spark).collect(), key=lambda row: row.sequence_id)
    slots = FeistelPermutation(len(sequences), "first").forward(
        np.arange(len(sequences))
    )
    assert [row.slot for row in index] == list(slots)
    token_ids = np.concatenate([sequences[row.slot, : row.n_tokens] for row in index])
    assert list(token_ids) == [token for _, text in rows for token in ids_of(text)]
    assert not any(sequences[row.slot, row.n_tokens :].any() for row in index)


def test_slots_have_fixed_stride_and_reads_resume_from_slot(spark, shards):
    files = read_shard_files(shards)
    assert len(files) == shards.n_shards > 8 and set(map(len, files[:-1])) == {
        20 * 64 * 2
    }
    sequences = shards.read(spark).collect()
    assert sorted(row.slot for row in sequences) == list(range(shards.n_sequences))
    assert all(
        files[row.shard][row.byte_offset :][: shards.stride] == row.ids
        for row in sequences
    )
    resumed = b"".join(batch.tobytes() for batch in shards.batches(8, start=33))
    assert resumed == b"".join(files)[33 * shards.stride :]


def test_shard_bytes_are_independent_of_partitioning_and_wave_count(
    spark, vocabulary, rows, shards, tmp_path
):
    docs = make_df(spark, rows).repartition(4)
    rewritten = write_shards(
        docs, vocabulary, str(tmp_path), "first", n_waves=1, **LAYOUT
    )
    assert read_shard_files(rewritten) == read_shard_files(shards)
    with pytest.raises(FileExistsError):
        write_shards(docs, vocabulary, str(tmp_path), "second")


def test_empty_input_writes_manifest_without_shards(spark, vocabulary, tmp_path):
    write_shards(make_df(spark, []), vocabulary, str(tmp_path / "new"), "first")
    shards = Shards.open(str(tmp_path / "new"))
    assert list(shards.batches(8)) == shards.read(spark).collect() == []
    assert shards.index(spark).collect() == []
