"""Write token ids to binary shards in training read order.

Document tokens are packed into fixed-length sequences with consecutive ids. A keyed Feistel
permutation maps each id to a *slot* (its shuffled position), and each slot range is one file::

    shard-000000.bin    contiguous sequences: little-endian ids, no header
    index/              Parquet: sequence id, first document and unpadded length per slot
    manifest.json       written last to mark the folder as complete

A slot's file and byte offset are computed directly, so training can resume from the slot alone.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import sizes_to_offsets
from fleetgauge.llm.feistel import FeistelPermutation
from fleetgauge.llm.tokens import (
    Document,
    Vocabulary,
    to_binary_array,
    map_runs,
    batch_documents,
)
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.scratch import shuffle_cleanup, materialize, release
from fleetgauge.sources.tables import create_empty_df

_MANIFEST_FILE = "manifest.json"
_SEQUENCE_SCHEMA = (
    "run bigint, number bigint, first_doc_id bigint, n_tokens bigint, ids binary"
)
_INDEX_SCHEMA = "slot bigint, sequence_id bigint, first_doc_id bigint, n_tokens bigint"
_SEQUENCES_PER_BATCH = 1024


@dataclass(frozen=True)
class Shards:
    """A folder of shards on any file system accessible to both Spark and Arrow."""

    folder: str
    key: str
    id_type: str
    pad_id: int
    sequence_length: int
    sequences_per_shard: int
    n_sequences: int

    @classmethod
    def open(cls, folder: str) -> Shards:
        """Load the manifest of a fully written folder. Does not require a Spark session."""
        filesystem, path = _resolve_filesystem(folder)
        with filesystem.open_input_stream(f"{path}/{_MANIFEST_FILE}") as manifest:
            return cls(**json.loads(manifest.read()) | {"folder": folder})

    @property
    def n_shards(self) -> int:
        """The number of shard files; only the last may be partial."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def batches(
        self, batch_size: int, start: int = 0, stop: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield matrices of ``batch_size`` rows (fewer at a shard's end) from slot ``start`` on."""
        filesystem, path = _resolve_filesystem(self.folder)
        slot = start
        stop = self.n_sequences if stop is None else min(stop, self.n_sequences)
        while slot < stop:
            shard_id, row_offset = divmod(slot, self.sequences_per_shard)
            end_slot = min(stop, (shard_id + 1) * self.sequences_per_shard)
            with filesystem.open_input_file(f"{path}/{_shard_name(shard_id)}") as file:
                file.seek(row_offset * self.stride)
                while n_rows := min(batch_size, end_slot - slot):
                    token_ids = np.frombuffer(
                        file.read(n_rows * self.stride), self.id_type
                    )
                    yield token_ids.reshape(n_rows, self.sequence_length)
                    slot += n_rows

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the shards as a DataFrame of ``slot``, ``shard``, ``byte_offset`` and ``ids``."""

        def read_shards(
            id_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id in chain.from_iterable(
                batch["id"].to_pylist() for batch in id_batches
            ):
                slot = shard_id * self.sequences_per_shard
                for rows in self.batches(
                    _SEQUENCES_PER_BATCH, slot, slot + self.sequences_per_shard
                ):
                    yield pa.record_batch(
                        {"slot": slot + np.arange(len(rows)), "ids": _rows(rows)}
                    )
                    slot += len(rows)

        sequences = spark.range(self.n_shards).mapInArrow(
            read_shards, "slot bigint, ids binary"
        )
        return sequences.selectExpr(
            "slot",
            f"slot DIV {self.sequences_per_shard} AS shard",
            f"slot % {self.sequences_per_shard} * {self.stride} AS byte_offset",
            "ids",
        )

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index: ``slot``, ``sequence_id``, ``first_doc_id`` and unpadded ``n_tokens``."""
        if not self.n_sequences:
            return create_empty_df(spark, _INDEX_SCHEMA)
        return spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")


def write_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    pad_id: int = 0,
    docs_per_run: int = 1024,
    n_waves: int = 4,
) -> Shards:
    """Tokenize ``docs`` and write the sequences to a new ``folder``, shuffled using ``key``.

    Ordered by ``sequence_id``, the sequences contain all documents in ``doc_id`` order. Padding is
    added to the last sequence of each run of about ``docs_per_run`` documents, and once every few
    thousand sequences within a long run. The same documents and arguments produce byte-identical
    output. Shards are written in up to ``n_waves`` batches to limit the data shuffled at once.

    Null or empty text produces only the end token, and long text spans multiple sequences.
    Duplicate rows are all written, rows with a null id come first, and other columns are ignored.
    Empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    with shuffle_cleanup(spark):
        packed_sequences = _build_sequences(
            docs, vocabulary, sequence_length, pad_id, docs_per_run
        )
        sequences = materialize(packed_sequences, "sequences")
        run_offsets = _compute_run_offsets(sequences)
        layout = (sequence_length, sequences_per_shard, int(run_offsets[-1]))
        shards = Shards(folder, key, vocabulary.id_type, pad_id, *layout)
        with_slots = _with_slots(sequences, run_offsets, shards)
        batch_size = max(
            spark.sparkContext.defaultParallelism, -(-shards.n_shards // n_waves)
        )
        for start in range(0, shards.n_shards, batch_size):
            _write_shard_batch(
                with_slots,
                shards,
                range(start, min(start + batch_size, shards.n_shards)),
            )
    release(sequences)
    manifest = {
        name: value for name, value in asdict(shards).items() if name != "folder"
    }
    Folder(spark, folder).create_text(_MANIFEST_FILE, json.dumps(manifest, indent=2))
    return shards


def _build_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int,
    pad_id: int,
    docs_per_run: int,
) -> DataFrame:
    def pack_run(
        run_id: int, documents: Iterator[Document]
    ) -> Iterator[pa.RecordBatch]:
        n_emitted = 0
        for doc_batch in batch_documents(
            documents, 4 * sequence_length * _SEQUENCES_PER_BATCH
        ):
            doc_offsets = sizes_to_offsets(
                np.array([len(document.ids) for document in doc_batch])
            )
            token_ids = np.concatenate([document.ids for document in doc_batch])
            starts = np.arange(0, len(token_ids), sequence_length)
            padded = np.pad(
                token_ids,
                (0, -len(token_ids) % sequence_length),
                constant_values=pad_id,
            )
            doc_ids = pa.array([document.doc_id for document in doc_batch], pa.int64())
            yield pa.record_batch(
                {
                    "run": np.full(len(starts), run_id),
                    "number": n_emitted + np.arange(len(starts)),
                    "first_doc_id": doc_ids.take(
                        np.searchsorted(doc_offsets, starts, "right") - 1
                    ),
                    "n_tokens": np.minimum(sequence_length, len(token_ids) - starts),
                    "ids": _rows(padded.reshape(-1, sequence_length)),
                }
            )
            n_emitted += len(starts)

    return map_runs(docs, vocabulary, pack_run, _SEQUENCE_SCHEMA, docs_per_run)


def _compute_run_offsets(sequences: DataFrame) -> np.ndarray:
    """Collect each run's starting offset, followed by the total. The number of runs is bounded."""
    run_counts = sequences.groupBy("run").count().toArrow()
    run_sizes = np.bincount(
        run_counts["run"].to_numpy(), run_counts["count"].to_numpy()
    )
    return sizes_to_offsets(run_sizes.astype(np.int64))


def _with_slots(
    sequences: DataFrame, run_offsets: np.ndarray, shards: Shards
) -> DataFrame:
    broadcast_offsets = sequences.sparkSession.sparkContext.broadcast(run_offsets)
    permutation = FeistelPermutation(shards.n_sequences, shards.key)

    @F.arrow_udf("slot bigint, sequence_id bigint")
    def assign_slots(run_ids: pa.Array, indices_in_run: pa.Array) -> pa.Array:
        sequence_ids = (
            broadcast_offsets.value[run_ids.to_numpy()] + indices_in_run.to_numpy()
        )
        columns = [permutation.forward(sequence_ids), sequence_ids]
        return pa.StructArray.from_arrays(columns, ["slot", "sequence_id"])

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter.
    with_slots = sequences.withColumn(
        "place", assign_slots.asNondeterministic()("run", "number")
    )
    return with_slots.select("place.*", "first_doc_id", "n_tokens", "ids")


def _write_shard_batch(sequences: DataFrame, shards: Shards, shard_ids: range) -> None:
    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task attempt writes the same bytes to its own temp file, so retries are idempotent.
        filesystem, path = _resolve_filesystem(shards.folder)
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as file:
            for batch in batches:
                file.write(b"".join(batch["ids"].to_pylist()))
                shard_id = batch["slot"][0].as_py() // shards.sequences_per_shard
                yield batch.drop_columns("ids")
        filesystem.move(temp_path, f"{path}/{_shard_name(shard_id)}")

    # Slots are contiguous, so partition boundaries are known exactly without sampling.
    partition_id = F.expr(f"slot DIV {shards.sequences_per_shard}") - shard_ids.start
    (
        sequences.where(partition_id.between(0, len(shard_ids) - 1))
        .repartitionById(len(shard_ids), partition_id.cast("int"))
        .sortWithinPartitions("slot")
        .mapInArrow(write_shard, _INDEX_SCHEMA)
        .write.parquet(f"{shards.folder}/index", mode="append")
    )


def _rows(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:06d}.bin"


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        folder if urlsplit(folder).scheme else Path(folder).resolve()
    )
