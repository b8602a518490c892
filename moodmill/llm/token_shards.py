"""Read and write token ids as binary shards, each compressed with its own Re-Pair grammar.

The output directory contains `shards/*.bin` and a Parquet table `index`, with one row per shard in document order.
Each task attempt writes its own files and Spark commits the index rows of only one attempt, so executor loss can
leave orphaned files but never causes missing or duplicate data.

The shard format is little-endian: `MAGIC`, the five 64-bit integers of `HEADER_FORMAT`, then these arrays.

    keys        int64    one per document; 0 for null keys
    bounds      int64    token offset of each document, followed by the total token count
    marks       int64    token offset of every 256th symbol, followed by the total token count
    lengths     uint32   number of tokens each rule expands to
    rules       symbol   two per rule
    symbols     symbol   the compressed sequence
    key_is_null bool     one per document
"""

from __future__ import annotations

import math
import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import checkpoint, get_num_tasks
from moodmill.llm.grammar import DEFAULT_ROUNDS, SYMBOLS_PER_INDEX_ENTRY, Grammar
from moodmill.llm.storage import resolve_filesystem
from moodmill.llm.texts import byte_lengths
from moodmill.llm.tokenizing import Encoder, pack_ids
from moodmill.operators.ranking import with_running_totals
from moodmill.sources.files import exists, qualify_path, require_path
from moodmill.sources.tables import stored

MAGIC = b"REPAIR\x00\x01"
# Magic bytes, then the symbol size in bytes and the counts of terminals, rules, symbols and documents.
HEADER_FORMAT = "<8s5q"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
TEXT_BYTES_PER_SHARD = 2**23
MIN_BYTES_PER_DOCUMENT = 32
SHARDS_PER_TASK = 16
SHARD_INDEX_SCHEMA = "file string, first_key bigint, last_key bigint, n_documents bigint, n_tokens bigint, n_bytes bigint"


class Shard(NamedTuple):
    """The documents in one shard file. Any document or token range can be decoded without decompressing the rest."""

    keys: pa.Array
    bounds: np.ndarray
    grammar: Grammar

    @classmethod
    def open(cls, path: str) -> Shard:
        filesystem, fs_path = resolve_filesystem(path)
        with filesystem.open_input_file(fs_path) as file:
            return cls.from_bytes(file.read())

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Return a shard as a view over a file's content, which may be memory-mapped."""
        if len(content) < HEADER_BYTES or content[: len(MAGIC)] != MAGIC:
            raise ValueError("Not a token shard")
        _, symbol_bytes, n_terminals, *counts = struct.unpack_from(
            HEADER_FORMAT, content
        )
        dtype = _shard_dtype(symbol_bytes, *counts)
        if len(content) != HEADER_BYTES + dtype.itemsize:
            raise ValueError("The token shard is not as long as its header says")
        keys, bounds, marks, lengths, rules, symbols, key_is_null = np.frombuffer(
            content, dtype, 1, HEADER_BYTES
        )[0]
        return cls(
            pa.array(keys, mask=key_is_null),
            bounds,
            Grammar(n_terminals, rules, lengths, symbols, marks),
        )

    def to_bytes(self) -> bytes:
        n_terminals, rules, lengths, symbols, marks = self.grammar
        counts = len(rules), len(symbols), len(self.keys)
        keys = self.keys.fill_null(0).to_numpy()
        key_is_null = self.keys.is_null().to_numpy(zero_copy_only=False)
        arrays = keys, self.bounds, marks, lengths, rules, symbols, key_is_null
        body = np.array(arrays, _shard_dtype(symbols.itemsize, *counts))
        return (
            struct.pack(HEADER_FORMAT, MAGIC, symbols.itemsize, n_terminals, *counts)
            + body.tobytes()
        )

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index in the shard."""
        return self.grammar.decode(self.bounds[index], self.bounds[index + 1])


def _shard_dtype(
    symbol_bytes: int, n_rules: int, n_symbols: int, n_documents: int
) -> np.dtype:
    return np.dtype(
        [
            ("keys", "<i8", (n_documents,)),
            ("bounds", "<i8", (n_documents + 1,)),
            ("marks", "<i8", (math.ceil(n_symbols / SYMBOLS_PER_INDEX_ENTRY) + 1,)),
            ("lengths", "<u4", (n_rules,)),
            ("rules", f"<u{symbol_bytes}", (n_rules, 2)),
            ("symbols", f"<u{symbol_bytes}", (n_symbols,)),
            ("key_is_null", "?", (n_documents,)),
        ]
    )


def write_token_shards(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and write the ids to shards in ascending order of an integer key.

    Returns the index, with each shard's `file`, `first_key`, `last_key`, `n_documents`, `n_tokens`, `n_bytes` and
    `start` (its global token offset). `folder` must not exist yet and must be on storage shared by all executors.

    Null text is treated as empty and produces only `end_id`. Null keys sort first. Rows with duplicate keys are all
    written, ordered by text hash. Documents are never split, so a very long one produces a larger shard. Empty input
    produces an empty index. Other columns are ignored.
    """
    spark = documents.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"Cannot write token shards: {folder} exists")
    shard_folder = f"{qualify_path(spark, folder)}/shards"
    n_terminals = max(encoder.n_ids, end_id + 1)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, fs_path = resolve_filesystem(shard_folder)
        filesystem.create_dir(fs_path)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        for shard_number, batch in enumerate(
            _rebatch_by_size(batches, text_bytes_per_shard)
        ):
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(
                ids.astype(np.min_scalar_type(n_terminals), copy=False),
                offsets[1:],
                end_id,
            )
            shard = Shard(
                batch["key"],
                offsets + np.arange(len(offsets)),
                Grammar.compress(terminated_ids, n_terminals, rounds),
            )
            file_name = f"{partition_id:07}-{shard_number:05}-{attempt_id}.bin"
            content = shard.to_bytes()
            with filesystem.open_output_stream(f"{fs_path}/{file_name}") as file:
                file.write(content)
            index_entry = [
                [file_name],
                batch["key"][:1],
                batch["key"][-1:],
                [len(batch)],
                [len(terminated_ids)],
                [len(content)],
            ]
            yield pa.record_batch(
                index_entry,
                [column.split()[0] for column in SHARD_INDEX_SCHEMA.split(",")],
            )

    input_df = documents.select(
        F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")
    )
    # The last sort key only lets range partitioning split a run of identical rows, whose order does not matter.
    sort_keys = "key", F.xxhash64("text"), "input_part"
    sorted_df = (
        input_df.withColumn("input_part", F.spark_partition_id())
        .orderBy(*sort_keys)
        .select("key", "text")
    )
    shards_df = checkpoint(sorted_df.mapInArrow(write_shards, SHARD_INDEX_SCHEMA))
    index_df = with_running_totals(shards_df, [], "file", {"start": F.col("n_tokens")})
    return stored(
        index_df.withColumn("start", F.col("start") - F.col("n_tokens")),
        f"{folder}/index",
    )


def read_token_shards(
    spark: SparkSession, folder: str, keys: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per stored document, with `key`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers. `keys` filters documents to an inclusive
    (min, max) key range: only overlapping shards are opened, and only the matching documents are decoded.
    """
    require_path(spark, f"{folder}/index", "the index of the token shards")
    shard_folder = f"{qualify_path(spark, folder)}/shards"
    index_df = spark.read.schema(f"{SHARD_INDEX_SCHEMA}, start bigint").parquet(
        f"{folder}/index"
    )
    if keys:
        index_df = index_df.filter(
            (F.col("last_key") >= keys[0])
            & ~(F.col("first_key") > keys[1]).eqNullSafe(True)
        )

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard.open(f"{shard_folder}/{entry['file']}")
            start, stop = (
                _find_key_range(shard.keys, *keys) if keys else (0, len(shard.keys))
            )
            bounds = shard.bounds[start : stop + 1]
            ids = pack_ids(
                shard.grammar.decode(bounds[0], bounds[-1]), bounds - bounds[0]
            )
            columns = [
                shard.keys[start:stop],
                entry["start"] + bounds[:-1],
                np.diff(bounds),
                ids,
            ]
            yield pa.record_batch(columns, ["key", "start", "n_tokens", "ids"])

    repartitioned_df = index_df.select("file", "start").repartition(
        get_num_tasks(spark, index_df.count(), SHARDS_PER_TASK)
    )
    return repartitioned_df.mapInArrow(
        decode_shards, "key bigint, start bigint, n_tokens bigint, ids binary"
    )


def _find_key_range(keys: pa.Array, min_key: int, max_key: int) -> tuple[int, int]:
    non_null_keys = keys.drop_null().to_numpy()
    start = non_null_keys.searchsorted(min_key)
    stop = non_null_keys.searchsorted(max_key, side="right")
    return keys.null_count + start, keys.null_count + max(start, stop)


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch at the first row that brings its text size to `target_bytes`."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.maximum(
                byte_lengths(batch["text"]), MIN_BYTES_PER_DOCUMENT
            ).cumsum()
            n_rows = min(cumulative_bytes.searchsorted(remaining_bytes) + 1, len(batch))
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)
