"""Count tokens per document in flat token files, which have no index and are delimited by end-of-document ids.

Files are split into fixed-size blocks regardless of file size. Tasks find the separators with one vectorised
comparison per block. A prefix scan over one summary row per block then gives each block the start of its first
document and the number of preceding documents, so a document can span any number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.arrays import to_list_array
from moodmill.execution import checkpoint, get_num_tasks
from moodmill.llm.storage import resolve_filesystem

TOKENS_PER_BLOCK = 2**22
TOKENS_PER_TASK = 2**27


def count_tokens(
    spark: SparkSession,
    path: str,
    separator_id: int,
    id_type: str = "<u2",
    tokens_per_block: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document in the files at `path` (a directory or glob), read as NumPy dtype `id_type`.

    * `file` and `number`: the source file and the document's zero-based index within it.
    * `start`: the offset of the document's first token in the file.
    * `n_tokens`: the token count, excluding the separator. Consecutive separators produce an empty document.
    * `is_ended`: false for trailing tokens after a file's last separator, which count as a separate document.

    Empty files and directories produce no rows. Raises `ValueError` if a file ends in the middle of a token id.
    """
    blocks_df = _plan_blocks(spark, path, np.dtype(id_type).itemsize, tokens_per_block)
    block_ends_df = checkpoint(
        _with_document_ends(
            blocks_df, separator_id, np.dtype(id_type), tokens_per_block
        ).filter("size(ends) > 0")
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first_token")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries_df = block_ends_df.select(
        "file",
        "first_token",
        F.size("ends").alias("n"),
        F.array_max("ends").alias("last"),
    )
    prefix_scan_df = summaries_df.select(
        "file",
        "first_token",
        F.coalesce(F.sum("n").over(preceding_window), F.lit(0)).alias("n_before"),
        F.coalesce(F.max("last").over(preceding_window), F.lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    )
    documents_df = (
        block_ends_df.join(prefix_scan_df, ["file", "first_token"])
        .withColumn("previous", previous_ends)
        .select(
            "file",
            "file_tokens",
            "n_before",
            F.posexplode(F.arrays_zip("previous", "ends")).alias("place", "at"),
        )
    )
    start = F.col("at.previous") + 1
    end = F.col("at.ends")
    return documents_df.select(
        "file",
        (F.col("n_before") + F.col("place")).alias("number"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < F.col("file_tokens")).alias("is_ended"),
    )


def _plan_blocks(
    spark: SparkSession, path: str, bytes_per_id: int, tokens_per_block: int
) -> DataFrame:
    """Return `file`, `file_tokens` and `first_token` for every block, reading only file names and sizes."""
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("path").alias("file"), "length")
    )
    is_truncated = F.col("length") % bytes_per_id != 0
    total_bytes, truncated_file = files_df.agg(
        F.sum("length"), F.min(F.when(is_truncated, F.col("file")))
    ).first()
    if truncated_file:
        raise ValueError(
            f"{truncated_file} does not hold whole ids of {bytes_per_id} bytes"
        )
    file_sizes_df = files_df.filter("length > 0").select(
        "file", F.expr(f"length div {bytes_per_id}").alias("file_tokens")
    )
    block_starts = F.sequence(
        F.lit(0), F.col("file_tokens") - 1, F.lit(tokens_per_block)
    )
    n_tasks = get_num_tasks(spark, (total_bytes or 0) // bytes_per_id, TOKENS_PER_TASK)
    return file_sizes_df.withColumn("first_token", F.explode(block_starts)).repartition(
        n_tasks
    )


def _with_document_ends(
    blocks_df: DataFrame, separator_id: int, id_type: np.dtype, tokens_per_block: int
) -> DataFrame:
    """Add an `ends` column with the file-level token offsets of the document ends in each block."""

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.to_pylist()):
                filesystem, fs_path = resolve_filesystem(block["file"])
                n_remaining = block["file_tokens"] - block["first_token"]
                with filesystem.open_input_file(fs_path) as file:
                    file.seek(block["first_token"] * id_type.itemsize)
                    ids = np.frombuffer(
                        file.read(
                            min(n_remaining, tokens_per_block) * id_type.itemsize
                        ),
                        id_type,
                    )
                ends = block["first_token"] + np.flatnonzero(ids == separator_id)
                if n_remaining <= tokens_per_block and ids[-1] != separator_id:
                    ends = np.append(ends, block["file_tokens"])
                yield batch[row : row + 1].append_column(
                    "ends", to_list_array(np.array([0, len(ends)]), ends)
                )

    return blocks_df.mapInArrow(
        find_separators,
        "file string, file_tokens bigint, first_token bigint, ends array<bigint>",
    )
