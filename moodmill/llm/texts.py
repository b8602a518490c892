"""Byte-level views of the texts that a task receives, so that numpy can work on many documents at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from moodmill.arrays import lengths_to_offsets, concat_ranges, slice_by_cost

SPACE_BYTE = ord(" ")
BYTES_PER_STEP = 2**20
ROWS_PER_STEP = 2**12


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text in UTF-8; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def slice_texts(
    texts: pa.Array, max_rows: int = ROWS_PER_STEP, max_bytes: int = BYTES_PER_STEP
) -> Iterator[slice]:
    """Runs of whole texts that are small enough for arrays with one entry per byte."""
    return slice_by_cost(
        np.maximum(byte_lengths(texts), max_bytes // max_rows), max_bytes
    )


def make_text_udf(
    compute: Callable[..., pa.Array],
    result_type: str,
    max_rows: int = ROWS_PER_STEP,
    max_bytes: int = BYTES_PER_STEP,
) -> Callable[..., Column]:
    """`compute` as a column function whose first argument is a text. It is called on one step at a time."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def in_steps(*columns: pa.Array) -> pa.Array:
        parts = [
            compute(*(column[step] for column in columns))
            for step in slice_texts(columns[0], max_rows, max_bytes)
        ]
        return pa.chunked_array(
            [part.cast(arrow_type) for part in parts], arrow_type
        ).combine_chunks()

    in_steps.__name__ = compute.__name__
    return F.arrow_udf(in_steps, data_type)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 of each text; null counts as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def decode(raw: bytes) -> str:
    """Spark lets strings hold malformed UTF-8, which is read as replacement characters."""
    return raw.decode(errors="replace")


def make_normalization_table(separators: bytes) -> bytes:
    """A table for `bytes.translate` that lower-cases A-Z and turns the given bytes into blanks."""
    return bytes(
        SPACE_BYTE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


class TextBatch(NamedTuple):
    """Texts laid end to end. Each is followed by a blank, so that no word runs from one into the next."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        return cls(
            b" ".join([*encode_utf8(texts), b""]),
            lengths_to_offsets(byte_lengths(texts) + 1),
        )

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def code_points_before(
        self, owners: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Byte positions in the batch as code point offsets within the texts that own them."""
        continuations = np.flatnonzero(np.frombuffer(self.raw, np.uint8) >> 6 == 0b10)
        starts = self.offsets[owners]
        return (
            positions
            - starts
            - (
                continuations.searchsorted(positions)
                - continuations.searchsorted(starts)
            )
        )


class Words(NamedTuple):
    """The normalised words of a batch, and where in the batch each came from.

    Word `i` is `joined[bounds[i]:bounds[i + 1] - 1]`, is followed by one blank, and began at byte `origins[i]`.
    Text `j` has the words from `offsets[j]` up to `offsets[j + 1]`.
    """

    joined: bytes
    bounds: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: TextBatch, folding: bytes) -> Words:
        folded = batch.translated(folding)
        in_word = folded != SPACE_BYTE
        is_edge = np.diff(in_word, prepend=False)
        starts, ends = np.flatnonzero(is_edge).reshape(-1, 2).T
        joined = folded[in_word | is_edge].tobytes()
        return cls(
            joined,
            lengths_to_offsets(ends - starts + 1),
            starts,
            starts.searchsorted(batch.offsets),
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the word after each run of `size` words in a text. A shorter text is one run."""
        n_words = np.diff(self.offsets)
        counts = np.maximum(n_words - size + 1, n_words > 0)
        firsts = concat_ranges(self.offsets[:-1], counts)
        return firsts, firsts + np.repeat(np.minimum(n_words, size), counts)

    def owners(self, words: np.ndarray) -> np.ndarray:
        """The text that each of the given words belongs to."""
        return self.offsets.searchsorted(words, side="right") - 1

    def original_ends(self, words: np.ndarray) -> np.ndarray:
        """The byte of the batch that follows each of the given words."""
        return self.origins[words] + self.bounds[words + 1] - self.bounds[words] - 1
