"""Random-indexing word vectors (Kanerva et al. 2000; Sahlgren 2005) and per-document pooling.

Each word has a fixed, sparse random *index vector*. Its *context vector* is the sum of its neighbours' index
vectors over the whole corpus. Words are hashed into a fixed number of slots, so neither the vector table nor the
partial sums that each task aggregates before the single shuffle grow with the corpus.

A word is a case-sensitive run of either alphanumeric or punctuation characters. Case and punctuation are preserved
because both help distinguish prose from low-quality text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.arrays import run_starts, mix_bits
from moodmill.functions.hashing import SEED
from moodmill.llm.texts import TextBatch, slice_texts

SPACE, PUNCTUATION, ALPHANUMERIC = range(3)
BYTE_CLASSES = bytes(
    (
        SPACE
        if byte <= ord(" ")
        else PUNCTUATION if chr(byte) in string.punctuation else ALPHANUMERIC
    )
    for byte in range(256)
)
LOW_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)
INDEX_SIGNS = (1, -1, 1, -1)
MAX_TABLE_BYTES = 2**28
WORDS_PER_GATHER = 2**13


@dataclass(frozen=True)
class RandomIndexing:
    """Maps words to hash slots and index vectors. A word's context extends `window` words to each side."""

    slot_bits: int = 15
    dimensions: int = 64
    window: int = 2
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.n_slots * self.dimensions * 8 > MAX_TABLE_BYTES:
            raise ValueError(
                f"The word vectors would take more than {MAX_TABLE_BYTES:,} bytes in every task"
            )

    @property
    def n_slots(self) -> int:
        return 2**self.slot_bits

    @property
    def n_pooled(self) -> int:
        """The number of features in a pooled document vector."""
        return self.dimensions + self.window + 2

    def fit(self, documents: DataFrame, text: str = "text") -> np.ndarray:
        """Learn one unit vector per slot from all words in `documents`.

        Each vector gives equal weight to the word's mean-centred context vector and its index vector. The index
        vector keeps words with similar contexts distinguishable.
        """
        dim_cols = [f"d{dimension}" for dimension in range(self.dimensions)]
        schema = ", ".join(f"{name} bigint" for name in ["slot", "n", *dim_cols])
        partial_df = documents.select(text).mapInArrow(
            lambda batches: self._sum_contexts(batches, dim_cols), schema
        )
        totals = (
            partial_df.groupBy("slot")
            .agg(*(F.sum(name).alias(name) for name in ["n", *dim_cols]))
            .toArrow()
        )

        sums = np.zeros((self.n_slots, 1 + self.dimensions))
        sums[totals["slot"].to_numpy()] = np.column_stack(totals.columns[1:])
        counts, contexts = sums[:, :1], sums[:, 1:]
        centred = contexts - counts * contexts.sum(axis=0) / max(counts.sum(), 1)
        index_vectors = np.zeros_like(centred)
        np.put_along_axis(
            index_vectors, self._index_places(), np.array([INDEX_SIGNS]), axis=1
        )
        return _normalize_rows(
            _normalize_rows(centred) + _normalize_rows(index_vectors)
        ).astype(np.float32)

    def pool(self, vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Pool each text into its mean word vector, the mean cosine similarity at each lag from 1 to `window`,
        the norm of the mean vector, and log(1 + word count). All features are 0 for a text with no words.
        """
        slots, offsets = self._slots(texts)
        pooled = np.zeros((len(texts), self.n_pooled), dtype=np.float32)
        means = pooled[:, : self.dimensions]
        cosines = pooled[:, self.dimensions : -2]
        for row, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
            for start in range(text_start, text_end, WORDS_PER_GATHER):
                chunk = vectors.take(
                    slots[
                        start : min(start + WORDS_PER_GATHER + self.window, text_end)
                    ],
                    axis=0,
                )
                means[row] += chunk[:WORDS_PER_GATHER].sum(axis=0)
                for lag in range(1, self.window + 1):
                    shifted = chunk[lag : lag + WORDS_PER_GATHER]
                    cosines[row, lag - 1] += np.vdot(chunk[: len(shifted)], shifted)
        n_words = np.diff(offsets)[:, None]
        means /= np.maximum(n_words, 1)
        cosines /= np.maximum(n_words - np.arange(1, self.window + 1), 1)
        pooled[:, -2], pooled[:, -1:] = np.linalg.norm(means, axis=1), np.log1p(n_words)
        return pooled

    def _index_places(self) -> np.ndarray:
        """Return the nonzero dimensions of each slot's index vector, in `INDEX_SIGNS` order."""
        stride = self.dimensions // len(INDEX_SIGNS)
        rng = np.random.default_rng(self.seed)
        dims = rng.integers(
            stride, size=(self.n_slots, len(INDEX_SIGNS))
        ) + stride * np.arange(len(INDEX_SIGNS))
        return rng.permuted(dims, axis=1)

    def _slots(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word's length and first and last eight bytes to a slot. Return the slots and per-text offsets."""
        batch = TextBatch.of(texts)
        byte_classes = batch.translated(BYTE_CLASSES)
        run_offsets = run_starts(byte_classes)
        is_word = byte_classes[run_offsets] != SPACE
        starts = run_offsets[is_word]
        lengths = np.diff(run_offsets, append=len(byte_classes))[is_word]
        u64_view = np.ndarray(
            len(byte_classes), "<u8", batch.raw + bytes(8), strides=(1,)
        )
        width = np.minimum(lengths, 8)
        head = u64_view[starts] & LOW_BYTE_MASKS[width]
        tail = u64_view[starts + lengths - width] & LOW_BYTE_MASKS[width]
        hashes = mix_bits(mix_bits(head) + tail + lengths.view(np.uint64))
        return (hashes >> (64 - self.slot_bits)).view(np.int64), starts.searchsorted(
            batch.offsets
        )

    def _sum_contexts(
        self, batches: Iterator[pa.RecordBatch], dim_cols: list[str]
    ) -> Iterator[pa.RecordBatch]:
        # A padding slot separates the texts. It only adds to an extra dimension, which the output replaces with counts.
        index_dims = np.vstack(
            [self._index_places(), np.full(len(INDEX_SIGNS), self.dimensions)]
        ).T.astype(np.int16)
        sums = np.zeros((self.n_slots + 1, self.dimensions + 1), dtype=np.int64)
        counts = np.zeros(self.n_slots, dtype=np.int64)
        flat_sums = sums.reshape(-1)
        for texts in (
            batch[0][chunk] for batch in batches for chunk in slice_texts(batch[0])
        ):
            slots, offsets = self._slots(texts)
            counts += np.bincount(slots, minlength=self.n_slots)
            padded_slots = np.insert(
                slots, np.repeat(offsets, self.window), self.n_slots
            )
            row_offsets = padded_slots * sums.shape[1]
            for sign, dims in zip(INDEX_SIGNS, index_dims.take(padded_slots, axis=1)):
                for lag in range(1, self.window + 1):
                    np.add.at(flat_sums, row_offsets[lag:] + dims[:-lag], sign)
                    np.add.at(flat_sums, row_offsets[:-lag] + dims[lag:], sign)
        used_slots = np.flatnonzero(counts)
        yield pa.record_batch(
            [used_slots, counts[used_slots], *sums[used_slots, :-1].T],
            ["slot", "n", *dim_cols],
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
