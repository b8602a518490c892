"""Numpy views of the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray
GATHER_BATCH_SIZE = 2**17


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of the given lengths start when laid end to end, followed by the total."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    lengths.cumsum(out=offsets[1:])
    return offsets


def flatten_lists(column: ArrowColumn) -> tuple[np.ndarray, pa.Array]:
    """The offsets and elements of a list column. A null list counts as empty."""
    lists = _combine_chunks(column)
    return (
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def to_list_array(offsets: np.ndarray, elements: pa.Array | np.ndarray) -> pa.ListArray:
    """The inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def filter_lists(
    offsets: np.ndarray, elements: pa.Array, is_kept: pa.BooleanArray
) -> pa.ListArray:
    """The lists of `to_lists` with only the elements that are kept."""
    kept = pc.indices_nonzero(is_kept).to_numpy().astype(np.int64)
    return to_list_array(kept.searchsorted(offsets), elements.take(kept))


def concat_lists(first: ArrowColumn, second: ArrowColumn) -> pa.ListArray:
    """Each row's list of `first`, followed by its list of `second`."""
    (ours, heads), (theirs, tails) = flatten_lists(first), flatten_lists(second)
    bounds = np.column_stack((ours, theirs + len(heads)))
    places = concat_ranges(bounds[:-1].ravel(), np.diff(bounds, axis=0).ravel())
    return to_list_array(ours + theirs, pa.concat_arrays([heads, tails]).take(places))


def to_dense_matrix(column: ArrowColumn) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix."""
    return _combine_chunks(column).flatten().to_numpy().reshape(len(column), -1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + length)` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(len(positions))
    return positions


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """The positions at which a new run of equal values begins."""
    is_start = np.ones(len(ordered), dtype=bool)
    is_start[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(is_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct integers in ascending order, by a plain sort."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def positions_within_runs(ordered: np.ndarray) -> np.ndarray:
    """Each element's position, from 0, within its run of equal values."""
    starts = run_starts(ordered)
    return np.arange(len(ordered)) - np.repeat(
        starts, np.diff(starts, append=len(ordered))
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums along the last axis between consecutive offsets; 0 for an empty segment."""
    filled = offsets[1:] > offsets[:-1]
    sums = np.zeros((*values.shape[:-1], len(filled)), dtype=values.dtype)
    sums[..., filled] = np.add.reduceat(values, offsets[:-1][filled], axis=-1)
    return sums


def pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs of 32-bit counts as single integers that sort by first and then by second member."""
    return (first.astype(np.int64, copy=False) << 32) | second


def unpack_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `pair_keys`."""
    return keys >> 32, keys & 0xFFFFFFFF


def to_sortable_pairs(first: np.ndarray, second: np.ndarray | float) -> np.ndarray:
    """Pairs of reals as complex numbers, which numpy sorts and searches by first and then by second member."""
    pairs = first.astype(complex)
    pairs.imag = second
    return pairs


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each cost about `budget`, to bound the memory of a vectorised step."""
    bounds = np.append(run_starts(lengths_to_offsets(costs)[:-1] // budget), len(costs))
    return map(slice, bounds[:-1], bounds[1:])


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by a numeric `key`, cut anew so that the rows of a key stay together."""
    pending, open_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_start = run_starts(keys)[-1]
        if last_start or (pending and keys[0] != open_key):
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
        open_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that spreads every bit over all others."""
    # The shifts and multipliers of the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class SparseRows(NamedTuple):
    """A batch of sparse vectors in compressed row form."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, column: ArrowColumn) -> SparseRows:
        indices, values = _combine_chunks(column).flatten()
        offsets, flat = flatten_lists(indices)
        return cls(
            offsets, flat.to_numpy().astype(np.int64), values.flatten().to_numpy()
        )

    def to_arrow(self) -> pa.StructArray:
        parts = [
            to_list_array(self.offsets, self.indices.astype(np.int32)),
            to_list_array(self.offsets, self.values),
        ]
        return pa.StructArray.from_arrays(parts, ["indices", "values"])

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def entry_rows(self) -> np.ndarray:
        """The row number of every stored entry."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def take(self, rows: np.ndarray) -> SparseRows:
        """The given rows, in the given order."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.indices[entries], self.values[entries]
        )

    def transposed(self, width: int) -> SparseRows:
        """One row per feature, listing the rows that hold it."""
        _, order = unpack_pairs(
            np.sort(pack_pairs(self.indices, np.arange(len(self.indices))))
        )
        offsets = lengths_to_offsets(np.bincount(self.indices, minlength=width))
        return SparseRows(offsets, self.entry_rows()[order], self.values[order])

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """The product with a dense matrix of features x outputs. Rows of equal length share a BLAS call."""
        matrix, values = np.ascontiguousarray(matrix), self.values.astype(
            matrix.dtype, copy=False
        )
        product = np.empty((self.n_rows, matrix.shape[1]), dtype=matrix.dtype)
        by_length = np.argsort(self.lengths, kind="stable")
        lengths = self.lengths[by_length]
        steps = lengths_to_offsets(lengths)[:-1] * matrix.shape[1] // GATHER_BATCH_SIZE
        for first, stop in pairwise([*run_starts(lengths + steps), self.n_rows]):
            rows = by_length[first:stop]
            stored = self.offsets[rows, None] + np.arange(lengths[first])
            product[rows] = (
                values[stored][:, None] @ matrix.take(self.indices[stored], axis=0)
            )[:, 0]
        return product
