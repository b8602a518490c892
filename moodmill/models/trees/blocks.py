"""Partition training rows into bounded-size blocks and look up the non-zero entries that belong to open tree nodes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.arrays import (
    SparseRows,
    flatten_lists,
    lengths_to_offsets,
    pack_pairs,
    concat_ranges,
    run_starts,
    segment_sums,
    slice_by_cost,
    to_sortable_pairs,
    sorted_distinct,
    unpack_pairs,
    to_list_array,
)
from moodmill.execution import checkpoint, parallelism, releasing_memory
from moodmill.models.base import TrainingSet
from moodmill.models.trees.recipes import sample_weights, sample_features

ROWS_PER_BLOCK = 100_000
ENTRIES_PER_BLOCK = 4_000_000
BYTES_PER_CHUNK = 2**24
BYTES_PER_ENTRY = 16
# Small enough for each step's arrays to fit in the CPU cache.
ENTRIES_PER_STEP = 2**16
# A row-wise scan has to sort the entries it finds, so it only pays off for small nodes.
MAX_ROW_WISE_FRACTION = 1 / 8
MAX_CACHED_SAMPLES = 2**8
MAX_CACHED_TESTS = 2**11
ENTRIES_PER_SEGMENT = 2**11
# A block is stored as per-row, per-feature and per-entry arrays. Each Spark row holds the next slice of every array.
BLOCK_SCHEMA = (
    "shard int, ids array<bigint>, folds array<int>, codes array<int>, row_lengths array<int>, features array<int>, "
    "column_lengths array<int>, values array<double>, owners array<int>, row_entries array<int>"
)
VALUES_PER_PIECE = 2**14


class Blocks(NamedTuple):
    """Training data in `BLOCK_SCHEMA`, with one partition of `rows` per (block, shard) pair.

    With fewer blocks than cores, each block is replicated to several shards, and each shard handles a subset of trees.
    """

    rows: DataFrame
    n_blocks: int
    n_shards: int
    width: int
    n_classes: int

    @classmethod
    def of(cls, data: TrainingSet, n_trees: int) -> Blocks:
        (n_entries,) = data.rows.agg(F.sum(F.size("features.indices"))).first()
        n_blocks = math.ceil(
            max(data.n_rows / ROWS_PER_BLOCK, n_entries / ENTRIES_PER_BLOCK)
        )
        n_cores = parallelism(data.spark)
        if n_blocks > n_cores:
            # Round up to a multiple of the core count, since every pass waits for its last wave of tasks.
            n_blocks += -n_blocks % n_cores
        n_shards = min(max(n_cores // n_blocks, 1), n_trees)
        block_id = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
        rows = checkpoint(
            data.rows.select("id", "fold", data.label_code.alias("code"), "features")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
            .repartitionById(n_blocks * n_shards, block_id * n_shards + F.col("shard"))
            .mapInArrow(sort_block, BLOCK_SCHEMA)
        )
        return cls(rows, n_blocks, n_shards, data.width, len(data.classes))


class Tests(NamedTuple):
    """The splits of one tree level: node indices within the level, split features and thresholds."""

    places: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray


class OpenNodes(NamedTuple):
    """Nodes that may still split: indices within the level, random keys, class counts, row fractions and tree configs."""

    places: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    row_shares: np.ndarray
    recipes: np.ndarray

    def only(self, selector: slice | np.ndarray) -> OpenNodes:
        return OpenNodes(*(column[selector] for column in self))


class NodeEntries(NamedTuple):
    """Entries with their row's sample weight in a node. Each group's entries are contiguous and ascend by value."""

    groups: np.ndarray
    entries: np.ndarray
    weights: np.ndarray


class NodeRowWeights(NamedTuple):
    """A row membership bitmap per node, plus the sample weights that apply to each node's rows."""

    members: np.ndarray
    samples: np.ndarray
    sample_of_node: np.ndarray

    def listed(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode the bitmaps to CSR form: per-node offsets and the concatenated row indices."""
        non_zero_bytes = np.flatnonzero(self.members != 0)
        set_bits = np.flatnonzero(
            np.unpackbits(self.members.take(non_zero_bytes)).view(bool)
        )
        bit_positions = (non_zero_bytes << 3).take(set_bits >> 3) | set_bits & 7
        node_bit_offsets = np.arange(len(self.members) + 1) * self.members.shape[1] * 8
        offsets = bit_positions.searchsorted(node_bit_offsets)
        return offsets, bit_positions - np.repeat(
            node_bit_offsets[:-1], np.diff(offsets)
        )

    def of_rows(
        self, node: slice | np.ndarray, n_rows: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the sample weights of `rows`, which holds `n_rows[i]` consecutive rows for the i-th selected `node`."""
        return self.samples.take(
            np.repeat(self.sample_of_node[node] * self.samples.shape[1], n_rows) + rows
        )


class RangeBitmapIndex:
    """Index that returns a bitmap of the rows with an entry in a given range of one column.

    A row has at most one entry per column, so the bitmap is the difference of two prefix sums. These are precomputed at
    every segment boundary, so the cost of a query does not grow with the length of the range.
    """

    def __init__(self, row_indices: np.ndarray, n_rows: int) -> None:
        self._bytes = row_indices >> 3
        self._bits = 0x80 >> (row_indices.astype(np.uint8) & 7)
        self._sums = np.zeros(
            (len(row_indices) // ENTRIES_PER_SEGMENT + 1, math.ceil(n_rows / 8)),
            dtype=np.uint8,
        )
        for segment, (previous_sums, sums) in enumerate(pairwise(self._sums)):
            sums[:] = previous_sums
            np.add.at(
                sums,
                *self._marks(
                    segment * ENTRIES_PER_SEGMENT, (segment + 1) * ENTRIES_PER_SEGMENT
                ),
            )

    def _marks(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        return self._bytes[start:stop], self._bits[start:stop]

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return a packed bitmap of the rows with an entry in `[start, stop)`."""
        first_segment = start // ENTRIES_PER_SEGMENT
        last_segment = stop // ENTRIES_PER_SEGMENT
        if stop - start <= ENTRIES_PER_SEGMENT:
            bitmap = np.zeros(self._sums.shape[1], dtype=np.uint8)
            np.add.at(bitmap, *self._marks(start, stop))
        else:
            bitmap = self._sums[last_segment] - self._sums[first_segment]
            np.subtract.at(
                bitmap, *self._marks(first_segment * ENTRIES_PER_SEGMENT, start)
            )
            np.add.at(bitmap, *self._marks(last_segment * ENTRIES_PER_SEGMENT, stop))
        return bitmap


def _extract_non_zero(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each row's `id`, `fold`, `code`, `shard` and non-zero count, then the non-zero feature indices and values."""
    offsets, indices, values = SparseRows.from_arrow(batch["features"])
    is_non_zero = values != 0
    per_row = (
        batch[name].to_numpy().copy() for name in ("id", "fold", "code", "shard")
    )
    return (
        *per_row,
        np.diff(lengths_to_offsets(is_non_zero)[offsets]),
        indices[is_non_zero].astype(np.int32),
        values[is_non_zero],
    )


@releasing_memory
def sort_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert a partition to `BLOCK_SCHEMA`, sorting its entries once so that later passes do not have to."""
    if not (
        columns := list(
            map(np.concatenate, zip(*map(_extract_non_zero, filter(len, batches))))
        )
    ):
        return
    ids, folds, codes, shards, row_lengths, indices, values = columns
    order = np.lexsort((values, indices))
    row_entries = np.empty(len(order), dtype=np.int32)
    row_entries[order] = np.arange(len(order), dtype=np.int32)
    row_indices = np.repeat(np.arange(len(ids), dtype=np.int32), row_lengths)
    int_arrays = [
        array.astype(np.int32)
        for array in (
            folds,
            codes,
            row_lengths,
            *np.unique(indices, return_counts=True),
        )
    ]
    names = [column.split()[0] for column in BLOCK_SCHEMA.split(",")]
    for start in range(0, max(len(ids), len(order)), VALUES_PER_PIECE):
        piece = slice(start, start + VALUES_PER_PIECE)
        per_entry = (
            values[order[piece]].astype(float),
            row_indices[order[piece]],
            row_entries[piece],
        )
        arrays = (
            ids[piece].astype(np.int64),
            *(array[piece] for array in int_arrays),
            *per_entry,
        )
        yield pa.record_batch(
            [
                shards[:1],
                *(to_list_array(np.array([0, len(array)]), array) for array in arrays),
            ],
            names,
        )


def reassemble_arrays(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Concatenate the stored slices of each named array in a block."""
    return [flatten_lists(table[name])[1].to_numpy() for name in names]


class Block:
    """The rows of one partition, with their non-zero values (*entries*) sorted by feature and value."""

    def __init__(self, table: pa.Table) -> None:
        self.ids, self.folds, self.codes, self.owners = reassemble_arrays(
            table, "ids", "folds", "codes", "owners"
        )
        self.shard, self.n_rows = table["shard"][0].as_py(), len(self.ids)
        self.sample = lru_cache(MAX_CACHED_SAMPLES)(
            partial(sample_weights, row_ids=self.ids)
        )

        features, column_lengths = reassemble_arrays(
            table, "features", "column_lengths"
        )
        self._features = features.astype(np.int64)
        self._column_offsets = lengths_to_offsets(column_lengths)
        self._sorted = to_sortable_pairs(
            np.repeat(features, column_lengths), *reassemble_arrays(table, "values")
        )
        self.values = self._sorted.imag

        row_lengths, entries = reassemble_arrays(table, "row_lengths", "row_entries")
        self._columns = np.repeat(
            np.arange(len(features), dtype=np.int32), column_lengths
        )
        self._by_row = SparseRows(
            lengths_to_offsets(row_lengths), entries, self._columns[entries]
        )
        self._row_lengths = row_lengths

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        """Yield the partition's block, or nothing if the partition is empty."""
        if non_empty_batches := list(filter(len, batches)):
            yield cls(pa.Table.from_batches(non_empty_batches))

    def visit_features(
        self, nodes: OpenNodes, split_history: Sequence[Tests], width: int
    ) -> Iterator[NodeEntries]:
        """Yield the entries of the candidate features of this shard's nodes, grouped by `pack_pairs(node, feature)`.

        Small nodes are scanned row-wise, unless their candidate columns hold less data. Other nodes are scanned
        column-wise, a few columns at a time. Trees with the same seed are scanned together, as they share many splits.
        """
        shard_nodes = np.flatnonzero(nodes.recipes["shard"] == self.shard)
        shard_nodes = shard_nodes[
            np.argsort(nodes.recipes["seed"][shard_nodes], kind="stable")
        ]
        row_fractions = nodes.row_shares[shard_nodes]
        column_fractions = nodes.recipes["n_tried"][shard_nodes] / width
        is_row_wise = row_fractions <= np.minimum(
            column_fractions, MAX_ROW_WISE_FRACTION
        )
        n_candidates = np.minimum(
            nodes.recipes["n_tried"][shard_nodes].astype(np.int64), len(self._features)
        )
        costs = (
            np.where(is_row_wise, len(self._features), n_candidates * BYTES_PER_ENTRY)
            + self.n_rows // 8
            + 1
        )
        costs += (
            np.where(is_row_wise, row_fractions, column_fractions)
            * len(self.values)
            * BYTES_PER_ENTRY
        ).astype(np.int64)
        for chunk in slice_by_cost(costs, BYTES_PER_CHUNK):
            members = self._members(nodes.only(shard_nodes[chunk]), split_history)
            if len(node_indices := shard_nodes[chunk][is_row_wise[chunk]]):
                yield from self._through_rows(
                    node_indices,
                    nodes.only(node_indices),
                    members[is_row_wise[chunk]],
                    width,
                )
            if len(node_indices := shard_nodes[chunk][~is_row_wise[chunk]]):
                yield from self._through_columns(
                    node_indices,
                    nodes.only(node_indices),
                    members[~is_row_wise[chunk]],
                    width,
                )

    def visit_ranges(
        self,
        nodes: OpenNodes,
        split_history: Sequence[Tests],
        node: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
    ) -> Iterator[NodeEntries]:
        """Yield as group `i` the entries of `node[i]` within the inclusive (feature, value) bounds `lower[i]`, `upper[i]`.

        A node is scanned row-wise if it has fewer entries than its ranges span.
        """
        shard_ranges = np.flatnonzero(nodes.recipes["shard"][node] == self.shard)
        starts = self._sorted.searchsorted(lower[shard_ranges])
        stops = self._sorted.searchsorted(upper[shard_ranges], side="right")
        entries_per_node = (nodes.row_shares * len(self.values)).astype(np.int64)
        is_row_wise = (
            entries_per_node
            < np.bincount(node[shard_ranges], stops - starts, len(entries_per_node))
        )[node[shard_ranges]]
        costs = np.where(is_row_wise, 0, stops - starts) * BYTES_PER_ENTRY
        node_starts = run_starts(node[shard_ranges])
        costs[node_starts] += (
            self.n_rows // 4
            + is_row_wise[node_starts]
            * entries_per_node[node[shard_ranges[node_starts]]]
            * BYTES_PER_ENTRY
        )
        for mask, scan in (
            (is_row_wise, self._in_rows_and_ranges),
            (~is_row_wise, self._in_ranges),
        ):
            selected = np.flatnonzero(mask)
            for chunk in (
                selected[part]
                for part in slice_by_cost(costs[selected], BYTES_PER_CHUNK)
            ):
                node_indices, range_nodes = np.unique(
                    node[shard_ranges[chunk]], return_inverse=True
                )
                weights = self._weights(
                    nodes.only(node_indices),
                    self._members(nodes.only(node_indices), split_history),
                )
                yield from scan(
                    weights,
                    range_nodes,
                    starts[chunk],
                    stops[chunk],
                    shard_ranges[chunk],
                )

    @cached_property
    def entry_codes(self) -> np.ndarray:
        """The class code of each entry's row."""
        return self.codes.astype(np.min_scalar_type(self.codes.max()))[self.owners]

    @cached_property
    def _owner_bits(self) -> Callable[[int, int], np.ndarray]:
        return lru_cache(MAX_CACHED_TESTS)(
            RangeBitmapIndex(self.owners, self.n_rows).between
        )

    def _members(self, nodes: OpenNodes, split_history: Sequence[Tests]) -> np.ndarray:
        """Return a bitmap per node of the rows that reach it and are outside its held-out fold.

        Decision paths that split this block's rows identically are evaluated only once, even across trees.
        """
        ancestors = [nodes.places]
        for level_splits in reversed(split_history):
            ancestors.append(level_splits.places[sorted_distinct(ancestors[-1] // 2)])
        path_bitmaps = [np.full(math.ceil(self.n_rows / 8), 0xFF, dtype=np.uint8)]
        path_of_node = np.zeros(len(ancestors.pop()), dtype=np.int64)
        for level_splits, children in zip(split_history, reversed(ancestors)):
            split_indices, parents = np.unique(children // 2, return_inverse=True)
            thresholds = level_splits.thresholds[split_indices]
            is_zero_branch = (children % 2 == 0) == (thresholds[parents] >= 0)
            bounds, branch_ids = (
                self._unlike_zeros(level_splits.features[split_indices], thresholds)[
                    :, parents
                ],
                {},
            )
            branch_keys = zip(
                path_of_node[parents].tolist(),
                *bounds.tolist(),
                is_zero_branch.tolist(),
            )
            path_of_node = np.array(
                [branch_ids.setdefault(key, len(branch_ids)) for key in branch_keys]
            )
            path_bitmaps = [
                path_bitmaps[path]
                & (
                    ~self._owner_bits(start, stop)
                    if includes_zeros
                    else self._owner_bits(start, stop)
                )
                for path, start, stop, includes_zeros in branch_ids
            ]
        folds = nodes.recipes["held_out_fold"].tolist()
        training_bitmaps = {
            fold: np.packbits(self.folds != fold) for fold in set(folds)
        }
        members = np.empty((len(folds), len(path_bitmaps[0])), dtype=np.uint8)
        for bitmap, path, fold in zip(members, path_of_node.tolist(), folds):
            np.bitwise_and(path_bitmaps[path], training_bitmaps[fold], out=bitmap)
        return members

    def _unlike_zeros(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the start and stop offsets of the entries that each split sends to the opposite branch from zero."""
        column_bounds = self._column_offsets[
            self._features.searchsorted(features + (thresholds >= 0))
        ]
        split_offsets = self._sorted.searchsorted(
            to_sortable_pairs(features, thresholds), "right"
        )
        return np.array(
            [
                np.minimum(split_offsets, column_bounds),
                np.maximum(split_offsets, column_bounds),
            ]
        )

    def _weights(self, nodes: OpenNodes, members: np.ndarray) -> NodeRowWeights:
        """Return the nodes' row weights, restricting `members` in place to the rows sampled for each node's tree."""
        configs = nodes.recipes
        sample_keys = (configs["seed"] * 2 + 1) * configs["bootstrap"]
        _, first_indices, sample_of_node = np.unique(
            sample_keys, return_index=True, return_inverse=True
        )
        samples = np.array(
            [
                self.sample(*args)
                for args in configs[["seed", "bootstrap"]][first_indices].tolist()
            ]
        )
        sample_bitmaps = np.packbits(samples, axis=1)
        for start, stop in pairwise([*run_starts(sample_of_node), len(members)]):
            members[start:stop] &= sample_bitmaps[sample_of_node[start]]
        return NodeRowWeights(members, samples, sample_of_node)

    def _tried_columns(
        self, nodes: OpenNodes, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (node, column) indices for the candidates from `sample_features` that have entries in this block."""
        node, feature = sample_features(nodes.recipes, nodes.keys, width)
        column = self._features.searchsorted(feature)
        is_present = np.append(self._features, -1)[column] == feature
        return node[is_present], column[is_present]

    def _rows_in_steps(
        self, weights: NodeRowWeights
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield slices of nodes, along with each entry's node index within the slice and its row-major position."""
        offsets, rows = weights.listed()
        lengths = self._row_lengths.take(rows)
        n_entries = segment_sums(lengths, offsets)
        for step in slice_by_cost(n_entries, ENTRIES_PER_STEP):
            row_slice = slice(offsets[step.start], offsets[step.stop])
            node = np.repeat(np.arange(step.stop - step.start), n_entries[step])
            yield step, node, concat_ranges(
                self._by_row.offsets.take(rows[row_slice]), lengths[row_slice]
            )

    def _through_rows(
        self,
        node_indices: np.ndarray,
        nodes: OpenNodes,
        members: np.ndarray,
        width: int,
    ) -> Iterator[NodeEntries]:
        weights = self._weights(nodes, members)
        is_candidate = np.zeros((len(node_indices), len(self._features)), dtype=bool)
        is_candidate[self._tried_columns(nodes, width)] = True
        is_candidate[nodes.recipes["n_tried"] == width] = True
        for step, node, positions in self._rows_in_steps(weights):
            if (nodes.recipes["n_tried"][step] < width).any():
                selected = np.flatnonzero(
                    is_candidate[step].take(
                        node * is_candidate.shape[1]
                        + self._by_row.values.take(positions)
                    )
                )
                node = node.take(selected)
                positions = positions.take(selected)
            _, entries = unpack_pairs(
                np.sort(pack_pairs(node, self._by_row.indices.take(positions)))
            )
            n_entries = np.diff(
                node.searchsorted(np.arange(step.stop - step.start + 1))
            )
            groups = pack_pairs(
                node_indices[step].take(node),
                self._features.take(self._columns.take(entries)),
            )
            yield NodeEntries(
                groups,
                entries,
                weights.of_rows(step, n_entries, self.owners.take(entries)),
            )

    def _through_columns(
        self,
        node_indices: np.ndarray,
        nodes: OpenNodes,
        members: np.ndarray,
        width: int,
    ) -> Iterator[NodeEntries]:
        all_feature_nodes = np.flatnonzero(nodes.recipes["n_tried"] == width)
        all_columns = np.arange(len(self._features))
        cross_product = np.repeat(all_feature_nodes, len(all_columns)), np.tile(
            all_columns, len(all_feature_nodes)
        )
        node, column = map(np.append, self._tried_columns(nodes, width), cross_product)
        starts = self._column_offsets[column]
        stops = self._column_offsets[column + 1]
        groups = pack_pairs(node_indices[node], self._features[column])
        return self._in_ranges(
            self._weights(nodes, members), node, starts, stops, groups
        )

    def _in_ranges(
        self,
        weights: NodeRowWeights,
        range_nodes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        groups: np.ndarray,
    ) -> Iterator[NodeEntries]:
        """Yield each group's entries in `[start, stop)` whose rows belong to the group's node in `weights`."""
        for step in slice_by_cost(stops - starts, ENTRIES_PER_STEP):
            lengths = stops[step] - starts[step]
            entries = concat_ranges(starts[step], lengths)
            row_indices = self.owners.take(entries)
            byte_offsets = np.repeat(
                range_nodes[step] * weights.members.shape[1], lengths
            )
            byte_offsets += row_indices >> 3
            matches = np.flatnonzero(
                weights.members.take(byte_offsets) << (row_indices.astype(np.uint8) & 7)
                >= 0x80
            )
            n_matches = np.diff(matches.searchsorted(lengths_to_offsets(lengths)))
            entry_weights = weights.of_rows(
                range_nodes[step], n_matches, row_indices.take(matches)
            )
            yield NodeEntries(
                np.repeat(groups[step], n_matches), entries.take(matches), entry_weights
            )

    def _in_rows_and_ranges(
        self,
        weights: NodeRowWeights,
        range_nodes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        groups: np.ndarray,
    ) -> Iterator[NodeEntries]:
        """Yield the same entries as `_in_ranges` by scanning each node's rows. `range_nodes` must be sorted ascending."""
        for step, node, positions in self._rows_in_steps(weights):
            range_slice = slice(*range_nodes.searchsorted([step.start, step.stop]))
            pairs = np.sort(pack_pairs(node, self._by_row.indices.take(positions)))
            lo, hi = (
                pairs.searchsorted(
                    pack_pairs(
                        range_nodes[range_slice] - step.start, bounds[range_slice]
                    )
                )
                for bounds in (starts, stops)
            )
            _, entries = unpack_pairs(pairs.take(concat_ranges(lo, hi - lo)))
            entry_weights = weights.of_rows(
                range_nodes[range_slice], hi - lo, self.owners.take(entries)
            )
            yield NodeEntries(
                np.repeat(groups[range_slice], hi - lo), entries, entry_weights
            )
