"""Class-count histograms, split candidate search and bin refinement.

Bins are derived from the bit patterns of the values, so they need no pass over the data and are identical in every
task. Each bin tracks its min and max value. A bin with several values is refined only if a lower bound shows that a
split inside it could beat the node's best. The chosen split therefore matches that of an exact sort-based search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from moodmill.arrays import (
    flatten_lists,
    pack_pairs,
    run_starts,
    unpack_pairs,
    to_list_array,
)
from moodmill.models.trees.blocks import OpenNodes

# Each row holds one block's histogram for one partition key. The bins are compressed and shuffled as a single value.
SERIALIZED_HISTOGRAM_SCHEMA = "part bigint, n_bins int, n_bytes int, bins binary"
HISTOGRAM_CODEC = "zstd"
BINS_PER_STEP, UNSUMMED_STEPS = 2**15, 8
GROUPS_PER_PARTITION = 2**11
SPLIT_CANDIDATE_SCHEMA = "node bigint, impurity double, feature bigint, low double, high double, is_split boolean, left array<bigint>"
# Initial bins use a value's sign, exponent and top four mantissa bits. Each refinement pass adds eight bits.
FIRST_BIN_SHIFT, BITS_PER_PASS = 48, 8
ROUNDING_TOLERANCE = 1e-12


def to_sortable_bits(values: np.ndarray) -> np.ndarray:
    """Convert doubles to integers with the same sort order."""
    bits = values.view(np.int64)
    return bits ^ (bits >> 63 & np.iinfo(np.int64).max)


def initial_bin_edges(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max non-zero double of each value's initial bin. Non-finite values map to themselves."""
    bits = values.view(np.int64)
    low_bits_mask = 2**FIRST_BIN_SHIFT - 1
    inner, outer = (
        np.where(np.isfinite(values), edge_bits.view(float), values)
        for edge_bits in (bits & ~low_bits_mask, bits | low_bits_mask)
    )
    inner[inner == 0] = np.nextafter(0, values[inner == 0])
    return np.minimum(inner, outer), np.maximum(inner, outer)


def refine_bins(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray, n_values: np.ndarray
) -> np.ndarray:
    """Assign values to sub-bins of parent bins that span `lows` to `highs` and hold `n_values` consecutive values."""
    _, span_bits = np.frexp(to_sortable_bits(highs) - to_sortable_bits(lows))
    shifts = np.maximum(span_bits - BITS_PER_PASS, 0, dtype=np.int64)
    return to_sortable_bits(values) - np.repeat(
        to_sortable_bits(lows), n_values
    ) >> np.repeat(shifts, n_values)


def assign_bins(
    values: np.ndarray, groups: np.ndarray, parent_bins: SplitCandidates | None
) -> np.ndarray:
    """Assign values to initial bins, or to sub-bins of the `parent_bins` indexed by `groups`. Both fit in 16 bits."""
    if parent_bins is None:
        return (to_sortable_bits(values) >> FIRST_BIN_SHIFT).astype(np.int16)
    starts = run_starts(groups)
    parent_idx = groups[starts]
    n_values = np.diff(starts, append=len(groups))
    return refine_bins(
        values, parent_bins.low[parent_idx], parent_bins.high[parent_idx], n_values
    ).astype(np.int16)


def assign_partitions(
    groups: np.ndarray,
    nodes: OpenNodes,
    parent_bins: SplitCandidates | None,
    width: int,
) -> np.ndarray:
    """Assign partition keys that each cover about `GROUPS_PER_PARTITION` consecutive groups.

    A node spans several keys only if it has more groups and rows than that. Each key is merged in a single task,
    where a node's best split prunes most of its bins.
    """
    starts = run_starts(groups)
    if parent_bins is None:
        node, feature = unpack_pairs(groups[starts])
        n_features = nodes.recipes["n_tried"][node]
        n_rows = sum(counts[node] for counts in nodes.counts.T)
        first_node = node - node % np.maximum(GROUPS_PER_PARTITION // n_features, 1)
        partition_keys = pack_pairs(
            first_node,
            feature * np.minimum(n_features, n_rows) // (GROUPS_PER_PARTITION * width),
        )
    else:
        node_starts = parent_bins.node.searchsorted(parent_bins.node[groups[starts]])
        partition_keys = pack_pairs(
            node_starts // GROUPS_PER_PARTITION,
            (groups[starts] - node_starts) // GROUPS_PER_PARTITION,
        )
    return np.repeat(partition_keys, np.diff(starts, append=len(groups)))


def _is_bin_start(groups: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return np.append(True, (groups[1:] != groups[:-1]) | (bins[1:] != bins[:-1]))


class Histogram(NamedTuple):
    """Non-empty bins, contiguous and sorted within each group. `counts` has shape (classes, bins)."""

    groups: np.ndarray
    bins: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, entries: list[np.ndarray], n_classes: int) -> Histogram:
        """Build a histogram from [groups, bins, class codes, weights, values], sorted by value within each group."""
        groups, bins, codes, weights, values = entries
        is_start = _is_bin_start(groups, bins)
        starts = np.flatnonzero(is_start)
        counts = np.bincount(
            codes * np.int64(len(starts)) + is_start.cumsum() - 1,
            weights,
            n_classes * len(starts),
        )
        min_max = values[starts], values[np.append(starts[1:], len(values)) - 1]
        return cls(
            groups[starts], bins[starts], *min_max, counts.reshape(n_classes, -1)
        )

    @classmethod
    def joined(cls, histograms: Sequence[Histogram]) -> Histogram:
        """Concatenate `histograms` without merging their bins."""
        return cls(*map(np.hstack, zip(*histograms)))

    @classmethod
    def sum(cls, histograms: Sequence[Histogram]) -> Histogram:
        """Merge histograms by summing matching bins. Input may be in any order; the result is sorted by group."""
        combined = cls.joined(histograms)
        group_starts = run_starts(combined.groups)
        _, ranks = np.unique(combined.groups[group_starts], return_inverse=True)
        sort_keys = (
            np.repeat(ranks << 32, np.diff(group_starts, append=len(combined.groups)))
            + combined.bins
        )
        groups, bins, lows, highs, counts = combined.only(
            np.argsort(sort_keys, kind="stable")
        )
        starts = np.flatnonzero(_is_bin_start(groups, bins))
        min_max = np.minimum.reduceat(lows, starts), np.maximum.reduceat(highs, starts)
        return cls(
            groups[starts],
            bins[starts],
            *min_max,
            np.add.reduceat(counts, starts, axis=1),
        )

    @classmethod
    def from_line(
        cls, row: dict[str, Any], parent_bins: SplitCandidates | None
    ) -> Histogram:
        packed = pa.decompress(row["bins"], row["n_bytes"], HISTOGRAM_CODEC)
        n_bins = row["n_bins"]
        fields = np.frombuffer(packed, np.int64, 3 * n_bins)
        counts = np.frombuffer(packed, np.int32, offset=fields.nbytes).reshape(
            -1, n_bins
        )
        group_deltas, lows, xor_bits = fields.reshape(3, n_bins)
        groups, lows, highs = (
            group_deltas.cumsum(),
            lows.view(float),
            (lows ^ xor_bits).view(float),
        )
        return cls(
            groups,
            assign_bins(lows, groups, parent_bins),
            lows,
            highs,
            counts.astype(float),
        )

    def to_lines(self, partition_keys: np.ndarray) -> pa.RecordBatch:
        """Serialize one block's bins to `SERIALIZED_HISTOGRAM_SCHEMA` rows, given each bin's partition key."""
        order = np.argsort(partition_keys, kind="stable")
        starts = run_starts(partition_keys[order])
        payloads = [
            self.only(indices)._packed() for indices in np.split(order, starts[1:])
        ]
        return pa.record_batch(
            {
                "part": partition_keys[order[starts]],
                "n_bins": np.diff(starts, append=len(order)).astype(np.int32),
                "n_bytes": pa.array(map(len, payloads), pa.int32()),
                "bins": [
                    pa.compress(payload, HISTOGRAM_CODEC, asbytes=True)
                    for payload in payloads
                ],
            }
        )

    def _packed(self) -> bytes:
        """Pack the delta-encoded groups, the lows, the XOR of lows and highs, and the counts into bytes."""
        xor_bits = self.lows.view(np.int64) ^ self.highs.view(np.int64)
        fields = (
            np.diff(self.groups, prepend=np.int64(0)),
            self.lows,
            xor_bits,
            self.counts.astype(np.int32),
        )
        return b"".join(field.tobytes() for field in fields)

    def only(self, indices: np.ndarray) -> Histogram:
        return Histogram(*(column.take(indices, axis=-1) for column in self))

    def widened(self) -> Histogram:
        """Widen initial bins to their edges, which compress far better than the actual min and max values."""
        lows, highs = initial_bin_edges(self.lows)
        return self._replace(lows=lows, highs=highs)

    def with_zeros(self, nodes: OpenNodes) -> Histogram:
        """Add a bin for each group's implicit zeros (rows with no stored value). Groups must be (node, feature)."""
        starts = run_starts(self.groups)
        zero_counts = nodes.counts.T[
            :, unpack_pairs(self.groups[starts])[0]
        ] - np.add.reduceat(self.counts, starts, axis=1)
        has_zeros = zero_counts.any(axis=0)
        insert_idx = (starts + np.add.reduceat(self.lows < 0, starts, dtype=np.int64))[
            has_zeros
        ]
        zero_bins = self.groups[starts[has_zeros]], 0, 0.0, 0.0
        counts = np.array(
            [
                np.insert(class_counts, insert_idx, class_zeros)
                for class_counts, class_zeros in zip(
                    self.counts, zero_counts[:, has_zeros]
                )
            ]
        )
        return Histogram(
            *(
                np.insert(column, insert_idx, values)
                for column, values in zip(self, zero_bins)
            ),
            counts,
        )


class SplitCandidates(NamedTuple):
    """Splits between the values `low` and `high`, or bins spanning `low` to `high` that may contain a better split.

    `left` holds the class counts to the left of the split or bin. For a bin, `impurity` is a lower bound.
    """

    node: np.ndarray
    impurity: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    is_split: np.ndarray
    left: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table, n_classes: int) -> SplitCandidates:
        *scalar_columns, left = table.sort_by("node").columns
        return cls(
            *(column.to_numpy() for column in scalar_columns),
            flatten_lists(left)[1].to_numpy().reshape(-1, n_classes),
        )

    def to_arrow(self) -> pa.RecordBatch:
        left = to_list_array(
            np.arange(len(self.left) + 1) * self.left.shape[1],
            self.left.astype(np.int64).ravel(),
        )
        return pa.record_batch([*self[:-1], left], list(self._fields))

    def only(self, selector: np.ndarray) -> SplitCandidates:
        return SplitCandidates(*(column[selector] for column in self))

    def best_per_node(self) -> SplitCandidates:
        """Return each node's lowest-impurity split, breaking ties by lowest feature and value. Expects splits only."""
        order = np.lexsort((self.low, self.feature, self.impurity, self.node))
        return self.only(order[run_starts(self.node[order])])

    @property
    def thresholds(self) -> np.ndarray:
        """The midpoint of `low` and `high` for each split, or `low` if no double lies between them."""
        midpoint = self.low / 2 + self.high / 2
        return np.where(
            (self.low <= midpoint) & (midpoint < self.high), midpoint, self.low
        )


def batch_histograms(histograms: Iterator[Histogram]) -> Iterator[Histogram]:
    """Concatenate histograms of disjoint groups into batches large enough to vectorize efficiently."""
    buffer, n_bins = [], 0
    for histogram in histograms:
        buffer.append(histogram)
        n_bins += len(histogram.bins)
        if n_bins >= BINS_PER_STEP:
            yield Histogram.joined(buffer)
            buffer, n_bins = [], 0
    if buffer:
        yield Histogram.joined(buffer)


def merge_partition_histograms(
    batches: Iterator[pa.RecordBatch], parent_bins: SplitCandidates | None
) -> Iterator[Histogram]:
    """Merge rows sorted by `part` into one histogram per key. Buffering is bounded regardless of the block count."""
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for _, partition_rows in groupby(rows, itemgetter("part")):
        buffer, n_unmerged_bins = [], 0
        for row in partition_rows:
            if n_unmerged_bins >= UNSUMMED_STEPS * BINS_PER_STEP:
                buffer = [Histogram.sum(buffer)]
                n_unmerged_bins = 0
            buffer.append(Histogram.from_line(row, parent_bins))
            n_unmerged_bins += row["n_bins"]
        yield Histogram.sum(buffer)


def find_split_candidates(
    histogram: Histogram, nodes: OpenNodes, parent_bins: SplitCandidates | None
) -> SplitCandidates:
    """Return each node's best valid split in the histogram, plus the bins that could contain a better one.

    Groups index the `parent_bins` from an earlier pass if given, and are (node, feature) pairs otherwise. Ties are
    broken by lowest feature and value.
    """
    if parent_bins is None:
        histogram = histogram.with_zeros(nodes)
    groups, _, lows, highs, counts = histogram
    starts = run_starts(groups)
    node, feature = (
        unpack_pairs(groups)
        if parent_bins is None
        else (parent_bins.node[groups], parent_bins.feature[groups])
    )
    cumulative = counts.cumsum(axis=1)
    group_offsets = (
        cumulative[:, starts]
        - counts[:, starts]
        - (0 if parent_bins is None else parent_bins.left[groups[starts]].T)
    )
    left_counts = cumulative - np.repeat(
        group_offsets, np.diff(starts, append=len(groups)), axis=1
    )
    right_counts = nodes.counts.T.take(node, axis=1) - left_counts
    use_entropy = nodes.recipes["entropy"][node]
    min_leaf = nodes.recipes["min_leaf"][node]

    impurity = _weighted_impurity(left_counts, use_entropy) + _weighted_impurity(
        right_counts, use_entropy
    )
    impurity[
        np.minimum(left_counts.sum(axis=0), right_counts.sum(axis=0)) < min_leaf
    ] = impurity[starts - 1] = np.inf
    min_impurity = np.full(len(nodes.places), np.inf)
    np.minimum.at(min_impurity, node[starts], np.minimum.reduceat(impurity, starts))
    tied = np.flatnonzero((impurity == min_impurity[node]) & (impurity < np.inf))
    tied = tied[np.lexsort((highs[tied], feature[tied], node[tied]))]
    best = tied[run_starts(node[tied])]

    refinable = np.flatnonzero(lows < highs)
    counts_below = left_counts[:, refinable] - counts[:, refinable]
    lower_bounds = _impurity_lower_bound(
        counts_below,
        counts[:, refinable],
        right_counts[:, refinable],
        use_entropy[refinable],
        min_leaf[refinable],
    )
    may_improve = (lower_bounds <= min_impurity[node[refinable]]) & (
        lower_bounds < np.inf
    )
    selected = np.append(best, refinable[may_improve])
    return SplitCandidates(
        node[selected],
        np.append(impurity[best], lower_bounds[may_improve]),
        feature[selected],
        np.append(highs[best], lows[refinable[may_improve]]),
        np.append(lows[best + 1], highs[refinable[may_improve]]),
        np.arange(len(selected)) < len(best),
        np.hstack([left_counts[:, best], counts_below[:, may_improve]]).T,
    )


def _weighted_impurity(counts: np.ndarray, use_entropy: np.ndarray) -> np.ndarray:
    """Return Gini impurity (entropy where `use_entropy`) times the row count. `counts` has shape (classes, cases)."""
    sizes = counts.sum(axis=0)
    impurity = sizes - np.square(counts).sum(axis=0) / np.maximum(sizes, 1)
    if use_entropy.any():
        entropy_counts = counts.compress(use_entropy, axis=1)
        impurity[use_entropy] = -sum(
            entropy_counts
            * np.log(np.maximum(entropy_counts, 1) / np.maximum(sizes[use_entropy], 1))
        )
    return impurity


def _impurity_lower_bound(
    below: np.ndarray,
    inside: np.ndarray,
    above: np.ndarray,
    use_entropy: np.ndarray,
    min_leaf: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on the impurity of any valid split inside a bin, or infinity if none can beat its edges.

    Uses the tighter of two bounds. First, adding rows to a side never lowers its weighted impurity. Second, the gain
    of a split is at most a sum of squared deviations of the left class counts from their expected values, and each
    deviation is linear in the rows taken from the bin. In a single-class bin the impurity is concave, so its minimum
    is at an edge.
    """
    totals = below + inside + above
    n_below, n_inside, n_above, n_rows = (
        counts.sum(axis=0) for counts in (below, inside, above, totals)
    )
    min_left = np.maximum(n_below + 1, min_leaf)
    max_left = n_rows - np.maximum(n_above + 1, min_leaf)
    class_probs = totals / n_rows
    deviation = below - n_below * class_probs
    max_sq_deviations = np.maximum(
        np.square(deviation + inside * (1 - class_probs)),
        np.square(deviation - (n_inside - inside) * class_probs),
    )
    min_balance = (
        np.maximum(
            np.minimum(min_left * (n_rows - min_left), max_left * (n_rows - max_left)),
            1,
        )
        / n_rows
    )
    max_gain = (
        max_sq_deviations / np.where(use_entropy & (class_probs > 0), class_probs, 1)
    ).sum(axis=0) / min_balance
    bounds = np.maximum(
        _weighted_impurity(totals, use_entropy) - max_gain,
        _weighted_impurity(below, use_entropy) + _weighted_impurity(above, use_entropy),
    )
    is_optimal_at_edge = (inside.max(axis=0) == n_inside) & (
        np.minimum(n_below, n_above) >= min_leaf
    )
    return np.where(
        is_optimal_at_edge | (min_left > max_left),
        np.inf,
        bounds - ROUNDING_TOLERANCE * n_rows,
    )
