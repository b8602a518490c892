"""Level-wise training of many decision trees at once.

For the open nodes of a level, every block of rows builds class-count histograms. Spark shuffles them by node, with
many bins packed into each row, and tasks merge them into split candidates. Bins that could contain a better split are
refined in further passes until none remain. Only split candidates are collected to the driver.

When nodes evaluate very many features, the exact min and max of each bin would dominate the shuffle size. In that case
bins are widened to their edges before the shuffle, and only the two values around each chosen split are looked up.

In a grid search, many trees differ only in their stopping criteria, so their top levels are identical. Nodes that hold
the same rows are deduplicated and share one split search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.arrays import pack_pairs, run_starts, to_sortable_pairs
from moodmill.execution import broadcasting, checkpoint, releasing_memory
from moodmill.models.trees.blocks import (
    Block,
    Blocks,
    OpenNodes,
    Tests,
    NodeEntries,
    reassemble_arrays,
)
from moodmill.models.trees.histograms import (
    BINS_PER_STEP,
    SERIALIZED_HISTOGRAM_SCHEMA,
    SPLIT_CANDIDATE_SCHEMA,
    Histogram,
    SplitCandidates,
    assign_bins,
    initial_bin_edges,
    batch_histograms,
    find_split_candidates,
    to_sortable_bits,
    assign_partitions,
    merge_partition_histograms,
)
from moodmill.models.trees.nodes import TreeLevels, create_leaf_nodes
from moodmill.models.trees.recipes import child_keys, sample_weights
from moodmill.operators.reduction import sum_over_partitions
from moodmill.operators.sampling import N_FOLDS

MAX_NODE_BYTES = 2**29
MAX_OPENED_BYTES = 2**24
# Widening bins costs one extra pass per level, which pays off when nodes evaluate more features than this.
WIDENING_THRESHOLD = 2**9
SPLIT_RANK_COLUMNS = ("impurity", "feature", "low", "is_split")
# Root nodes whose tree specs match on these fields score every split identically.
NODE_DEDUP_FIELDS = ["seed", "held_out_fold", "bootstrap", "entropy", "n_tried"]


class TreeMemoryLimitError(ValueError):
    """Raised when the trees being trained together would exceed their memory limit."""


def grow_trees(
    blocks: Blocks, tree_specs: np.ndarray, max_bytes: int = MAX_NODE_BYTES
) -> TreeLevels:
    """Train one tree per spec, using at most `max_bytes` for nodes. No broadcast exceeds three times that size."""
    tree_specs = tree_specs.copy()
    # Trees with the same seed share a sample, so assign them to the same shard.
    seed_order = np.argsort(tree_specs["seed"], kind="stable")
    tree_specs["shard"][seed_order] = (
        np.arange(len(tree_specs)) * blocks.n_shards // len(tree_specs)
    )
    levels = [
        create_leaf_nodes(
            np.arange(len(tree_specs)), _compute_root_class_counts(blocks, tree_specs)
        )
    ]
    history = []
    root_sizes = np.maximum(levels[0]["counts"].sum(axis=1), 1)
    keys = np.ones(len(tree_specs), dtype=np.uint64)
    dedup_ids = _dense_ids(tree_specs[NODE_DEDUP_FIELDS])
    while True:
        level = levels[-1]
        row_fractions = level["counts"].sum(axis=1) / root_sizes[level["tree"]]
        nodes = OpenNodes(
            np.arange(len(level)),
            keys,
            level["counts"],
            row_fractions,
            tree_specs.take(level["tree"]),
        )
        nodes = nodes.only(_is_splittable(nodes, depth=len(history)))
        if not len(nodes.places) or not blocks.width:
            return levels
        if (sum(map(len, levels)) + 2 * len(nodes.places)) * level.itemsize > max_bytes:
            raise TreeMemoryLimitError(
                f"The nodes would take over {max_bytes:,} bytes; grow fewer or smaller trees"
            )

        splits = _find_splits_deduplicated(
            blocks, nodes, dedup_ids[nodes.places], history
        )
        if not len(splits.node):
            return levels
        parents = nodes.places[splits.node]
        level["feature"][parents], level["threshold"][parents] = (
            splits.feature,
            splits.thresholds,
        )
        counts = np.stack((splits.left, level["counts"][parents] - splits.left), axis=1)
        levels.append(
            create_leaf_nodes(
                np.repeat(level["tree"][parents], 2),
                counts.reshape(-1, blocks.n_classes),
            )
        )
        history.append(Tests(parents, splits.feature, splits.thresholds))
        keys = child_keys(keys[parents])
        split_ids = _dense_ids(to_sortable_pairs(splits.feature, splits.thresholds))
        dedup_ids = (
            2 * _dense_ids(pack_pairs(dedup_ids[parents], split_ids))[:, None]
            + np.arange(2)
        ).ravel()


def _dense_ids(values: np.ndarray) -> np.ndarray:
    """Encode values as consecutive zero-based IDs, with equal values sharing an ID."""
    return np.unique(values, return_inverse=True)[1]


def _compute_root_class_counts(blocks: Blocks, tree_specs: np.ndarray) -> np.ndarray:
    """Return the weighted class counts of each tree's training rows."""
    samples, tree_to_sample = np.unique(
        tree_specs[["seed", "bootstrap"]], return_inverse=True
    )
    n_shards = blocks.n_shards
    n_classes = blocks.n_classes

    def count_classes(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        totals = np.zeros((len(samples), N_FOLDS * n_classes))
        for batch in filter(len, batches):
            ids, folds, codes = reassemble_arrays(
                pa.table(batch), "ids", "folds", "codes"
            )
            for sample_idx in range(batch["shard"][0].as_py(), len(samples), n_shards):
                weights = sample_weights(*samples[sample_idx], ids)
                totals[sample_idx] += np.bincount(
                    folds * n_classes + codes, weights, totals.shape[1]
                )
        return [totals]

    labels_df = blocks.rows.select("shard", "ids", "folds", "codes").filter(
        F.size("ids") > 0
    )
    (totals,) = sum_over_partitions(
        labels_df, blocks.n_blocks * n_shards, count_classes
    )
    fold_counts = totals.astype(np.int64).reshape(-1, N_FOLDS, n_classes)[
        tree_to_sample
    ]
    is_training = np.arange(N_FOLDS) != tree_specs["held_out_fold"][:, None]
    return (fold_counts * is_training[:, :, None]).sum(axis=1)


def _is_splittable(nodes: OpenNodes, depth: int) -> np.ndarray:
    sizes = nodes.counts.sum(axis=1)
    is_impure = nodes.counts.max(axis=1) < sizes
    has_enough_samples = sizes >= np.maximum(
        nodes.recipes["min_split"], 2 * nodes.recipes["min_leaf"]
    )
    return is_impure & has_enough_samples & (depth < nodes.recipes["max_depth"])


def _find_splits_deduplicated(
    blocks: Blocks, nodes: OpenNodes, dedup_ids: np.ndarray, history: Sequence[Tests]
) -> SplitCandidates:
    """Run `_find_best_splits` once per group of nodes that share an ID in `dedup_ids`.

    The node with the smallest `min_leaf` is searched first. Its split is also optimal for every duplicate whose
    `min_leaf` it satisfies, and if it has no valid split, neither do they. Only the rest need a separate search.
    """

    def search_nodes(node_indices: np.ndarray) -> SplitCandidates:
        # Blocks scan nodes by seed. Numbering them in that order means nodes scanned together are shuffled together.
        node_indices = node_indices[
            np.argsort(nodes.recipes["seed"][node_indices], kind="stable")
        ]
        splits = _find_best_splits(blocks, nodes.only(node_indices), history)
        return splits._replace(node=node_indices[splits.node])

    dedup_ids = _dense_ids(dedup_ids)
    min_leaf = nodes.recipes["min_leaf"]
    min_leaf_order = np.lexsort((min_leaf, dedup_ids))
    group_splits = search_nodes(
        np.sort(min_leaf_order[run_starts(dedup_ids[min_leaf_order])])
    )
    group_to_split = np.full(len(dedup_ids), -1)
    group_to_split[dedup_ids[group_splits.node]] = np.arange(len(group_splits.node))
    node = np.flatnonzero(group_to_split[dedup_ids] >= 0)
    shared_splits = group_splits.only(group_to_split[dedup_ids[node]])._replace(
        node=node
    )

    n_left = shared_splits.left.sum(axis=1)
    is_valid = (
        np.minimum(n_left, nodes.counts[node].sum(axis=1) - n_left) >= min_leaf[node]
    )
    if is_valid.all():
        return shared_splits
    all_splits = SplitCandidates(
        *map(
            np.concatenate,
            zip(shared_splits.only(is_valid), search_nodes(node[~is_valid])),
        )
    )
    return all_splits.only(np.argsort(all_splits.node))


def _find_best_splits(
    blocks: Blocks, nodes: OpenNodes, history: Sequence[Tests]
) -> SplitCandidates:
    """Return the best split of each node that has a valid one, refining the lowest-bound bins first."""
    with _compute_split_candidates(blocks, nodes, history, None) as candidates_df:
        if blocks.n_blocks == 1:
            return SplitCandidates.from_arrow(
                candidates_df.toArrow(), blocks.n_classes
            ).best_per_node()
        top_candidates_df = _filter_split_candidates(candidates_df)
    max_bins = max(
        MAX_OPENED_BYTES // (8 * (len(SplitCandidates._fields) + blocks.n_classes)), 1
    )
    while True:
        bins_df = (
            top_candidates_df.filter(~F.col("is_split"))
            .orderBy("node", *SPLIT_RANK_COLUMNS)
            .limit(max_bins)
        )
        opened = SplitCandidates.from_arrow(bins_df.toArrow(), blocks.n_classes)
        if not len(opened.node):
            splits = SplitCandidates.from_arrow(
                top_candidates_df.toArrow(), blocks.n_classes
            )
            return (
                _resolve_split_bounds(blocks, nodes, history, splits)
                if _uses_coarse_bins(nodes) and len(splits.node)
                else splits
            )
        pending_df = (
            top_candidates_df.exceptAll(bins_df)
            if len(opened.node) == max_bins
            else top_candidates_df.filter("is_split")
        )
        with _compute_split_candidates(blocks, nodes, history, opened) as candidates_df:
            top_candidates_df = _filter_split_candidates(
                candidates_df.union(pending_df)
            )


def _filter_split_candidates(candidates_df: DataFrame) -> DataFrame:
    """Keep each node's best split and the bins that rank ahead of it."""
    preceding_window = (
        Window.partitionBy("node")
        .orderBy(*SPLIT_RANK_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked_df = candidates_df.withColumn(
        "splits_ahead", F.count_if("is_split").over(preceding_window)
    )
    return checkpoint(ranked_df.filter("splits_ahead = 0").drop("splits_ahead"))


def _uses_coarse_bins(nodes: OpenNodes) -> bool:
    return bool(nodes.recipes["n_tried"].max() > WIDENING_THRESHOLD)


def _resolve_split_bounds(
    blocks: Blocks, nodes: OpenNodes, history: Sequence[Tests], splits: SplitCandidates
) -> SplitCandidates:
    """Replace the widened `low` and `high` of each split with the node's nearest actual value on either side."""
    endpoints = np.column_stack((splits.low, splits.high)).ravel()
    nonzero_idx = np.flatnonzero(endpoints)
    is_low, (lower_edges, upper_edges) = nonzero_idx % 2 == 0, initial_bin_edges(
        endpoints[nonzero_idx]
    )
    bounds = {
        "low": np.where(is_low, lower_edges, endpoints[nonzero_idx]),
        "high": np.where(is_low, endpoints[nonzero_idx], upper_edges),
    }
    with _broadcast_pass_state(
        blocks, nodes, history, splits.only(nonzero_idx // 2)._replace(**bounds)
    ) as get_state:

        @releasing_memory
        def compute_min_max(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in Block.read(batches):
                for sides, entries, _ in _scan_refined_bins(block, *get_state()):
                    values = block.values[entries]
                    starts = run_starts(sides)
                    min_max = np.minimum.reduceat(values, starts), np.maximum.reduceat(
                        values, starts
                    )
                    yield pa.record_batch(
                        [sides[starts], *min_max], ["side", "low", "high"]
                    )

        block_bounds_df = blocks.rows.mapInArrow(
            compute_min_max, "side bigint, low double, high double"
        )
        bounds_table = (
            block_bounds_df.groupBy("side").agg(F.min("low"), F.max("high")).toArrow()
        )
    side, lows, highs = (column.to_numpy() for column in bounds_table.columns)
    endpoints[nonzero_idx[side]] = np.where(is_low[side], highs, lows)
    return splits._replace(low=endpoints[0::2], high=endpoints[1::2])


@contextmanager
def _broadcast_pass_state(
    blocks: Blocks,
    nodes: OpenNodes,
    history: Sequence[Tests],
    opened: SplitCandidates | None,
) -> Iterator[Callable[[], tuple[OpenNodes, list[Tests], SplitCandidates | None]]]:
    """Broadcast the state for one pass and yield a function that tasks call to read it."""
    payload = tuple(nodes), list(map(tuple, history)), opened and tuple(opened)
    with broadcasting(blocks.rows.sparkSession, payload) as broadcast_state:

        def get_state() -> tuple[OpenNodes, list[Tests], SplitCandidates | None]:
            nodes, history, opened = broadcast_state.value
            return (
                OpenNodes(*nodes),
                [Tests(*level_splits) for level_splits in history],
                opened and SplitCandidates(*opened),
            )

        yield get_state


@contextmanager
def _compute_split_candidates(
    blocks: Blocks,
    nodes: OpenNodes,
    history: Sequence[Tests],
    opened: SplitCandidates | None,
) -> Iterator[DataFrame]:
    """Compute split candidates in one pass, over all candidate features or within the `opened` bins being refined.

    A single block needs no merging, so each distinct value gets its own bin and the shuffle is skipped.
    """
    width = blocks.width
    is_single_block = blocks.n_blocks == 1
    is_widened = opened is None and _uses_coarse_bins(nodes)
    with _broadcast_pass_state(blocks, nodes, history, opened) as get_state:

        @releasing_memory
        def aggregate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            nodes, history, opened = get_state()
            for block in Block.read(batches):
                for histogram in batch_histograms(
                    _build_histograms(
                        block, nodes, history, opened, width, is_single_block
                    )
                ):
                    if is_single_block:
                        yield find_split_candidates(histogram, nodes, opened).to_arrow()
                    else:
                        output_histogram = (
                            histogram.widened() if is_widened else histogram
                        )
                        yield output_histogram.to_lines(
                            assign_partitions(
                                output_histogram.groups, nodes, opened, width
                            )
                        )

        @releasing_memory
        def evaluate_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            nodes, _, opened = get_state()
            for histogram in batch_histograms(
                merge_partition_histograms(batches, opened)
            ):
                yield find_split_candidates(histogram, nodes, opened).to_arrow()

        if is_single_block:
            yield blocks.rows.mapInArrow(aggregate_blocks, SPLIT_CANDIDATE_SCHEMA)
        else:
            histograms_df = blocks.rows.mapInArrow(
                aggregate_blocks, SERIALIZED_HISTOGRAM_SCHEMA
            ).repartition("part")
            yield histograms_df.sortWithinPartitions("part").mapInArrow(
                evaluate_splits, SPLIT_CANDIDATE_SCHEMA
            )


def _scan_refined_bins(
    block: Block, nodes: OpenNodes, history: Sequence[Tests], opened: SplitCandidates
) -> Iterator[NodeEntries]:
    range_bounds = (
        to_sortable_pairs(opened.feature, values)
        for values in (opened.low, opened.high)
    )
    return block.visit_ranges(nodes, history, opened.node, *range_bounds)


def _build_histograms(
    block: Block,
    nodes: OpenNodes,
    history: Sequence[Tests],
    opened: SplitCandidates | None,
    width: int,
    bin_per_value: bool,
) -> Iterator[Histogram]:
    if opened is None:
        entry_batches = block.visit_features(nodes, history, width)
    else:
        entry_batches = _scan_refined_bins(block, nodes, history, opened)
    for groups, entries, weights in entry_batches:
        if len(entries):
            values = block.values[entries]
            codes = block.entry_codes.take(entries)
            bins = (
                to_sortable_bits(values)
                if bin_per_value
                else assign_bins(values, groups, opened)
            )
            yield Histogram.of(
                [groups, bins, codes, weights, values], nodes.counts.shape[1]
            )
