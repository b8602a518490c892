"""Approximate nearest-neighbour search using an LSH forest (based on Bawa et al., 2005).

Each tree hashes every vector to a seeded signature, so that nearby vectors tend to share a prefix: random hyperplane
hashes for dense vectors, weighted MinHash for sparse ones. Points are sorted by signature and split into leaves with
equal candidate counts, and a query is compared only with its own leaf. Trees are built inside the tasks, one slice of
candidates at a time, so vectors are not replicated per tree. Leaves depend only on the data and the seed.

Neighbours found by only one tree suggest that others were missed, so trees are added until single hits are rare.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from moodmill.arrays import SparseRows, to_dense_matrix, mix_bits
from moodmill.execution import checkpoint, union_all
from moodmill.operators.neighbours.dense import dense_screen
from moodmill.operators.neighbours.metric import Metric, SearchPhase
from moodmill.operators.neighbours.shortlist import Prefilter, TopKBuffer
from moodmill.operators.neighbours.slices import SlicedSearch
from moodmill.operators.neighbours.sparse import sparse_screen
from moodmill.operators.neighbours.tiles import is_dense, neighbour_list_schema
from moodmill.operators.ranking import top_n_per_group

log = logging.getLogger(__name__)

CANDIDATES_PER_LEAF = 256
INITIAL_N_TREES = 12
# Assuming trees find neighbours independently, this single-hit ratio corresponds to about 90% recall.
MAX_SINGLE_HIT_RATIO = 0.25
TREES_PER_PASS = 48
N_HYPERPLANES = 64
CENTROID_SAMPLE_SIZE = 256
N_MIN_HASHES, BITS_PER_MIN_HASH = 3, 21

# Takes a vector column and returns a function that computes its signatures for a given tree index.
SignatureFactory = Callable[[pa.ChunkedArray], Callable[[int], np.ndarray]]
PrefilterFactory = Callable[[pa.Table, pa.Table, Metric], Prefilter]


def find_approximate_neighbours(
    queries: DataFrame, known: DataFrame, probe: SearchPhase, seed: int
) -> DataFrame:
    """Return each query `point` with its approximate `neighbours`, given materialised query and candidate points."""
    signer = (
        _make_hyperplane_hasher(known, seed)
        if is_dense(known)
        else _make_min_hasher(probe, seed)
    )
    make_prefilter = dense_screen if is_dense(known) else sparse_screen
    search = SlicedSearch(
        queries,
        known,
        neighbour_list_schema(known, StructField("hits", LongType())),
        probe.k,
    )
    results, trees = [], range(INITIAL_N_TREES)
    while True:
        tree_batches = (
            trees[start : start + TREES_PER_PASS]
            for start in range(0, len(trees), TREES_PER_PASS)
        )
        results += [
            _count_tree_hits(search, signer, make_prefilter, tree_batch, probe)
            for tree_batch in tree_batches
        ]
        hit_counts = (
            union_all(results)
            .repartition("point")
            .groupBy("point", "neighbour")
            .agg(F.sum("hits").alias("hits"))
        )
        results = [
            checkpoint(
                top_n_per_group(hit_counts, ["point"], ["neighbour"], probe.k).drop(
                    "place"
                )
            )
        ]
        (single_hit_ratio,) = (
            results[0]
            .filter("neighbour.distance > 0")
            .agg(F.avg((F.col("hits") == 1).cast("int")))
            .first()
        )
        log.info(
            "After %d trees, %.1f%% of the neighbours were found once",
            trees.stop,
            100 * (single_hit_ratio or 0),
        )
        if (single_hit_ratio or 0) <= MAX_SINGLE_HIT_RATIO:
            return (
                results[0]
                .groupBy("point")
                .agg(F.sort_array(F.collect_list("neighbour")).alias("neighbours"))
            )
        trees = range(trees.stop, 2 * trees.stop)


def _count_tree_hits(
    search: SlicedSearch,
    signer: SignatureFactory,
    screen_of: PrefilterFactory,
    trees: range,
    probe: SearchPhase,
) -> DataFrame:
    """Return one row per `point` and top-k neighbour, with the number of trees that found it (`hits`)."""

    def add_tiebreakers(row: Column) -> Column:
        tiebreakers = (
            F.shiftright(F.xxhash64(F.lit(tree), row["point"]), 32).cast("int")
            for tree in trees
        )
        return row.withField("ties", F.array(*tiebreakers))

    neighbours_df = search.run(
        partial(_search_trees, signer, screen_of, trees, probe), add_tiebreakers
    )
    exploded = neighbours_df.select("point", F.explode("neighbours").alias("found"))
    return exploded.select(
        "point", F.col("found").dropFields("hits").alias("neighbour"), "found.hits"
    )


def _search_trees(
    signer: SignatureFactory,
    screen_of: PrefilterFactory,
    trees: range,
    probe: SearchPhase,
    queries: pa.Table,
    known: pa.Table,
) -> pa.Table:
    top_k = TopKBuffer(queries, known, probe)
    prefilter = screen_of(queries, known, probe.metric)
    hash_fns = [signer(side["vector"]) for side in (known, queries)]
    tiebreakers = np.vstack(
        [to_dense_matrix(side["ties"]) for side in (known, queries)]
    )
    n_leaves = max(known.num_rows // CANDIDATES_PER_LEAF, 1)
    leaf_ids_by_tree = []
    for tree, tree_tiebreakers in zip(trees, tiebreakers.T):
        order = np.lexsort(
            (tree_tiebreakers, np.concatenate([hash_fn(tree) for hash_fn in hash_fns]))
        )
        is_candidate = order < known.num_rows
        # Any remaining candidates go into the last leaf.
        sorted_leaf_ids = np.clip(
            (is_candidate.cumsum() - 1) // CANDIDATES_PER_LEAF, 0, n_leaves - 1
        )
        leaf_ids_by_tree.append(np.empty(len(order), dtype=np.int32))
        leaf_ids_by_tree[-1][order] = sorted_leaf_ids
        rows_by_leaf = (
            np.split(
                order[mask] - offset,
                sorted_leaf_ids[mask].searchsorted(np.arange(1, n_leaves)),
            )
            for mask, offset in ((~is_candidate, known.num_rows), (is_candidate, 0))
        )
        top_k.meet(prefilter, list(zip(*rows_by_leaf)))
    return top_k.neighbours(
        hits=lambda query, candidate: sum(
            leaf_ids[known.num_rows + query] == leaf_ids[candidate]
            for leaf_ids in leaf_ids_by_tree
        )
    )


def _make_hyperplane_hasher(known: DataFrame, seed: int) -> SignatureFactory:
    """Build a random hyperplane hasher, centred on the centroid of the candidates with the lowest keys."""
    sample = (
        known.orderBy("point")
        .limit(CENTROID_SAMPLE_SIZE)
        .select("vector")
        .toArrow()["vector"]
    )
    centroid = to_dense_matrix(sample).mean(axis=0) if len(sample) else 0.0

    def compute_signatures(points: np.ndarray, tree: int) -> np.ndarray:
        normals = np.random.default_rng([seed, tree]).normal(
            size=(points.shape[1], N_HYPERPLANES)
        )
        return np.packbits(points @ normals > 0).view(">i8").astype(np.int64)

    return lambda vectors: partial(
        compute_signatures, to_dense_matrix(vectors) - centroid
    )


def _make_min_hasher(probe: SearchPhase, seed: int) -> SignatureFactory:
    """Build a weighted MinHash hasher that samples features in proportion to their share of the vector's power sum."""

    def make_hash_fn(column: pa.ChunkedArray) -> Callable[[int], np.ndarray]:
        vectors = SparseRows.from_arrow(column)
        weights = np.maximum(probe.metric.power(vectors.values), 1e-100)
        is_nonempty = vectors.lengths > 0
        encoded = pa.array(vectors.indices).dictionary_encode()
        features = encoded.dictionary.to_numpy().view(np.uint64)
        codes = encoded.indices.to_numpy().astype(np.intp)

        def compute_signatures(tree: int) -> np.ndarray:
            signatures = np.zeros(vectors.n_rows, dtype=np.int64)
            hash_mask = 2**BITS_PER_MIN_HASH - 1
            for salt in np.random.default_rng([seed, tree]).integers(
                2**63, size=N_MIN_HASHES, dtype=np.uint64
            ):
                hashes = mix_bits(features + salt)
                exp_samples = (-np.log(((hashes >> 32) + 0.5) / 2**32)).take(codes)
                exp_samples /= weights
                # Pack each feature's hash into the low bits of its exponential sample, so the minimum identifies it.
                packed = exp_samples.view(np.int64)
                packed &= ~hash_mask
                packed |= (hashes.view(np.int64) & hash_mask).take(codes)
                min_hashes = (
                    np.minimum.reduceat(packed, vectors.offsets[:-1][is_nonempty])
                    & hash_mask
                )
                signatures[is_nonempty] = (
                    signatures[is_nonempty] << BITS_PER_MIN_HASH | min_hashes
                )
            return signatures

        return compute_signatures

    return make_hash_fn
