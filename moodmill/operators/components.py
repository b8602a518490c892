"""Distributed connected components by iterative graph contraction.

Each round repartitions the edges evenly, finds the components within each partition, and assigns each node the
lowest-ranked leader from any partition. Ranks are re-randomized every round, so even a long chain shrinks by a
constant factor. Edges between different leaders form the next, smaller graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.arrays import mix_bits
from moodmill.execution import checkpoint
from moodmill.operators.lookup import salted_join

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node` and `component` (a representative node ID) for every node connected to another node.

    `edges` has two integer columns. Edge direction, duplicates, self-loops and nulls are ignored.
    """
    edges = edges.toDF("first", "second").selectExpr(
        "bigint(first) AS first", "bigint(second) AS second"
    )
    edges = checkpoint(edges.filter("first <> second"))
    rounds = []
    while n_edges := edges.count():
        leaders = checkpoint(
            _elect_leaders(
                edges.repartition(math.ceil(n_edges / links_per_task)), len(rounds)
            )
        )
        rounds.append((leaders, 2 * n_edges))
        for endpoint, other_endpoint in (("first", "second"), ("second", "first")):
            edges = _relabel_nodes(edges, endpoint, leaders, other_endpoint, n_edges)
        edges = checkpoint(
            edges.filter("first <> second")
            .select(
                F.least("first", "second").alias("first"),
                F.greatest("first", "second").alias("second"),
            )
            .distinct()
        )
    components = rounds.pop()[0] if rounds else edges
    for leaders, max_nodes in reversed(rounds):
        components = checkpoint(
            _relabel_nodes(leaders, "leader", components, "node", max_nodes)
        )
    return components.toDF("node", "component")


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, salt_column: str, n_rows: int
) -> DataFrame:
    """Replace the node IDs in `column` with their `labels`, leaving unmatched nodes unchanged."""
    joined = salted_join(
        df, labels.toDF(column, "label"), column, [salt_column], n_rows
    )
    return joined.withColumn(column, F.coalesce("label", column)).select(*df.columns)


def _elect_leaders(edges: DataFrame, round_number: int) -> DataFrame:
    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *([column.to_numpy() for column in b.columns] for b in batches),
            ]
        )
        hashes = mix_bits(
            mix_bits(endpoints.view(np.uint64)) + np.uint64(round_number)
        ).view(np.int64)
        ranks, first_indices, local_ids = np.unique(
            hashes.ravel(), return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_indices]
        roots = _local_connected_components(*local_ids.reshape(2, -1), len(ranks))
        yield pa.record_batch(
            [nodes, nodes[roots], ranks[roots]], ["node", "leader", "rank"]
        )

    candidates = edges.mapInArrow(
        find_local_leaders, "node bigint, leader bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node ID in the component of each node from 0 to `n_nodes - 1`."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
