"""Per-tree training specs and deterministic row and feature sampling.

Random draws are hashes of the seed and a row ID or node key, so every task computes the same ones independently.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from moodmill.arrays import positions_within_runs, concat_ranges, mix_bits
from moodmill.functions.hashing import SEED
from moodmill.models.trees.nodes import UNLIMITED_DEPTH, PruningLimits
from moodmill.operators.sampling import NO_FOLD

CRITERIA = ("gini", "entropy")
DRAWS_PER_BATCH = 2**13
# One record per tree. Trees with the same `seed` draw the same bootstrap sample and the same candidate features.
TREE_SPEC_DTYPE = np.dtype(
    [
        ("seed", np.int64),
        ("held_out_fold", np.int32),
        ("bootstrap", bool),
        ("entropy", bool),
        ("n_tried", np.int32),
        ("max_depth", np.int32),
        ("min_split", np.int32),
        ("min_leaf", np.int32),
        ("shard", np.int32),
    ],
    align=True,
)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters.

    `max_features` is the number of features sampled per split: sqrt, log2, a count, a fraction or None for all.
    A `max_depth` of None means unlimited depth; each level requires a pass over the data.
    """

    n_estimators: int = 1
    criterion: str = "gini"
    max_depth: int | None = None
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    bootstrap: bool = False
    max_features: str | float | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.criterion not in CRITERIA:
            raise ValueError(
                f"Unknown criterion {self.criterion!r}; choose from {CRITERIA}"
            )
        if isinstance(self.max_features, str) and self.max_features not in (
            "sqrt",
            "log2",
        ):
            raise ValueError(f"Unknown max_features {self.max_features!r}")
        if min(self.n_estimators, self.min_samples_leaf) < 1 or self.pruning[0] < 0:
            raise ValueError(
                "Expected a tree or more, a row or more per leaf and a depth of 0 or more"
            )

    @property
    def pruning(self) -> PruningLimits:
        return (
            UNLIMITED_DEPTH if self.max_depth is None else self.max_depth
        ), self.min_samples_split

    def _n_tried(self, width: int) -> int:
        if isinstance(self.max_features, float):
            return int(self.max_features * width)
        presets = {
            None: width,
            "sqrt": math.isqrt(width),
            "log2": width.bit_length() - 1,
        }
        return presets.get(self.max_features, self.max_features)

    def recipes(self, width: int, held_out_fold: int = NO_FOLD) -> np.ndarray:
        """Return one `TREE_SPEC_DTYPE` record for each tree in the forest."""
        tree_specs = np.zeros(self.n_estimators, TREE_SPEC_DTYPE)
        tree_specs["seed"] = (self.seed << 20) + np.arange(self.n_estimators)
        tree_specs["held_out_fold"] = held_out_fold
        tree_specs["bootstrap"] = self.bootstrap
        tree_specs["entropy"] = self.criterion == "entropy"
        tree_specs["n_tried"] = min(max(self._n_tried(width), 1), width)
        tree_specs["max_depth"], tree_specs["min_split"] = self.pruning
        tree_specs["min_leaf"] = self.min_samples_leaf
        return tree_specs


def _random_bits(seeds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Generate 64 random bits per (seed, key) using SplitMix64."""
    return mix_bits(
        seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + keys.astype(np.uint64)
    )


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Return each node's left and right child keys. A key hashes the path from the root, so it works at any depth."""
    return (mix_bits(keys)[:, None] + np.array([1, 2], dtype=np.uint64)).ravel()


def sample_weights(seed: int, bootstrap: bool, row_ids: np.ndarray) -> np.ndarray:
    """Return how often each row occurs in a tree's sample. Poisson bootstrapping draws each row independently."""
    if not bootstrap:
        return np.ones(len(row_ids), dtype=np.uint8)
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)])
    thresholds = (poisson_cdf * 2**32).astype(np.uint32)[:, None]
    weights = np.empty(len(row_ids), dtype=np.uint8)
    for start in range(0, len(row_ids), DRAWS_PER_BATCH):
        batch = slice(start, start + DRAWS_PER_BATCH)
        draws = (_random_bits(np.array([~seed]), row_ids[batch]) >> 32).astype(
            np.uint32
        )
        weights[batch] = (draws > thresholds).view(np.uint8).sum(axis=0, dtype=np.uint8)
    return weights


def sample_features(
    tree_specs: np.ndarray, keys: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample features without replacement and return (node, feature) pairs. Nodes that use all features are skipped.

    Each node's features are a random arithmetic progression modulo a prime.
    """
    prime = next(
        n
        for n in count(max(width, 2))
        if all(n % d for d in range(2, math.isqrt(n) + 1))
    )
    bits = _random_bits(tree_specs["seed"], keys)
    sample_sizes = tree_specs["n_tried"]
    start = (bits % prime).astype(np.int64)
    stride = ((bits >> 32) % (prime - 1)).astype(np.int64) + 1
    n_steps = np.where(sample_sizes < width, sample_sizes + (prime - width), 0)
    node = np.repeat(np.arange(len(keys)), n_steps)
    feature = (
        start[node] + stride[node] * concat_ranges(np.zeros_like(start), n_steps)
    ) % prime
    node = node[feature < width]
    feature = feature[feature < width]
    is_selected = positions_within_runs(node) < sample_sizes[node]
    return node[is_selected], feature[is_selected]
