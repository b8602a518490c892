"""Distance metrics and the parameters of a search phase.

Searches operate on *power sums*, i.e. sums of |difference|^p, and only take the p-th root of reported distances.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DISTANCE_DECIMALS = 9
# Widening the search radius by this tolerance includes every candidate that ties with a rounded distance.
TIE_TOLERANCE = 2 * 10.0**-DISTANCE_DECIMALS


class Metric(NamedTuple):
    """The Minkowski distance of order `p`, or its p-th power if `rooted` is False."""

    p: int
    rooted: bool = True

    def power(self, differences: np.ndarray) -> np.ndarray:
        """Return |difference|^p, each coordinate's contribution to the power sum."""
        if self.p == 2:
            return np.square(differences)
        return np.abs(differences) if self.p == 1 else np.abs(differences) ** self.p

    def distance(self, power_sums: np.ndarray) -> np.ndarray:
        """Convert power sums to distances, rounded so that summation order does not affect ties."""
        return np.round(
            power_sums ** (1 / self.p) if self.rooted else power_sums, DISTANCE_DECIMALS
        )

    def power_limit(self, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on the power sums whose distance is at most `distances`."""
        return (distances * (1 + 1e-12) + TIE_TOLERANCE) ** (
            self.p if self.rooted else 1
        )


MANHATTAN = Metric(1)
EUCLIDEAN = Metric(2)
SQUARED_EUCLIDEAN = Metric(2, rooted=False)


class SearchPhase(NamedTuple):
    """Parameters for one phase of a two-phase search.

    The `first` phase probes the cells most likely to contain neighbours. In the second, each query carries the
    distance to its current k-th neighbour (`radius`) and probes every cell that could contain a closer one.
    """

    metric: Metric
    k: int
    first: bool
