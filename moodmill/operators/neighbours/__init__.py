"""Nearest-neighbour joins over dense and sparse vectors."""

from moodmill.operators.neighbours.metric import (
    EUCLIDEAN,
    MANHATTAN,
    SQUARED_EUCLIDEAN,
    Metric,
)
from moodmill.operators.neighbours.search import NeighbourSearch, searchable

__all__ = [
    "EUCLIDEAN",
    "MANHATTAN",
    "SQUARED_EUCLIDEAN",
    "Metric",
    "NeighbourSearch",
    "searchable",
]
