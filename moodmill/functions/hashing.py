"""Deterministic pseudo-random values computed by hashing a seed and the row's key.

Unlike `rand()`, these values are stable across repartitioning, reordering and task retries. Each caller passes its
own salt, so that different draws for the same key are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_long(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_fraction(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_long(salt, seed, *keys), 11) / float(2**53)


def random_index(size: Column, salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer in [0, size)."""
    return F.pmod(random_long(salt, seed, *keys), size)


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the columns, so that grouping on large values shuffles only a 16-byte key."""
    return F.struct(
        F.xxhash64(F.lit(1), *cols).alias("high"),
        F.xxhash64(F.lit(2), *cols).alias("low"),
    )
