"""Seeded, order-independent pseudo-random numbers as Column expressions.

A draw is a hash of (seed, key columns), so it does not depend on partitioning,
task retries or row order, and a rerun with the same seed gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def uniform(seed: int, *keys: Column | str) -> Column:
    """A value in [0, 1) from the hash of the seed and keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53)


def pick_index(seed: int, n: Column, *keys: Column | str) -> Column:
    """An index in [0, n) drawn uniformly; null when n is 0."""
    return F.when(n > 0, F.floor(uniform(seed, *keys) * n).cast("long"))


def bucket(key: Column | str, buckets: int) -> Column:
    """Stable hash bucket in [0, buckets)."""
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(c), F.lit(int(buckets))).cast("int")
