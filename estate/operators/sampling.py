"""Reproducible Bernoulli sampling keyed on a row identifier.

Each row is kept when a seeded 64-bit hash of its key falls below the sampling
fraction.  Unlike `DataFrame.sample`, the decision depends only on the key and
the seed, not on partitioning or row order, so the same seed and input always
give the same sample, and repeated copies of one key are kept or dropped
together.  Sampling happens before any shuffle, so only the sample moves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1 << 30


def keep(key_cols: list[str], fraction: float, seed: int) -> Column:
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(_SCALE))
    return bucket < F.lit(int(round(fraction * _SCALE)))
