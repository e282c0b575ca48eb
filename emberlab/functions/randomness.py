"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike `rand()`, the results are stable across repartitioning and task retries.
`purpose` salts the hash, so steps that share a key and seed still get independent values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlab.functions.expressions import ColumnLike

DEFAULT_SEED = 1


def random_key(*keys: ColumnLike, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudorandom 64-bit integer. Sorting by it puts the rows in random order."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys)


def uniform(*keys: ColumnLike, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(
        random_key(*keys, purpose=purpose, seed=seed), 11
    ) / float(2**53)


def random_index(
    count: Column | int, *keys: ColumnLike, purpose: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a pseudorandom integer in [0, `count`)."""
    return F.pmod(random_key(*keys, purpose=purpose, seed=seed), F.lit(count))


def random_bits(keys: np.ndarray, step: int = 0) -> np.ndarray:
    """Return element `step` of the SplitMix64 sequence seeded by each key, for use in tasks. Distinct keys never collide."""
    bits = keys.astype(np.uint64)
    bits += np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= np.uint64(multiplier)
    return bits ^ (bits >> 31)


def uniform_draws(keys: np.ndarray, step: int) -> np.ndarray:
    """Return `random_bits` scaled to uniform floats in [0, 1), for use in tasks."""
    return (random_bits(keys, step) >> np.uint64(11)) / 2.0**53
