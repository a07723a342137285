"""Deterministic random values derived from a seed and a row's key.

``rand(seed)`` depends on a row's position in its partition. These values are stable across row ordering, partitioning
and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def row_hash(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash of the key columns. Different salts produce independent hashes."""
    return F.xxhash64(F.xxhash64(F.lit(f"{seed}/{salt}")), *key_cols)


def uniform(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform random value in [0, 1)."""
    return F.shiftrightunsigned(row_hash(key_cols, seed, salt), 11) * 2.0**-53


def standard_normal(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a standard normal random value using the Box-Muller transform."""
    radius = F.sqrt(F.log(1.0 - uniform(key_cols, seed, f"{salt}/radius")) * -2.0)
    return radius * F.cos(uniform(key_cols, seed, f"{salt}/angle") * math.tau)
