"""Deterministic pseudo-random values computed by hashing a seed and a key.

Unlike ``rand()``, they are stable across repartitioning and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def uniform(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform random value in [0, 1). Different salts give independent values."""
    key_hash = xxhash64(lit(f"{seed}:{salt}"), key)
    return shiftrightunsigned(key_hash, 11) / float(2**53)


def random_index(
    num_choices: Column | int, key: Column | str, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniform random integer from 0 to ``num_choices - 1``."""
    return floor(uniform(key, salt, seed) * num_choices)
