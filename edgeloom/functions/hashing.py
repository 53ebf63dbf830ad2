"""Deterministic pseudorandom values from row hashes, stable across runs and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

MANTISSA_BITS = 53


def hash_columns(*columns: Column | str, seed: int) -> Column:
    """Return a seeded 64-bit hash. It is collision-free for a single bigint column, so it permutes ids without ties."""
    return xxhash64(lit(seed), *columns)


def uniform(*columns: Column | str, seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the columns and the seed."""
    bits = shiftrightunsigned(hash_columns(*columns, seed=seed), 64 - MANTISSA_BITS)
    return bits / float(2**MANTISSA_BITS)
