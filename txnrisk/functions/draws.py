"""Deterministic random values generated by hashing a row's key.

Unlike ``rand()``, they do not depend on partitioning or row order, so task retries reproduce them.
Each caller passes a ``salt``, which keeps its values independent of others with the same seed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_int64(seed: int, salt: str, *keys: str | Column) -> Column:
    """Return a uniform 64-bit integer. Collision-free for a single bigint key."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_index(
    size: int | Column, seed: int, salt: str, *keys: str | Column
) -> Column:
    """Return a uniform integer in ``[0, size)``."""
    return F.pmod(random_int64(seed, salt, *keys), F.lit(size))


def random_fraction(seed: int, salt: str, *keys: str | Column) -> Column:
    """Return a uniform double in [0, 1)."""
    return F.shiftrightunsigned(random_int64(seed, salt, *keys), 11) / float(2**53)
