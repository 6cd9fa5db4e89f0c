"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike `rand`, results are independent of partitioning and row order, and are stable
across task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 7


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash. Different salts produce independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(2**53)


def random_vector(
    key: Column | str, dimensions: int, bound: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return an array of floats, each uniformly distributed between `-bound` and `bound`."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(dimensions)),
        lambda dimension: (
            (uniform(seed, "vector", key, dimension) * 2 - 1) * bound
        ).cast("float"),
    )
