"""Deterministic, hash-based sampling on a row key.

Unlike `rand` and `randomSplit`, hashing the seed and key gives each row the same value regardless
of partitioning or task retries, and requires no sort. Each split is just a predicate, so any number
of splits can share one scan.

`key` names a column that uniquely identifies rows. `seed` is an integer or a column name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtally.functions.numbers import quoted

TRAIN_FRACTION = 0.7


def uniform(key: str, seed: int | str) -> Column:
    """Return a uniform sample from [0, 1), independent across keys and seeds."""
    seed_sql = quoted(seed) if isinstance(seed, str) else seed
    hash_bits = f"shiftrightunsigned(xxhash64(bigint({seed_sql}), {quoted(key)}), 11)"
    return F.expr(f"{hash_bits} / {2**53}D")


def in_training(
    key: str, seed: int | str, train_fraction: float = TRAIN_FRACTION
) -> Column:
    return uniform(key, seed) < train_fraction


def side(key: str, seed: int | str, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Assign each row to the 'train' or 'test' split."""
    return F.when(in_training(key, seed, train_fraction), "train").otherwise("test")


def assign_fold(key: str, seed: int | str, num_folds: int) -> Column:
    """Assign each row a cross-validation fold from 0 to `num_folds` - 1."""
    return F.floor(uniform(key, seed) * num_folds)
