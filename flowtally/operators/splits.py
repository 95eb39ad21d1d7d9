"""Seeded holdout splits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from flowtally.functions.sampling import TRAIN_FRACTION, in_training, side


def split(
    df: DataFrame, key: str | None, seed: int, train_fraction: float = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split all rows into disjoint training and test sets.

    Without a key this uses Spark's `randomSplit`, which is reproducible only with the same
    partitioning.
    """
    if key is None:
        train_df, test_df = df.randomSplit([train_fraction, 1 - train_fraction], seed)
        return train_df, test_df
    is_train = in_training(key, seed, train_fraction)
    return df.where(is_train), df.where(~is_train)


def generate_run_seeds(num_runs: int, first_seed: int) -> dict[int, int]:
    """Map each 1-based run number to its seed. Adding runs does not change earlier seeds."""
    if num_runs < 1:
        raise ValueError(f"An experiment needs at least one run, not {num_runs}.")
    return {run: first_seed + run - 1 for run in range(1, num_runs + 1)}


def repeated_splits(df: DataFrame, key: str, seeds: Mapping[int, int]) -> DataFrame:
    """Replicate rows per run, adding `run`, `seed` and an independent train/test `side`."""
    run_structs = ", ".join(
        f"struct({run}L AS run, {seed}L AS seed)" for run, seed in seeds.items()
    )
    replicated = df.selectExpr(f"inline(array({run_structs}))", "*")
    return replicated.withColumn("side", side(key, "seed"))
