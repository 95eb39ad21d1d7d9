"""Summaries of per-run reports, which hold a `train_accuracy` and `test_accuracy` for each run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import is_finite, quoted

# Mean accuracies that differ only by floating-point error share a rank.
RANK_TOLERANCE = 1e-12


def summarize_runs(runs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Summarize accuracy per group and `name` ('train', 'test').

    Reports the max, min, mean and population standard deviation. A single NaN accuracy, e.g. from
    an empty test set, makes all four NaN.
    """
    accuracies = runs.select(
        *group_cols,
        F.col("train_accuracy").alias("train"),
        F.col("test_accuracy").alias("test"),
    ).unpivot(list(group_cols), ["train", "test"], "name", "accuracy")
    max_accuracy = F.max("accuracy")
    agg_funcs = {"max": F.max, "min": F.min, "average": F.avg, "stddev": F.stddev_pop}
    return accuracies.groupBy(*group_cols, "name").agg(
        F.count("*").alias("runs"),
        *(
            F.when(F.isnan(max_accuracy), max_accuracy)
            .otherwise(agg_func("accuracy"))
            .alias(name)
            for name, agg_func in agg_funcs.items()
        ),
    )


def compare_models(runs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Summarize test accuracy, train-test gap and total time per group and `model`.

    `stddev` is the sample standard deviation.
    """
    seconds = F.col("elapsed_seconds")
    return runs.groupBy(*group_cols, "model").agg(
        F.count("*").alias("runs"),
        F.avg("test_accuracy").alias("average"),
        F.stddev_samp("test_accuracy").alias("stddev"),
        F.min("test_accuracy").alias("min"),
        F.max("test_accuracy").alias("max"),
        F.avg(F.col("train_accuracy") - F.col("test_accuracy")).alias("gap"),
        F.sum(F.when(is_finite(seconds), seconds)).alias("total_seconds"),
    )


def rank_models(comparison: DataFrame, group_col: str) -> DataFrame:
    """Add `rank` by descending `average` within each group.

    A model's rank is one plus the number of models that exceed it by more than RANK_TOLERANCE.
    """
    partition_clause = f"PARTITION BY {quoted(group_col)}"
    frame_clause = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {RANK_TOLERANCE} FOLLOWING"
    tied_or_lower_count = (
        f"count(*) OVER ({partition_clause} ORDER BY average {frame_clause})"
    )
    rank = F.expr(f"1 + count(*) OVER ({partition_clause}) - {tied_or_lower_count}")
    return comparison.withColumn("rank", rank.cast("int"))
