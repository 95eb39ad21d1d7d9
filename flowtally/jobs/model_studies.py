"""Studies that compare the decision tree with logistic regression.

All functions expect finite features, a `record_id` split key and a binary `label`.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.frames import run_concurrently, create_small_dataframe
from flowtally.functions.sampling import TRAIN_FRACTION, in_training, uniform
from flowtally.models.holdout import FitResult
from flowtally.models.logistic import fit_logistic
from flowtally.models.logistic_scoring import score_rows, weights_to_df
from flowtally.models.tree_family import fit_trees
from flowtally.schema import DECLARED_ROLES, FEATURES


def backtest(
    records: DataFrame, cutoffs: Sequence[date], horizon: timedelta
) -> DataFrame:
    """Train both models on records captured before each cutoff and test on the next `horizon`.

    `test_accuracy` is null if the training or test set is empty.
    """
    day = F.to_date("captured_at")
    train_conditions = {
        cutoff: F.when(day < cutoff + horizon, day < cutoff) for cutoff in cutoffs
    }
    return _holdout_table(records, train_conditions, "cutoff date")


def learning_curve(
    records: DataFrame, fractions: Sequence[float], seed: int
) -> DataFrame:
    """Return each model's test accuracy when fitted on increasing fractions of one training set.

    The training subsets are nested and use the same test set, so the curve shows whether more
    data would still help.
    """
    draw = uniform("record_id", seed)
    train_conditions = {
        fraction: F.when(draw < fraction * TRAIN_FRACTION, True).when(
            draw >= TRAIN_FRACTION, False
        )
        for fraction in fractions
    }
    return _holdout_table(records, train_conditions, "share double")


def compare_model_errors(records: DataFrame, group_col: str, seed: int) -> DataFrame:
    """Count the test records per group that both, only one or neither model predicts correctly."""
    train_condition = in_training("record_id", seed)
    (tree_fit,), (logistic_fit,) = _fit_tree_and_logistic(
        records, [train_condition]
    ).values()
    test_df = records.where(~train_condition).withColumn(
        "tree", tree_fit.model.prediction() == F.col("label")
    )
    weights_df = weights_to_df(records.sparkSession, logistic_fit.model)
    tree_correct = F.col("tree")
    logistic_correct = F.col("prediction") == F.col("label")
    return (
        score_rows(test_df, DECLARED_ROLES, weights_df, [group_col, "label", "tree"])
        .groupBy(group_col)
        .agg(
            F.count_if(tree_correct & logistic_correct).alias("both_right"),
            F.count_if(tree_correct & ~logistic_correct).alias("only_tree_right"),
            F.count_if(~tree_correct & logistic_correct).alias("only_logistic_right"),
            F.count_if(~tree_correct & ~logistic_correct).alias("both_wrong"),
        )
    )


def _fit_tree_and_logistic(
    records: DataFrame, train_conditions: Sequence[Column]
) -> dict[str, list[FitResult]]:
    trainers = {
        "tree": lambda: fit_trees(records, FEATURES, train_conditions),
        "logistic": lambda: fit_logistic(records, DECLARED_ROLES, train_conditions),
    }
    return dict(
        zip(trainers, run_concurrently(records.sparkSession, trainers.values()))
    )


def _holdout_table(
    records: DataFrame, train_conditions: Mapping[object, Column], key_ddl: str
) -> DataFrame:
    def iter_rows() -> Iterator[tuple]:
        for model, fits in _fit_tree_and_logistic(
            records, list(train_conditions.values())
        ).items():
            for key, (_, train, test) in zip(train_conditions, fits):
                accuracy = test.accuracy if train.rows and test.rows else None
                yield key, model, train.rows, test.rows, accuracy

    schema = f"{key_ddl}, model string, train_count long, test_count long, test_accuracy double"
    return create_small_dataframe(records.sparkSession, iter_rows(), schema)
