"""Logistic regression training and evaluation studies on connection records.

All functions expect finite numeric features, a `record_id` split key and a binary `label`.
"""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.frames import create_small_dataframe
from flowtally.functions.sampling import assign_fold, in_training, side
from flowtally.models.holdout import Tally
from flowtally.models.logistic import (
    fit_logistic,
    fit_logistic_variants,
    logistic_trainer,
)
from flowtally.models.logistic_family import FitRequest
from flowtally.models.logistic_scoring import score_rows, weights_to_df
from flowtally.models.newton import Penalty
from flowtally.models.tree import Tree, leaf_indices
from flowtally.schema import DECLARED_ROLES, FeatureRoles
from flowtally.sinks.reports import OutputFolder


def train_logistic(records: DataFrame, output: OutputFolder) -> DataFrame:
    """Fit on all records without regularisation; write and return the `model` terms and weights."""
    (fit,) = fit_logistic(records, DECLARED_ROLES, [F.lit(True)])
    return output.table("model", weights_to_df(output.spark, fit.model).coalesce(1))


def holdout_predictions(records: DataFrame, seed: int) -> DataFrame:
    """Fit on one training split and return each record's `side`, probability and prediction."""
    (fit,) = fit_logistic(records, DECLARED_ROLES, [in_training("record_id", seed)])
    return score_rows(
        records.withColumn("side", side("record_id", seed)),
        DECLARED_ROLES,
        weights_to_df(records.sparkSession, fit.model),
        ["record_id", "side", "label"],
    )


def tune_penalty(
    records: DataFrame,
    strengths: Sequence[float],
    num_folds: int,
    seed: int,
    output: OutputFolder,
) -> DataFrame:
    """Cross-validate elastic-net strengths, then refit with the best and write the `model`.

    The best strength has the highest validation accuracy; ties go to the strongest penalty. All
    strengths and folds share the same passes over the data, and the refit reuses the prepared rows.
    """
    train_conditions = [
        assign_fold("record_id", seed, num_folds) != fold for fold in range(num_folds)
    ]
    requests = [
        FitRequest(fold, Penalty(strength))
        for strength in strengths
        for fold in range(num_folds)
    ]
    with logistic_trainer(
        records, DECLARED_ROLES, [*train_conditions, F.lit(True)]
    ) as fit_fn:
        fold_metrics = batched((result.test for result in fit_fn(requests)), num_folds)
        cv_metrics = dict(zip(strengths, map(Tally.total, fold_metrics)))
        best_strength = max(
            strengths, key=lambda strength: (cv_metrics[strength].correct, strength)
        )
        (final_fit,) = fit_fn([FitRequest(num_folds, Penalty(best_strength))])
    output.table("model", weights_to_df(output.spark, final_fit.model).coalesce(1))
    return create_small_dataframe(
        output.spark,
        (
            (s, metrics.scored, metrics.accuracy, s == best_strength)
            for s, metrics in cv_metrics.items()
        ),
        "strength double, scored_count long, accuracy double, best boolean",
    )


def evaluate_leaf_interactions(
    records: DataFrame, tree: Tree, seeds: Mapping[int, int], output: OutputFolder
) -> DataFrame:
    """Measure the accuracy gain from adding each record's tree leaf as a categorical feature.

    All features must be finite. Writes the mean and standard deviation of the test accuracy gain
    to `gains`, and writes and returns the `runs` report.
    """
    # Exploding the one-element array evaluates the tree in a separate operator. Collapsed into the
    # trainer's projection, it generates code too large for the JVM to compile and runs far slower.
    with_leaf_df = records.withColumn("leaf", F.explode(leaf_indices([tree])))
    roles_by_model = {
        "plain": DECLARED_ROLES,
        "with_leaves": FeatureRoles(
            DECLARED_ROLES.numeric, (*DECLARED_ROLES.categories, "leaf")
        ),
    }
    train_conditions = [in_training("record_id", seed) for seed in seeds.values()]
    variant_fits = fit_logistic_variants(
        with_leaf_df, list(roles_by_model.values()), train_conditions
    )
    rows = [
        (run, name, fit.train.rows, fit.test.rows, fit.model.loss, fit.test.accuracy)
        for name, fits in zip(roles_by_model, variant_fits)
        for run, fit in zip(seeds, fits)
    ]
    schema = "run long, model string, train_count long, test_count long"
    runs_df = create_small_dataframe(
        output.spark, sorted(rows), f"{schema}, train_loss double, test_accuracy double"
    )
    accuracy_df = (
        runs_df.groupBy("run").pivot("model", list(roles_by_model)).max("test_accuracy")
    )
    gain = F.col("with_leaves") - F.col("plain")
    output.report(
        "gains",
        accuracy_df.agg(F.avg(gain).alias("mean"), F.stddev_samp(gain).alias("stddev")),
    )
    return output.report("runs", runs_df)
