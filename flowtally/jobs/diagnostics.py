"""Diagnostics for regularised logistic models on sparse-vector files."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.frames import cached, run_concurrently, create_small_dataframe
from flowtally.functions.sampling import side
from flowtally.models.elastic_net import ElasticNetModel, VectorSet, fit_elastic_net
from flowtally.operators import roc
from flowtally.sinks.reports import OutputFolder
from flowtally.sources.lines import LINE_KEY, with_line_key
from flowtally.sources.sparse_vectors import (
    has_binary_label,
    parse_vectors,
    find_rejected_lines,
)
from flowtally.storage import materialize

log = logging.getLogger(__name__)

SPLIT_SEED = 123
PREVIEW_ROWS = 5
FAMILIES = ("binomial", "multinomial")


def store_split_vectors(
    lines_df: DataFrame, is_valid: Column, output: OutputFolder, seed: int = SPLIT_SEED
) -> VectorSet:
    """Parse numbered lines once and store valid rows with their 70/30 split assignment in `side`.

    Invalid lines, except blanks and comments, are written to `quarantine` and the count is logged.
    """
    with cached(parse_vectors(lines_df)) as parsed_df:
        if rejected_count := output.quarantine(
            find_rejected_lines(parsed_df, is_valid)
        ).count():
            log.warning(
                "%d lines are left out; see %s.",
                rejected_count,
                output.path_of("quarantine"),
            )
        split_df = with_line_key(parsed_df.where(is_valid)).withColumn(
            "side", side(LINE_KEY, seed)
        )
        return VectorSet.store(
            split_df.select("line_id", "side", "label", "indices", "values")
        )


def score_binary(model: ElasticNetModel, df: DataFrame) -> DataFrame:
    """Return each row's `prediction`, with the probability of label 1 as `score`."""
    scored_df = model.score(df).withColumn("score", F.get("probabilities", 1))
    return scored_df.select("line_id", "side", "label", "score", "prediction")


def training_roc(model: ElasticNetModel) -> DataFrame:
    """Compute the exact ROC curve of a binary model on its training set."""
    return roc.curve(roc.cumulative_counts(_training_score_counts(model), []), [])


def run_diagnostics(
    lines_df: DataFrame, output: OutputFolder, seed: int = SPLIT_SEED
) -> DataFrame:
    """Fit both elastic-net families on one 70/30 split of the numbered lines labelled 0 or 1.

    Writes `quarantine` and each family's coefficients. For the binomial model, also writes
    `loss_history`, the training `roc`, `false_positive_rates` and a `preview` of test predictions.
    Writes and returns `summary`, which has one row per family.
    """
    spark = output.spark
    vectors = store_split_vectors(lines_df, has_binary_label(), output, seed)
    training, test = (
        vectors.where(F.col("side") == name) for name in ("train", "test")
    )
    rows = run_concurrently(
        spark,
        [
            partial(_fit_and_report_family, family, training, test, output)
            for family in FAMILIES
        ],
    )
    schema = (
        "family string, train_count long, test_count long, initial_objective double,"
        " final_objective double, nonzero_weights long, train_auc double, test_error double"
    )
    return output.report("summary", create_small_dataframe(spark, rows, schema))


def _fit_and_report_family(
    family: str, training: VectorSet, test: VectorSet, output: OutputFolder
) -> tuple:
    """Fit one model family, write its results, and return its summary row."""
    model = fit_elastic_net(training, family)
    score_counts = materialize(_training_score_counts(model))
    jobs = [
        lambda: model.tally(test.rows),
        lambda: roc.compute_auc(score_counts, []).first().auc,
        lambda: output.table(
            f"{family}_coefficients", model.coefficients().coalesce(1)
        ),
    ]
    if family == "binomial":
        jobs += [
            partial(_write_roc, score_counts, output),
            partial(_write_details, model, test, output),
        ]
    test_metrics, auc, *_ = run_concurrently(output.spark, jobs)
    row_counts = sum(model.label_counts.values()), test_metrics.rows
    # A model with all-zero weights equals the initial model, so ignore the solver's rounding error.
    objectives = model.entropy, (
        model.losses[-1] if model.nonzero_weights else model.entropy
    )
    return (
        family,
        *row_counts,
        *objectives,
        model.nonzero_weights,
        auc,
        1 - test_metrics.accuracy,
    )


def _write_roc(score_counts: DataFrame, output: OutputFolder) -> None:
    roc_df = output.table("roc", roc.curve(roc.cumulative_counts(score_counts, []), []))
    output.table("false_positive_rates", roc_df.select("fpr"))


def _write_details(
    model: ElasticNetModel, test: VectorSet, output: OutputFolder
) -> None:
    output.report("loss_history", model.loss_history())
    output.report("preview", score_binary(model, test.rows).limit(PREVIEW_ROWS))


def _training_score_counts(model: ElasticNetModel) -> DataFrame:
    return roc.score_counts(score_binary(model, model.training.rows), [])
