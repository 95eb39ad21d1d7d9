"""Batch scoring of connection records with a saved model.

Both jobs write and return the `predictions` table. Records with a missing or non-finite value for
any model feature are counted in `unscored_records`.
"""

from pyspark.sql import DataFrame

from flowtally.functions.numbers import all_finite
from flowtally.models import logistic_scoring, tree_inspection
from flowtally.models.tree import Tree
from flowtally.schema import DECLARED_ROLES, FEATURES
from flowtally.sinks.reports import OutputFolder


def score_with_tree(records: DataFrame, tree: Tree, output: OutputFolder) -> DataFrame:
    valid_df = records.where(all_finite(records, FEATURES))
    scored_df = tree_inspection.score_rows(valid_df, tree, ["record_id"]).drop(
        "probability"
    )
    return _write_predictions(scored_df, records, output)


def score_with_weights(
    records: DataFrame, weights_df: DataFrame, output: OutputFolder
) -> DataFrame:
    scored_df = logistic_scoring.score_rows(
        records, DECLARED_ROLES, weights_df, ["record_id"]
    )
    return _write_predictions(scored_df, records, output)


def _write_predictions(
    scored_df: DataFrame, records: DataFrame, output: OutputFolder
) -> DataFrame:
    predictions_df = output.table("predictions", scored_df)
    output.counters(unscored_records=records.count() - predictions_df.count())
    return predictions_df
