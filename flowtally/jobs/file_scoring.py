"""Train on labelled connection files and score unlabelled ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import all_finite
from flowtally.jobs.ingest import parse_named_lines
from flowtally.models.logistic import fit_logistic
from flowtally.models.logistic_scoring import score_rows, weights_to_df
from flowtally.schema import (
    POSITIONAL_NAMES,
    POSITIONAL_ROLES,
    POSITIONAL_TYPES,
    COLUMN_COUNT,
)
from flowtally.sinks.reports import OutputFolder
from flowtally.sources.csv_files import compute_file_widths, report_rejected_files
from flowtally.sources.csv_records import parse_lines
from flowtally.sources.lines import Paths, read_numbered_lines
from flowtally.storage import materialize

UNLABELLED_TYPES = {name: POSITIONAL_TYPES[name] for name in POSITIONAL_NAMES.values()}


def train_on_files(inputs: Paths, output: OutputFolder) -> DataFrame:
    """Fit logistic regression on the files with a class column; write and return the `model`."""
    records_df = parse_named_lines(_read_files_with_width(inputs, COLUMN_COUNT, output))
    (fit_result,) = fit_logistic(records_df, POSITIONAL_ROLES, [F.lit(True)])
    if not fit_result.train.scored:
        raise ValueError("The input has no usable labelled line.")
    return output.table(
        "model", weights_to_df(output.spark, fit_result.model).coalesce(1)
    )


def score_files(
    weights_df: DataFrame, inputs: Paths, output: OutputFolder
) -> DataFrame:
    """Write and return `predictions` for every non-blank line of the files without a class column.

    A line with a missing or invalid numeric feature gets a null probability and prediction.
    """
    records_df = parse_lines(
        _read_files_with_width(inputs, COLUMN_COUNT - 1, output), UNLABELLED_TYPES
    )
    key_columns = ["line_id", "file_name"]
    invalid_df = records_df.where(
        ~all_finite(records_df, POSITIONAL_ROLES.numeric)
    ).select(*key_columns)
    scored_df = score_rows(records_df, POSITIONAL_ROLES, weights_df, key_columns)
    return output.table(
        "predictions", scored_df.unionByName(invalid_df, allowMissingColumns=True)
    )


def _read_files_with_width(
    inputs: Paths, num_columns: int, output: OutputFolder
) -> DataFrame:
    """Read the lines of files that have `num_columns` columns.

    Files matching neither the labelled nor the unlabelled column count go in `refused_files`.
    """
    lines_df = read_numbered_lines(output.spark, inputs)
    files_df = materialize(compute_file_widths(lines_df, num_columns))
    has_valid_width = F.coalesce(
        F.col("width").isin(COLUMN_COUNT - 1, COLUMN_COUNT), F.lit(False)
    )
    rejected_files_df = output.table(
        "refused_files", files_df.where(~has_valid_width).drop("accepted")
    )
    report_rejected_files(rejected_files_df, f"{COLUMN_COUNT - 1} or {COLUMN_COUNT}")
    return lines_df.join(files_df.where("accepted"), "file_name", "left_semi")
