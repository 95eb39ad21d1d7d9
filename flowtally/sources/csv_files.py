"""Column count (width) validation and type inference for CSV files without a schema.

Both operate on numbered lines and use map-side aggregation to reduce each file split to a few
counters before the shuffle, so one very large file costs no more than many small ones.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_finite,
    literal_array,
    whole,
)
from flowtally.functions.text import is_blank
from flowtally.sources.csv_records import field_count, parse_lines
from flowtally.storage import materialize

log = logging.getLogger(__name__)

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")
MAX_LOGGED_REJECTIONS = 20


def count_lines_by_width(
    lines: DataFrame, quotes: bool = False, group_cols: Sequence[Column] = ()
) -> DataFrame:
    """Count lines grouped by file, field count and `group_cols`.

    `fields` is the field count (null for blank lines), `lines` is the line count, and `first` is
    the lowest line ID in the group.
    """
    num_fields = F.when(~is_blank("line"), field_count(quotes=quotes)).alias("fields")
    return lines.groupBy("file_name", num_fields, *group_cols).agg(
        F.count("*").alias("lines"), F.min("line_id").alias("first")
    )


def compute_file_widths(
    lines: DataFrame, expected_width: int, line_counts: DataFrame | None = None
) -> DataFrame:
    """Return each file's width, whether it matches `expected_width`, and ragged line counts.

    The width is the field count of the first non-blank line, the only line a CSV reader checks.
    `short_lines` and `long_lines` count the mismatches that this check misses. Pass the output of
    `count_lines_by_width` as `line_counts` if fields are quoted or it is already computed.
    """
    num_fields = F.col("fields")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    width = F.min_by(num_fields, F.when(num_fields.isNotNull(), F.col("first")))
    return (
        (count_lines_by_width(lines) if line_counts is None else line_counts)
        .groupBy("file_name")
        .agg(
            width.alias("width"),
            width.eqNullSafe(expected_width).alias("accepted"),
            count_lines_where(num_fields.isNotNull()).alias("data_lines"),
            count_lines_where(num_fields < expected_width).alias("short_lines"),
            count_lines_where(num_fields > expected_width).alias("long_lines"),
        )
    )


def validate_file_widths(
    lines: DataFrame,
    expected_width: int,
    strict: bool = False,
    line_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the lines from files with the expected width, and the rejected files.

    Logs up to MAX_LOGGED_REJECTIONS rejections, plus the total if that limit is reached. In strict
    mode, the first rejection raises ValueError.
    """
    widths = compute_file_widths(lines, expected_width, line_counts)
    rejected_files = materialize(widths.where(~F.col("accepted")).drop("accepted"))
    report_rejected_files(rejected_files, str(expected_width), strict)
    return lines.join(rejected_files, "file_name", "left_anti"), rejected_files


def report_rejected_files(
    rejected_files: DataFrame, expected_width: str, strict: bool = False
) -> None:
    for row in (sample_rows := rejected_files.take(MAX_LOGGED_REJECTIONS)):
        message = f"Expected {expected_width} columns in {row.file_name}, but found {row.width or 0}."
        if strict:
            raise ValueError(message)
        log.warning("%s The file is left out.", message)
    if len(sample_rows) == MAX_LOGGED_REJECTIONS:
        log.warning("In all, %d files are left out.", rejected_files.count())


def infer_types(
    lines: DataFrame, column_names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Infer the narrowest type that fits all values for each group and field position.

    Returns `group_cols`, `position`, `column_name`, `inferred_type` and `null_count` (the number of
    missing or empty fields). Columns with no values default to 'string'.
    """
    width = len(column_names)
    padded_fields = F.split(F.concat("line", F.lit("," * width)), ",", width + 1)
    fields = lines.where(~is_blank("line")).select(
        *group_cols,
        F.posexplode(F.slice(padded_fields, 1, width)).alias("position", "text"),
    )
    max_type_rank = F.coalesce(
        F.max(_type_rank(F.col("text"))), F.lit(len(INFERRED_TYPES) - 1)
    )
    return fields.groupBy(*group_cols, "position").agg(
        F.get(literal_array(column_names, "string"), "position").alias("column_name"),
        F.get(literal_array(INFERRED_TYPES, "string"), max_type_rank).alias(
            "inferred_type"
        ),
        F.count_if(F.col("text") == "").alias("null_count"),
    )


def parse_with_inferred_schema(
    lines: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Parse non-blank lines using a schema inferred from the entire input."""
    inferred_types = dict(
        infer_types(lines, column_names)
        .select("column_name", "inferred_type")
        .collect()
    )
    layout = {name: inferred_types.get(name, "string") for name in column_names}
    return parse_lines(lines.select("line"), layout).drop("line")


def _type_rank(value: Column) -> Column:
    """Return the INFERRED_TYPES index of the narrowest type that fits `value`, or null if empty."""
    is_integer = value.rlike(whole(INTEGER_PATTERN))
    is_number = value.rlike(whole(NUMBER_PATTERN)) & is_finite(value.try_cast("double"))
    return (
        F.when((F.octet_length(value) == 1) & value.between("0", "9"), 0)
        .when(is_integer & value.try_cast("int").isNotNull(), 0)
        .when(is_integer & value.try_cast("bigint").isNotNull(), 1)
        .when(is_number | (value == "NaN"), 2)
        .when(value != "", 3)
    )
