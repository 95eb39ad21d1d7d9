"""Parse labelled sparse vectors in LIBSVM text format.

A well-formed line has a numeric label followed by zero or more `index:value` pairs, with strictly
increasing indices between 1 and 2^31 - 1. Spark's built-in reader fails on the first malformed
line; this parser flags malformed lines instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_finite,
    whole,
)
from flowtally.storage import materialize

_LINE_PATTERN = whole(
    f" *+{NUMBER_PATTERN}(?: ++{INTEGER_PATTERN}:{NUMBER_PATTERN})*+ *+"
)
_BLANK_OR_COMMENT = r"\A *+(?:#|\z)"
MAX_CLASS_LABEL = 2**31 - 1


def parse_vectors(lines: DataFrame) -> DataFrame:
    """Add `label`, `indices`, `values` and `well_formed`, skipping blank lines and comments.

    `indices` holds 0-based feature indices. The first three columns are null for malformed lines.
    """

    def extract_array(pattern: str, element_type: str) -> Column:
        return F.regexp_extract_all("line", F.lit(pattern), 1).try_cast(
            f"array<{element_type}>"
        )

    parts = F.struct(
        F.substring_index(F.ltrim("line"), " ", 1).try_cast("double").alias("label"),
        extract_array(" ([^ :]++):", "int").alias("indices"),
        extract_array(":([^ ]++)", "double").alias("values"),
    )
    label, indices, values = (
        F.col("_parts")[name] for name in ("label", "indices", "values")
    )
    is_valid = (
        is_finite(label)
        & F.forall(values, is_finite)
        & F.forall(indices, lambda index: index >= 1)
        & (indices == F.sort_array(F.array_distinct(indices)))
    )
    vector = F.struct(
        (label + 0.0).alias("label"),
        F.transform(indices, lambda index: index - 1).alias("indices"),
        values.alias("values"),
    )
    # Exploding a single-element array blocks predicate pushdown, which would repeat the parsing.
    return (
        lines.where(~F.col("line").rlike(_BLANK_OR_COMMENT))
        .withColumn(
            "_parts",
            F.explode(F.array(F.when(F.col("line").rlike(_LINE_PATTERN), parts))),
        )
        .withColumn("_vector", F.explode(F.array(F.when(is_valid, vector))))
        .select(
            *lines.columns,
            "_vector.*",
            F.col("_vector").isNotNull().alias("well_formed"),
        )
    )


def has_binary_label() -> Column:
    """Check that a parsed line is well-formed and labelled 0 or 1."""
    return F.col("well_formed") & F.col("label").isin(0.0, 1.0)


def has_class_label() -> Column:
    """Check that a parsed line is well-formed and has an integer label in [0, MAX_CLASS_LABEL]."""
    label = F.col("label")
    return (
        F.col("well_formed")
        & label.between(0, MAX_CLASS_LABEL)
        & (label == F.rint(label))
    )


def find_rejected_lines(parsed_lines: DataFrame, is_accepted: Column) -> DataFrame:
    """Return the original lines that fail `is_accepted`, with `reason` 'malformed' or 'label'."""
    reason = F.when(F.col("well_formed"), "label").otherwise("malformed")
    return (
        parsed_lines.where(~is_accepted)
        .withColumn("reason", reason)
        .drop("label", "indices", "values", "well_formed")
    )


def explode_vector_entries(vectors: DataFrame, dataset_col: str) -> DataFrame:
    """Explode well-formed vectors into one row per feature-value pair, with the dataset dimension.

    A label-only line produces a single row with null `feature` and `value`.
    """
    num_features = F.max(F.try_element_at("indices", F.lit(-1))) + 1
    dimensions = materialize(
        vectors.groupBy(dataset_col).agg(
            F.coalesce(num_features, F.lit(0)).alias("dimension")
        )
    )
    entries = F.inline_outer(F.arrays_zip("indices", "values")).alias(
        "feature", "value"
    )
    return vectors.join(dimensions, dataset_col).select(
        "line_id", dataset_col, "label", "dimension", entries
    )
