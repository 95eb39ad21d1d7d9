"""Prepare connection records for training, and quarantine or count rejected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.labels import attack_label
from flowtally.functions.numbers import all_finite
from flowtally.operators import encoding
from flowtally.schema import (
    CATEGORICAL_FEATURES,
    DECLARED_ROLES,
    FEATURES,
    NUMERIC_FEATURES,
    POSITIONAL_TYPES,
)
from flowtally.sinks.reports import OutputFolder


def prepare_labelled_records(
    records: DataFrame, feature_cols: tuple[str, ...] = FEATURES
) -> DataFrame:
    """Keep records whose `feature_cols` are all finite, and add the binary `label`."""
    return records.where(all_finite(records, feature_cols)).withColumn(
        "label", attack_label("attack")
    )


def as_positional(df: DataFrame, strict: bool = False) -> DataFrame:
    """Convert a 42-column connection table to the positional schema used for schemaless files.

    Renames columns by position, casts numbers to double and categories to string, and adds `label`.
    Unparseable numbers become null, or raise an error in strict mode.
    """
    positional_df = encoding.apply_schema(df, POSITIONAL_TYPES, strict)
    return positional_df.withColumn("label", attack_label("class_label"))


def index_classes(
    records: DataFrame, output: OutputFolder, strict: bool = False
) -> DataFrame:
    """Add `class_index`, and write the `classes` lookup table from index to class name.

    Records with a null class are written to `quarantine`, or raise an error in strict mode.
    """
    _quarantine_or_raise(
        records.where(F.col("attack").isNull()), "has no class", output, strict
    )
    classes_df = output.table(
        "classes", encoding.class_list(records, "attack").orderBy("class_index")
    )
    return records.join(classes_df.drop("count"), "attack")


def assemble_for_trees(
    records: DataFrame, output: OutputFolder, strict: bool = False
) -> DataFrame:
    """Assemble all features into dense vectors, treating category codes as numeric values.

    Records with a null or NaN feature are quarantined, or raise an error in strict mode.
    """
    invalid_df = records.where(~encoding.has_no_missing_values(records, FEATURES))
    _quarantine_or_raise(invalid_df, "has a null or NaN feature", output, strict)
    return encoding.assemble_dense(records, ["record_id"], FEATURES)


def assemble_for_logistic(
    records: DataFrame, train_condition: Column, output: OutputFolder
) -> DataFrame:
    """Assemble sparse vectors, fitting the one-hot encoder on records matching `train_condition`.

    Records with a missing numeric feature are counted in `dropped_records`.
    """
    encoder = encoding.CategoryEncoder.learn(
        records, CATEGORICAL_FEATURES, train_condition
    )
    dropped_df = records.where(
        ~encoding.has_no_missing_values(records, NUMERIC_FEATURES)
    )
    output.counters(dropped_records=dropped_df.count())
    return encoding.assemble_one_hot(records, ["record_id"], DECLARED_ROLES, encoder)


def _quarantine_or_raise(
    invalid_df: DataFrame, reason: str, output: OutputFolder, strict: bool
) -> None:
    if not strict:
        output.quarantine(invalid_df)
    elif record := invalid_df.select("record_id").first():
        raise ValueError(f"Record {record.record_id} {reason}.")
