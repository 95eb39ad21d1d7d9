"""Load CSV and sparse-vector files into tables and quarantine invalid input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.frames import cached
from flowtally.functions.labels import attack_label
from flowtally.schema import DECLARED_TYPES, POSITIONAL_TYPES, COLUMN_COUNT
from flowtally.sinks.reports import OutputFolder
from flowtally.sources import csv_records
from flowtally.sources.csv_files import validate_file_widths, count_lines_by_width
from flowtally.sources.lines import Paths, read_lines, read_numbered_lines
from flowtally.sources.sparse_vectors import parse_vectors, find_rejected_lines
from flowtally.storage import materialize


def load_typed(inputs: Paths, output: OutputFolder, quotes: bool = False) -> DataFrame:
    """Write every non-blank line to the `connections` table; malformed fields become null."""
    lines_df = read_lines(output.spark, inputs).select("line")
    parsed_df = csv_records.parse_lines(lines_df, DECLARED_TYPES, quotes)
    return output.table("connections", parsed_df.drop("line"))


def validate_coded_files(
    inputs: Paths, output: OutputFolder, strict: bool = False, quotes: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse lines with the declared schema; return the valid rows and the written `quarantine`.

    In strict mode, an invalid line raises an error before anything is written.
    """
    lines_df = read_numbered_lines(output.spark, inputs)
    invalid_df = csv_records.find_invalid_lines(lines_df, DECLARED_TYPES, quotes)
    if strict:
        csv_records.raise_on_invalid_lines(invalid_df)
    return csv_records.parse_valid_rows(
        lines_df, DECLARED_TYPES, quotes
    ), output.quarantine(invalid_df)


def load_complete(
    inputs: Paths, output: OutputFolder, strict: bool = False, quotes: bool = False
) -> DataFrame:
    """Write valid rows to `connections` and invalid lines to `quarantine`; return `quarantine`."""
    valid_df, quarantine_df = validate_coded_files(inputs, output, strict, quotes)
    output.table("connections", valid_df.drop("line"))
    return quarantine_df


def validate_named_files(
    inputs: Paths,
    output: OutputFolder,
    strict: bool = False,
    quotes: bool = False,
    for_training: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Validate that schemaless files have the column count of a connection record.

    Returns the numbered lines of the accepted files and their row `count` by `class_label`, computed
    in the validation scan. Other files are listed in `refused_files`, or raise in strict mode.

    Only training needs exact line numbers (for splitting) and class counts (for profiling). If
    `for_training` is false, ids are only increasing within each file and the count is one total.
    """
    lines_df = read_numbered_lines(output.spark, inputs, consecutive=for_training)
    group_keys = (
        {"class_label": csv_records.extract_field(COLUMN_COUNT, quotes)}
        if for_training
        else {}
    )
    line_counts_df = materialize(
        count_lines_by_width(
            lines_df, quotes, [key.alias(name) for name, key in group_keys.items()]
        )
    )
    accepted_lines_df, rejected_files_df = validate_file_widths(
        lines_df, COLUMN_COUNT, strict, line_counts_df
    )
    output.table("refused_files", rejected_files_df)
    accepted_counts_df = line_counts_df.where(F.col("fields").isNotNull()).join(
        rejected_files_df, "file_name", "left_anti"
    )
    return accepted_lines_df, accepted_counts_df.groupBy(*group_keys).agg(
        F.sum("lines").alias("count")
    )


def parse_named_lines(lines_df: DataFrame, quotes: bool = False) -> DataFrame:
    """Parse schemaless lines into positional columns and add the binary `label`."""
    parsed_df = csv_records.parse_lines(lines_df, POSITIONAL_TYPES, quotes)
    return parsed_df.withColumn("label", attack_label("class_label"))


def load_labelled(
    inputs: Paths, output: OutputFolder, strict: bool = False, quotes: bool = False
) -> DataFrame:
    """Write the rows of all accepted schemaless files to the `connections` table."""
    lines_df, _ = validate_named_files(
        inputs, output, strict, quotes, for_training=False
    )
    parsed_df = parse_named_lines(lines_df, quotes)
    return output.table("connections", parsed_df.select(*POSITIONAL_TYPES, "label"))


def load_vectors(lines_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write well-formed lines to `vectors` and malformed ones to `quarantine`; return `vectors`."""
    is_well_formed = F.col("well_formed")
    with cached(parse_vectors(lines_df)) as parsed_df:
        output.quarantine(find_rejected_lines(parsed_df, is_well_formed))
        return output.table(
            "vectors", parsed_df.where(is_well_formed).drop("line", "well_formed")
        )
