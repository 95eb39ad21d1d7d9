"""Word count jobs over text files. Each job writes `counts` and returns them as a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.operators import words
from flowtally.sinks.count_lines import format_tsv_lines, format_tuple_lines
from flowtally.sinks.reports import OutputFolder
from flowtally.sources.count_lines import parse_counts
from flowtally.sources.lines import Paths, read_lines
from flowtally.sources.pattern_files import read_optional_patterns
from flowtally.storage import materialize

COUNTS = "counts"


def count_verbatim(
    inputs: Paths, output: OutputFolder, parts: int = 1, store: bool = True
) -> DataFrame:
    """Count space-separated words verbatim, and write `parts` files of `('word', 3)` lines.

    The returned counts are materialised in a temporary table to avoid recomputation. Callers that
    only need the files can skip this with `store=False`.
    """
    counts_df = words.count_verbatim(read_lines(output.spark, inputs))
    if store:
        counts_df = materialize(counts_df)
    output.lines(COUNTS, format_tuple_lines(counts_df).repartition(parts))
    return counts_df


def count_words(
    inputs: Paths,
    output: OutputFolder,
    case_setting: str = "false",
    pattern_file: str | None = None,
) -> DataFrame:
    """Write word counts as `word<TAB>count` lines, and report the total in the INPUT_WORDS counter.

    Counting is case-sensitive only if `case_setting` is 'true' (in any letter case). Text matching
    the patterns in `pattern_file` is removed first; an unreadable file only causes a warning.
    """
    counts_df = materialize(
        words.count_words(
            read_lines(output.spark, inputs),
            case_sensitive=case_setting.lower() == "true",
            patterns=read_optional_patterns(output.spark, pattern_file),
        )
    )
    output.lines(COUNTS, format_tsv_lines(counts_df))
    output.counters(INPUT_WORDS=counts_df.agg(F.sum("count")).first()[0] or 0)
    return counts_df


def merge_counts(inputs: Paths, output: OutputFolder) -> DataFrame:
    """Sum partial counts from `word<TAB>count` files, and write the totals in the same format."""
    counts_df = materialize(
        words.sum_counts(parse_counts(read_lines(output.spark, inputs)))
    )
    output.lines(COUNTS, format_tsv_lines(counts_df))
    return counts_df
