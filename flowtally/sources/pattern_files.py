"""Read skip pattern files, which contain one regular expression per line."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from flowtally import storage
from flowtally.frames import collect_bounded
from flowtally.sources.lines import is_line_table

log = logging.getLogger(__name__)

MAX_PATTERN_LINES = 100_000
MAX_PATTERN_BYTES = 64 << 20


class PatternFileError(Exception):
    """Raised when the pattern file itself cannot be opened or read."""


def read_patterns(spark: SparkSession, path: str) -> list[str]:
    """Return the stripped, non-empty lines, deduplicated in order of first occurrence."""
    lines = (
        _read_table_lines(spark, path)
        if is_line_table(path)
        else _read_file_lines(spark, path)
    )
    return list(dict.fromkeys(filter(None, ((line or "").strip() for line in lines))))


def read_optional_patterns(spark: SparkSession, path: str | None) -> list[str]:
    """Read patterns like `read_patterns`, returning an empty list if `path` is unset or unreadable.

    An unreadable file logs a warning. All other errors propagate so that a job never accidentally
    publishes unfiltered counts.
    """
    if not path:
        return []
    try:
        return read_patterns(spark, path)
    except PatternFileError as error:
        log.warning("Nothing is skipped, because %s cannot be read: %s", path, error)
        return []


def _read_file_lines(spark: SparkSession, path: str) -> list[str]:
    try:
        content = storage.read_small_file(spark, path, MAX_PATTERN_BYTES)
    except OSError as error:
        raise PatternFileError(error) from error
    return [line.decode("utf-8-sig", errors="replace") for line in content.splitlines()]


def _read_table_lines(spark: SparkSession, path: str) -> list[str | None]:
    try:
        table = spark.read.parquet(path).select("line_id", "line")
    except AnalysisException as error:
        raise PatternFileError(error) from error
    rows = collect_bounded(table, MAX_PATTERN_LINES, "skip patterns")
    return [row.line for row in sorted(rows, key=lambda row: row.line_id)]
