"""Format word counts as text lines."""

import sys
from functools import cache
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NEEDS_ESCAPES = r"[\p{C}\p{Z}\\]"
_SEGMENT_PATTERN = r"[^\p{C}\p{Z}\\]+|(?s:.)"


def format_tsv_lines(counts: DataFrame) -> DataFrame:
    """Format counts as unquoted `word<TAB>count` lines."""
    return counts.select(F.concat_ws("\t", "word", "count").alias("line"))


def format_tuple_lines(counts: DataFrame) -> DataFrame:
    """Format counts as tuple literals like `('word', 3)` that round-trip via `ast.literal_eval`.

    Words are formatted to match Python's `repr`, but in the JVM, so a single pass over the counts
    handles both plain words and the few that need escaping.
    """
    word = F.col("word")
    single_quote = F.lit("'")
    double_quote = F.lit('"')
    segments = F.regexp_extract_all(word, F.lit(_SEGMENT_PATTERN), 0)
    escaped = F.array_join(F.transform(segments, _escape_segment), "")
    body = F.when(word.rlike(_NEEDS_ESCAPES), escaped).otherwise(word)
    double_quoted = F.concat(double_quote, body, double_quote)
    single_quoted = F.concat(
        single_quote, F.replace(body, single_quote, F.lit(r"\'")), single_quote
    )
    literal = F.when(
        word.contains(single_quote) & ~word.contains(double_quote), double_quoted
    ).otherwise(single_quoted)
    line = F.format_string("(%s, %d)", literal, "count")
    return counts.where(word.isNotNull()).select(line.alias("line"))


def _escape_segment(piece: Column) -> Column:
    """Escape a segment (a run of plain characters or one special character) for a string literal."""
    code_point = F.ascii(piece)
    is_printable_unknown_to_jvm = piece.rlike(r"\p{Cn}") & piece.rlike(
        _build_printable_pattern()
    )
    return (
        F.when(
            piece.isin(*"\\\t\n\r"),
            F.concat(F.lit("\\"), F.translate(piece, "\t\n\r", "tnr")),
        )
        .when(
            ~piece.rlike(_NEEDS_ESCAPES) | (piece == " ") | is_printable_unknown_to_jvm,
            piece,
        )
        .when(code_point <= 0xFF, F.format_string(r"\x%02x", code_point))
        .when(code_point <= 0xFFFF, F.format_string(r"\u%04x", code_point))
        .otherwise(F.format_string(r"\U%08x", code_point))
    )


@cache
def _build_printable_pattern() -> str:
    """Build a regex matching Python's printable characters, including newer ones the JVM lacks."""
    runs = groupby(
        range(sys.maxunicode + 1), lambda code_point: chr(code_point).isprintable()
    )
    ranges = (list(code_points) for is_printable, code_points in runs if is_printable)
    return (
        "["
        + "".join(
            rf"\x{{{code_points[0]:x}}}-\x{{{code_points[-1]:x}}}"
            for code_points in ranges
        )
        + "]"
    )
