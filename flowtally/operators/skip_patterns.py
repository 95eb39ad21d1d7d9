"""Remove regex matches from lines, applying a list of patterns in order.

Patterns are Perl-style and are interpreted independently. Each runs as a native `regexp_replace`
unless it has a quantified group, which overflows the JVM stack on long lines, or uses syntax that
Java does not support. Only those patterns fall back to a Python Arrow UDF.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, groupby

import pyarrow as pa
import regex
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.frames import create_small_dataframe
from flowtally.functions.patterns import to_portable_regex, has_quantified_group
from flowtally.storage import materialize

# Long pattern lists run in blocks, with periodic materialization, to limit query plan depth.
PATTERNS_PER_BLOCK = 16
BLOCKS_PER_PLAN = 8

_EFFECT_COLUMNS = ("matches", "lines_changed", "chars_removed")
_CHANGES_TYPE = "array<struct<position: int, matches: int, chars: int>>"

# Patterns with their 1-based positions in the list.
PatternBlock = Sequence[tuple[int, str]]
BlockTransform = Callable[[DataFrame, PatternBlock], DataFrame]


def remove_patterns(
    lines: DataFrame, patterns: Sequence[str], column: str = "line"
) -> DataFrame:
    """Remove all non-overlapping matches of each pattern from the column, in pattern order."""

    def apply_in_jvm(df: DataFrame, block: PatternBlock) -> DataFrame:
        cleaned = reduce(
            _remove_matches, (pattern for _, pattern in block), F.col(column)
        )
        # Exploding a one-element array stops Spark from collapsing blocks into one deep expression.
        return df.withColumn(column, F.explode(F.array(cleaned)))

    def apply_in_python(df: DataFrame, block: PatternBlock) -> DataFrame:
        return df.withColumn(column, _make_removal_udf(block)(column)["line"])

    return _apply_pattern_blocks(lines, patterns, apply_in_jvm, apply_in_python)


def measure_pattern_effects(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Per pattern: its non-empty matches, the lines it changes and the characters it deletes.

    Each pattern sees what the earlier ones left of `line`.
    """

    def apply_in_jvm(df: DataFrame, block: PatternBlock) -> DataFrame:
        change_exprs = []
        for position, pattern in block:
            matches = F.regexp_extract_all("line", F.lit(_to_java_regex(pattern)), 0)
            df = df.withColumns(
                {
                    f"found{position}": F.array_remove(matches, ""),
                    "line": _remove_matches(F.col("line"), pattern),
                }
            )
            chars_removed = f"length(concat_ws('', found{position}))"
            change_exprs.append(
                f"struct({position}, size(found{position}), {chars_removed})"
            )
        block_changes = F.expr(f"array({', '.join(change_exprs)})").cast(_CHANGES_TYPE)
        nonempty_changes = F.filter(block_changes, lambda change: change["matches"] > 0)
        return df.select(
            "line",
            F.explode(F.array(F.concat("changes", nonempty_changes))).alias("changes"),
        )

    def apply_in_python(df: DataFrame, block: PatternBlock) -> DataFrame:
        result = _make_removal_udf(block)("line")
        return df.withColumns(
            {"line": result["line"], "changes": F.concat("changes", result["changes"])}
        )

    initial_df = lines.select("line", F.array().cast(_CHANGES_TYPE).alias("changes"))
    effects = (
        _apply_pattern_blocks(initial_df, patterns, apply_in_jvm, apply_in_python)
        .select(F.inline("changes"))
        .groupBy("position")
        .agg(F.sum("matches"), F.count("*"), F.sum("chars"))
        .toDF("position", *_EFFECT_COLUMNS)
    )
    all_patterns = create_small_dataframe(
        lines.sparkSession, enumerate(patterns, 1), "position int, pattern string"
    )
    return all_patterns.join(effects, "position", "left").fillna(
        0, subset=_EFFECT_COLUMNS
    )


def _apply_pattern_blocks(
    df: DataFrame,
    patterns: Sequence[str],
    jvm_transform: BlockTransform,
    python_transform: BlockTransform,
) -> DataFrame:
    for block_index, (java_compatible, block) in enumerate(
        _blocks(df.sparkSession, patterns)
    ):
        if block_index and block_index % BLOCKS_PER_PLAN == 0 and not df.isStreaming:
            df = materialize(df)
        df = (jvm_transform if java_compatible else python_transform)(df, block)
    return df


def _blocks(
    spark: SparkSession, patterns: Sequence[str]
) -> Iterator[tuple[bool, PatternBlock]]:
    for java_compatible, entries in groupby(
        enumerate(patterns, 1), partial(_is_java_compatible, spark)
    ):
        yield from (
            (java_compatible, block) for block in batched(entries, PATTERNS_PER_BLOCK)
        )


def _is_java_compatible(spark: SparkSession, entry: tuple[int, str]) -> bool:
    _, pattern = entry
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(_to_java_regex(pattern))
    except IllegalArgumentException:
        return False
    return not has_quantified_group(pattern)


def _to_java_regex(pattern: str) -> str:
    # These flags make line feed the only line terminator, and case and properties Unicode-aware.
    return "(?dU)" + to_portable_regex(pattern)


def _remove_matches(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, _to_java_regex(pattern), "")


def _make_removal_udf(block: PatternBlock):
    """Build an Arrow UDF that returns the cleaned `line` and the `changes` made to it."""
    # Nested sets require V1 syntax; its full case folding is disabled to match Java.
    compiled = [
        (position, regex.compile(f"(?V1-f){to_portable_regex(text)}"))
        for position, text in block
    ]
    change_type = pa.struct(dict.fromkeys(("position", "matches", "chars"), pa.int32()))

    def clean_line(line: str | None) -> tuple[str | None, list[tuple[int, int, int]]]:
        changes = []
        for position, pattern in compiled if line else ():
            if len(cleaned := pattern.sub("", line)) < len(line):
                match_count = sum(
                    match.end() > match.start() for match in pattern.finditer(line)
                )
                changes.append((position, match_count, len(line) - len(cleaned)))
                line = cleaned
        return line, changes

    @F.arrow_udf(f"line string, changes {_CHANGES_TYPE}")
    def remove(lines: pa.Array) -> pa.Array:
        result_type = pa.struct({"line": pa.string(), "changes": pa.list_(change_type)})
        return pa.array([clean_line(line) for line in lines.to_pylist()], result_type)

    return remove
