"""Word counts and derived vocabulary statistics.

Input is a DataFrame with a `line` column. Counts are partially aggregated before the shuffle,
so even a heavily skewed word produces only one shuffle row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.sketches import merge_salt
from flowtally.functions.text import fold_case, split_on_spaces, strip, words
from flowtally.operators.ranking import with_running_sums, top_k
from flowtally.operators.skip_patterns import remove_patterns

# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
DISTINCT_SKETCH_BITS = 14


def frequency_sort_order() -> list[Column]:
    return [F.desc("count"), F.asc("word")]


def normalize_lines(lines: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Strip lines for skip-pattern matching and lowercase them unless `case_sensitive` is set."""
    return lines.withColumn("line", fold_case(strip("line"), case_sensitive))


def tokenize(
    lines: DataFrame,
    keep_cols: Sequence[str] = (),
    case_sensitive: bool = False,
    patterns: Sequence[str] = (),
) -> DataFrame:
    """Explode lines into one row per `word` occurrence, retaining `keep_cols`."""
    if patterns:
        cleaned = remove_patterns(normalize_lines(lines, case_sensitive), patterns)
        return cleaned.select(*keep_cols, F.explode(words("line")).alias("word"))
    # Fold case per token so ASCII words use Spark's fast path even on lines with non-ASCII text.
    tokens = lines.select(*keep_cols, F.explode(words("line")).alias("word"))
    return tokens.withColumn("word", fold_case(F.col("word"), case_sensitive))


def count_words(
    lines: DataFrame,
    group_cols: Sequence[str] = (),
    case_sensitive: bool = False,
    patterns: Sequence[str] = (),
) -> DataFrame:
    """Count whitespace-delimited words by `group_cols` and `word`. Supports streaming input."""
    return (
        tokenize(lines, group_cols, case_sensitive, patterns)
        .groupBy(*group_cols, "word")
        .count()
    )


def count_verbatim(lines: DataFrame) -> DataFrame:
    """Count tokens split on single spaces, without normalization and including empty tokens."""
    return (
        lines.select(F.explode(split_on_spaces("line")).alias("word"))
        .groupBy("word")
        .count()
    )


def sum_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial counts. Totals of zero or less are kept."""
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def compute_word_stats(
    lines: DataFrame, group_cols: Sequence[str], patterns: Sequence[str]
) -> DataFrame:
    """Return each group's line count and its word counts before and after skip patterns."""
    with_raw_counts = normalize_lines(lines).withColumn(
        "raw_words", F.size(words("line"))
    )
    return (
        remove_patterns(with_raw_counts, patterns)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("raw_words").alias("raw_words"),
            F.sum(F.size(words("line"))).alias("input_words"),
        )
    )


def top_words(lines: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return the `k` most frequent words per group, with their `share` of the group's words."""
    counts = count_words(lines, [group_col])
    totals = counts.groupBy(F.col(group_col).alias("_group")).agg(
        F.sum("count").alias("total")
    )
    return (
        top_k(counts, [group_col], frequency_sort_order(), k)
        .join(totals, F.col(group_col).eqNullSafe(F.col("_group")))
        .select(
            group_col,
            "rank",
            "word",
            "count",
            (F.col("count") / F.col("total")).alias("share"),
        )
    )


def rank_with_coverage(counts: DataFrame) -> DataFrame:
    """Rank all words by frequency; `coverage` is the cumulative share of word occurrences."""
    sums = {"rank": F.lit(1), "covered": F.col("count")}
    return with_running_sums(counts, [], frequency_sort_order(), sums).select(
        "word",
        "count",
        "rank",
        (F.col("covered") / F.col("covered_total")).alias("coverage"),
    )


def find_case_variants(lines: DataFrame) -> DataFrame:
    """Return words that have multiple case variants, with the most frequent variant of each."""
    variant_counts = count_words(lines, case_sensitive=True).withColumnRenamed(
        "word", "spelling"
    )
    return (
        variant_counts.groupBy(F.lower("spelling").alias("word"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("count"),
            F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias(
                "top_spelling"
            ),
            F.max("count").alias("top_count"),
        )
        .where(F.col("spellings") > 1)
    )


def count_document_frequencies(
    documents: DataFrame, text_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the occurrence count and document frequency per group and word.

    Sorting each document's words identifies first occurrences locally. This avoids shuffling
    document IDs, which a distinct count would require.
    """
    sorted_words = documents.select(
        *group_cols, F.sort_array(words(F.lower(text_col))).alias("words")
    )
    adjacent_pairs = F.arrays_zip("words", F.array_prepend("words", ""))
    is_first = F.col("word") != F.col("previous")
    return (
        sorted_words.select(
            *group_cols, F.inline(adjacent_pairs).alias("word", "previous")
        )
        .where(F.col("word").isNotNull())
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("count"), F.count_if(is_first).alias("document_count"))
    )


def vocabulary_growth(lines: DataFrame, timestamp_col: str) -> DataFrame:
    """Return exact daily word totals with approximate daily and cumulative distinct counts.

    Only HyperLogLog sketches are shuffled, and the unpartitioned window processes one per day.
    """
    dated_lines = lines.where(F.col(timestamp_col).isNotNull()).withColumn(
        "day", F.to_date(timestamp_col)
    )
    daily_sketches = (
        tokenize(dated_lines, ["day"])
        .groupBy("day", merge_salt())
        .agg(
            F.count("*").alias("words"),
            F.hll_sketch_agg("word", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .groupBy("day")
        .agg(
            F.sum("words").alias("total_words"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("day"))
    return daily_sketches.select(
        "day",
        "total_words",
        F.hll_sketch_estimate("sketch").alias("distinct_words"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def find_frequent_words(lines: DataFrame, min_support: float) -> DataFrame:
    """Find words with relative frequency >= `min_support` without shuffling the vocabulary.

    The frequent-items sketch is sized to bound the error at `0.25 * min_support` of the total
    word count. Filtering at `0.75 * min_support` therefore gives no false negatives and
    excludes all words below `0.5 * min_support`.
    """
    max_tracked = round(16 / min_support)
    max_reported = round(2 / min_support)
    sketches = (
        tokenize(lines)
        .groupBy(merge_salt())
        .agg(
            F.count("*").alias("words"),
            F.expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_reported})"
    return (
        sketches.groupBy(F.lit(True))
        .agg(F.expr(top_k_expr).alias("found"), F.sum("words").alias("total_words"))
        .select(F.inline("found").alias("word", "estimate"), "total_words")
        .where(F.col("estimate") >= F.col("total_words") * (0.75 * min_support))
    )
