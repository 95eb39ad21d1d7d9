"""Word frequency queries."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.jobs import word_count
from flowtally.jobs.word_totals import WordCountStore
from flowtally.operators import skip_patterns, words
from flowtally.plans import sql_fragments as sql
from flowtally.sinks.reports import OutputFolder
from flowtally.sources.count_lines import parse_counts
from flowtally.sources.pattern_files import read_patterns
from flowtally.sources.tables import read_repartitioned, table_path
from flowtally.storage import scratch_path

TOP_WORDS = 20
FREQUENT_SHARE = 0.001

_PATTERNS = f"""(
    SELECT row_number() OVER (ORDER BY min(line_id))::INT AS position, pattern
    FROM (SELECT line_id, {sql.strip("line")} AS pattern FROM skip_patterns)
    WHERE pattern <> '' GROUP BY pattern
)"""


def _pattern_stages_sql(text: str) -> str:
    """Build SQL for each line's `text` before any skip pattern (position 0) and after each one."""
    return f"""(
        WITH RECURSIVE patterns AS {_PATTERNS}, stages AS (
            SELECT file_name, 0 AS position, {text} AS text FROM text_lines
            UNION ALL
            SELECT file_name, patterns.position, regexp_replace(text, pattern, '', 'g')
            FROM stages JOIN patterns ON patterns.position = stages.position + 1
        )
        SELECT *, position = (SELECT count(*) FROM patterns) AS is_last FROM stages
    )"""


def word_count_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count space-separated words without normalization, and save the counts as tuple lines."""
    input_path = table_path(data_dir, "text_lines")
    return word_count.count_verbatim(input_path, OutputFolder.scratch(spark))


WORD_COUNT_VERBATIM_SQL = """
    SELECT word, count(*) AS count
    FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines) GROUP BY word
"""


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lowercased words, and save the counts as tab-separated lines."""
    return word_count.count_words(
        table_path(data_dir, "text_lines"), OutputFolder.scratch(spark)
    )


WORD_COUNT_NORMALIZED_SQL = (
    f"SELECT word, count(*) AS count FROM {sql.WORDS} GROUP BY word"
)


def word_count_skip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lowercased words after removing all skip pattern matches."""
    return word_count.count_words(
        table_path(data_dir, "text_lines"),
        OutputFolder.scratch(spark),
        pattern_file=table_path(data_dir, "skip_patterns"),
    )


WORD_COUNT_SKIP_PATTERNS_SQL = f"""
    SELECT word, count(*) AS count FROM (
        SELECT unnest({sql.words("text")}) AS word
        FROM {_pattern_stages_sql(sql.lower(sql.strip("line")))} WHERE is_last
    ) GROUP BY word
"""


def word_count_case_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after applying skip patterns, preserving case so uppercase patterns can match."""
    return word_count.count_words(
        table_path(data_dir, "text_lines"),
        OutputFolder.scratch(spark),
        case_setting="TRUE",
        pattern_file=table_path(data_dir, "skip_patterns"),
    )


WORD_COUNT_CASE_SENSITIVE_SQL = f"""
    SELECT word, count(*) AS count FROM (
        SELECT unnest({sql.words("text")}) AS word FROM {_pattern_stages_sql(sql.strip("line"))} WHERE is_last
    ) GROUP BY word
"""


def partial_counts_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge tab-separated partial counts into totals, skipping malformed lines."""
    return word_count.merge_counts(
        table_path(data_dir, "count_lines"), OutputFolder.scratch(spark)
    )


PARTIAL_COUNTS_REDUCE_SQL = rf"""
    WITH cut AS (
        SELECT unnest(regexp_extract({sql.strip("line")}, '(?s)^([^\t]*)\t(.*)', ['word', 'rest']))
        FROM count_lines
    ), parsed AS (SELECT word, {sql.parse(sql.strip("rest"), "bigint")} AS n FROM cut)
    SELECT word, sum(n)::BIGINT AS count FROM parsed WHERE n IS NOT NULL GROUP BY word
"""


def tuple_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export verbatim counts as tuple lines and read them back; every word round-trips exactly."""
    output = OutputFolder.scratch(spark)
    word_count.count_verbatim(table_path(data_dir, "text_lines"), output)
    return spark.read.text(output.path_of(word_count.COUNTS)).toDF("line")


TUPLE_TEXT_EXPORT_SQL = rf"""
    WITH quoted AS (
        SELECT *, if(contains(word, '''') AND NOT contains(word, '"'), '"', '''') AS mark
        FROM ({WORD_COUNT_VERBATIM_SQL})
    )
    SELECT concat('(', mark, array_to_string([
        CASE WHEN c IN ('\', mark) THEN '\' || c
             WHEN c = chr(9) THEN '\t'
             WHEN NOT regexp_matches(c, '[\p{{C}}\p{{Z}}]') THEN c
             WHEN unicode(c) < 256 THEN printf('\x%02x', unicode(c))
             WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
             ELSE printf('\U%08x', unicode(c)) END
        FOR c IN regexp_extract_all(word, '(?s).')
    ], ''), mark, ', ', count, ')') AS line
    FROM quoted
"""


def tab_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lowercased word counts as tab-separated lines and read them back."""
    output = OutputFolder.scratch(spark)
    word_count.count_words(table_path(data_dir, "text_lines"), output)
    return spark.read.text(output.path_of(word_count.COUNTS)).toDF("line")


TAB_TEXT_EXPORT_SQL = (
    f"SELECT word || chr(9) || count AS line FROM ({WORD_COUNT_NORMALIZED_SQL})"
)


def word_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the partial counts as totals, then upsert the text's word counts as one batch.

    The batch is submitted twice to simulate a rerun. The upsert is idempotent, so it applies once.
    """
    store = WordCountStore(spark, scratch_path(spark, "totals"))
    partial_counts = parse_counts(read_repartitioned(spark, data_dir, "count_lines"))
    store.add("count_lines", words.sum_counts(partial_counts))
    batch_counts = words.count_words(read_repartitioned(spark, data_dir, "text_lines"))
    store.add("text_lines", batch_counts)
    store.add("text_lines", batch_counts)
    return store.effect_of("text_lines")


WORD_TOTALS_UPSERT_SQL = f"""
    SELECT word, stored.count AS old_count, coalesce(delivery.count, 0) AS added,
        coalesce(stored.count, 0) + coalesce(delivery.count, 0) AS count
    FROM ({PARTIAL_COUNTS_REDUCE_SQL}) AS stored
    FULL JOIN ({WORD_COUNT_NORMALIZED_SQL}) AS delivery USING (word)
"""


def input_words_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's line count and its word counts before and after applying skip patterns."""
    patterns = read_patterns(spark, table_path(data_dir, "skip_patterns"))
    lines = read_repartitioned(spark, data_dir, "text_lines")
    return words.compute_word_stats(lines, ["file_name"], patterns)


INPUT_WORDS_COUNTER_SQL = f"""
    SELECT file_name, count(*) FILTER (position = 0) AS line_count,
        sum(len({sql.words("text")})) FILTER (position = 0)::BIGINT AS raw_words,
        sum(len({sql.words("text")})) FILTER (is_last)::BIGINT AS input_words
    FROM {_pattern_stages_sql(sql.lower(sql.strip("line")))} GROUP BY file_name
"""


def skip_pattern_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much lowercased text each skip pattern removes; unmatched patterns report zeros."""
    patterns = read_patterns(spark, table_path(data_dir, "skip_patterns"))
    lines = words.normalize_lines(read_repartitioned(spark, data_dir, "text_lines"))
    return skip_patterns.measure_pattern_effects(lines, patterns)


SKIP_PATTERN_EFFECTS_SQL = f"""
    WITH found AS (
        SELECT patterns.position, pattern,
            [length(m) FOR m IN regexp_extract_all(text, pattern) IF m <> ''] AS lengths
        FROM {_pattern_stages_sql(sql.lower(sql.strip("line")))} AS stages
        JOIN {_PATTERNS} AS patterns ON patterns.position = stages.position + 1
    )
    SELECT position, pattern, sum(len(lengths))::BIGINT AS matches,
        count(*) FILTER (len(lengths) > 0) AS lines_changed,
        coalesce(sum(list_sum(lengths)), 0)::BIGINT AS chars_removed
    FROM found GROUP BY position, pattern
"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent words in each text file."""
    return words.top_words(
        read_repartitioned(spark, data_dir, "text_lines"), "file_name", TOP_WORDS
    )


TOP_WORDS_PER_FILE_SQL = f"""
    SELECT file_name,
        row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word)::INT AS rank,
        word, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
    FROM {sql.WORDS} GROUP BY file_name, word QUALIFY rank <= {TOP_WORDS}
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with their cumulative share of total occurrences."""
    return words.rank_with_coverage(
        words.count_words(read_repartitioned(spark, data_dir, "text_lines"))
    )


WORD_RANK_COVERAGE_SQL = f"""
    SELECT word, count, row_number() OVER ranking AS rank,
        sum(count) OVER ranking / sum(count) OVER () AS coverage
    FROM ({WORD_COUNT_NORMALIZED_SQL}) WINDOW ranking AS (ORDER BY count DESC, word)
"""


def word_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words with multiple case variants, along with the most frequent variant of each."""
    return words.find_case_variants(read_repartitioned(spark, data_dir, "text_lines"))


WORD_CASE_VARIANTS_SQL = f"""
    WITH counted AS (
        SELECT spelling, count(*) AS n
        FROM (SELECT unnest({sql.words("line")}) AS spelling FROM text_lines) GROUP BY spelling
    )
    SELECT {sql.lower("spelling")} AS word, count(*) AS spellings, sum(n)::BIGINT AS count,
        first(spelling ORDER BY n DESC, spelling) AS top_spelling, max(n) AS top_count
    FROM counted GROUP BY word HAVING count(*) > 1
"""


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and document frequency for each language and word."""
    return words.count_document_frequencies(
        read_repartitioned(spark, data_dir, "documents"), "text", ["lang"]
    )


DOCUMENT_WORD_COUNT_SQL = f"""
    SELECT lang, word, count(*) AS count, count(DISTINCT doc_id) AS document_count
    FROM (SELECT doc_id, lang, unnest({sql.words(sql.lower("text"))}) AS word FROM documents)
    GROUP BY lang, word
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distinct word count and cumulative vocabulary size."""
    return words.vocabulary_growth(
        read_repartitioned(spark, data_dir, "text_lines"), "written_at"
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that account for at least 0.1% of all occurrences, with approximate counts."""
    return words.find_frequent_words(
        read_repartitioned(spark, data_dir, "text_lines"), FREQUENT_SHARE
    )
