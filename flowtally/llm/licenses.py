"""Detect licence text by diagonal voting, using only built-in Spark functions.

Each rolling word k-gram of a text is hashed and joined to its occurrences in the templates. Each
match votes for a diagonal: its position in the text minus its position in the template. All matches
from a verbatim quote share one diagonal, and an inserted or deleted word shifts later matches to an
adjacent one. Only the matches are shuffled, never the texts.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.functions.numbers import literal_array
from flowtally.llm.columns import ascii_lower, find_all, explode_range
from flowtally.llm.license_templates import TEMPLATES, LicenseTemplate
from flowtally.llm.staging import keyed_texts

# A run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
GRAM_WORDS = 3
MAX_TEMPLATE_WORDS = 1_000_000


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words` and licence `matches` in text order.

    Each match has `first_word` and `last_word` (zero-based), the `template` index, the `label`, and
    a `score`: the matched words as a fraction of the template or span length, whichever is greater.
    Punctuation and ASCII case are ignored. Matches may overlap.

    A null or empty text has no words and no matches. Duplicate rows and rows with a null or
    duplicate id each get the result for their own text. Other columns are ignored. The templates
    are broadcast, so exceeding MAX_TEMPLATE_WORDS words in total raises a ValueError. Texts are
    never truncated, and empty input returns no rows.
    """
    texts = keyed_texts(documents)
    templates_df = _build_template_table(documents.sparkSession, templates)
    spans = _verify_spans(
        _merged(
            _aggregate_by_diagonal(_find_gram_matches(texts, templates_df)),
            templates_df,
        ),
        templates_df,
    )
    match = F.struct("first_word", "last_word", "template", "label", "score")
    document_matches = spans.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    word_counts = texts.select(
        "row", F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words")
    )
    return word_counts.join(document_matches, "row", "left").select(
        "row.doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _tokenise(text_column: str) -> Column:
    return find_all(ascii_lower(text_column), WORD_PATTERN).alias("words")


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a DataFrame of the templates, each with its `template` index and tokenised `words`."""
    schema = "struct<label: string, text: string, min_score: double, drift: int>"
    indexed_templates = spark.range(1).select(
        F.posexplode(literal_array(map(asdict, templates), schema))
    )
    return indexed_templates.select(
        F.col("pos").alias("template"), "col.*", _tokenise("col.text")
    ).drop("text")


def _gram_widths(templates_df: DataFrame) -> list[int]:
    """Validate the template lengths and return the distinct k-gram widths.

    A template shorter than GRAM_WORDS is a single k-gram of its own length.
    """
    sizes = [size for (size,) in templates_df.select(F.size("words")).collect()]
    if not sizes or not all(sizes):
        raise ValueError("Give at least one template, and at least one word in each.")
    if sum(sizes) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS:,} template words at a time."
        )
    return sorted({min(size, GRAM_WORDS) for size in sizes})


def _rolling_grams(df: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per `position` in `words` and per width, with the k-gram hash as `gram`."""
    hashes = [
        F.xxhash64(
            F.lit(width), *(F.get("words", F.col("position") + i) for i in range(width))
        )
        for width in widths
    ]
    return df.withColumn("position", explode_range(F.size("words"))).select(
        "*", F.posexplode(F.array(*hashes)).alias("width_number", "gram")
    )


def _find_gram_matches(texts: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return one row per k-gram shared by a text and a template, verified word by word."""
    widths = _gram_widths(templates_df)
    template_gram_width = F.least(F.size("words"), F.lit(GRAM_WORDS))
    template_grams = (
        _rolling_grams(templates_df, widths)
        .withColumn(
            "wanted", F.slice("words", F.col("position") + 1, template_gram_width)
        )
        .where(F.lit(widths)[F.col("width_number")] == template_gram_width)
        .where(F.size("wanted") == template_gram_width)
        .select("template", F.col("position").alias("offset"), "wanted", "gram")
    )
    text_grams = _rolling_grams(texts.select("row", _tokenise("text")), widths)
    width = F.size("wanted")
    return (
        text_grams.join(F.broadcast(template_grams), "gram")
        .where(F.slice("words", F.col("position") + 1, width) == F.col("wanted"))
        .select(
            "row",
            "template",
            (F.col("position") - F.col("offset")).alias("diagonal"),
            F.sequence("offset", F.col("offset") + width - 1).alias("covered"),
        )
    )


def _collect_array_union(array_column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_column)))


def _aggregate_by_diagonal(gram_matches: DataFrame) -> DataFrame:
    """Collect the template positions covered by the k-gram matches on each diagonal."""
    return gram_matches.groupBy("row", "template", "diagonal").agg(
        _collect_array_union("covered").alias("covered")
    )


def _merged(diagonals: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Merge consecutive diagonals into spans if they differ by at most the template's `drift`."""
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    diagonal_gap = F.col("diagonal") - F.lag("diagonal").over(window)
    is_span_start = F.when(diagonal_gap <= F.col("drift"), 0).otherwise(1)
    return (
        diagonals.join(F.broadcast(templates_df), "template")
        .withColumn("opens", is_span_start)
        .withColumn("span", F.sum("opens").over(window))
        .groupBy("row", "template", "span")
        .agg(
            F.min(F.col("diagonal") + F.array_min("covered"))
            .cast("long")
            .alias("first_word"),
            F.max(F.col("diagonal") + F.array_max("covered"))
            .cast("long")
            .alias("last_word"),
            F.size(_collect_array_union("covered")).alias("matched"),
        )
    )


def _verify_spans(spans: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Keep spans that reach the template's `min_score`. Missing and extra words lower the score."""
    span_length = F.col("last_word") - F.col("first_word") + 1
    score = F.least("matched", span_length) / F.greatest(F.size("words"), span_length)
    scored_spans = spans.join(F.broadcast(templates_df), "template").withColumn(
        "score", score
    )
    return scored_spans.where(F.col("score") >= F.col("min_score"))
