"""Detect benchmark contamination in documents with SimHash, using only built-in Spark functions.

Each item is assigned the largest window size in WINDOW_SIZES that fits it. Sliding windows of those
sizes are fingerprinted at every word of every document, and a multi-index join finds all item
windows within a Hamming radius. Each match aligns an item with a candidate span of the same length,
which is then verified by the exact similarity of their weighted word shingles.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.columns import find_all
from flowtally.llm.simhash import (
    BLOCKS,
    block_flip_masks,
    index_keys,
    probe_keys,
    window_fingerprints,
)
from flowtally.llm.staging import (
    ROW_KEY_TYPE,
    Store,
    broadcast_if_small,
    materialise,
    keyed_documents,
    keyed_texts,
    row_key,
    broadcast_stored_if_small,
    workspace,
)

WORD = r"[\p{L}\p{N}\p{M}]+"
SHORT_WORD_BYTES = 3
SHINGLE_WORDS = 5
WINDOW_SIZES = (3, 5, 7, 9, 13, 17, 21, 27, 35, 45, 57, 73, 95)

MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_WORDS = 2_000_000

LEAK_TYPE = f"struct<row: {ROW_KEY_TYPE}, item_id: long, first_word: int, n_words: int, similarity: double>"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, radius: int = 7, threshold: float = 0.8
) -> DataFrame:
    """Return the best matching span for each document (`row`) and benchmark item found in it.

    `first_word` and `n_words` locate the span. `similarity` is the length-weighted Dice coefficient
    of the distinct five-word shingles of the span and the item, and is at least `threshold`. Case,
    punctuation and whitespace are ignored. Word-for-word copies are always detected; an edited copy
    needs at least one window within a Hamming distance of `radius`.

    Null or empty texts and items shorter than five words never match. Duplicate rows in either
    table count once, and ties go to the earliest span. Other columns are ignored. A benchmark too
    large to broadcast is split into shards, each of which requires a scan of the texts. Texts are
    never truncated. The result is empty if either table is empty.
    """
    spark = documents.sparkSession
    texts = keyed_texts(documents)
    with workspace(spark) as store:
        items = store(_prepare_benchmark_items(benchmark))
        words_by_size = dict(
            items.groupBy("fitting").agg(F.sum(F.size("words"))).collect()
        )
        if not words_by_size:
            return (
                spark.range(0)
                .select(F.lit(None).cast(LEAK_TYPE).alias("leak"))
                .select("leak.*")
            )
        candidates = store(
            _find_candidate_spans(texts, items, list(words_by_size), radius, store)
        )
        item_shingles = items.select(
            "item", "item_id", _shingles("words").alias("wanted")
        )
        item_shingles = broadcast_if_small(
            item_shingles, sum(words_by_size.values()), MAX_BROADCAST_WORDS
        )
        return materialise(
            _select_best_spans(texts, candidates, item_shingles).where(
                F.col("similarity") >= threshold
            )
        )


def build_contamination_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each document's `contaminated` flag, matched item count and most similar item."""
    sort_key = F.struct((-F.col("similarity")).alias("distance"), "item_id")
    match_stats = matches.groupBy("row").agg(
        F.count("*").alias("n_items"), F.min(sort_key).alias("closest")
    )
    return (
        documents.select(row_key().alias("row"))
        .join(match_stats, "row", "left")
        .select(
            "row.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "closest.item_id",
            F.coalesce(-F.col("closest.distance"), F.lit(0.0)).alias("similarity"),
        )
    )


def remove_contaminated_documents(
    documents: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the rows for which `find_contamination` found no match, unchanged."""
    return (
        keyed_documents(documents)
        .join(broadcast_stored_if_small(matches), "row", "anti")
        .select("document.*")
    )


def _tokenise(text: str) -> Column:
    return find_all(F.lower(text), WORD)


def _features(words: str) -> Column:
    """Hash every word except the last, combining each short word with the next as a bigram.

    Otherwise a few frequent words would make all fingerprints in a language more similar.
    """

    def hash_word(word: Column, index: Column) -> Column:
        is_short = F.octet_length(word) <= SHORT_WORD_BYTES
        return F.xxhash64(word, F.when(is_short, F.get(words, index + 1)))

    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), hash_word
    )


def _shingles(words: str) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))
    )
    return F.array_distinct(
        F.transform(
            start_words,
            lambda _, i: F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " "),
        )
    )


def _weight(shingles: Column | str) -> Column:
    return F.length(F.array_join(shingles, ""))


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return the distinct items with their tokens (`words`) and window size (`fitting`)."""
    window_size = F.array_max(
        F.filter(F.lit(list(WINDOW_SIZES)), lambda size: size < F.size("words"))
    )
    return (
        benchmark.select(
            F.col("item_id").cast("long"), _tokenise("text").alias("words")
        )
        .distinct()
        .where(F.size("words") >= SHINGLE_WORDS)
        .withColumns({"item": F.monotonically_increasing_id(), "fitting": window_size})
    )


def _find_candidate_spans(
    texts: DataFrame, items: DataFrame, sizes: list[int], radius: int, store: Store
) -> DataFrame:
    """Return each document's candidate `spans`, aligned to items by similar window fingerprints."""
    item_features = items.select(
        "item",
        "fitting",
        F.size("words").alias("length"),
        _features("words").alias("features"),
    )
    item_windows = store(
        window_fingerprints(item_features, sizes)
        .where(F.col("size") == F.col("fitting"))
        .withColumn("serial", F.monotonically_increasing_id())
    )
    n_keys = item_windows.count() * BLOCKS * len(block_flip_masks(radius))
    n_shards = math.ceil(n_keys / MAX_BROADCAST_KEYS)

    tokenised = texts.select("row", _tokenise("text").alias("words"))
    doc_windows = window_fingerprints(
        tokenised.select("row", _features("words").alias("features")), sizes
    )
    shard_matches = [
        store(
            _match_similar_windows(
                doc_windows,
                item_windows.where(F.col("serial") % n_shards == shard),
                radius,
            )
        )
        for shard in range(n_shards)
    ]
    span = F.struct("item", "first_word", "n_words")
    return (
        reduce(DataFrame.union, shard_matches)
        .groupBy("row")
        .agg(F.collect_set(span).alias("spans"))
    )


def _match_similar_windows(
    doc_windows: DataFrame, item_windows: DataFrame, radius: int
) -> DataFrame:
    """Return spans where item and document window fingerprints differ by at most `radius` bits."""
    index = index_keys(item_windows, radius).selectExpr(
        "key", "item", "length", "position AS offset", "fingerprint AS sought"
    )
    start = F.col("position") - F.col("offset")
    first_word = F.greatest(start, F.lit(0))
    n_words = start + F.col("length") - first_word
    return (
        probe_keys(doc_windows)
        .join(F.broadcast(index), "key")
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("sought"))) <= radius)
        .select("row", "item", first_word.alias("first_word"), n_words.alias("n_words"))
    )


def _select_best_spans(
    texts: DataFrame, candidates: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    overlap_weight = _weight(F.array_intersect("found", "wanted"))
    similarity = 2 * overlap_weight / (_weight("found") + _weight("wanted"))
    sort_key = F.struct((-similarity).alias("distance"), "first_word", "n_words")
    return (
        texts.join(broadcast_stored_if_small(candidates, "spans"), "row")
        .select("row", "spans", _tokenise("text").alias("words"))
        .select("row", "words", F.inline("spans"))
        .withColumn(
            "words", F.slice("words", F.col("first_word") + 1, F.col("n_words"))
        )
        .join(item_shingles, "item")
        .withColumns({"found": _shingles("words"), "n_words": F.size("words")})
        .groupBy("row", "item_id")
        .agg(F.min(sort_key).alias("best"))
        .selectExpr(
            "row",
            "item_id",
            "best.first_word",
            "best.n_words",
            "-best.distance AS similarity",
        )
    )
