"""Build word shingle sets and the compact profiles used to index them in the Jaccard join."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.batches import (
    iter_utf8_bytes,
    to_list_array,
    get_bytes_and_offsets,
    chunk_by_weight,
)
from flowtally.llm.columns import ceil_div, floor_div
from flowtally.llm.staging import ROW_KEY_TYPE, Store

HASH_MULTIPLIER = 0x2545F4914F6CDD1D
SKETCH_BITS, BANDS = 64, 8
SHINGLES_PER_VOTE = 25

COUNT_BATCH_BYTES = 16 << 20
MAX_UNREPORTED_COUNT = 2
MAX_COMMON_SHINGLES = 1 << 20

PROFILE_SCHEMA = (
    f"row {ROW_KEY_TYPE}, size long, digest binary, prefix array<long>, "
    "sketch long, bands array<long>"
)


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold, `part` / `whole`, over shingles of `words` words.

    Two sets match if `whole` * intersection >= `part` * union.
    """

    words: int
    part: int
    whole: int

    @classmethod
    def of(cls, shingle_width: int, threshold: float) -> "Similarity":
        if shingle_width < 1 or not 0.001 <= threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold must lie in [0.001, 1]."
            )
        return cls(
            shingle_width,
            *Fraction(threshold).limit_denominator(10**6).as_integer_ratio(),
        )

    def allows(self, distance, total_size):
        """Return whether two sets match, given their symmetric difference size and summed sizes."""
        return distance * (self.whole + self.part) <= total_size * (
            self.whole - self.part
        )

    def votes(self, size: Column) -> Column:
        """Return the minimum prefix overlap of two matching sets, given the smaller set's size."""
        return ceil_div(size * self.part, self.whole * SHINGLES_PER_VOTE)

    def prefix_length(self, size: int) -> int:
        """Return the number of shingles a matching set may lack plus the minimum prefix overlap."""
        max_missing = size * (self.whole - self.part) // self.whole
        return max_missing - (-size * self.part // (self.whole * SHINGLES_PER_VOTE))

    def reach(self, size: Column, position: Column) -> Column:
        """Return the largest matching set size for which this position counts as prefix overlap."""
        max_overlap = size - F.greatest(position - self.votes(size) + 1, F.lit(0))
        return floor_div(max_overlap * (self.whole + self.part), self.part) - size


def shingle_set(text: bytes, shingle_width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_width` words produces one shingle, or none if it has no words.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)
    n_shingles = max(len(words) - shingle_width, 0) + 1
    shingles = word_hashes[:n_shingles].copy()
    for offset in range(1, min(shingle_width, len(words))):
        shingles *= HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + n_shingles]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def shingle_sets(text: Column | str, shingle_width: int) -> Column:
    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [shingle_set(text, shingle_width) for text in iter_utf8_bytes(texts)]
        )

    return compute_shingles(text)


def build_shingle_profiles(
    texts_df: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Compute each shingle set's `size`, `digest`, `prefix`, and MinHash `sketch` and `bands`.

    Prefixes list the rarest shingles first. Any consistent global ordering gives correct matches,
    but this one keeps boilerplate out of the index.
    """
    sc = texts_df.sparkSession.sparkContext
    common_broadcast = sc.broadcast(
        _find_common_shingles(texts_df, similarity.words, store)
    )

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_shingles, frequencies = common_broadcast.value
        bin_starts = (np.arange(SKETCH_BITS) - SKETCH_BITS // 2) * (
            (1 << 64) // SKETCH_BITS
        )
        for batch in batches:
            sizes, digests, prefixes = [], [], []
            minhashes = np.zeros((len(batch), SKETCH_BITS), np.int64)
            for row, text in enumerate(iter_utf8_bytes(batch["text"])):
                shingles = shingle_set(text, similarity.words)
                indices = common_shingles.searchsorted(shingles)
                rarest_first = (
                    frequencies[indices] * (common_shingles[indices] == shingles)
                ).argsort(kind="stable")
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles))
                prefixes.append(
                    shingles[rarest_first[: similarity.prefix_length(len(shingles))]]
                )
                if len(shingles):
                    minhashes[row] = shingles.take(
                        shingles.searchsorted(bin_starts), mode="wrap"
                    )
            bits = minhashes >> np.arange(SKETCH_BITS) // 2 & 1
            band_hashes = minhashes[:, :: SKETCH_BITS // BANDS // 2]
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "size": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "prefix": to_list_array(prefixes),
                    "sketch": np.packbits(bits, axis=1).view(np.int64).ravel(),
                    "bands": to_list_array(
                        list(
                            band_hashes[:, :BANDS] * HASH_MULTIPLIER
                            + band_hashes[:, BANDS:]
                        )
                    ),
                }
            )

    try:
        return store(texts_df.mapInArrow(compute_profiles, PROFILE_SCHEMA))
    finally:
        common_broadcast.destroy()


def _find_common_shingles(
    texts_df: DataFrame, shingle_width: int, store: Store
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to MAX_COMMON_SHINGLES most frequent shingles, sorted, with their frequency bins.

    Tasks emit only locally frequent shingles, which avoids a global count of every shingle. The
    maximum hash value is appended as a sentinel to keep binary search results in bounds.
    """

    def count_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_weight(
                np.diff(get_bytes_and_offsets(batch["text"])[1]), COUNT_BATCH_BYTES
            ):
                encoded_texts = iter_utf8_bytes(batch["text"][chunk])
                hashes = np.concatenate(
                    [shingle_set(text, shingle_width) for text in encoded_texts]
                )
                hashes.sort()
                shifted = hashes[MAX_UNREPORTED_COUNT:]
                shingles, excess_counts = np.unique(
                    shifted[shifted == hashes[: len(shifted)]], return_counts=True
                )
                yield pa.record_batch(
                    [shingles, excess_counts + MAX_UNREPORTED_COUNT],
                    ["shingle", "count"],
                )

    frequencies_df = store(
        texts_df.select("text")
        .mapInArrow(count_frequent_shingles, "shingle long, count long")
        .groupBy("shingle")
        .agg((2 * F.log2(F.sum("count"))).cast("byte").alias("frequency"))
    )
    selected_bins, total = [], 0
    for frequency, n_shingles in sorted(
        frequencies_df.groupBy("frequency").count().collect(), reverse=True
    ):
        if (total := total + n_shingles) <= MAX_COMMON_SHINGLES:
            selected_bins.append(frequency)
    table = (
        frequencies_df.where(F.col("frequency").isin(selected_bins))
        .toArrow()
        .sort_by("shingle")
    )
    return (
        np.append(table["shingle"].to_numpy(), np.iinfo(np.int64).max),
        np.append(table["frequency"].to_numpy(), np.int8(0)),
    )
