"""Generate candidate pairs of set families from a prefix index, using index-level skipping.

The inverted index has one posting list per prefix shingle, with one entry per family. Each list is
split into blocks of equal set size, and each block is ordered by the shingle's prefix position. A
later position lowers the maximum overlap, which bounds the size of a matching set; this bound is
the entry's `reach`. A probe therefore skips all blocks whose set size exceeds its reach, and stops
scanning a block at the first entry whose reach is below the probe's set size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.batches import (
    expand_ranges,
    chunk_by_weight,
    find_run_starts,
    rebatch_by_group,
)
from flowtally.llm.columns import ceil_div, explode_range
from flowtally.llm.shingle_sets import Similarity
from flowtally.llm.staging import Store

PROBE_BATCH_SIZE = 1 << 20
TILE_KEYS = ("shingle", "low_part", "high_part")


def find_candidate_family_pairs(
    prefixes_df: DataFrame, similarity: Similarity, tile_rows: int, store: Store
) -> DataFrame:
    """Return candidate family pairs (`left` < `right`) from (`family`, `size`, `prefix`) rows.

    There are no false negatives. Posting lists with more than `tile_rows` families are
    hash-partitioned, and each pair of partitions is scanned as a separate tile.
    """
    entries_df = prefixes_df.select(
        "family", "size", F.posexplode("prefix").alias("position", "shingle")
    )
    is_shared = (F.min("family") != F.max("family")).alias("shared")
    shared_df = store(
        entries_df.groupBy("shingle").agg(is_shared).where("shared").select("shingle")
    )
    max_match_size = similarity.reach(F.col("size"), F.col("position"))
    postings_df = store(
        entries_df.join(shared_df, "shingle", "semi")
        .groupBy("shingle", "family")
        .agg(F.min("size").alias("size"), F.max(max_match_size).alias("reach"))
    )
    part_counts_df = postings_df.groupBy("shingle").agg(
        ceil_div(F.count("*"), tile_rows).alias("parts")
    )
    return (
        postings_df.join(
            store(part_counts_df.where(F.col("parts") > 1)), "shingle", "left"
        )
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("family"), "parts"))
        .withColumn("other", explode_range(F.col("parts")))
        .withColumns(
            {
                "low_part": F.least("part", "other"),
                "high_part": F.greatest("part", "other"),
            }
        )
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "size", F.desc("reach"))
        .mapInArrow(_scan_posting_lists, "left long, right long, votes long, size long")
        .groupBy("left", "right")
        .agg((F.sum("votes") >= similarity.votes(F.min("size"))).alias("enough"))
        .where("enough")
        .drop("enough")
    )


def skip_scan_pairs(
    list_ids: np.ndarray, sizes: np.ndarray, max_match_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of entries in the same posting list that satisfy each other's size bound.

    The smaller set comes first in each pair. Entries must be sorted by list ID, size and
    descending maximum match size. Skipping across and within blocks both use binary search.
    """
    stride = max(sizes.max(), max_match_sizes.max()) + 1
    size_keys = list_ids * stride + sizes
    block_starts = find_run_starts(size_keys)
    block_ids = np.searchsorted(block_starts, np.arange(len(sizes)), "right") - 1
    position_keys = block_ids * stride - np.maximum(max_match_sizes, 0)
    scan_ends = np.searchsorted(size_keys, list_ids * stride + max_match_sizes, "right")
    probes = np.flatnonzero(scan_ends > np.arange(len(sizes)) + 1)
    for chunk in chunk_by_weight(scan_ends[probes] - probes, PROBE_BATCH_SIZE):
        probe_blocks = block_ids[probes[chunk]]
        block_counts = block_ids[scan_ends[probes[chunk]] - 1] - probe_blocks + 1
        probe_idx = probes[chunk].repeat(block_counts)
        block_idx = expand_ranges(probe_blocks, block_counts)
        starts = np.maximum(block_starts[block_idx], probe_idx + 1)
        stops = np.searchsorted(
            position_keys, block_idx * stride - sizes[probe_idx], "right"
        )
        match_counts = np.maximum(stops - starts, 0)
        yield probe_idx.repeat(match_counts), expand_ranges(starts, match_counts)


def _scan_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, *TILE_KEYS):
        shingle, low_part, high_part, part, family, size, reach = (
            batch[name].to_numpy()
            for name in (*TILE_KEYS, "part", "family", "size", "reach")
        )
        list_ids = np.searchsorted(
            find_run_starts(shingle, low_part, high_part),
            np.arange(len(batch)),
            "right",
        )
        for smaller, larger in skip_scan_pairs(list_ids, size, reach):
            # Count same-partition pairs only in the diagonal tile to avoid double counting.
            in_tile = (low_part[smaller] == high_part[smaller]) | (
                part[smaller] != part[larger]
            )
            pair_families = family[smaller[in_tile]], family[larger[in_tile]]
            pairs = {
                "left": np.minimum(*pair_families),
                "right": np.maximum(*pair_families),
                "size": size[smaller[in_tile]],
            }
            overlap_counts = (
                pa.table(pairs)
                .group_by(["left", "right"], use_threads=False)
                .aggregate([("size", "count"), ("size", "min")])
                .rename_columns({"size_count": "votes", "size_min": "size"})
            )
            yield from overlap_counts.to_batches()
