"""Exact Jaccard similarity self-join on word shingles, optimised for duplicate-heavy data.

Identical sets are deduplicated into one node, and highly similar nodes are grouped into a family
around a pivot. The prefix index stores families instead of sets (see `prefix_index`), so a large
group of near-duplicates takes one entry per posting list. Only pivots are compared in full. Every
other set is stored as its `delta`, the symmetric difference from its pivot, and its distances are
derived from the difference between the pivots.

Sketches are only used to assign families. A poor assignment affects run time, but never recall.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.columns import ceil_div, explode_range
from flowtally.llm.components import REPORT_SCHEMA, TileLinkAccumulator, with_components
from flowtally.llm.prefix_index import find_candidate_family_pairs
from flowtally.llm.shingle_sets import Similarity, build_shingle_profiles, shingle_sets
from flowtally.llm.staging import (
    Store,
    materialise,
    keyed_documents,
    keyed_texts,
    broadcast_stored_if_small,
    workspace,
)
from flowtally.operators.ranking import top_k

TILE_ROWS = 1024
DELTA_SHINGLES_PER_ROW = 256
PRODUCT_COLUMNS = 2048
# Hamming distance over 64 one-bit MinHashes; roughly a Jaccard similarity of 0.55.
MAX_SKETCH_DISTANCE = 14


def cluster_similar_documents(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    Two documents are linked if the Jaccard similarity of their sets of `words`-word shingles is at
    least `threshold`. `component_id` is the smallest id in the connected component. Text is split
    on ASCII whitespace, ASCII case is ignored, and shingles are compared by 64-bit hashes.

    A text shorter than `words` words is a single shingle. Null texts and texts without words have
    no links. Duplicate rows link to each other, and rows that share an id are separate documents.
    `component_id` is null only if every id in the component is null. Other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """
    components = _compute_components(
        documents, Similarity.of(words, threshold), tile_rows, count_links=True
    )
    return components.select("row.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep one unchanged row with the smallest id per `cluster_similar_documents` component.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    components = _compute_components(
        documents, Similarity.of(words, threshold), tile_rows, count_links=False
    )
    deduplicated = top_k(keyed_documents(documents), ["row"], [F.col("row")], 1)
    return deduplicated.join(components.where("stays"), "row", "semi").select(
        "document.*"
    )


def compute_distances_from_deltas(
    pivot_diff: np.ndarray, left: pa.ListArray, right: pa.ListArray
) -> np.ndarray:
    """Compute the symmetric difference size of every left/right pair of sets from their deltas.

    `pivot_diff` is the symmetric difference of the two pivots. Each shingle in a delta adds one to
    its size, or subtracts one if it is in `pivot_diff`. A shingle in both deltas cancels out. If
    `left` is `right`, the diagonal is undefined.
    """
    shingles = [side.flatten().to_numpy() for side in (left, right)]
    row_indices = [
        np.arange(len(side)).repeat(side.value_lengths()) for side in (left, right)
    ]
    signs = [
        np.where(np.isin(side, pivot_diff), -1, 1) if len(pivot_diff) else None
        for side in shingles
    ]
    adjustments = map(np.bincount, row_indices, signs, (len(left), len(right)))
    distances = len(pivot_diff) + np.add.outer(*adjustments).astype(np.int64)

    if left is right:
        unique_shingles, counts = np.unique(shingles[0], return_counts=True)
        shared_shingles = unique_shingles[counts > 1]
    else:
        shared_shingles = np.intersect1d(*shingles)
    for start in range(0, len(shared_shingles), PRODUCT_COLUMNS):
        columns = shared_shingles[start : start + PRODUCT_COLUMNS]
        indicators = [
            np.zeros((len(side), len(columns)), np.float32) for side in (left, right)
        ]
        for matrix, side_rows, side_shingles in zip(indicators, row_indices, shingles):
            column_indices = columns.searchsorted(side_shingles) % len(columns)
            is_match = columns[column_indices] == side_shingles
            matrix[side_rows[is_match], column_indices[is_match]] = 1
        indicators[0][:, np.isin(columns, pivot_diff)] *= -1
        distances -= 2 * (indicators[0] @ indicators[1].T).astype(np.int64)
    return distances


def _compute_components(
    documents: DataFrame, similarity: Similarity, tile_rows: int, count_links: bool
) -> DataFrame:
    texts = keyed_texts(documents)
    with workspace(documents.sparkSession) as store:
        profiles = build_shingle_profiles(texts, similarity, store)
        nodes = store(_with_families(store(_deduplicate_sets(profiles)), store))
        prefixes = nodes.join(profiles.select("row", "prefix"), "row")
        candidate_pairs = store(
            find_candidate_family_pairs(prefixes, similarity, tile_rows, store)
        )
        reports = _build_link_reports(
            texts, nodes, candidate_pairs, similarity, tile_rows, count_links, store
        )
        components = store(
            with_components(nodes, reports, store).withColumnRenamed("row", "first_row")
        )
        is_representative = F.col("leads") & (F.col("row") == F.col("first_row"))
        return materialise(
            profiles.join(components.drop("size"), "digest", "left").select(
                "row",
                F.col("size").alias("n_shingles"),
                F.coalesce("component_id", "row.doc_id").alias("component_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce(is_representative, F.lit(True)).alias("stays"),
            )
        )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, represented by its first `row`."""
    has_null_id = F.col("row.doc_id").isNull().alias("unnamed")
    representative = F.min(F.struct(has_null_id, "row", "size", "sketch", "bands"))
    return (
        profiles.where(F.col("size") > 0)
        .groupBy("digest")
        .agg(representative.alias("first"), F.count("*").alias("copies"))
        .select(
            "digest", "copies", "first.*", F.monotonically_increasing_id().alias("node")
        )
    )


def _with_families(distinct_sets: DataFrame, store: Store) -> DataFrame:
    """Add each node's pivot as `family`.

    The pivot is the most duplicated similar node among the representatives of its LSH buckets.
    """
    band_entries = distinct_sets.select(
        F.struct((-F.col("copies")).alias("rarity"), "node", "sketch").alias("own"),
        F.explode("bands").alias("band"),
    )
    buckets = band_entries.groupBy("band").agg(
        F.min("own").alias("head"), F.count("*").alias("members")
    )
    hamming_distance = F.bit_count(F.col("own.sketch").bitwiseXOR(F.col("head.sketch")))
    pivots = (
        band_entries.join(store(buckets.where(F.col("members") > 1)), "band")
        .where(hamming_distance <= MAX_SKETCH_DISTANCE)
        .groupBy("own.node")
        .agg(F.min("head")["node"].alias("pivot"))
    )
    return distinct_sets.join(pivots, "node", "left").select(
        *("node", "digest", "copies", "row", "size"),
        F.col("row.doc_id").alias("first_id"),
        F.coalesce("pivot", "node").alias("family"),
    )


def _symmetric_difference(one: str, other: str) -> Column:
    return F.concat(F.array_except(one, other), F.array_except(other, one))


def _build_link_reports(
    texts: DataFrame,
    nodes: DataFrame,
    candidate_pairs: DataFrame,
    similarity: Similarity,
    tile_rows: int,
    count_links: bool,
    store: Store,
) -> DataFrame:
    """Report all links within families and between the families in `candidate_pairs`.

    The `core` members of a family need no pairwise comparison. Jaccard distance is a metric, so by
    the triangle inequality all sets within half the maximum distance of the pivot link to each
    other. If links are not counted, core members only need to link to the pivot.
    """
    non_pivot_family_ids = nodes.where(F.col("node") != F.col("family")).select(
        "family"
    )
    paired_family_ids = candidate_pairs.select(
        F.explode(F.array("left", "right")).alias("family")
    )
    candidate_nodes = nodes.join(
        store(non_pivot_family_ids.union(paired_family_ids).distinct()),
        "family",
        "semi",
    )
    required_node_ids = candidate_nodes.select(
        F.explode(F.array("node", "family")).alias("node")
    ).distinct()
    representative_rows = store(
        nodes.join(required_node_ids, "node", "semi").select("node", "row")
    )
    node_shingles = store(
        top_k(
            texts.join(broadcast_stored_if_small(representative_rows), "row"),
            ["row"],
            [F.col("row")],
            1,
        ).select("node", shingle_sets("text", similarity.words).alias("shingles"))
    )

    delta_size = F.size("delta").cast("long")
    twice_union_size = F.col("size") + F.size("pivot") + delta_size
    scaled_max_distance = twice_union_size * (similarity.whole - similarity.part)
    members = store(
        candidate_nodes.join(node_shingles, "node")
        .join(node_shingles.toDF("family", "pivot"), "family")
        .withColumn("delta", _symmetric_difference("shingles", "pivot"))
        .withColumn(
            "core",
            delta_size * similarity.whole * (4 if count_links else 2)
            <= scaled_max_distance,
        )
        .select("family", "node", "copies", "size", "delta", "core")
    )
    families = store(_plan_family_blocks(members, tile_rows))
    core_reports = (
        members.where("core")
        .join(families, "family")
        .selectExpr("node", "family AS root", "core_copies - copies AS links")
    )
    pivot_diffs = (
        candidate_pairs.join(node_shingles.toDF("left", "left_pivot"), "left")
        .join(node_shingles.toDF("right", "right_pivot"), "right")
        .select(
            "left",
            "right",
            _symmetric_difference("left_pivot", "right_pivot").alias("gap"),
        )
    )
    blocks = store(_blocks(members, families))
    return core_reports.union(
        _compare_tiles(_build_tiles(pivot_diffs, families), blocks, similarity)
    )


def _plan_family_blocks(members: DataFrame, tile_rows: int) -> DataFrame:
    """Count the `blocks` each family needs. The first `outer` blocks hold its non-core sets."""
    member_cost = F.size("delta") + DELTA_SHINGLES_PER_ROW

    def count_blocks(condition: Column) -> Column:
        return ceil_div(
            F.sum(F.when(condition, member_cost).otherwise(0)),
            tile_rows * DELTA_SHINGLES_PER_ROW,
        )

    is_core = F.col("core")
    return members.groupBy("family").agg(
        count_blocks(~is_core).alias("outer"),
        (count_blocks(~is_core) + count_blocks(is_core)).alias("blocks"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
    )


def _blocks(members: DataFrame, families: DataFrame) -> DataFrame:
    node_hash = F.xxhash64("node")
    n_outer_blocks = F.col("outer")
    core_block = F.when(
        F.col("core"),
        n_outer_blocks + F.pmod(node_hash, F.col("blocks") - n_outer_blocks),
    )
    return (
        members.join(families, "family")
        .groupBy(
            "family",
            core_block.otherwise(F.pmod(node_hash, n_outer_blocks)).alias("block"),
        )
        .agg(
            F.collect_list(F.struct("node", "copies", "size", "delta")).alias("members")
        )
    )


def _build_tiles(pivot_diffs: DataFrame, families: DataFrame) -> DataFrame:
    """Return the block pairs to compare, with the symmetric difference of their pivots as `gap`."""
    intra_family_tiles = families.withColumn(
        "left_block", explode_range(F.col("outer"))
    ).select(
        F.col("family").alias("left"),
        F.col("family").alias("right"),
        F.array().cast("array<long>").alias("gap"),
        "left_block",
        F.explode(F.sequence("left_block", F.col("blocks") - 1)).alias("right_block"),
    )
    cross_family_tiles = pivot_diffs
    for side in ("left", "right"):
        cross_family_tiles = (
            cross_family_tiles.join(
                families.select(F.col("family").alias(side), "blocks"), side
            )
            .withColumn(f"{side}_block", explode_range(F.col("blocks")))
            .drop("blocks")
        )
    return intra_family_tiles.unionByName(cross_family_tiles)


def _compare_tiles(
    tiles: DataFrame, blocks: DataFrame, similarity: Similarity
) -> DataFrame:
    def compare_tile(
        pivot_diff: np.ndarray, sides: list[pa.StructArray]
    ) -> pa.RecordBatch:
        nodes, copies, sizes = (
            [side.field(name).to_numpy() for side in sides]
            for name in ("node", "copies", "size")
        )
        deltas = [side.field("delta") for side in sides]
        distances = compute_distances_from_deltas(pivot_diff, deltas[0], deltas[-1])
        is_linked = similarity.allows(distances, np.add.outer(sizes[0], sizes[-1]))
        left, right = np.nonzero(
            is_linked if len(sides) == 2 else np.triu(is_linked, 1)
        )
        accumulator = TileLinkAccumulator(np.concatenate(nodes), np.concatenate(copies))
        accumulator.add(left, right + sum(map(len, sides[:-1])))
        return accumulator.report()

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                compare_tile(
                    pivot_diff.values.to_numpy(),
                    [side.values for side in sides if side.is_valid],
                )
                for pivot_diff, *sides in zip(*batch.columns)
            ]
            yield pa.concat_batches(reports)

    is_diagonal = (F.col("left") == F.col("right")) & (
        F.col("left_block") == F.col("right_block")
    )
    return (
        tiles.join(blocks.toDF("left", "left_block", "first"), ["left", "left_block"])
        .join(blocks.toDF("right", "right_block", "second"), ["right", "right_block"])
        .repartition("left", "left_block", "right", "right_block")
        .select("gap", "first", F.when(~is_diagonal, F.col("second")).alias("second"))
        .mapInArrow(compare_batches, REPORT_SCHEMA)
    )
