"""Find near-duplicate vectors by cosine similarity, using int8 products with strict error bounds.

Identical vectors are deduplicated into one node. Nodes are hash-partitioned into blocks, and each
pair of blocks forms a tile. Only the int8 codes are replicated to all of a block's tiles, where
they prune nearly every pair. A full-precision vector is shuffled only to tiles where it has a
candidate match. No link is missed and pairs are never materialised as rows; the trade-off is that
the number of tiles grows quadratically with the number of nodes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.columns import ceil_div, explode_range
from flowtally.llm.components import REPORT_SCHEMA, TileLinkAccumulator, with_components
from flowtally.llm.staging import Store, materialise, workspace

# Each block is replicated once per block. To limit shuffle volume, block size grows instead of
# block count beyond WANTED_BLOCKS, as far as task memory allows.
BLOCK_VECTORS, WANTED_BLOCKS = 4096, 128
MAX_BLOCK_VECTORS = 1 << 16
MAX_BLOCK_COMPONENTS = 1 << 22
CHUNK_ROWS = 128
MAX_QUANTISED_VALUE = 127
# Allows for rounding error in the bound itself, which is computed in single precision.
ROUNDING_TOLERANCE = 1e-5

TILE_KEYS = ("width", "left", "right")
BLOCK_SCHEMA = (
    "width int, blocks long, block long, nodes array<long>, codes binary, "
    "scales array<float>, errors array<float>"
)
CANDIDATE_SCHEMA = "width int, left long, right long, block long, node long"


@dataclass(frozen=True)
class Quantised:
    """Unit vectors as `scales` times int8 `codes`, with the L2 norm of each quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = (np.abs(unit_vectors).max(axis=1) / MAX_QUANTISED_VALUE).astype(
            np.float32
        )
        codes = np.rint(unit_vectors / scales[:, None])
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes.astype(np.int8), scales, errors.astype(np.float32))


def iter_candidate_pairs(
    left: Quantised, right: Quantised, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per chunk, row indices, column indices and a mask of pairs that may reach `threshold`.

    If two unit vectors have errors of norm a and b, the error in their dot product is at most
    a + b + ab. Dot products of the codes are exact. Comparing a block with itself yields each pair
    once.
    """
    exact_dtype = (
        np.float32
        if left.codes.shape[1] * MAX_QUANTISED_VALUE**2 <= 1 << 24
        else np.float64
    )
    right_codes = right.codes.T.astype(exact_dtype)
    for start in range(0, len(left.codes), CHUNK_ROWS):
        rows = np.arange(start, min(start + CHUNK_ROWS, len(left.codes)))
        products = left.codes[rows].astype(exact_dtype) @ right_codes
        products *= right.scales
        if left is right:
            products[rows[:, None] >= np.arange(len(right.codes))] = -np.inf
        scales = left.scales[rows, None]
        errors = left.errors[rows, None]
        cutoffs = threshold - ROUNDING_TOLERANCE - errors
        row_bounds = products.max(
            axis=1, keepdims=True
        ) * scales + right.errors.max() * (1 + errors)
        if len(candidate_rows := np.flatnonzero(row_bounds >= cutoffs)):
            pair_bounds = products[candidate_rows] * scales[
                candidate_rows
            ] + right.errors * (1 + errors[candidate_rows])
            pair_mask = pair_bounds >= cutoffs[candidate_rows]
            row_mask = pair_mask.any(axis=1)
            column_mask = pair_mask.any(axis=0)
            yield rows[candidate_rows[row_mask]], np.flatnonzero(
                column_mask
            ), pair_mask[row_mask][:, column_mask]


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Return `n_links`, `component_id` and a `kept` flag for each (`vec_id`, `embedding`) row.

    Two rows are linked if their double-precision cosine similarity is at least `threshold`.
    `component_id` is the smallest id in the connected component, and rows with that id are kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other. A
    null id is never chosen for a component that has a non-null id. Other columns are ignored.
    Vectors may have any dimension, and empty input gives an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie in [-1, 1].")
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    is_valid = _is_valid_vector(F.col("embedding"))
    with workspace(embeddings.sparkSession) as store:
        nodes = store(
            vectors.where(is_valid)
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumns(
                {"node": F.monotonically_increasing_id(), "width": F.size("embedding")}
            )
        )
        candidates = _find_candidates(
            _build_quantised_blocks(nodes, block_vectors, store), threshold
        )
        tile_reports = _verify_candidates(
            candidates.join(nodes.drop("width", "first_id"), "node"), threshold
        )
        components = store(with_components(nodes, tile_reports, store))
        component_id = F.coalesce("component_id", "vec_id")
        return materialise(
            vectors.join(components, "embedding", "left").select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                F.col("vec_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-zero and contains only finite, non-null values.

    Spark orders NaN above infinity, so checking the maximum magnitude catches any non-finite value.
    """
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_null = F.get(F.sort_array(vector), 0).isNotNull()
    return has_no_null & (max_abs > 0) & (max_abs < float("inf"))


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two so squaring cannot overflow."""
    values = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _build_quantised_blocks(
    nodes: DataFrame, block_vectors: int, store: Store
) -> DataFrame:
    """Partition the vectors of each dimension (`width`) into quantised blocks, one row per block."""

    def quantise_block(block: pa.Table) -> pa.Table:
        quantised = Quantised.of(_to_scaled_matrix(block))
        return pa.table(
            {
                **{key: block[key][:1] for key in ("width", "blocks", "block")},
                "nodes": [block["node"].to_numpy()],
                "codes": [quantised.codes.tobytes()],
                "scales": [quantised.scales],
                "errors": [quantised.errors],
            }
        )

    block_size = F.least(
        F.greatest(F.lit(block_vectors), ceil_div(F.count("*"), WANTED_BLOCKS)),
        ceil_div(F.lit(MAX_BLOCK_COMPONENTS), F.col("width")),
        F.lit(MAX_BLOCK_VECTORS),
    )
    block_counts = store(
        nodes.groupBy("width").agg(ceil_div(F.count("*"), block_size).alias("blocks"))
    )
    return (
        nodes.join(block_counts, "width")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .groupBy("width", "block")
        .applyInArrow(quantise_block, BLOCK_SCHEMA)
    )


def _find_candidates(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return one row per tile and node that may have a match there, based on the int8 codes."""

    def deserialise_block(tile: pa.Table, row: int) -> Quantised:
        scales, errors = (
            tile[name][row].values.to_numpy() for name in ("scales", "errors")
        )
        codes = np.frombuffer(tile["codes"][row].as_buffer(), np.int8)
        return Quantised(codes.reshape(len(scales), -1), scales, errors)

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        quantised = [deserialise_block(tile, row) for row in range(len(tile))]
        sizes = [len(block.codes) for block in quantised]
        is_candidate = np.zeros(sum(sizes), bool)
        for rows, columns, _ in iter_candidate_pairs(
            quantised[0], quantised[-1], threshold
        ):
            is_candidate[rows] = is_candidate[sum(sizes[:-1]) + columns] = True
        block_indices = np.arange(len(tile)).repeat(sizes)[is_candidate]
        nodes = pc.list_flatten(tile["nodes"]).filter(is_candidate)
        return (
            tile.select([*TILE_KEYS, "block"])
            .take(block_indices)
            .append_column("node", nodes)
        )

    return (
        blocks.withColumn("other", explode_range(F.col("blocks")))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
        .groupBy(*TILE_KEYS)
        .applyInArrow(find_tile_candidates, CANDIDATE_SCHEMA)
    )


def _verify_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Verify each tile's candidate pairs in double precision and return link counts and roots."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        vectors = _to_scaled_matrix(tile)
        block_ids = tile["block"].to_numpy()
        squared_norms = np.square(vectors).sum(axis=1)
        block_rows = [
            np.flatnonzero(block_ids == block_id) for block_id in np.unique(block_ids)
        ]
        quantised = [Quantised.of(vectors[indices]) for indices in block_rows]
        accumulator = TileLinkAccumulator(
            tile["node"].to_numpy(), tile["copies"].to_numpy()
        )
        for rows, columns, pair_mask in iter_candidate_pairs(
            quantised[0], quantised[-1], threshold
        ):
            left = block_rows[0][rows]
            right = block_rows[-1][columns]
            cosines = vectors[left] @ vectors[right].T
            cosines /= np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
            matches = np.nonzero(pair_mask & (cosines >= threshold))
            accumulator.add(left[matches[0]], right[matches[1]])
        return pa.table(accumulator.report())

    return candidates.groupBy(*TILE_KEYS).applyInArrow(verify_tile, REPORT_SCHEMA)
