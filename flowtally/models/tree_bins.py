"""Compute candidate split thresholds for multiple trees, each from its own training rows.

Values are aggregated into grid histograms instead of being sampled or sketched. These histograms
merge exactly, so the thresholds and the resulting trees are independent of partitioning. Dense
cells with multiple distinct values are refined on a finer grid, down to single values if needed.
Thresholds therefore follow the ranks of the values, regardless of scale or offset.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.operators.blocks import Batches, Blocks, columns_to_matrix

# The initial grid has 2^10 cells per power of two; refinement splits a dense cell into up to 2^11.
INITIAL_SHIFT = 42
REFINEMENT_BITS = 11
CELLS_PER_BIN = 4
SERIES_PER_GROUP = 16
# Sorting makes several copies of the values, so a task sorts only this many features at a time.
SERIES_PER_SORT = 4

# Maps a batch to the training row indices of each tree.
Membership = Callable[[pa.RecordBatch], Sequence[np.ndarray]]
# Maps a series (one feature of one tree) to the value ranges to refine, widest first.
RefinementRanges = Mapping[int, list[tuple[float, float]]]


def find_thresholds(
    blocks: Blocks,
    features: Sequence[str],
    get_training_indices: Membership,
    num_trees: int,
    max_bins: int,
) -> np.ndarray:
    """Return ascending thresholds per tree and feature, padded with infinity to `max_bins` - 1.

    Takes one pass if no cell needs refinement, and at most five otherwise.
    """
    thresholds = np.full((num_trees * len(features), max_bins - 1), np.inf)
    refinements = {series_id: [] for series_id in range(len(thresholds))}
    while refinements:
        candidates_df = _select_thresholds(
            blocks, features, get_training_indices, refinements, max_bins
        )
        next_refinements = {}
        for series_id, cuts, lows, highs in candidates_df.collect():
            if lows:
                next_refinements[series_id] = [
                    *refinements[series_id],
                    *zip(lows, highs),
                ]
            else:
                thresholds[series_id, : len(cuts)] = cuts
        refinements = next_refinements
    return thresholds.reshape(num_trees, len(features), max_bins - 1)


def _select_thresholds(
    blocks: Blocks,
    features: Sequence[str],
    get_training_indices: Membership,
    refinements: RefinementRanges,
    max_bins: int,
) -> DataFrame:
    """Return the thresholds and the bounds of cells to refine for each series in `refinements`."""

    def build_histograms(batch: pa.RecordBatch) -> Batches:
        tree_ids, feature_ids = np.divmod(list(refinements), len(features))
        for tree_id, row_indices in enumerate(get_training_indices(batch)):
            for feature_chunk in batched(
                feature_ids[tree_ids == tree_id] if len(row_indices) else (),
                SERIES_PER_SORT,
            ):
                values = columns_to_matrix(
                    batch, [features[i] for i in feature_chunk]
                ).take(row_indices, axis=1)
                # Adding zero normalizes -0.0 to 0.0; otherwise they would fall in different cells.
                values = values + 0.0
                yield _build_histogram(
                    values,
                    tree_id * len(features) + np.array(feature_chunk),
                    refinements,
                )

    def compute_thresholds(histogram: pa.Table) -> pa.Table:
        sorted_cells = histogram.sort_by(
            [("series", "ascending"), ("low", "ascending")]
        )
        series_ids, starts = np.unique(sorted_cells["series"], return_index=True)
        columns = (
            np.split(sorted_cells[c].to_numpy(), starts[1:])
            for c in ("rows", "low", "high")
        )
        results = []
        for counts, lows, highs in zip(*columns):
            is_dense = counts * max_bins * CELLS_PER_BIN > counts.sum()
            needs_refinement = (lows < highs) & (is_dense | (len(counts) < max_bins))
            results.append(
                (
                    _equal_frequency_thresholds(counts, lows, highs, max_bins),
                    lows[needs_refinement],
                    highs[needs_refinement],
                )
            )
        return pa.table(
            [series_ids, *map(list, zip(*results))], ["series", "cuts", "lows", "highs"]
        )

    # A series holds grid cells, not input rows: about 1,000 per power of two in the feature's range.
    return (
        blocks.flat_map(
            build_histograms,
            "series long, cell long, rows long, low double, high double",
        )
        .groupBy("series", "cell")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .groupBy(F.floor(F.col("series") / SERIES_PER_GROUP))
        .applyInArrow(
            compute_thresholds,
            "series long, cuts array<double>, lows array<double>, highs array<double>",
        )
    )


def _to_sortable_ints(values: np.ndarray) -> np.ndarray:
    """Map doubles to order-preserving integers, so that adjacent doubles differ by one."""
    bits = values.view(np.int64)
    return bits ^ (bits >> 63 & np.iinfo(np.int64).max)


def _build_histogram(
    series_values: np.ndarray, series_ids: np.ndarray, refinements: RefinementRanges
) -> pa.RecordBatch:
    values = np.sort(series_values)
    cells = _to_sortable_ints(values) >> INITIAL_SHIFT << INITIAL_SHIFT
    for series_id, feature_values, feature_cells in zip(
        series_ids.tolist(), values, cells
    ):
        for low, high in refinements[series_id]:
            width = np.diff(_to_sortable_ints(np.array([low, high]))).item()
            shift = max(width.bit_length() - REFINEMENT_BITS, 0)
            in_range = slice(
                feature_values.searchsorted(low),
                feature_values.searchsorted(high, "right"),
            )
            feature_cells[in_range] = (
                _to_sortable_ints(feature_values[in_range]) >> shift << shift
            )
    num_rows = values.shape[1]
    values = values.ravel()
    cells = cells.ravel()
    is_cell_start = np.append(True, cells[1:] != cells[:-1])
    is_cell_start[::num_rows] = True
    starts = np.flatnonzero(is_cell_start)
    ends = np.append(starts[1:], len(values))
    return pa.record_batch(
        {
            "series": series_ids[starts // num_rows],
            "cell": cells[starts],
            "rows": ends - starts,
            "low": values[starts],
            "high": values[ends - 1],
        }
    )


def _equal_frequency_thresholds(
    counts: np.ndarray, lows: np.ndarray, highs: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints between adjacent values that form approximately equal-frequency bins."""
    midpoints = highs[:-1] / 2 + lows[1:] / 2
    midpoints = np.where(midpoints < lows[1:], midpoints, highs[:-1])
    if len(counts) <= max_bins:
        return midpoints
    # Cap each weight at one full bin so a dominant value cannot use up other values' thresholds.
    weights = np.minimum(counts, counts.sum() / max_bins)
    bins = np.floor((weights.cumsum() - weights / 2) / weights.sum() * max_bins)
    return midpoints[bins[:-1] != bins[1:]]
