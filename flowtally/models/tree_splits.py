"""Find the best Gini split for each tree node from sparse histograms."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_FEATURE = -1


def counts_schema(class_type: str) -> str:
    return f"node long, feature long, class {class_type}, bin long, rows long"


def splits_schema(class_type: str) -> str:
    return (
        f"node long, feature long, bin long, class {class_type}, left long, right long"
    )


def best_splits(counts: pa.Table) -> pa.Table:
    """Return each node's best split, with left and right row counts per class.

    `counts` holds `rows` by node, feature, class and bin. In the output, `bin` is the last bin on
    the left, and `feature` is NO_FEATURE if no split reduces the node's impurity. Ties go to the
    first feature and bin. Cost scales with the counts present rather than with all combinations of
    classes and bins, so any number of classes is supported.
    """
    classes = counts["class"].unique().sort()
    nodes, node_indices = np.unique(counts["node"], return_inverse=True)
    encoded_classes = pc.index_in(counts["class"], classes).to_numpy()
    keys = (
        node_indices,
        counts["feature"].to_numpy(),
        encoded_classes,
        counts["bin"].to_numpy(),
    )
    shape = [int(key.max()) + 1 for key in keys]
    cells, cell_indices = np.unique(
        np.ravel_multi_index(keys, shape), return_inverse=True
    )
    row_counts = np.zeros(len(cells), np.int64)
    np.add.at(row_counts, cell_indices, counts["rows"].to_numpy())
    node_indices, feature_ids, class_ids, bin_ids = np.unravel_index(cells, shape)

    purities = _compute_split_purities(
        (node_indices, feature_ids, bin_ids), cells // shape[-1], row_counts
    )
    best_feature, best_bin = np.divmod(
        purities.reshape(len(nodes), -1).argmax(axis=1), shape[-1]
    )
    # The last bin sends every row left, so its entry is the purity of the unsplit node.
    has_gain = purities.max(axis=(1, 2)) > purities[:, 0, -1] * (1 + 1e-14)

    is_best = feature_ids == best_feature[node_indices]
    node_indices, row_counts, goes_left = (
        node_indices[is_best],
        row_counts[is_best],
        (bin_ids <= best_bin[node_indices])[is_best],
    )
    split_columns = {
        "node": nodes[node_indices],
        "feature": np.where(has_gain, best_feature, NO_FEATURE)[node_indices],
        "bin": best_bin[node_indices],
        "class": classes.take(class_ids[is_best]),
        "left": row_counts * goes_left,
        "right": row_counts * ~goes_left,
    }
    split_totals = (
        pa.table(split_columns)
        .group_by(["node", "feature", "bin", "class"], use_threads=False)
        .aggregate([("left", "sum"), ("right", "sum")])
    )
    return split_totals.rename_columns({"left_sum": "left", "right_sum": "right"})


def _compute_split_purities(
    coords: tuple[np.ndarray, ...], series_ids: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    """Compute the purity of each candidate split, indexed by node, feature and last left bin.

    Purity is a child's sum of squared class counts divided by its row count, summed over both
    children. A series is one class in one node and feature, with its bins in ascending order. Each
    count increments a child's sum of squares by the change in its series' squared cumulative sum.
    """
    _, starts, lengths = np.unique(series_ids, return_index=True, return_counts=True)
    cumulative = row_counts.cumsum()
    counts_before = (
        cumulative - row_counts - (cumulative - row_counts)[starts].repeat(lengths)
    ).astype(float)
    counts_after = (
        cumulative[starts + lengths - 1].repeat(lengths) - cumulative
    ).astype(float)
    shape = [int(coord.max()) + 1 for coord in coords]
    cell_indices = np.ravel_multi_index(coords, shape)

    def sum_per_bin(values: np.ndarray) -> np.ndarray:
        return np.bincount(cell_indices, values, np.prod(shape)).reshape(shape)

    left_counts = sum_per_bin(row_counts).cumsum(axis=2)
    left_squares = sum_per_bin(row_counts * (2 * counts_before + row_counts)).cumsum(
        axis=2
    )
    right_squares = np.zeros(shape)
    right_squares[..., -2::-1] = sum_per_bin(
        row_counts * (2 * counts_after + row_counts)
    )[..., :0:-1].cumsum(axis=2)
    right_counts = left_counts[..., -1:] - left_counts
    return left_squares / np.maximum(left_counts, 1) + right_squares / np.maximum(
        right_counts, 1
    )
