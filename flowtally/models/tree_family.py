"""Fit multiple Gini decision trees on overlapping subsets of one table using shared passes.

MLlib fits one training set at a time, so ten seeded runs would cost ten times the scans and caches.
Here the input is read and cached once, and all trees share one pass per level: tasks count rows by
node, feature, class and bin, then Spark aggregates the counts and selects each node's split.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.models.holdout import (
    TEST,
    TRAIN,
    FitResult,
    PassCallback,
    Tally,
    get_split_flags,
    build_split_flags,
    no_timing,
)
from flowtally.models.tree import ROOT, Split, Tree, TreeParams
from flowtally.models.tree_bins import find_thresholds
from flowtally.models.tree_splits import (
    NO_FEATURE,
    best_splits,
    counts_schema,
    splits_schema,
)
from flowtally.operators.blocks import (
    COLLECTED_CELLS,
    Batches,
    Blocks,
    columns_to_matrix,
    lookup_indices,
)

# Tasks pre-aggregate this many rows at a time, so they emit far fewer counts than input rows.
ROWS_PER_COUNT = 50_000


def fit_trees(
    rows: DataFrame,
    features: Sequence[str],
    conditions: Sequence[Column],
    label: str = "label",
    feature_subsets: Sequence[Collection[str]] | None = None,
    limits: TreeParams = TreeParams(),
    on_pass: PassCallback = no_timing,
) -> list[FitResult[Tree]]:
    """Fit and evaluate one tree per training condition; unseen classes count as misclassified.

    Rows must have finite features and a non-null label. Any number of classes is supported.
    `feature_subsets` optionally restricts the features available to each tree.
    """
    features, tree_ids = list(features), range(len(conditions))
    extra_cols = F.col(label).alias("_class"), build_split_flags(conditions)
    with Blocks.of(rows, features, *extra_cols).cached() as cached_blocks:
        blocks = cached_blocks.merged(ROWS_PER_COUNT)
        thresholds = find_thresholds(
            blocks, features, _get_training_indices, len(conditions), limits.bins
        )
        for tree_thresholds, subset in zip(thresholds, feature_subsets or ()):
            tree_thresholds[[name not in subset for name in features]] = np.inf
        on_pass(tree_ids)
        builder = _TreeBuilder(blocks, features, dict(rows.dtypes)[label], thresholds)
        for _ in range(limits.depth):
            if active_tree_ids := {tree_id for tree_id, _ in builder.open_leaves}:
                builder.split_open_leaves()
                on_pass(active_tree_ids)
        trees = list(map(Tree.fitted, builder.splits, builder.leaves))
        test_metrics = _evaluate_trees(blocks, features, trees)
        on_pass(tree_ids)
    train_metrics = (
        Tally(tree.row_count, tree.row_count, tree.correct()) for tree in trees
    )
    return list(map(FitResult, trees, train_metrics, test_metrics))


class _TreeRouter:
    """Array representation of multiple trees' splits, for vectorized routing of rows to leaves."""

    def __init__(self, splits: Sequence[Mapping[str, Split]], features: list[str]):
        self.nodes = [(tree_id, ROOT) for tree_id in range(len(splits))]
        transitions = []
        # Breadth-first traversal: the list grows during iteration. Leaves point to themselves.
        for node_id, (tree_id, path) in enumerate(self.nodes):
            if split := splits[tree_id].get(path):
                transitions.append(
                    (features.index(split.feature), split.threshold, len(self.nodes))
                )
                self.nodes += [(tree_id, path + "L"), (tree_id, path + "R")]
            else:
                transitions.append((0, np.inf, node_id))
        self._feature, self._threshold, self._left = map(np.array, zip(*transitions))

    def route(
        self, tree_ids: np.ndarray, columns: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the index in `nodes` of the leaf that each row reaches in its tree."""
        node_ids = tree_ids
        for _ in range(len(self.nodes[-1][1]) - 1):
            node_ids = self._left[node_ids] + (
                columns[self._feature[node_ids], rows] > self._threshold[node_ids]
            )
        return node_ids


class _TreeBuilder:
    """Grow trees level by level, tracking their `splits` and the class counts of their `leaves`."""

    def __init__(
        self,
        blocks: Blocks,
        features: list[str],
        class_type: str,
        thresholds: np.ndarray,
    ):
        self._blocks, self._features = blocks, features
        self._class_type = class_type
        self._thresholds = thresholds
        self._batches = blocks.most_batches()
        self.splits = [{} for _ in thresholds]
        self.leaves = [defaultdict(Counter) for _ in thresholds]
        self.open_leaves = [(tree_id, ROOT) for tree_id in range(len(thresholds))]

    def split_open_leaves(self) -> None:
        children = set()
        for split_row in self._choices():
            tree_id, path = self.open_leaves[split_row["node"]]
            class_label = split_row["class"]
            feature_id = split_row["feature"]
            if feature_id == NO_FEATURE:
                self.leaves[tree_id][path][class_label] = (
                    split_row["left"] + split_row["right"]
                )
                continue
            threshold = float(self._thresholds[tree_id, feature_id, split_row["bin"]])
            self.splits[tree_id][path] = Split(self._features[feature_id], threshold)
            self.leaves[tree_id].pop(path, None)
            for child_path, count in (
                (path + "L", split_row["left"]),
                (path + "R", split_row["right"]),
            ):
                if count:
                    self.leaves[tree_id][child_path][class_label] = count
                    children.add((tree_id, child_path))
        self.open_leaves = sorted(
            leaf for leaf in children if len(self._class_sizes(*leaf)) > 1
        )

    def _class_sizes(self, tree: int, path: str) -> Collection[int]:
        return self.leaves[tree].get(path, {}).values()

    def _most_counts(self) -> int:
        """Return an upper bound on the rows in `_counts`; 0 at the roots, whose classes are unknown.

        For each leaf and class, a batch emits at most one count per bin, and an input row
        contributes at most one per feature.
        """
        num_features = len(self._features)
        bins_per_tree = (
            np.isfinite(self._thresholds).sum(axis=(1, 2)) + num_features
        ).tolist()
        return sum(
            min(num_rows * num_features, bins_per_tree[tree_id] * self._batches)
            for tree_id, path in self.open_leaves
            for num_rows in self._class_sizes(tree_id, path)
        )

    def _choices(self) -> list[dict]:
        """Return the open leaves' `best_splits`, skipping shuffles for histograms known to be small."""
        counts_df = self._counts()
        if 0 < self._most_counts() <= COLLECTED_CELLS:
            return best_splits(counts_df.toArrow()).to_pylist()
        totals_df = counts_df.groupBy("node", "feature", "class", "bin").agg(
            F.sum("rows").alias("rows")
        )
        splits_df = totals_df.groupBy("node").applyInArrow(
            best_splits, splits_schema(self._class_type)
        )
        return splits_df.toArrow().to_pylist()

    def _counts(self) -> DataFrame:
        features = self._features
        router = _TreeRouter(self.splits, self._features)
        open_leaf_ids = {leaf: i for i, leaf in enumerate(self.open_leaves)}
        node_to_open_leaf = np.array(
            [open_leaf_ids.get(node, -1) for node in router.nodes]
        )
        max_bins = self._thresholds.shape[2] + 1
        # Look up each value once in the union of all trees' thresholds, then map to per-tree bins.
        thresholds_by_feature = self._thresholds.swapaxes(0, 1)
        edges = [np.union1d(cuts, [np.inf]) for cuts in thresholds_by_feature]
        bin_lookup = [
            np.array(
                [tree_cuts.searchsorted(shared_edges) for tree_cuts in cuts], np.uint8
            )
            for cuts, shared_edges in zip(thresholds_by_feature, edges)
        ]

        def build_histograms(batch: pa.RecordBatch) -> Batches:
            values = columns_to_matrix(batch, features)
            classes = batch["_class"].dictionary_encode()
            tree_ids, row_indices = np.nonzero(get_split_flags(batch) == TRAIN)
            leaf_ids = node_to_open_leaf[router.route(tree_ids, values, row_indices)]
            tree_ids = tree_ids[leaf_ids >= 0]
            row_indices = row_indices[leaf_ids >= 0]
            leaf_ids = leaf_ids[leaf_ids >= 0]
            leaf_class_keys = (
                leaf_ids * len(classes.dictionary)
                + classes.indices.to_numpy()[row_indices]
            )
            leaf_class_keys, key_indices = np.unique(
                leaf_class_keys, return_inverse=True
            )
            cell_offsets = key_indices * max_bins
            histograms = []
            for feature_id, feature_values in enumerate(values):
                bins = bin_lookup[feature_id][
                    tree_ids,
                    edges[feature_id].searchsorted(feature_values)[row_indices],
                ]
                counts = np.bincount(cell_offsets + bins)
                cells = np.flatnonzero(counts)
                histograms.append(
                    (np.full(len(cells), feature_id), cells, counts[cells])
                )
            feature_id, cells, counts = map(np.concatenate, zip(*histograms))
            leaf_ids, class_ids = np.divmod(
                leaf_class_keys[cells // max_bins], len(classes.dictionary)
            )
            keys = {
                "node": leaf_ids,
                "feature": feature_id,
                "class": classes.dictionary.take(class_ids),
            }
            yield pa.record_batch({**keys, "bin": cells % max_bins, "rows": counts})

        return self._blocks.flat_map(build_histograms, counts_schema(self._class_type))


def _get_training_indices(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.flatnonzero(flags == TRAIN) for flags in get_split_flags(batch)]


def _evaluate_trees(
    blocks: Blocks, features: list[str], trees: Sequence[Tree]
) -> list[Tally]:
    router = _TreeRouter([tree.splits for tree in trees], features)
    predictions = [
        trees[tree_id].predictions.get(path) for tree_id, path in router.nodes
    ]
    classes = list(dict.fromkeys(predictions))
    predicted_class_ids = np.array(
        [classes.index(prediction) for prediction in predictions]
    )

    def accumulate_outcomes(total: np.ndarray, batch: pa.RecordBatch) -> None:
        tree_ids, row_indices = np.nonzero(get_split_flags(batch) == TEST)
        leaf_ids = router.route(
            tree_ids, columns_to_matrix(batch, features), row_indices
        )
        is_correct = (
            predicted_class_ids[leaf_ids]
            == lookup_indices(classes, batch["_class"])[row_indices]
        )
        total += np.bincount(2 * tree_ids + is_correct, minlength=total.size).reshape(
            total.shape
        )

    outcomes = blocks.sum(accumulate_outcomes, (len(trees), 2)).astype(int).tolist()
    return [
        Tally(incorrect + correct, incorrect + correct, correct)
        for incorrect, correct in outcomes
    ]
