"""Immutable decision tree model, with scoring, text rendering and table serialisation.

A node is identified by its path: 'T' for the root, followed by 'L' or 'R' for each branch taken. A
row goes to 'L' if its value for the node's feature is less than or equal to the threshold.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.frames import collect_bounded, create_small_dataframe
from flowtally.functions.numbers import array_of, literal_array, quoted

log = logging.getLogger(__name__)

ROOT = "T"
MAX_STORED_NODES = 1_000_000
# Nested conditionals are fastest, as long as the generated code stays small and shallow.
MAX_INLINED_SPLITS = 127
MAX_INLINED_DEPTH = 30


@dataclass(frozen=True)
class TreeParams:
    """Maximum tree depth and number of bins per feature."""

    depth: int = 5
    bins: int = 32

    def __post_init__(self):
        if self.depth < 1 or not 2 <= self.bins <= 256:
            raise ValueError(
                "A tree needs a depth of at least 1 and from 2 to 256 bins."
            )


class Split(NamedTuple):
    feature: str
    threshold: float | None


@dataclass(frozen=True)
class Tree:
    """A tree with `splits` per internal node, `predictions` per leaf and optional class `counts` per node."""

    splits: Mapping[str, Split]
    predictions: Mapping[str, object]
    counts: Mapping[str, Counter] = field(default_factory=dict)

    @classmethod
    def fitted(
        cls, splits: Mapping[str, Split], leaf_counts: Mapping[str, Counter]
    ) -> "Tree":
        """Build a tree whose leaves predict their majority class, pruning redundant splits."""
        counts = aggregate_node_counts(leaf_counts)
        retained_splits = dict(splits)
        for path in sorted(splits, key=len, reverse=True):
            left, right = path + "L", path + "R"
            children_are_leaves = (
                left not in retained_splits and right not in retained_splits
            )
            if children_are_leaves and majority_class(counts[left]) == majority_class(
                counts[right]
            ):
                del retained_splits[path]
        nodes = [ROOT, *(path + branch for path in retained_splits for branch in "LR")]
        predictions = {
            path: majority_class(counts[path])
            for path in nodes
            if path not in retained_splits
        }
        return cls(retained_splits, predictions, {path: counts[path] for path in nodes})

    @cached_property
    def leaves(self) -> list[str]:
        return sorted(self.predictions)

    @cached_property
    def nodes(self) -> list[str]:
        return sorted([*self.splits, *self.predictions])

    @property
    def depth(self) -> int:
        return max(map(len, self.leaves)) - 1

    @property
    def row_count(self) -> int:
        return self.counts[ROOT].total()

    def truncated(self, depth: int) -> "Tree":
        """Return the tree that the same fit would produce with a lower maximum depth."""
        splits = {
            path: split for path, split in self.splits.items() if len(path) <= depth
        }
        return Tree.fitted(splits, {leaf: self.counts[leaf] for leaf in self.leaves})

    def correct(self, counts: Mapping[str, Counter] | None = None) -> int:
        """Count the correctly classified rows in `counts`, which defaults to the training counts."""
        counts = self.counts if counts is None else counts
        return sum(counts[leaf][self.predictions[leaf]] for leaf in self.leaves)

    def accuracy(self, counts: Mapping[str, Counter] | None = None) -> float:
        num_rows = self.row_count if counts is None else counts[ROOT].total()
        return self.correct(counts) / num_rows if num_rows else float("nan")

    def leaf_number(self) -> Column:
        """Return the index in `leaves` of the leaf each row reaches. Features must be finite."""
        return leaf_indices([self])[0]

    def prediction(self, class_type: str = "double") -> Column:
        classes = literal_array(
            (self.predictions[leaf] for leaf in self.leaves), class_type
        )
        return F.get(classes, self.leaf_number())

    def describe(self) -> str:
        """Render the tree as nested if/else text, with a header giving its depth and node count."""

        def format_node(path: str) -> Iterator[str]:
            indent = "    " * (len(path) - 1)
            if path.endswith("R"):
                yield f"{indent[4:]}else:"
            if path in self.splits:
                yield "{}if {} <= {!r}:".format(indent, *self.splits[path])
            else:
                yield f"{indent}predict {self.predictions[path]!r}"

        header = f"Decision tree of depth {self.depth} with {len(self.nodes)} nodes"
        return "\n".join(
            [header, *(line for path in self.nodes for line in format_node(path))]
        )


def leaf_indices(trees: Sequence[Tree]) -> Column:
    """Return an array column containing the row's leaf index in each tree."""
    exceeds_split_limit = sum(len(tree.splits) for tree in trees) > MAX_INLINED_SPLITS
    if exceeds_split_limit or any(tree.depth > MAX_INLINED_DEPTH for tree in trees):
        return _traverse_split_array(trees)
    return F.expr(
        f"array({', '.join(_build_nested_if_expr(tree, ROOT) for tree in trees)})"
    )


def _build_nested_if_expr(tree: Tree, path: str) -> str:
    if path not in tree.splits:
        return str(tree.leaves.index(path))
    feature, threshold = tree.splits[path]
    predicate = "false" if threshold is None else f"{quoted(feature)} <= {threshold!r}D"
    left, right = (_build_nested_if_expr(tree, path + branch) for branch in "LR")
    return f"if({predicate}, {left}, {right})"


def _traverse_split_array(trees: Sequence[Tree]) -> Column:
    """Traverse any number of trees of any size using a single literal array of splits.

    A leaf is encoded as its leaf index, and a split as a negative index from the end of the array.
    """
    internal_nodes = [
        (tree_idx, path) for tree_idx, tree in enumerate(trees) for path in tree.splits
    ]
    node_codes = {
        node: idx - len(internal_nodes) for idx, node in enumerate(internal_nodes)
    }
    for tree_idx, tree in enumerate(trees):
        node_codes.update(
            {(tree_idx, leaf): idx for idx, leaf in enumerate(tree.leaves)}
        )
    features = sorted(
        {split.feature for tree in trees for split in tree.splits.values()}
    )
    splits = literal_array(
        (
            {
                "feature": features.index(trees[tree_idx].splits[path].feature),
                "threshold": trees[tree_idx].splits[path].threshold,
                "left": node_codes[tree_idx, path + "L"],
                "right": node_codes[tree_idx, path + "R"],
            }
            for tree_idx, path in internal_nodes
        ),
        "struct<feature:int,threshold:double,left:int,right:int>",
    )
    roots = literal_array(
        (node_codes[tree_idx, ROOT] for tree_idx in range(len(trees))), "int"
    )
    levels = F.array_repeat(F.lit(0), max(tree.depth for tree in trees))

    def traverse(feature_values: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            split = F.element_at(splits, node)
            goes_left = feature_values[split["feature"]] <= split["threshold"]
            return (
                F.when(node >= 0, node)
                .when(goes_left, split["left"])
                .otherwise(split["right"])
            )

        return F.transform(roots, lambda root: F.aggregate(levels, root, descend))

    return F.transform(F.array(array_of(features)), traverse)[0]


def majority_class(counts: Counter) -> object:
    """Return the most frequent class (the lowest on ties), or None if `counts` is empty."""
    return min(counts, key=lambda name: (-counts[name], name), default=None)


def aggregate_node_counts(leaf_counts: Mapping[str, Counter]) -> dict[str, Counter]:
    """Roll up class counts from the leaves to every node. Unreached nodes have empty counts."""
    counts = defaultdict(Counter)
    for leaf, class_counts in leaf_counts.items():
        for prefix_len in range(1, len(leaf) + 1):
            counts[leaf[:prefix_len]] += class_counts
    return counts


def trees_to_df(spark: SparkSession, trees: Mapping[str, Tree]) -> DataFrame:
    """Serialise named trees with numeric classes to one row per node. Inverse of `load_trees`."""
    node_rows = (
        (name, path, *tree.splits.get(path, (None, None)), tree.predictions.get(path))
        for name, tree in trees.items()
        for path in tree.nodes
    )
    schema = "tree_name string, node_path string, feature string, threshold double"
    return create_small_dataframe(spark, node_rows, f"{schema}, prediction double")


def load_trees(nodes_df: DataFrame) -> dict[str, Tree]:
    """Load and validate the trees in a node table, keyed by name."""
    selected_df = nodes_df.select(
        "tree_name", "node_path", "feature", "threshold", "prediction"
    )
    splits = defaultdict(dict)
    predictions = defaultdict(dict)
    for name, path, feature, threshold, prediction in collect_bounded(
        selected_df, MAX_STORED_NODES, "tree nodes"
    ):
        if feature is None:
            predictions[name][path] = prediction
            continue
        if threshold is None:
            log.warning(
                "Node %s of tree %s has no threshold; all rows go right.", path, name
            )
        splits[name][path] = Split(feature, threshold)
    names = sorted({*splits, *predictions})
    trees = {name: Tree(splits[name], predictions[name]) for name in names}
    for name, tree in trees.items():
        expected_nodes = {
            ROOT,
            *(path + branch for path in tree.splits for branch in "LR"),
        }
        if mismatched_nodes := expected_nodes.symmetric_difference(tree.nodes):
            raise ValueError(
                f"Tree {name} is not whole at node {min(mismatched_nodes)}."
            )
    return trees


def load_tree(nodes_df: DataFrame, name: str) -> Tree:
    trees = load_trees(nodes_df.where(F.col("tree_name") == name))
    if name not in trees:
        raise ValueError(f"There is no tree named {name}.")
    return trees[name]
