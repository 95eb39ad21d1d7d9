"""Score and inspect decision trees: predictions, per-node counts, rules and feature importance."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.frames import create_small_dataframe
from flowtally.functions.numbers import literal_array
from flowtally.models.tree import (
    Tree,
    leaf_indices,
    majority_class,
    aggregate_node_counts,
)


def score_rows(df: DataFrame, tree: Tree, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return `passthrough_cols` with each row's leaf `node_path` and binary `prediction`.

    `probability` is the fraction of the leaf's training rows with label 1, or null if the tree has
    no counts.
    """
    leaf_records = (
        {
            "node_path": leaf,
            "probability": _attack_rate(tree.counts.get(leaf)),
            "prediction": tree.predictions[leaf],
        }
        for leaf in tree.leaves
    )
    leaf_lookup = literal_array(
        leaf_records, "struct<node_path:string,probability:double,prediction:double>"
    )
    return df.select(
        *passthrough_cols, F.inline(F.array(F.get(leaf_lookup, tree.leaf_number())))
    )


def count_classes_per_node(
    df: DataFrame, trees: Sequence[Tree], label: str
) -> list[dict[str, Counter]]:
    """Count the rows reaching each node of each tree by class, in a single scan."""
    exploded_leaves = F.posexplode(leaf_indices(trees)).alias("tree", "leaf")
    leaf_counts = [defaultdict(Counter) for _ in trees]
    for tree_id, leaf_id, class_label, count in (
        df.select(exploded_leaves, label)
        .groupBy("tree", "leaf", label)
        .count()
        .collect()
    ):
        leaf_counts[tree_id][trees[tree_id].leaves[leaf_id]][class_label] = count
    return [aggregate_node_counts(counts) for counts in leaf_counts]


def describe_tree(spark: SparkSession, tree: Tree) -> DataFrame:
    """Return one row per node of a fitted binary tree, with training counts and Gini impurity."""

    def describe_node(path: str) -> tuple:
        counts = tree.counts[path]
        attack_rate = _attack_rate(counts)
        split = tree.splits.get(path, (None, None))
        impurity = 2 * attack_rate * (1 - attack_rate)
        return (
            path,
            *split,
            counts.total(),
            counts[1.0],
            impurity,
            majority_class(counts),
        )

    return create_small_dataframe(
        spark,
        (describe_node(path) for path in tree.nodes if tree.counts[path]),
        "node_path string, feature string, threshold double, row_count long, attack_count long,"
        " impurity double, prediction double",
    )


def extract_leaf_rules(
    df: DataFrame, trees: Mapping[str, Tree], label: str = "label"
) -> DataFrame:
    """Return each leaf's bounds `above < feature <= at_most`, with total and correct row counts."""

    def iter_rules(
        tree_name: str, tree: Tree, counts: Mapping[str, Counter]
    ) -> Iterator[tuple]:
        for leaf, prediction in tree.predictions.items():
            bounds = defaultdict(lambda: {"L": [], "R": []})
            for prefix_length in range(1, len(leaf)):
                feature, threshold = tree.splits[leaf[:prefix_length]]
                bounds[feature][leaf[prefix_length]] += (
                    [] if threshold is None else [threshold]
                )
            coverage = counts[leaf].total(), counts[leaf][prediction]
            for feature, thresholds in bounds.items():
                lower = max(thresholds["R"], default=None)
                upper = min(thresholds["L"], default=None)
                yield tree_name, leaf, feature, lower, upper, prediction, *coverage

    trees_with_counts = zip(
        trees, trees.values(), count_classes_per_node(df, list(trees.values()), label)
    )
    return create_small_dataframe(
        df.sparkSession,
        (rule for entry in trees_with_counts for rule in iter_rules(*entry)),
        "tree_name string, node_path string, feature string, above double, at_most double,"
        " prediction double, row_count long, correct_count long",
    )


def feature_importance(
    df: DataFrame, trees: Mapping[str, Tree], label: str = "label"
) -> DataFrame:
    """Compute the weighted impurity decrease on `df` for each binary tree and feature."""

    def iter_importances(
        tree_name: str, tree: Tree, counts: Mapping[str, Counter]
    ) -> Iterator[tuple]:
        decreases_by_feature = defaultdict(list)
        for path, split in sorted(tree.splits.items()):
            decreases_by_feature[split.feature].append(
                _impurity_decrease(counts[path + "L"], counts[path + "R"])
            )
        total = sum(map(sum, decreases_by_feature.values()))
        for feature, decreases in decreases_by_feature.items():
            yield tree_name, feature, len(decreases), sum(decreases), (
                sum(decreases) / total if total else None
            )

    trees_with_counts = zip(
        trees, trees.values(), count_classes_per_node(df, list(trees.values()), label)
    )
    return create_small_dataframe(
        df.sparkSession,
        (
            importance
            for entry in trees_with_counts
            for importance in iter_importances(*entry)
        ),
        "tree_name string, feature string, splits long, decrease double, importance double",
    )


def _attack_rate(counts: Counter | None) -> float | None:
    return counts[1.0] / counts.total() if counts else None


def _impurity_decrease(left: Counter, right: Counter) -> float:
    """Compute a split's weighted Gini impurity decrease, avoiding floating-point cancellation."""
    if not left or not right:
        return 0.0
    imbalance = left[1.0] * right[0.0] - left[0.0] * right[1.0]
    return (
        2
        * imbalance**2
        / (left.total() * right.total() * (left.total() + right.total()))
    )
