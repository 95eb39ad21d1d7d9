"""Decision tree training and evaluation studies on connection records.

All functions expect finite features, a `record_id` split key and, unless they specify another
class column, a binary `label`; see `prepare.prepare_labelled_records`.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.frames import create_small_dataframe
from flowtally.functions.sampling import in_training, side
from flowtally.functions.text import WHITE_SPACE
from flowtally.jobs.runs import RUNS_PER_FAMILY
from flowtally.models.single_tree import fit_tree
from flowtally.models.tree import ROOT, TreeParams, trees_to_df
from flowtally.models.tree_family import fit_trees
from flowtally.models.tree_groups import fit_tree_per_group
from flowtally.models.tree_inspection import (
    score_rows,
    describe_tree,
    count_classes_per_node,
)
from flowtally.operators.splits import split
from flowtally.schema import FEATURES
from flowtally.sinks.reports import OutputFolder, write_report
from flowtally.storage import materialize

TOP_NODES = (ROOT, ROOT + "L", ROOT + "R")


def train_tree(
    records: DataFrame, output: OutputFolder, name: str = "live"
) -> DataFrame:
    """Fit on all records, write the `model` and its text dump `tree`, and return its nodes."""
    tree = fit_tree(records, FEATURES)
    output.table("model", trees_to_df(output.spark, {name: tree}).coalesce(1))
    output.text("tree", tree.describe())
    return describe_tree(output.spark, tree)


def holdout_predictions(records: DataFrame, seed: int) -> DataFrame:
    """Fit on one training split and return each record's `side`, `leaf` and prediction."""
    train_df, _ = split(records, "record_id", seed)
    with_split_df = records.withColumn("side", side("record_id", seed))
    scored_df = score_rows(
        with_split_df, fit_tree(train_df, FEATURES), ["record_id", "side", "label"]
    )
    return scored_df.withColumnRenamed("node_path", "leaf")


def class_confusion(records: DataFrame, label_col: str, seed: int) -> DataFrame:
    """Fit on raw class labels and return confusion matrix counts for the training and test sets."""
    labelled_df = records.where(F.col(label_col).isNotNull())
    (fit,) = fit_trees(
        labelled_df, FEATURES, [in_training("record_id", seed)], label_col
    )
    return labelled_df.groupBy(
        side("record_id", seed).alias("side"),
        F.col(label_col).alias("actual"),
        fit.model.prediction("string").alias("predicted"),
    ).count()


def top_split_stability(records: DataFrame, seeds: Mapping[int, int]) -> DataFrame:
    """Return the splits at each run's top three nodes and how many runs agree on each feature."""
    fits = fit_trees(
        records, FEATURES, [in_training("record_id", s) for s in seeds.values()]
    )
    top_splits = [
        (run, path, *tree.splits[path])
        for run, (tree, _, _) in zip(seeds, fits)
        for path in TOP_NODES
        if path in tree.splits
    ]
    run_counts = Counter((path, feature) for _, path, feature, _ in top_splits)
    return create_small_dataframe(
        records.sparkSession,
        (
            (run, path, feature, threshold, run_counts[path, feature])
            for run, path, feature, threshold in top_splits
        ),
        "run long, node_path string, feature string, threshold double, runs_agreeing long",
    )


def depth_sweep(records: DataFrame, max_depth: int, seed: int) -> DataFrame:
    """Return the leaf count and accuracies for every depth limit.

    `best` marks the shallowest depth with the highest test accuracy. A greedy tree's upper levels
    do not depend on the limit, so one full-depth fit and one scan of the test set cover all depths.
    """
    train_df, test_df = split(records, "record_id", seed)
    full_tree = fit_tree(train_df, FEATURES, limits=TreeParams(depth=max_depth))
    (test_counts,) = count_classes_per_node(test_df, [full_tree], "label")
    trees = {depth: full_tree.truncated(depth) for depth in range(1, max_depth + 1)}
    best_depth = max(trees, key=lambda depth: trees[depth].accuracy(test_counts))
    return create_small_dataframe(
        records.sparkSession,
        (
            (
                depth,
                len(tree.leaves),
                tree.accuracy(),
                tree.accuracy(test_counts),
                depth == best_depth,
            )
            for depth, tree in trees.items()
        ),
        "max_depth int, leaves int, train_accuracy double, test_accuracy double, best boolean",
    )


def compare_feature_subsets(
    records: DataFrame, subsets: Mapping[str, Collection[str]], seed: int
) -> DataFrame:
    """Fit one tree per named feature subset on the same split, and return their accuracies."""
    train_conditions = [in_training("record_id", seed)] * len(subsets)
    fits = fit_trees(
        records, FEATURES, train_conditions, feature_subsets=list(subsets.values())
    )
    return create_small_dataframe(
        records.sparkSession,
        (
            (name, len(subsets[name]), fit.train.accuracy, fit.test.accuracy)
            for name, fit in zip(subsets, fits)
        ),
        "subset string, feature_count int, train_accuracy double, test_accuracy double",
    )


def train_tree_per_group(
    records: DataFrame, group_col: str, output: OutputFolder
) -> DataFrame:
    """Fit a tree per `group_col` value, and write `trees` (named like 'service=12') and `summary`.

    Trees are fitted, written and summarised as DataFrames, so the number of groups is not limited.
    """
    nodes_df = materialize(fit_tree_per_group(records, FEATURES, group_col))
    tree_name = F.concat_ws(
        "=", F.lit(group_col), F.col(group_col).cast("string")
    ).alias("tree_name")
    output.table(
        "trees",
        nodes_df.select(tree_name, "node_path", "feature", "threshold", "prediction"),
    )
    normal_count, attack_count = (
        F.coalesce(F.col("counts")[label], F.lit(0)) for label in (0.0, 1.0)
    )
    correct_count = F.sum(F.col("counts")[F.col("prediction")])
    summary_df = nodes_df.groupBy(group_col).agg(
        F.max(normal_count + attack_count).alias("row_count"),
        F.max(attack_count).alias("attack_count"),
        F.count("prediction").cast("int").alias("leaves"),
        F.min_by("feature", "node_path").alias("root_feature"),
        (correct_count / F.max(normal_count + attack_count)).alias("train_accuracy"),
    )
    return output.table("summary", summary_df)


def evaluate_unseen_attack_types(records: DataFrame, output: OutputFolder) -> DataFrame:
    """Hold out each attack type in turn, fit a tree on the rest and measure its detection rate.

    The type (`kind`) is the lower-cased class, trimmed of whitespace and dots. Writes the rates to
    `detection`, and writes and returns the trees' `nodes`. Trees are written one batch at a time.
    """
    attack_type = F.btrim(F.lower("attack"), F.lit(WHITE_SPACE + "."))
    records = records.withColumn("kind", attack_type)
    attack_types_df = materialize(
        records.where(F.col("kind") != "normal").select("kind").distinct()
    )
    schema = (
        "kind string, node_path string, feature string, threshold double, train_count long,"
        " attack_count long, unseen_count long, detected_count long"
    )
    nodes_df = output.table("nodes", create_small_dataframe(output.spark, [], schema))
    for batch in batched(
        (name for (name,) in attack_types_df.toLocalIterator()), RUNS_PER_FAMILY
    ):
        batch_df = create_small_dataframe(
            output.spark, _fit_leave_one_out_nodes(records, batch), schema
        )
        nodes_df = output.table("nodes", batch_df.coalesce(1), append=True)
    detection_rate = (F.col("detected_count") / F.col("unseen_count")).alias(
        "detected_share"
    )
    roots_df = nodes_df.where(F.col("node_path") == ROOT)
    write_report(
        roots_df.select("kind", "unseen_count", detection_rate),
        output.path_of("detection"),
    )
    return nodes_df


def _fit_leave_one_out_nodes(
    records: DataFrame, attack_types: Sequence[str]
) -> Iterator[tuple]:
    fits = fit_trees(
        records,
        FEATURES,
        [~F.col("kind").eqNullSafe(attack_type) for attack_type in attack_types],
    )
    trees = [fit.model for fit in fits]
    counts_per_tree = count_classes_per_node(
        records.where(F.col("kind").isin(*attack_types)), trees, "kind"
    )
    for attack_type, tree, node_counts in zip(attack_types, trees, counts_per_tree):
        attack_leaves = [leaf for leaf in tree.leaves if tree.predictions[leaf] == 1]
        for path in tree.nodes if tree.row_count else ():
            detected_count = sum(
                node_counts[leaf][attack_type]
                for leaf in attack_leaves
                if leaf.startswith(path)
            )
            train_counts = tree.counts[path].total(), tree.counts[path][1.0]
            split_rule = tree.splits.get(path, (None, None))
            yield attack_type, path, *split_rule, *train_counts, node_counts[path][
                attack_type
            ], detected_count
