"""Fit one Gini decision tree per group, for any number of groups.

Thresholds and splits are DataFrames joined to the input, so all groups share one pass per level
and nothing is collected to the driver. Input rows are only counted, never collected per group, so
a skewed group holding a third of all rows needs no special handling.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.numbers import array_of
from flowtally.models.tree import ROOT, Split, Tree, TreeParams
from flowtally.models.tree_splits import NO_FEATURE, best_splits, splits_schema
from flowtally.operators.ranking import with_running_sums
from flowtally.storage import materialize

# Nodes are numbered as in a heap: the root is 1, and the children of n are 2n and 2n + 1.
_BITS_TO_PATH = str.maketrans("01", "LR")


def fit_tree_per_group(
    df: DataFrame,
    features: Sequence[str],
    group_col: str,
    label: str = "label",
    limits: TreeParams = TreeParams(),
) -> DataFrame:
    """Fit a tree for each value of `group_col`, including null, and return one row per node.

    The output has `group_col`, `node_path`, `feature` and `threshold` (internal nodes),
    `prediction` (leaves), and `counts`, a map of the node's training row counts by class. Input
    rows must have finite features and a non-null label.
    """
    dtypes = dict(df.dtypes)
    key_ddl = f"key struct<value: {dtypes[group_col]}>"
    keyed_df = df.select(
        F.struct(F.col(group_col).alias("value")).alias("key"),
        F.col(label).alias("class"),
        array_of(features).alias("values"),
    )
    thresholds_df = materialize(_thresholds(keyed_df, limits.bins))
    bins = F.zip_with(
        "values",
        "cuts",
        lambda value, cuts: F.size(F.filter(cuts, lambda c: c < value)),
    )
    binned_df = materialize(
        keyed_df.join(thresholds_df, "key").select("key", "class", bins.alias("bins"))
    )

    def find_group_splits(counts: pa.Table) -> pa.Table:
        splits = best_splits(counts)
        return splits.add_column(0, "key", counts["key"].take([0] * len(splits)))

    splits_df = None
    for level in range(limits.depth):
        level_splits_df = materialize(
            _route_to_level(binned_df, splits_df, level)
            .select(
                "key", "node", "class", F.posexplode("bins").alias("feature", "bin")
            )
            .groupBy("key", "node", "feature", "class", "bin")
            .agg(F.count("*").alias("rows"))
            .groupBy("key")
            .applyInArrow(
                find_group_splits, f"{key_ddl}, {splits_schema(dtypes[label])}"
            )
        )
        splits_df = level_splits_df.union(splits_df) if level else level_splits_df

    schema = (
        f"{key_ddl}, node_path string, feature string, threshold double,"
        f" prediction {dtypes[label]}, counts map<{dtypes[label]}, long>"
    )
    return (
        splits_df.join(thresholds_df, "key")
        .withColumn("threshold", F.expr("get(get(cuts, int(feature)), int(bin))"))
        .drop("cuts")
        .groupBy("key")
        .applyInArrow(lambda group_splits: _nodes(group_splits, features), schema)
        .select(F.col("key.value").alias(group_col), "*")
        .drop("key")
    )


def _thresholds(keyed_df: DataFrame, max_bins: int) -> DataFrame:
    """Compute each feature's `cuts` per `key`: midpoints forming roughly equal-frequency bins."""
    group_sizes_df = materialize(
        keyed_df.groupBy("key").agg(F.count("*").alias("size"))
    )
    value_counts_df = (
        keyed_df.select("key", F.posexplode("values").alias("feature", "value"))
        .groupBy("key", "feature", "value")
        .count()
        .join(group_sizes_df, "key")
    )
    # Cap each weight at one full bin so a dominant value cannot use up other values' thresholds.
    weight = F.least(F.col("count") * max_bins, F.col("size"))
    ranked_df = with_running_sums(
        value_counts_df,
        ["key", "feature"],
        [F.col("value")],
        {"rank": F.lit(1), "filled": weight},
    )
    weighted_bin = F.floor(
        (F.col("filled") - weight / 2) / F.col("filled_total") * max_bins
    )
    bin_id = F.when(F.col("rank_total") <= max_bins, F.col("rank")).otherwise(
        weighted_bin
    )
    next_low = F.lead("low").over(Window.partitionBy("key", "feature").orderBy("low"))
    midpoint = F.col("high") / 2 + F.col("above") / 2
    cut = F.when(midpoint == F.col("above"), F.col("high")).otherwise(midpoint)
    return (
        ranked_df.groupBy("key", "feature", bin_id)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumn("above", next_low)
        .groupBy("key", "feature")
        .agg(F.sort_array(F.collect_list(cut)).alias("cuts"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("feature", "cuts")))["cuts"].alias(
                "cuts"
            )
        )
    )


def _route_to_level(
    binned_df: DataFrame, splits_df: DataFrame | None, level: int
) -> DataFrame:
    """Apply the existing splits and return the rows that reach `level`, with their `node`."""
    if level == 0:
        return binned_df.withColumn("node", F.lit(1).cast("long"))
    map_entry = F.struct(
        "node", F.struct(F.col("feature").cast("int").alias("feature"), "bin")
    )
    split_maps_df = materialize(
        splits_df.where(F.col("feature") != NO_FEATURE)
        .groupBy("key")
        .agg(F.map_from_entries(F.collect_set(map_entry)).alias("splits"))
    )

    def route_to_child(node: Column, _: Column) -> Column:
        split = F.try_element_at("splits", node)
        return 2 * node + (F.get("bins", split["feature"]) > split["bin"]).cast("long")

    node = F.aggregate(
        F.array_repeat(F.lit(0), level), F.lit(1).cast("long"), route_to_child
    )
    return (
        binned_df.join(split_maps_df, "key")
        .withColumn("node", node)
        .where(F.col("node").isNotNull())
    )


def _nodes(group_splits: pa.Table, features: Sequence[str]) -> pa.Table:
    """Build the node rows of one group's tree, pruning redundant splits."""
    splits, counts = {}, defaultdict(Counter)
    for split_row in group_splits.to_pylist():
        path, class_label = (
            ROOT + f"{split_row['node']:b}"[1:].translate(_BITS_TO_PATH),
            split_row["class"],
        )
        counts[path][class_label] = split_row["left"] + split_row["right"]
        if split_row["feature"] != NO_FEATURE:
            splits[path] = Split(features[split_row["feature"]], split_row["threshold"])
            counts[path + "L"][class_label], counts[path + "R"][class_label] = (
                split_row["left"],
                split_row["right"],
            )
    tree = Tree.fitted(
        splits,
        {
            path: class_counts
            for path, class_counts in counts.items()
            if path not in splits
        },
    )
    feature_names, thresholds = zip(
        *(tree.splits.get(path, (None, None)) for path in tree.nodes)
    )
    count_entries = [list(tree.counts[path].items()) for path in tree.nodes]
    class_type = group_splits["class"].type
    return pa.table(
        {
            "key": group_splits["key"].take([0] * len(tree.nodes)),
            "node_path": tree.nodes,
            "feature": pa.array(feature_names, pa.string()),
            "threshold": pa.array(thresholds, pa.float64()),
            "prediction": pa.array(map(tree.predictions.get, tree.nodes), class_type),
            "counts": pa.array(count_entries, pa.map_(class_type, pa.int64())),
        }
    )
