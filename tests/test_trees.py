from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowtally.frames import create_small_dataframe
from flowtally.functions.sampling import in_training
from flowtally.models import tree as tree_module
from flowtally.models import tree_family
from flowtally.models.holdout import Tally
from flowtally.models.single_tree import fit_tree
from flowtally.models.tree import (
    Split,
    Tree,
    TreeParams,
    load_tree,
    load_trees,
    trees_to_df,
)
from flowtally.models.tree_family import fit_trees
from flowtally.models.tree_groups import fit_tree_per_group
from flowtally.models.tree_inspection import count_classes_per_node
from flowtally.operators.blocks import Blocks
from tests.support import counted_jobs, collect_rows

INPUTS = ["a", "b", "c"]
SMALL_TREE = Tree(
    {"T": Split("a", 2.0), "TR": Split("b", -0.5)}, {"TL": 0.0, "TRL": 1.0, "TRR": 0.0}
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.integers(-10, 15, (4000, 3)) / 4, columns=INPUTS)
    pdf["wide"] = rng.lognormal(0, 5, len(pdf))
    true_labels = (pdf.a + pdf.b > 1).astype(int) + (pdf.c > 2)
    noisy_labels = np.where(
        rng.random(len(pdf)) < 0.2, rng.integers(0, 3, len(pdf)), true_labels
    )
    pdf["label"] = np.array(["x", "y", "z"])[noisy_labels]
    pdf["site"] = np.maximum(pdf.index % 6, 2)
    return spark.createDataFrame(pdf.reset_index(names="id")).cache()


def test_fit_trees_matches_mllib(rows):
    train_filters = [in_training("id", seed) for seed in (1, 2)]
    params = TreeParams(depth=3)
    for train_filter, fit in zip(
        train_filters, fit_trees(rows, INPUTS, train_filters, limits=params)
    ):
        assert fit.model == fit_tree(rows.where(train_filter), INPUTS, limits=params)


def test_train_and_test_metrics_match_row_level_scoring(rows):
    train_filter = F.when(F.col("site") != 5, in_training("id", 1))
    ((tree, train_metrics, test_metrics),) = fit_trees(
        rows, [*INPUTS, "wide"], [train_filter]
    )
    is_correct = tree.prediction("string") == F.col("label")
    metrics_df = rows.groupBy(train_filter).agg(
        F.count("*"), F.count(is_correct), F.count_if(is_correct)
    )
    expected = {is_train: Tally(*counts) for is_train, *counts in metrics_df.collect()}
    assert (train_metrics, test_metrics) == (expected[True], expected[False])


def test_tree_depends_only_on_its_own_training_rows(rows, settings, monkeypatch):
    features = [*INPUTS, "wide"]
    train_filter = in_training("id", 1)
    (standalone_fit,) = fit_trees(
        rows.where(train_filter).coalesce(1), features, [F.lit(True)]
    )
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    monkeypatch.setattr(tree_family, "ROWS_PER_COUNT", 500)
    monkeypatch.setattr(tree_family, "COLLECTED_CELLS", 0)
    _, batched_fit = fit_trees(
        rows.repartition(5), features, [in_training("id", 9), train_filter]
    )
    assert batched_fit.model == standalone_fit.model


def test_cache_eviction_before_each_pass_does_not_change_results(
    spark, rows, monkeypatch
):
    shuffled_df = rows.repartition(3)
    train_filters = [in_training("id", 1)]
    expected = fit_trees(shuffled_df, INPUTS, train_filters, limits=TreeParams(depth=2))
    original_flat_map = Blocks.flat_map
    jsc = spark.sparkContext._jsc

    def evict_then_flat_map(*args):
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return original_flat_map(*args)

    monkeypatch.setattr(Blocks, "flat_map", evict_then_flat_map)
    assert (
        fit_trees(shuffled_df, INPUTS, train_filters, limits=TreeParams(depth=2))
        == expected
    )


def test_per_group_trees_match_fitting_each_group_separately(rows):
    params = TreeParams(depth=3, bins=8)
    nullable_site_df = rows.withColumn("site", F.nullif("site", F.lit(5)))
    nodes = fit_tree_per_group(
        nullable_site_df, INPUTS, "site", limits=params
    ).collect()
    expected = fit_trees(
        rows, INPUTS, [F.col("site") == s for s in range(2, 6)], limits=params
    )
    for site, (tree, _, _) in zip((2, 3, 4, None), expected):
        site_nodes = {node.node_path: node for node in nodes if node.site == site}
        assert {
            path: (n.feature, n.threshold)
            for path, n in site_nodes.items()
            if n.feature
        } == tree.splits
        assert {
            path: n.prediction for path, n in site_nodes.items() if not n.feature
        } == tree.predictions
        assert {path: n.counts for path, n in site_nodes.items()} == tree.counts


def test_job_count_does_not_scale_with_group_count(spark):
    def fit_and_count_jobs(num_groups):
        site = F.when(F.col("id") >= 4 * num_groups, -1).otherwise(
            F.floor(F.col("id") / 4)
        )
        df = spark.range(6 * num_groups).select(
            site.alias("site"), (F.col("id") % 4).alias("a")
        )
        df = df.withColumn("label", F.col("a") > F.pmod("site", F.lit(3)))
        with counted_jobs(spark) as jobs:
            nodes_df = fit_tree_per_group(df, ["a"], "site", limits=TreeParams(depth=1))
            root_thresholds = dict(
                collect_rows(
                    nodes_df.where("node_path = 'T'").select("site", "threshold")
                )
            )
        assert root_thresholds == {
            site: site % 3 + 0.5 for site in range(-1, num_groups)
        }
        return len(jobs)

    assert fit_and_count_jobs(3000) <= fit_and_count_jobs(3) + 3


@pytest.mark.parametrize(
    "offset, step", [(54_530, 1), (1e9, 1), (-1e15, 1), (1.0, 2.0**-52)]
)
def test_splits_closely_spaced_feature_values(spark, offset, step):
    step_index = F.col("id") % 20
    value = F.when(F.col("id") < 40, F.col("id") * 1e17).otherwise(
        offset + step_index * step
    )
    label = step_index.between(7, 12) & (F.col("id") >= 40)
    df = spark.range(6000).select("id", value.alias("a"), label.alias("label"))
    (fit,) = fit_trees(df, ["a"], [in_training("id", 1)])
    assert fit.test.accuracy == 1


def test_shifting_a_feature_leaves_the_accuracy_unchanged(rows):
    shifted_df = rows.withColumn("a", F.col("a") + 1e9)
    baseline_fit, shifted_fit = (
        fit_trees(df, INPUTS, [in_training("id", 1)])[0] for df in (rows, shifted_df)
    )
    assert (shifted_fit.train, shifted_fit.test) == (
        baseline_fit.train,
        baseline_fit.test,
    )


def test_supports_high_cardinality_labels(spark):
    is_rare = F.col("id") < 10_001
    label = F.when(is_rare, F.concat(F.lit("rare"), "id")).otherwise(
        F.concat(F.lit("c"), F.col("id") % 4)
    )
    df = spark.range(30_000).select(
        F.when(is_rare, 4).otherwise(F.col("id") % 4).alias("a"), label.alias("label")
    )
    ((tree, train_metrics, _),) = fit_trees(df, ["a"], [F.lit(True)])
    assert len(tree.counts["T"]) == 10_005 and train_metrics.correct == 20_000


def test_enforces_bin_limits_and_feature_subsets(rows):
    params = TreeParams(depth=6, bins=4)
    (fit,) = fit_trees(
        rows, INPUTS, [F.lit(True)], feature_subsets=[{"b"}], limits=params
    )
    assert {split.feature for split in fit.model.splits.values()} == {"b"}
    assert len(set(fit.model.splits.values())) <= 3
    with pytest.raises(ValueError):
        TreeParams(bins=1000)


def test_empty_and_single_class_training_sets(rows):
    empty_fit, single_class_fit = fit_trees(
        rows, INPUTS, [F.lit(False), F.col("label") == "x"]
    )
    assert empty_fit.model.predictions == {"T": None} and empty_fit.test == Tally(
        4000, 4000, 0
    )
    assert single_class_fit.model.predictions == {"T": "x"}
    assert (single_class_fit.train.accuracy, single_class_fit.test.accuracy) == (1, 0)
    assert fit_tree(rows.where("label = 'x'"), INPUTS) == single_class_fit.model


@pytest.mark.parametrize("inlined", [63, 0], ids=["conditions", "arrays"])
def test_value_at_threshold_routes_to_left_child(spark, monkeypatch, inlined):
    monkeypatch.setattr(tree_module, "MAX_INLINED_SPLITS", inlined)
    df = create_small_dataframe(
        spark, [(2, 9.0), (3, -0.5), (3, 0.0)], "a long, b double"
    )
    predictions_df = df.select(SMALL_TREE.leaf_number(), SMALL_TREE.prediction())
    assert collect_rows(predictions_df) == [(0, 0), (1, 1), (2, 0)]


@pytest.mark.parametrize("depth", [tree_module.MAX_INLINED_DEPTH, 125, 1500])
def test_counts_classes_per_node_for_trees_of_mixed_depth(spark, depth):
    paths = ["T" + "R" * level for level in range(depth + 1)]
    splits = {path: Split("a", float(level)) for level, path in enumerate(paths[:-1])}
    deep_tree = Tree(splits, {paths[-1]: 1.0, **{path + "L": 0.0 for path in splits}})
    values = [(3, 0.0, "x"), (10**6, -1.0, "y")]
    df = create_small_dataframe(spark, values, "a long, b double, label string")
    deep_counts, root_only_counts, small_counts = count_classes_per_node(
        df, [deep_tree, Tree({}, {"T": 0.0}), SMALL_TREE], "label"
    )
    assert deep_counts["TRRRL"] == small_counts["TRR"] == {"x": 1}
    assert deep_counts[paths[-1]] == small_counts["TRL"] == {"y": 1}
    assert root_only_counts == {"T": {"x": 1, "y": 1}}


def test_deep_tree_routing_matches_mllib(rows):
    tree = fit_tree(rows, [*INPUTS, "wide"], limits=TreeParams(depth=12))
    assert len(tree.splits) > tree_module.MAX_INLINED_SPLITS
    assert count_classes_per_node(rows, [tree], "label") == [tree.counts]
    assert tree.truncated(2) == fit_tree(
        rows, [*INPUTS, "wide"], limits=TreeParams(depth=2)
    )


def test_prunes_redundant_splits():
    counts = {"TL": Counter(x=1, y=1), "TRL": Counter(y=2), "TRR": Counter(x=1, y=2)}
    assert Tree.fitted(SMALL_TREE.splits, counts).predictions == {"TL": "x", "TR": "y"}


def test_describe_renders_tree_as_text():
    assert SMALL_TREE.describe().splitlines() == [
        "Decision tree of depth 2 with 5 nodes",
        "if a <= 2.0:",
        "    predict 0.0",
        "else:",
        "    if b <= -0.5:",
        "        predict 1.0",
        "    else:",
        "        predict 0.0",
    ]


def test_serialization_round_trips_and_rejects_incomplete_or_missing_trees(spark):
    nodes_df = trees_to_df(spark, {"small": SMALL_TREE})
    assert load_trees(nodes_df) == {"small": SMALL_TREE}
    with pytest.raises(ValueError, match="not whole at node TRR"):
        load_trees(nodes_df.where("node_path != 'TRR'"))
    with pytest.raises(ValueError, match="no tree named live"):
        load_tree(nodes_df, "live")
