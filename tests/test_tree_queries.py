"""Compare decision tree queries with greedy reference trees that evaluate every threshold."""

import numpy as np
import pytest

from flowtally.plans import trees
from flowtally.schema import FEATURES
from tests import brute_force
from tests.support import to_pandas


@pytest.fixture(scope="module")
def records(data_dir):
    return brute_force.read_valid_records(data_dir)


@pytest.fixture(scope="module")
def exact_accuracy(records):
    return brute_force.tree_accuracy(records)


def filter_records_at_node(records, nodes, path):
    for prefix_len in range(1, len(path)):
        node = nodes.loc[path[:prefix_len]]
        records = records[
            (records[node.feature] <= node.threshold) == (path[prefix_len] == "L")
        ]
    return records


def test_tree_structure_reports_correct_node_statistics(
    spark, data_dir, records, exact_accuracy
):
    nodes = to_pandas(trees.tree_structure(spark, data_dir)).set_index("node_path")
    correct_count = 0
    for path, node in nodes.iterrows():
        labels = filter_records_at_node(records, nodes, path).label
        assert (node.row_count, node.attack_count) == (len(labels), labels.sum())
        assert node.impurity == pytest.approx(2 * labels.mean() * (1 - labels.mean()))
        assert node.prediction == (labels.mean() > 0.5)
        assert len(path) <= 6 and (node.feature is None) == (
            path + "R" not in nodes.index
        )
        correct_count += 0 if node.feature else (labels == node.prediction).sum()
    assert correct_count / len(records) == pytest.approx(exact_accuracy, abs=0.02)


def test_holdout_probability_matches_leaf_training_attack_rate(
    spark, data_dir, records, exact_accuracy
):
    scored = to_pandas(trees.tree_holdout_predictions(spark, data_dir))
    train = scored[scored.side == "train"]
    test = scored[scored.side == "test"]
    assert sorted(scored.record_id) == sorted(records.record_id)
    assert len(train) == pytest.approx(
        0.7 * len(records), abs=2.5 * len(records) ** 0.5
    )
    assert np.allclose(
        scored.probability, scored.leaf.map(train.groupby("leaf").label.mean())
    )
    assert (scored.prediction == (scored.probability > 0.5)).all()
    assert (test.prediction == test.label).mean() == pytest.approx(
        exact_accuracy, abs=0.04
    )


def test_confusion_matrix_counts_all_labelled_records(spark, data_dir, records):
    labelled = records.dropna(subset="attack")
    expected_accuracy = brute_force.tree_accuracy(labelled, "attack")
    confusion = to_pandas(trees.tree_multiclass_confusion(spark, data_dir))
    assert dict(confusion.groupby("actual")["count"].sum()) == dict(
        labelled.attack.value_counts()
    )
    assert set(confusion.predicted) <= set(confusion[confusion.side == "train"].actual)
    for _, split in confusion.groupby("side"):
        accuracy = np.average(split.actual == split.predicted, weights=split["count"])
        assert accuracy == pytest.approx(expected_accuracy, abs=0.05)


def test_top_splits_are_near_optimal(spark, data_dir, records):
    top_splits = to_pandas(trees.tree_top_split_stability(spark, data_dir))
    assert set(top_splits.run) == set(range(1, 11))
    agreement_counts = top_splits.groupby(["node_path", "feature"]).run.transform(
        "size"
    )
    assert (top_splits.runs_agreeing == agreement_counts).all()
    for _, nodes in top_splits.set_index("node_path").groupby("run"):
        for path, node in nodes.iterrows():
            node_records = filter_records_at_node(records, nodes, path)
            one_hot_labels = brute_force.one_hot_encode(node_records.label)
            left_mask = (node_records[node.feature] <= node.threshold).to_numpy(float)
            _, (gain,) = brute_force.gini_gains(left_mask, one_hot_labels)
            best_gain, _, _ = brute_force.find_best_split(
                node_records[list(FEATURES)].to_numpy(float), one_hot_labels
            )
            assert (best_gain - gain) * len(node_records) / len(records) < 0.03


def test_depth_sweep(spark, data_dir, records):
    sweep = (
        to_pandas(trees.tree_depth_sweep(spark, data_dir))
        .set_index("max_depth")
        .sort_index()
    )
    assert list(sweep.index) == list(range(1, 11))
    assert (
        sweep.train_accuracy.is_monotonic_increasing
        and (sweep.leaves <= 2**sweep.index).all()
    )
    assert list(sweep.index[sweep.best]) == [sweep.test_accuracy.idxmax()]
    for depth in range(1, 6):
        expected_accuracy = brute_force.tree_accuracy(records, depth=depth)
        assert sweep.test_accuracy[depth] == pytest.approx(expected_accuracy, abs=0.04)


def test_feature_subsets(spark, data_dir, records):
    subsets = {
        "all": FEATURES,
        "top_three": trees.LEADING_FEATURES,
        "the_rest": [name for name in FEATURES if name not in trees.LEADING_FEATURES],
    }
    results = {
        name: metrics
        for name, *metrics in trees.tree_feature_subsets(spark, data_dir).collect()
    }
    assert results.keys() == subsets.keys()
    for name, features in subsets.items():
        expected_accuracy = pytest.approx(
            brute_force.tree_accuracy(records, features=features), abs=0.05
        )
        assert results[name] == [len(features), expected_accuracy, expected_accuracy]


def test_tree_per_service(spark, data_dir, records):
    summary = to_pandas(trees.tree_per_service(spark, data_dir)).set_index("service")
    assert sorted(summary.index) == sorted(records.service.unique())
    for service, group in records.groupby("service"):
        tree = summary.loc[service]
        assert (tree.row_count, tree.attack_count) == (len(group), group.label.sum())
        assert 1 <= tree.leaves <= 32 and (tree.root_feature is None) == (
            tree.leaves == 1
        )
        assert tree.train_accuracy >= group.label.value_counts(normalize=True).max()
        if len(group) >= 1000:
            assert tree.train_accuracy == pytest.approx(
                brute_force.tree_accuracy(group), abs=0.03
            )
