"""Tests for training from stored vectors and files, model promotion, and related studies."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowtally import cli
from flowtally.jobs.file_scoring import train_on_files
from flowtally.jobs.prepare import prepare_labelled_records
from flowtally.jobs.promotion import TreeRegistry, retrain_and_promote
from flowtally.models.tree import Tree
from flowtally.plans import features, logistic, trees
from flowtally.schema import (
    CATEGORICAL_FEATURES,
    DECLARED_ROLES,
    FEATURES,
    NUMERIC_FEATURES,
)
from flowtally.sources.tables import read_table
from tests import brute_force
from tests.support import read_pandas, to_pandas, write_lines

CUTOFF = "2025-03-22"


def test_models_trained_on_stored_vectors_match_reference_accuracy(spark, data_dir):
    result = to_pandas(features.stored_vector_training(spark, data_dir))
    all_records = read_pandas(data_dir, "connection_records")
    one_hot_size = (
        all_records[all_records.captured_at < CUTOFF][list(CATEGORICAL_FEATURES)]
        .nunique()
        .sum()
        + 3
    )
    for model, numeric_cols, vector_size in (
        ("tree", FEATURES, 41),
        ("logistic", NUMERIC_FEATURES, 38 + one_hot_size),
    ):
        records = brute_force.read_valid_records(data_dir, numeric_cols).sort_values(
            "record_id"
        )
        scored = result[result.model == model].sort_values("record_id")
        is_train = records.captured_at < CUTOFF
        nonzeros = (
            (records[list(numeric_cols)] != 0).sum(axis=1)
            + len(FEATURES)
            - len(numeric_cols)
        )
        assert scored.nonzeros.tolist() == nonzeros.tolist() and set(
            scored["size"]
        ) == {vector_size}
        assert (scored.side == "train").tolist() == is_train.tolist()
        if model == "tree":
            expected_accuracy = brute_force.tree_accuracy(records[is_train])
        else:
            expected_accuracy = brute_force.logistic_accuracy(
                records[is_train], DECLARED_ROLES
            )
        assert (scored.prediction == scored.label)[
            scored.side == "train"
        ].mean() == pytest.approx(expected_accuracy, abs=0.02)


def test_better_tree_is_promoted_and_truncated_marker_is_ignored(
    spark, small_data_dir, tmp_path
):
    registry = TreeRegistry(spark, tmp_path, "live")
    registry.switch_to(registry.add(Tree({}, {"T": 0.0})))
    # Simulate a partially written promotion marker.
    (tmp_path / "switches" / "2").write_text('{"vers')
    assert registry.in_use() == 1
    records = prepare_labelled_records(
        read_table(spark, small_data_dir, "connection_records")
    )
    nodes = retrain_and_promote(records, F.col("captured_at") < CUTOFF, registry)
    old, new = nodes.where("node_path = 'T'").orderBy("version").collect()
    assert old.correct_count < new.correct_count and old.test_count == new.test_count
    assert (old.in_use, new.in_use, registry.in_use()) == (False, True, 2)


def test_saved_model_scores_unlabelled_files(spark, tmp_path, output):
    def make_line(service, *trailing_fields):
        return ",".join(["0", "tcp", service, "SF", *["1"] * 37, *trailing_fields])

    (input_dir := tmp_path / "files").mkdir()
    web = [make_line("web", "normal")] * 3 + [make_line("web", "probe")]
    mail = [make_line("mail", "probe")]
    write_lines(input_dir / "labelled.csv", web + mail)
    write_lines(input_dir / "odd.csv", ["1,2"])
    unlabelled_path = write_lines(
        input_dir / "new.csv",
        [make_line("web"), "", "x" + make_line("web"), make_line("mail")],
    )
    cli.main(["train-on-files", str(input_dir), str(tmp_path / "trained")])
    cli.main(
        [
            "score-files",
            str(tmp_path / "trained" / "model"),
            unlabelled_path,
            str(tmp_path / "scored"),
        ]
    )
    scored = pd.read_parquet(tmp_path / "scored" / "predictions").sort_values("line_id")
    assert scored.line_id.tolist() == [1, 3, 4]
    assert scored.probability.tolist() == pytest.approx(
        [0.25, np.nan, 1], abs=0.001, nan_ok=True
    )
    assert pd.read_parquet(tmp_path / "trained" / "refused_files").width.tolist() == [2]
    with pytest.raises(ValueError, match="no usable labelled line"):
        train_on_files(unlabelled_path, output)


def test_leaf_features_reduce_training_loss(spark, data_dir):
    runs = to_pandas(logistic.feature_interaction_study(spark, data_dir)).pivot(
        index="run", columns="model"
    )
    records = brute_force.read_valid_records(data_dir)
    assert len(runs) == 10 and (runs.train_count + runs.test_count == len(records)).all(
        axis=None
    )
    assert (runs.train_loss.with_leaves < runs.train_loss.plain).all()
    expected_accuracy = brute_force.logistic_accuracy(records, DECLARED_ROLES)
    assert runs.test_accuracy.plain.tolist() == pytest.approx(
        [expected_accuracy] * 10, abs=0.025
    )


def test_held_out_attack_type_is_excluded_from_tree_training(spark, data_dir):
    nodes = to_pandas(trees.unseen_attack_detection(spark, data_dir))
    records = brute_force.read_valid_records(data_dir)
    attack_types = records.attack.str.lower().str.replace(
        r"^[\s.]+|[\s.]+$", "", regex=True
    )
    assert set(nodes.kind) == set(attack_types.dropna()) - {"normal"}
    for attack_type, tree_nodes in nodes.groupby("kind"):
        node_masks = {"T": np.ones(len(records), bool)}
        is_unseen = attack_types == attack_type
        detected_count = 0
        for node in tree_nodes.sort_values("node_path").itertuples():
            in_node = node_masks[node.node_path]
            train_labels = records.label[in_node & ~is_unseen]
            assert (node.train_count, node.attack_count) == (
                len(train_labels),
                train_labels.sum(),
            )
            assert node.unseen_count == (in_node & is_unseen).sum()
            if pd.isna(node.feature):
                detected_count += node.unseen_count * (train_labels.mean() > 0.5)
            else:
                is_left = records[node.feature] <= node.threshold
                node_masks |= {
                    node.node_path + "L": in_node & is_left,
                    node.node_path + "R": in_node & ~is_left,
                }
        assert tree_nodes.detected_count.max() == detected_count
