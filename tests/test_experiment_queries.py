"""End-to-end experiment tests, checked against single-node models fitted on the full dataset."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from flowtally.plans import experiments, loading
from flowtally.schema import DECLARED_ROLES, FEATURES, POSITIONAL_ROLES
from tests import brute_force
from tests.support import to_pandas


@pytest.fixture(scope="module")
def coded(data_dir):
    typed = brute_force.run_sql_to_pandas(data_dir, loading.CSV_TYPED_LOAD_SQL).dropna(
        subset="attack"
    )
    return brute_force.with_label(brute_force.filter_finite_rows(typed, FEATURES))


def assert_split_70_30(report, row_count):
    assert (report.train_count + report.test_count == row_count).all()
    assert (abs(report.train_count - 0.7 * row_count) <= 2.5 * row_count**0.5).all()


def assert_ten_runs(report, first_seed, row_count, expected_accuracy, tolerance):
    assert sorted(zip(report.run, report.seed)) == [
        (n + 1, first_seed + n) for n in range(10)
    ]
    assert_split_70_30(report, row_count)
    assert report.train_count.nunique() > 5
    assert np.allclose(
        report[["train_accuracy", "test_accuracy"]], expected_accuracy, atol=tolerance
    )


def test_tree_experiment(spark, data_dir, coded):
    report = to_pandas(experiments.tree_experiment(spark, data_dir))
    assert_ten_runs(
        report, 221, len(coded), brute_force.tree_accuracy(coded, "attack"), 0.04
    )


def test_logistic_experiment_counts_unscorable_rows(spark, data_dir):
    labelled = brute_force.run_sql_to_pandas(data_dir, loading.CSV_LABELLED_LOAD_SQL)
    scorable = brute_force.filter_finite_rows(labelled, POSITIONAL_ROLES.numeric)
    report = to_pandas(experiments.logistic_experiment(spark, data_dir))
    assert len(scorable) < len(labelled) and (report.elapsed_seconds > 0).all()
    accuracy = brute_force.logistic_accuracy(scorable, POSITIONAL_ROLES)
    assert_ten_runs(report, 1, len(labelled), accuracy, 0.05)


def test_model_comparison(spark, data_dir, coded):
    comparison = to_pandas(experiments.model_comparison(spark, data_dir)).set_index(
        "model"
    )
    assert dict(comparison.average) == {
        "tree": pytest.approx(brute_force.tree_accuracy(coded, "attack"), abs=0.03),
        "logistic": pytest.approx(
            brute_force.logistic_accuracy(coded, DECLARED_ROLES), abs=0.03
        ),
    }
    assert (comparison.runs == 10).all() and (comparison.total_seconds > 0).all()
    assert comparison.average.between(comparison["min"], comparison["max"]).all()


def test_regularized_diagnostics(spark, data_dir):
    labels, inputs = brute_force.read_dense_vectors(data_dir, "binary")
    summary = to_pandas(experiments.regularized_diagnostics(spark, data_dir)).set_index(
        "family"
    )
    assert list(summary.index) == ["binomial", "multinomial"]
    assert_split_70_30(summary, len(labels))
    for family, row in summary.iterrows():
        min_objective, probs, _ = brute_force.fit_logistic(
            inputs, labels, 0.3, family == "multinomial"
        )
        assert (
            row.final_objective < row.initial_objective <= np.log(2)
            and row.nonzero_weights > 0
        )
        assert row.final_objective == pytest.approx(min_objective, abs=0.02)
        assert row.train_auc == pytest.approx(
            brute_force.auc(labels, probs[:, 1]), abs=0.03
        )
        assert row.test_error == pytest.approx(
            np.mean(probs.argmax(axis=1) != labels), abs=0.08
        )


def test_resumed_experiment(spark, data_dir):
    records = brute_force.read_valid_records(data_dir)
    report = to_pandas(experiments.experiment_resume(spark, data_dir)).sort_values(
        "run"
    )
    assert list(report.launch) == [1] * 4 + [2] * 6
    assert_ten_runs(report, 221, len(records), brute_force.tree_accuracy(records), 0.04)


def test_backtest_trains_only_on_records_before_cutoff(spark, data_dir):
    records = brute_force.read_valid_records(data_dir)
    results = experiments.weekly_retrain_backtest(spark, data_dir).collect()
    assert len({row[:2] for row in results}) == 6
    for row in results:
        cutoff = pd.Timestamp(row.cutoff)
        train = records[records.captured_at < cutoff]
        test = records[
            records.captured_at.between(cutoff, cutoff + timedelta(days=7), "left")
        ]
        assert (row.train_count, row.test_count) == (len(train), len(test))
        if row.model == "tree":
            expected = brute_force.tree_accuracy(train, tested=test)
        else:
            expected = brute_force.logistic_accuracy(train, DECLARED_ROLES, tested=test)
        assert row.test_accuracy == pytest.approx(expected, abs=0.03)


def test_learning_curve_at_full_size_matches_disagreement_table(spark, data_dir):
    curve = to_pandas(experiments.model_learning_curve(spark, data_dir)).set_index(
        "share"
    )
    outcomes = (
        to_pandas(experiments.model_disagreement(spark, data_dir))
        .set_index("attack")
        .sum()
    )
    assert set(curve.test_count) == {outcomes.sum()}
    assert_split_70_30(curve.loc[1.0], len(brute_force.read_valid_records(data_dir)))
    for model, group in curve.groupby("model"):
        assert np.allclose(
            group.train_count / group.train_count[1.0], group.index, atol=0.02
        )
        correct_count = outcomes.both_right + outcomes[f"only_{model}_right"]
        assert (
            group.test_accuracy[0.01]
            < group.test_accuracy[1.0]
            == correct_count / outcomes.sum()
        )
