"""Logistic regression query tests, checked against optima from a single-node reference solver."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtally.jobs.prepare import prepare_labelled_records
from flowtally.models.logistic import logistic_trainer
from flowtally.models.logistic_family import FitRequest
from flowtally.models.newton import Penalty
from flowtally.plans import logistic, streams
from flowtally.schema import CATEGORICAL_FEATURES, DECLARED_ROLES, NUMERIC_FEATURES
from flowtally.sources.tables import read_table
from tests import brute_force
from tests.support import to_pandas


@pytest.fixture(scope="module")
def records(data_dir):
    return brute_force.read_valid_records(data_dir, NUMERIC_FEATURES).set_index(
        "record_id"
    )


@pytest.fixture(scope="module")
def binary(data_dir):
    return brute_force.read_dense_vectors(data_dir, "binary")


@pytest.fixture(scope="module")
def multiclass(data_dir):
    return brute_force.read_dense_vectors(data_dir, "multiclass")


@pytest.fixture(scope="module")
def binary_optimum(binary):
    labels, inputs = binary
    return brute_force.fit_logistic(inputs, labels, 0.3)


def entropy(labels):
    class_priors = labels.value_counts(normalize=True)
    return -(class_priors * np.log(class_priors)).sum()


def assert_near_optimal(objective, labels, min_objective):
    assert (
        min_objective - 1e-9
        <= objective
        <= min_objective + 0.1 * (entropy(labels) - min_objective) + 1e-12
    )


def test_coefficients_minimize_log_loss(spark, data_dir, records):
    weights = (
        to_pandas(logistic.logistic_coefficients(spark, data_dir))
        .set_index("term")
        .weight
    )
    design_matrix = brute_force.build_design_matrix(records, DECLARED_ROLES)
    assert sorted(weights.index) == sorted(
        {"intercept", *design_matrix, *(f"{c}=*" for c in CATEGORICAL_FEATURES)}
    )
    assert np.isfinite(weights).all() and weights["num_outbound_cmds"] == 0
    margins = design_matrix @ weights[design_matrix.columns] + weights["intercept"]
    loss = brute_force.log_loss(margins, records.label)
    assert loss <= brute_force.fit_logistic(design_matrix, records.label)[0] + 0.001


def test_holdout_model_is_fitted_on_training_split(spark, data_dir, records):
    predictions = logistic.logistic_holdout_predictions(spark, data_dir)
    scored = to_pandas(predictions).set_index("record_id")
    assert sorted(scored.index) == sorted(records.index)
    assert (scored.prediction == (scored.probability > 0.5)).all()
    train = scored[scored.side == "train"]
    loss = -np.log(
        np.where(train.label == 1, train.probability, 1 - train.probability)
    ).mean()
    design_matrix = brute_force.build_design_matrix(
        records.loc[train.index], DECLARED_ROLES
    )
    assert loss == pytest.approx(
        brute_force.fit_logistic(design_matrix, train.label)[0], abs=0.001
    )


def test_regularized_fits_minimize_objective(spark, data_dir, records):
    df = prepare_labelled_records(
        read_table(spark, data_dir, "connection_records"), NUMERIC_FEATURES
    )
    design_matrix = brute_force.build_design_matrix(records, DECLARED_ROLES)
    strengths = (0.001, 0.1)
    with logistic_trainer(df, DECLARED_ROLES, [F.lit(True)]) as fit:
        fits = fit([FitRequest(0, Penalty(strength)) for strength in strengths])
    for strength, (model, _, _) in zip(strengths, fits):
        weights = np.array([model[term] for term in design_matrix])
        loss = brute_force.log_loss(
            design_matrix @ weights + model["intercept"], records.label
        )
        objective = loss + brute_force.elastic_net_penalty(
            weights * design_matrix.std(), strength
        )
        min_objective, _, expected_weights = brute_force.fit_logistic(
            design_matrix, records.label, strength
        )
        assert objective == pytest.approx(min_objective, abs=2e-6)
        assert np.count_nonzero(weights) == pytest.approx(
            np.count_nonzero(expected_weights[1:]), rel=0.05
        )


def test_penalty_tuning(spark, data_dir, records):
    results = logistic.logistic_penalty_tuning(spark, data_dir).collect()
    assert [row.strength for row in results] == list(logistic.TUNED_STRENGTHS)
    best_row = max(results, key=lambda row: (row.accuracy, row.strength))
    for row in results:
        expected_accuracy = brute_force.logistic_accuracy(
            records, DECLARED_ROLES, row.strength
        )
        assert row[1:] == (
            len(records),
            pytest.approx(expected_accuracy, abs=0.03),
            row is best_row,
        )


def test_elastic_net_coefficients(spark, data_dir, binary, binary_optimum):
    labels, inputs = binary
    coefficients = to_pandas(
        logistic.elastic_net_coefficients(spark, data_dir)
    ).set_index("feature")
    assert sorted(coefficients.index) == [-1, *inputs.columns]
    weights = coefficients.weight[inputs.columns]
    loss = brute_force.log_loss(inputs @ weights + coefficients.weight[-1], labels)
    objective = loss + brute_force.elastic_net_penalty(weights * inputs.std(), 0.3)
    assert_near_optimal(objective, labels, binary_optimum[0])


def test_loss_history_decreases_from_label_entropy(
    spark, data_dir, binary, binary_optimum
):
    history = to_pandas(logistic.elastic_net_loss_history(spark, data_dir))
    assert list(history.iteration) == list(range(len(history))) and len(history) <= 11
    assert history.loss[0] == pytest.approx(entropy(binary[0]))
    assert history.loss.is_monotonic_decreasing
    assert_near_optimal(history.loss.iloc[-1], binary[0], binary_optimum[0])


def test_regularization_path_is_optimal_at_each_strength(spark, data_dir, binary):
    labels, inputs = binary
    path = logistic.elastic_net_path(spark, data_dir).collect()
    assert [row.strength for row in path] == list(logistic.PATH_STRENGTHS)
    for row in path:
        reference_fit = brute_force.fit_logistic(
            inputs, labels, row.strength, steps=3000
        )
        min_objective, probs, weights = reference_fit
        accuracy = np.mean(probs.argmax(axis=1) == labels)
        assert row.objective == pytest.approx(min_objective, abs=1e-6)
        assert row.nonzero_weights == pytest.approx(
            np.count_nonzero(weights[1:]), rel=0.02
        )
        assert row.train_accuracy == pytest.approx(accuracy, abs=0.002)


def test_training_roc_matches_training_predictions(spark, data_dir, binary):
    scored = to_pandas(logistic.elastic_net_holdout_predictions(spark, data_dir))
    assert sorted(scored.line_id) == list(binary[0].index)
    assert (scored.prediction == (scored.score > 0.5)).all()
    train = scored[scored.side == "train"]
    curve = to_pandas(logistic.elastic_net_training_roc(spark, data_dir)).sort_values(
        "point"
    )
    auc = np.trapezoid(curve.tpr, curve.fpr)
    assert auc == pytest.approx(brute_force.auc(train.label, train.score)) and auc > 0.8


def test_multinomial_coefficients(spark, data_dir, multiclass):
    labels, inputs = multiclass
    coefficients = to_pandas(logistic.multinomial_coefficients(spark, data_dir))
    matrix = coefficients.pivot(index="feature", columns="class_index", values="weight")
    assert list(matrix.index) == [-1, *inputs.columns] and set(matrix.columns) == set(
        labels
    )
    intercepts = matrix.to_numpy()[0]
    weights = matrix.to_numpy()[1:]
    probs = brute_force.softmax(inputs.to_numpy() @ weights + intercepts)
    loss = -np.log((probs * brute_force.one_hot_encode(labels)).sum(axis=1)).mean()
    objective = loss + brute_force.elastic_net_penalty(
        weights * inputs.std().to_numpy()[:, None], 0.3
    )
    min_objective, _, _ = brute_force.fit_logistic(
        inputs, labels, 0.3, multinomial=True
    )
    assert_near_optimal(objective, labels, min_objective)


def test_multinomial_holdout_predictions(spark, data_dir, multiclass):
    labels, inputs = multiclass
    scored = to_pandas(logistic.multinomial_holdout_predictions(spark, data_dir))
    probs = scored.pivot(index="line_id", columns="class_index", values="probability")
    assert list(probs.index) == list(labels.index) and np.allclose(probs.sum(axis=1), 1)
    predicted = scored[scored.predicted].set_index("line_id").sort_index()
    assert list(predicted.class_index) == list(probs.idxmax(axis=1))
    train_ids = predicted.index[predicted.side == "train"]
    _, expected_probs, _ = brute_force.fit_logistic(
        inputs.loc[train_ids], labels[train_ids], 0.3, multinomial=True
    )
    assert np.abs(probs.loc[train_ids].to_numpy() - expected_probs).mean() < 0.03


def test_online_model_is_at_least_as_accurate_as_regularized_model(
    spark, data_dir, binary, binary_optimum
):
    labels, inputs = binary
    weights = (
        to_pandas(streams.stream_online_logistic(spark, data_dir))
        .set_index("feature")
        .weight
    )
    assert sorted(weights.index) == [-1, *inputs.columns] and np.isfinite(weights).all()
    accuracy = np.mean((inputs @ weights[inputs.columns] + weights[-1] > 0) == labels)
    assert accuracy >= np.mean(binary_optimum[1].argmax(axis=1) == labels)
