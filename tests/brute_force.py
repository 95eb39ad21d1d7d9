"""Brute-force, single-machine reference implementations used to validate the Spark models."""

import numpy as np
import pandas as pd

from flowtally.plans.loading import SPARSE_VECTOR_LOAD_SQL
from flowtally.schema import FEATURES
from tests.support import read_pandas, run_sql


def run_sql_to_pandas(data_dir, query):
    columns, rows = run_sql(data_dir, query)
    return pd.DataFrame(rows, columns=columns)


def filter_finite_rows(pdf, columns):
    return pdf[np.isfinite(pdf[list(columns)].astype(float)).all(axis=1)].reset_index(
        drop=True
    )


def with_label(pdf):
    return pdf.assign(
        label=1.0 - pdf["attack"].str.strip(" ").isin(["normal", "normal."])
    )


def read_valid_records(data_dir, finite_columns=FEATURES):
    return with_label(
        filter_finite_rows(read_pandas(data_dir, "connection_records"), finite_columns)
    )


def read_dense_vectors(data_dir, folder):
    """Return the labels and a dense feature matrix, both indexed by `line_id`."""
    entries = run_sql_to_pandas(data_dir, SPARSE_VECTOR_LOAD_SQL)
    entries = entries[(entries.folder == folder) & (entries.label >= 0)]
    labels = entries.groupby("line_id").label.first()
    features_pdf = entries.dropna().pivot(
        index="line_id", columns="feature", values="value"
    )
    return labels, features_pdf.reindex(labels.index).fillna(0.0)


def one_hot_encode(values):
    return pd.get_dummies(np.asarray(values)).to_numpy(float)


def gini_gains(values, one_hot_labels):
    """Return all midpoint split thresholds for a feature and the Gini gain of each."""
    order = np.argsort(values, kind="stable")
    values, left_counts = values[order], one_hot_labels[order].cumsum(axis=0)
    split_indices = np.flatnonzero(values[:-1] != values[1:])
    total_counts, left_counts = left_counts[-1], left_counts[split_indices]
    purity = sum(
        (counts**2).sum(axis=1) / counts.sum(axis=1)
        for counts in (left_counts, total_counts - left_counts)
    )
    gains = (purity - (total_counts**2).sum() / len(values)) / len(values)
    return (values[split_indices] + values[split_indices + 1]) / 2, gains


def find_best_split(inputs, one_hot_labels):
    best_split = (0.0, None, None)
    for feature_index in range(inputs.shape[1]):
        thresholds, gains = gini_gains(inputs[:, feature_index], one_hot_labels)
        if len(gains) and gains.max() > best_split[0] + 1e-13:
            best_split = (gains.max(), feature_index, thresholds[gains.argmax()])
    return best_split


def tree_accuracy(train_pdf, label="label", features=FEATURES, depth=5, tested=None):
    """Fit an exact greedy Gini tree and return its accuracy on `tested` (default: training set)."""
    features = list(features)
    tested = train_pdf if tested is None else tested

    def count_correct(train, test, remaining_depth):
        inputs = train[features].to_numpy(float)
        one_hot_labels = one_hot_encode(train[label])
        _, feature_index, threshold = (
            find_best_split(inputs, one_hot_labels)
            if remaining_depth
            else (0, None, None)
        )
        if feature_index is None:
            return (test[label] == train[label].mode()[0]).sum()
        left_train_mask, left_test_mask = (
            pdf[features[feature_index]] <= threshold for pdf in (train, test)
        )
        left_correct = count_correct(
            train[left_train_mask], test[left_test_mask], remaining_depth - 1
        )
        return left_correct + count_correct(
            train[~left_train_mask], test[~left_test_mask], remaining_depth - 1
        )

    return count_correct(train_pdf, tested, depth) / len(tested)


def build_design_matrix(pdf, feature_roles):
    """Build the logistic regression design matrix: one column per term, excluding the intercept."""

    def format_category(value):
        return (
            "*"
            if pd.isna(value)
            else value if isinstance(value, str) else str(int(value))
        )

    dummies = [
        pd.get_dummies(pdf[column].map(format_category), column, "=")
        for column in feature_roles.categories
    ]
    return pd.concat([pdf[list(feature_roles.numeric)], *dummies], axis=1).astype(float)


def log_loss(margins, labels):
    return float(np.mean(np.logaddexp(0, margins) - np.asarray(labels) * margins))


def elastic_net_penalty(scaled_weights, reg_param):
    return reg_param * (
        0.8 * np.abs(scaled_weights).sum() + 0.1 * (scaled_weights**2).sum()
    )


def softmax(margins):
    return np.exp(margins - np.logaddexp.reduce(margins, axis=1, keepdims=True))


def fit_logistic(inputs, labels, reg_param=0.0, multinomial=False, steps=1500):
    """Fit logistic regression by accelerated proximal gradient descent on standardised inputs.

    Returns the objective value, the class probabilities, and the weights (intercepts in row 0).
    """
    inputs = np.asarray(inputs, float)
    one_hot_labels = one_hot_encode(labels)
    stddevs = inputs.std(axis=0, ddof=1)
    scaled = (inputs - inputs.mean(axis=0)) / np.where(stddevs > 0, stddevs, np.inf)
    design = np.column_stack([np.ones(len(scaled)), scaled])
    step_size = 2 * len(design) / np.linalg.eigvalsh(design.T @ design)[-1]
    trainable_mask = (
        np.ones(one_hot_labels.shape[1]) if multinomial else np.array([0, 1])
    )
    weights = lookahead = np.zeros((design.shape[1], one_hot_labels.shape[1]))
    momentum_steps = 0
    for _ in range(steps):
        gradient = (
            design.T
            @ (softmax(design @ lookahead) - one_hot_labels)
            / len(design)
            * trainable_mask
        )
        new_weights = lookahead - step_size * gradient
        soft_thresholded = np.maximum(
            np.abs(new_weights[1:]) - step_size * reg_param * 0.8, 0
        )
        new_weights[1:] = (
            np.sign(new_weights[1:])
            * soft_thresholded
            / (1 + step_size * reg_param * 0.2)
        )
        if np.abs(new_weights - lookahead).max() < 1e-10:
            break
        momentum_steps = (
            momentum_steps + 1
            if ((new_weights - lookahead) * (new_weights - weights)).sum() > 0
            else 0
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
    probabilities = softmax(design @ weights)
    loss = -np.log((probabilities * one_hot_labels).sum(axis=1)).mean()
    return loss + elastic_net_penalty(weights[1:], reg_param), probabilities, weights


def logistic_accuracy(train_pdf, feature_roles, reg_param=0.0, tested=None):
    tested = train_pdf if tested is None else tested
    x_train = build_design_matrix(train_pdf, feature_roles)
    _, _, weights = fit_logistic(x_train, train_pdf["label"], reg_param, steps=400)
    x_test = build_design_matrix(tested, feature_roles).reindex(
        columns=x_train.columns, fill_value=0.0
    )
    scaled = (x_test - x_train.mean()) / x_train.std().replace(0, np.inf)
    return np.mean((weights[0, 1] + scaled @ weights[1:, 1] > 0) == tested["label"])


def auc(labels, scores):
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly (ties count 0.5)."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return doubled_ranks.sum() / 2 / len(positives) / len(negatives)
