"""Online logistic regression over batches of sparse vectors.

Each feature has a weight and a precision, which measures how strongly earlier batches constrain
that weight. Each update minimises the batch's log loss plus the precision-weighted squared distance
from the prior weights (the diagonal Laplace update of Chapelle and Li, 2011). There is no learning
rate, and no tuning is needed for batch size or feature scale.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.frames import cached
from flowtally.operators.blocks import Blocks, reindex_lists

INTERCEPT_FEATURE = -1
# Line search candidates: each pass evaluates all of these step sizes and keeps the best.
_STEP_SIZES = np.array([1, 1 / 2, 1 / 4, 1 / 16, 1 / 256])
_TOLERANCE = 1e-3


def update_model(vectors_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return the updated `weight` and `precision` of each `feature` in the batch.

    `model_df` has the same three columns. Only features present in the batch are collected.
    """
    with_intercept_df = vectors_df.select(
        "label",
        F.array_prepend("indices", INTERCEPT_FEATURE).alias("indices"),
        F.array_prepend("values", 1.0).alias("values"),
    )
    with cached(with_intercept_df):
        features, prior, precision = _initialize_prior(with_intercept_df, model_df)
        with Blocks(with_intercept_df).map(
            partial(_reindex_features, features)
        ).cached() as blocks:
            weights, hessian_diag = _minimize_loss(blocks, prior, precision)
    updates = {
        "feature": features,
        "weight": weights,
        "precision": precision + hessian_diag,
    }
    return vectors_df.sparkSession.createDataFrame(pa.table(updates))


def _initialize_prior(vectors_df: DataFrame, model_df: DataFrame) -> list[np.ndarray]:
    """Return the batch's sorted feature IDs with their prior weights and precisions.

    A new feature starts at weight 0, with a precision that lets its typical value shift the margin
    by about 1.
    """
    value = F.col("value")
    prior_table = (
        vectors_df.select(
            F.inline(F.arrays_zip("indices", "values")).alias("feature", "value")
        )
        .groupBy("feature")
        .agg(F.avg(F.when(value != 0, value * value)).alias("mean_square"))
        .join(model_df, "feature", "left")
        .select(
            "feature",
            F.coalesce("weight", F.lit(0.0)).alias("weight"),
            F.greatest("precision", "mean_square", F.lit(0.0)).alias("precision"),
        )
        .toArrow()
    )
    return [column.to_numpy() for column in prior_table.sort_by("feature").columns]


def _reindex_features(features: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    positions = reindex_lists(features, batch["indices"])
    return batch.drop_columns("indices").append_column("positions", positions)


def _minimize_loss(
    blocks: Blocks, prior: np.ndarray, precision: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Take diagonal Newton steps from the prior until the relative improvement is within tolerance.

    Returns the weights and the Hessian diagonal of the batch's loss.
    """
    weights = prior
    hessian_diag = np.zeros(len(prior))
    objective = np.inf
    trials = prior[None, :]
    while len(prior):
        losses, gradients, hessian_diags = _sum_losses(blocks, trials)
        objectives = losses + (trials - prior) ** 2 @ precision / 2
        best_idx = np.argmin(objectives)
        if not objectives[best_idx] < objective * (1 - _TOLERANCE):
            break
        weights = trials[best_idx]
        hessian_diag = hessian_diags[best_idx]
        objective = objectives[best_idx]
        gradient = gradients[best_idx] + precision * (weights - prior)
        step = gradient / np.maximum(precision + hessian_diag, np.finfo(float).tiny)
        trials = weights - _STEP_SIZES[:, None] * step
    return weights, hessian_diag


def _sum_losses(blocks: Blocks, trials: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the batch's log loss, gradient and Hessian diagonal for each trial weight vector."""
    num_features = trials.shape[1]

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        labels = batch["label"].to_numpy()
        values = batch["values"].flatten().to_numpy()
        row_indices = batch["positions"].value_parent_indices().to_numpy()
        positions = batch["positions"].flatten().to_numpy()
        for acc, weights in zip(total, trials):
            margin = np.bincount(row_indices, values * weights[positions], len(labels))
            softplus = np.logaddexp(0, margin)
            residual = np.exp(margin - softplus) - labels
            variance = np.exp(margin - 2 * softplus)
            np.add.at(acc, positions, values * residual[row_indices])
            np.add.at(acc, num_features + positions, values**2 * variance[row_indices])
            acc[-1] += (softplus - labels * margin).sum()

    total = blocks.sum(accumulate, (len(trials), 2 * num_features + 1))
    return total[:, -1], total[:, :num_features], total[:, num_features:-1]
