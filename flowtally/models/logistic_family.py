"""Fit multiple logistic models on different subsets of one table, sharing passes over the data.

In each pass, tasks sum the loss, gradient and Hessian of every unconverged model over its training
rows, and Spark aggregates the partial sums. The same pass counts correct predictions on the train
and test splits, so evaluation needs no extra pass. Matrix products are vectorised across models.

Categorical features stay sparse, so the cost per row is independent of their cardinality. The
Hessian entry for a pair of rare values is added to both diagonal entries instead of being stored.
This can only shorten a step, does not move the minimum, and keeps the accumulator size linear in
the number of terms.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flowtally.models.holdout import (
    TEST,
    TRAIN,
    FitResult,
    PassCallback,
    Tally,
    get_split_flags,
)
from flowtally.models.logistic_scoring import OTHER_CATEGORY, Weights, get_fixed_terms
from flowtally.models.newton import (
    Curvature,
    LossEvaluation,
    Penalty,
    NewtonOptimizer,
    minimize,
)
from flowtally.operators.blocks import (
    Batches,
    Blocks,
    columns_to_matrix,
    lookup_indices,
)
from flowtally.schema import FeatureRoles

# A model has converged once another step would lower its objective by less than this.
TOLERANCE = 1e-6
# Number of most frequent category values for which full Hessian rows are stored.
COMMON_VALUES = 32
# A numeric feature whose density in a batch is below this is multiplied on its non-zero rows only.
SPARSE_DENSITY_THRESHOLD = 0.2


class FitRequest(NamedTuple):
    """The index of a training condition and the regularisation penalty to fit it with."""

    condition: int
    penalty: Penalty


class FittedWeights(Weights):
    """Weights keyed by term, with the mean training log loss stored in `loss`."""

    loss: float


@dataclass(frozen=True)
class _Trial(LossEvaluation):
    train: Tally
    test: Tally


class LogisticFamily:
    """Fits models on `blocks` containing the label, numeric features, split flags and category terms."""

    def __init__(
        self,
        blocks: Blocks,
        roles: FeatureRoles,
        num_conditions: int,
        on_pass: PassCallback,
    ):
        self._blocks = blocks
        self._roles = roles
        self._on_pass = on_pass
        self._terms = list(
            dict.fromkeys(
                [*get_fixed_terms(roles), *_collect_category_terms(blocks, roles)]
            )
        )
        self._height = min(
            len(get_fixed_terms(roles)) + COMMON_VALUES, len(self._terms)
        )
        zero_weights = np.zeros((num_conditions, len(self._terms)))
        self._at_zero = self._measure(list(range(num_conditions)), zero_weights)
        self._stand_ins = [
            self._stand_ins_for(initial_eval) for initial_eval in self._at_zero
        ]

    def fit(self, requests: Sequence[FitRequest]) -> list[FitResult[FittedWeights]]:
        solvers = []
        for condition, penalty in requests:
            solvers.append(
                NewtonOptimizer(
                    self._deviations(self._at_zero[condition]), penalty, TOLERANCE
                )
            )
            solvers[-1].advance(self._at_zero[condition])

        def evaluate(active: list[int]) -> list[_Trial]:
            conditions = [requests[model_idx].condition for model_idx in active]
            trials = [
                solvers[m].trial[self._stand_ins[c]] for m, c in zip(active, conditions)
            ]
            return self._measure(conditions, np.array(trials))

        minimize(solvers, evaluate)
        return list(map(self._result, requests, solvers))

    def _stand_ins_for(self, initial_eval: _Trial) -> list[int]:
        """Return the index of the weight to use for each term.

        Terms map to themselves, except that values unseen in training fall back to `OTHER_CATEGORY`.
        """
        fixed_indices = {
            term: self._terms.index(term) for term in get_fixed_terms(self._roles)
        }
        return [
            (
                idx
                if term in fixed_indices or seen
                else fixed_indices[f"{term.partition('=')[0]}={OTHER_CATEGORY}"]
            )
            for idx, (term, seen) in enumerate(
                zip(self._terms, initial_eval.curvature.head[0] > 0)
            )
        ]

    def _deviations(self, initial_eval: _Trial) -> np.ndarray:
        """Derive sample standard deviations from the Hessian at zero weights, which is E[x x^T] / 4."""
        count = initial_eval.train.scored
        num_dense = 1 + len(self._roles.numeric)
        means = 4 * initial_eval.curvature.head[0]
        mean_squares = np.append(
            4 * initial_eval.curvature.diagonal()[:num_dense], means[num_dense:]
        )
        variances = mean_squares - means**2
        has_variance = variances > 1e-12 * mean_squares
        return np.sqrt(np.where(has_variance, variances, 0) * count / max(count - 1, 1))

    def _result(
        self, request: FitRequest, solver: NewtonOptimizer
    ) -> FitResult[FittedWeights]:
        term_indices = sorted(set(self._stand_ins[request.condition]))
        model = FittedWeights(
            {self._terms[idx]: float(solver.weights[idx]) for idx in term_indices}
        )
        model.loss = float(solver.at_weights.loss)
        return FitResult(model, solver.at_weights.train, solver.at_weights.test)

    def _measure(self, conditions: list[int], trials: np.ndarray) -> list[_Trial]:
        shape = self._height, len(self._terms)
        accumulate = partial(
            _accumulate_batch, self._roles, self._terms, shape, conditions, trials
        )
        totals = self._blocks.sum(
            accumulate, (len(trials), _AccumulatorView.size(*shape))
        )
        self._on_pass(conditions)
        return [_AccumulatorView(buffer, *shape).as_trial() for buffer in totals]


class _CategoryIndex:
    """A batch's row indices sorted by one categorical feature, for per-term sums across all models."""

    def __init__(self, term_indices: np.ndarray):
        self._order = np.argsort(term_indices)
        self._firsts = np.flatnonzero(np.diff(term_indices[self._order], prepend=-1))
        self.terms = term_indices[self._order[self._firsts]]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.take(self._order, axis=1), self._firsts, axis=1)

    def dense_sums(self, dense_rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return weighted sums by model, feature and term. Multiple models share one product per term."""
        features, weights = dense_rows.take(self._order, axis=0), weights.take(
            self._order, axis=1
        )
        if len(weights) == 1:
            return np.add.reduceat(features.T * weights, self._firsts, axis=1)[None]
        spans = pairwise([*self._firsts.tolist(), len(features)])
        sums = [weights[:, start:end] @ features[start:end] for start, end in spans]
        return np.array(sums).transpose(1, 2, 0)


class _AccumulatorView:
    """Named views into an aggregation buffer, either for a single model or with one row per model.

    `head` stores only the upper triangle.
    """

    def __init__(self, buffer: np.ndarray, height: int, width: int):
        self.loss, self.train, self.test, self.gradient, self._curvature = np.split(
            buffer, [1, 4, 7, 7 + width], axis=-1
        )
        self.diagonal = self._curvature[..., :width]
        self.head = self._curvature[..., width:].reshape(
            *buffer.shape[:-1], height, width
        )

    @staticmethod
    def size(height: int, width: int) -> int:
        return 7 + (2 + height) * width

    def add_rows(
        self,
        dense: np.ndarray,
        category_indices: list[np.ndarray],
        residuals: np.ndarray,
        variances: np.ndarray,
    ) -> None:
        """Accumulate a batch for all models, given each row's term index per categorical feature."""
        num_dense, (_, height, width) = len(dense), self.head.shape
        self.gradient[:, :num_dense] += residuals @ dense.T
        self.head[:, :num_dense, :num_dense] += _weighted_products(dense, variances)
        dense_rows = np.ascontiguousarray(dense.T)
        for term_indices in category_indices:
            category = _CategoryIndex(term_indices)
            cross_products = category.dense_sums(dense_rows, variances)
            self.gradient[:, category.terms] += category.sums(residuals)
            self.head[:, :num_dense, category.terms] += cross_products
            self.diagonal[:, category.terms] += cross_products[:, 0]
        for left, right in combinations(category_indices, 2):
            min_idx = np.minimum(left, right)
            max_idx = np.maximum(left, right)
            rare_rows = np.flatnonzero(min_idx >= height)
            _scatter_add(
                self.diagonal, min_idx[rare_rows], variances.take(rare_rows, axis=1)
            )
            # The diagonal precedes the head as row 0, which receives the second value of a rare pair.
            buffer_row = np.where(min_idx < height, 1 + min_idx, 0).astype(np.intp)
            _scatter_add(self._curvature, buffer_row * width + max_idx, variances)

    def as_trial(self) -> _Trial:
        train = Tally(*map(int, self.train))
        test = Tally(*map(int, self.test))
        count, (height, width) = max(train.scored, 1), self.head.shape
        head = self.head / count
        head[:, :height] += np.triu(head[:, :height], 1).T
        hessian = Curvature(head, np.zeros(width - height)).plus_diagonal(
            self.diagonal / count
        )
        return _Trial(self.loss[0] / count, self.gradient / count, hessian, train, test)


def _weighted_products(dense: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the upper triangle of the weighted Gram matrix for each model's row weights."""
    if len(weights) == 1:
        return np.triu(dense * weights @ dense.T)[None]
    products = np.zeros((len(weights), len(dense), len(dense)))
    non_zero = dense != 0
    is_sparse = non_zero.mean(axis=1) < SPARSE_DENSITY_THRESHOLD
    dense_indices = np.flatnonzero(~is_sparse)
    values = dense[~is_sparse]
    for i, feature_idx in enumerate(dense_indices):
        products[:, feature_idx, dense_indices[i:]] = weights * values[i] @ values[i:].T
    for feature_idx in np.flatnonzero(is_sparse):
        rows = np.flatnonzero(non_zero[feature_idx])
        cross_products = weights[:, rows] * dense[feature_idx, rows] @ dense[:, rows].T
        products[:, feature_idx] = products[:, :, feature_idx] = cross_products
    return np.triu(products)


def _scatter_add(totals: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Add `values` to `totals` at `indices`, one model at a time as `np.add.at` is only fast in 1-D."""
    for total, model_values in zip(totals, values):
        np.add.at(total, indices, model_values)


def _collect_category_terms(blocks: Blocks, roles: FeatureRoles) -> list[str]:
    """Collect valid rows' category terms, most frequent first. Malformed rows would add spurious ones."""

    def count_terms(batch: pa.RecordBatch) -> Batches:
        valid_rows = batch.filter(_build_dense_inputs(batch, roles)[1])
        for name in roles.categories:
            yield pa.record_batch(
                valid_rows[name].value_counts().flatten(), ["term", "rows"]
            )

    counts = (
        blocks.flat_map(count_terms, "term string, rows long")
        .groupBy("term")
        .sum("rows")
        .collect()
    )
    return [term for term, _ in sorted(counts, key=lambda row: (-row[1], row[0]))]


def _accumulate_batch(
    roles: FeatureRoles,
    terms: list[str],
    shape: tuple[int, int],
    conditions: list[int],
    trials: np.ndarray,
    total: np.ndarray,
    batch: pa.RecordBatch,
) -> None:
    dense, is_valid = _build_dense_inputs(batch, roles)
    # Clipping is safe: unknown terms only occur in invalid rows, which have zero weight.
    category_indices = [
        lookup_indices(terms, batch[name]).clip(0) for name in roles.categories
    ]
    labels = batch["label"].to_numpy()
    split_flags = get_split_flags(batch).take(conditions, axis=0)
    acc = _AccumulatorView(total, *shape)
    margins = trials[:, : len(dense)] @ dense + sum(
        trials.take(idx, axis=1) for idx in category_indices
    )
    is_correct = is_valid & ((margins > 0) == labels)
    for tallies, split_masks in (
        (acc.train, split_flags == TRAIN),
        (acc.test, split_flags == TEST),
    ):
        for tally, in_split, correct in zip(tallies, split_masks, is_correct):
            tally += [
                np.count_nonzero(mask)
                for mask in (in_split, in_split & is_valid, in_split & correct)
            ]
    train_mask = (split_flags == TRAIN) & is_valid
    margins = np.where(train_mask, margins, 0)
    softplus = np.logaddexp(0, margins)
    acc.loss[:, 0] += np.vecdot(softplus - labels * margins, train_mask)
    residuals = np.exp(margins - softplus) - labels
    variances = np.exp(margins - 2 * softplus)
    acc.add_rows(
        dense, category_indices, residuals * train_mask, variances * train_mask
    )


def _build_dense_inputs(
    batch: pa.RecordBatch, roles: FeatureRoles
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intercept and numeric features, with non-finite rows zeroed, and a finite-row mask."""
    dense = np.vstack([np.ones(len(batch)), columns_to_matrix(batch, roles.numeric)])
    is_valid = np.isfinite(dense).all(axis=0)
    dense[:, ~is_valid] = 0
    return dense, is_valid
