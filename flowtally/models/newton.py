"""Newton's method for logistic models, using losses and derivatives aggregated by Spark.

It typically converges in under ten passes over the data, where gradient methods need fifty or more.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 100
# One-hot features are collinear with the intercept, so the Hessian is singular without damping.
_DAMPING = 1e-10
_ROUNDING_TOLERANCE = 1e-12
_MAX_PROXIMAL_ITERATIONS = 2000
_PROXIMAL_TOLERANCE = 1e-7
_POWER_ITERATIONS = 50


@dataclass(frozen=True)
class Penalty:
    """Elastic net penalty added to the mean log loss.

    Defined as strength * (l1_share * sum|v| + (1 - l1_share) / 2 * sum(v^2)), where v is a weight
    times its feature's sample standard deviation. The intercept is not penalised.
    """

    strength: float = 0.0
    l1_share: float = 0.8


NO_PENALTY = Penalty()


@dataclass(frozen=True)
class Curvature:
    """A symmetric matrix stored as dense leading rows (`head`) and a trailing diagonal (`tail`).

    With a bounded number of head rows, storage and solve time are linear in the number of terms.
    """

    head: np.ndarray
    tail: np.ndarray

    def diagonal(self) -> np.ndarray:
        return np.append(self.head.diagonal(), self.tail)

    def plus_diagonal(self, values: np.ndarray) -> "Curvature":
        height, head = len(self.head), self.head.copy()
        head[range(height), range(height)] += values[:height]
        return Curvature(head, self.tail + values[height:])

    def restricted(self, indices: np.ndarray) -> "Curvature":
        """Return the principal submatrix for `indices`, which must be in ascending order."""
        in_head = indices < len(self.head)
        return Curvature(
            self.head[np.ix_(indices[in_head], indices)],
            self.tail[indices[~in_head] - len(self.head)],
        )

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        height = len(self.head)
        tail_product = (
            vector[:height] @ self.head[:, height:] + self.tail * vector[height:]
        )
        return np.concatenate([self.head @ vector, tail_product])

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve `self @ x = rhs` using the Schur complement of the tail, with diagonal scaling."""
        height = len(self.head)
        head_block = self.head[:, :height]
        cross_block = self.head[:, height:]
        ratios = cross_block / self.tail
        scale = 1 / np.sqrt(head_block.diagonal())
        schur = (head_block - ratios @ cross_block.T) * scale * scale[:, None]
        x_head = (
            np.linalg.solve(schur, (rhs[:height] - ratios @ rhs[height:]) * scale)
            * scale
        )
        return np.append(x_head, (rhs[height:] - x_head @ cross_block) / self.tail)


@dataclass(frozen=True)
class LossEvaluation:
    """The mean log loss at a weight vector, its gradient, and an upper bound on its Hessian."""

    loss: float
    gradient: np.ndarray
    curvature: Curvature


class NewtonOptimizer:
    """Solver state for one model. Index 0 is the intercept; zero-variance features keep weight 0."""

    def __init__(self, std_devs: np.ndarray, penalty: Penalty, tolerance: float):
        self.weights = np.zeros(len(std_devs))
        self.at_weights: LossEvaluation | None = None
        self.converged = False
        self._free = np.union1d([0], np.flatnonzero(std_devs))
        self._l1 = penalty.strength * penalty.l1_share * std_devs
        self._l2 = penalty.strength * (1 - penalty.l1_share) * std_devs**2
        self._tolerance = tolerance
        self._objective = np.inf
        self._step = np.zeros(len(std_devs))

    @property
    def trial(self) -> np.ndarray:
        """The candidate weights to evaluate next."""
        return self.weights + self._step

    def advance(self, trial_eval: LossEvaluation) -> None:
        """Accept the trial weights and compute the next step, or backtrack if the objective rose."""
        trial = self.trial
        objective = trial_eval.loss + self._l1 @ np.abs(trial) + self._l2 @ trial**2 / 2
        if not objective <= self._objective + _ROUNDING_TOLERANCE:
            self._step /= 4
            return
        self.weights, self.at_weights, self._objective = trial, trial_eval, objective
        free = self._free
        gradient = (trial_eval.gradient + self._l2 * trial)[free]
        hessian = trial_eval.curvature.restricted(free).plus_diagonal(self._l2[free])
        self._step = np.zeros(len(trial))
        self._step[free] = step = _solve_newton_step(
            trial[free], gradient, hessian, self._l1[free]
        )
        l1_change = self._l1 @ (np.abs(self.trial) - np.abs(trial))
        expected_decrease = -(gradient @ step + step @ (hessian @ step) / 2 + l1_change)
        self.converged = expected_decrease < self._tolerance


def minimize(
    solvers: Sequence[NewtonOptimizer],
    evaluate: Callable[[list[int]], Iterable[LossEvaluation]],
    max_iterations: int = MAX_ITERATIONS,
) -> None:
    """Step all solvers together. `evaluate` computes trial losses for the given indices in one pass."""
    for _ in range(max_iterations):
        active = [idx for idx, solver in enumerate(solvers) if not solver.converged]
        if not active:
            return
        for idx, trial_eval in zip(active, evaluate(active), strict=True):
            solvers[idx].advance(trial_eval)


def _solve_newton_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: Curvature, l1: np.ndarray
) -> np.ndarray:
    """Return the step that minimises the quadratic approximation plus the L1 penalty.

    With an L1 penalty, solve for standardised features first and then recover the intercept step.
    """
    damped = hessian.plus_diagonal(_DAMPING * hessian.diagonal() + np.finfo(float).tiny)
    if not l1.any():
        return -damped.solve(gradient)
    pivot = damped.head[0, 0]
    means = damped.head[0, 1:] / pivot
    scale = 1 / np.sqrt(damped.diagonal()[1:] - pivot * means**2)

    def matvec(direction: np.ndarray) -> np.ndarray:
        unscaled = direction * scale
        return (damped @ np.concatenate([[-means @ unscaled], unscaled]))[1:] * scale

    scaled_grad = (gradient[1:] - gradient[0] * means) * scale
    step = (
        _run_proximal_gradient(weights[1:] / scale, scaled_grad, matvec, l1[1:] * scale)
        * scale
        - weights[1:]
    )
    return np.append(-gradient[0] / pivot - means @ step, step)


def _run_proximal_gradient(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    matvec: Callable[[np.ndarray], np.ndarray],
    l1: np.ndarray,
) -> np.ndarray:
    """Run accelerated proximal gradient descent with adaptive restart (O'Donoghue and Candes, 2015).

    `matvec` computes Hessian-vector products. The Hessian's largest eigenvalue sets the step size.
    """
    eigenvector = np.random.default_rng(0).normal(size=len(initial_weights))
    for _ in range(_POWER_ITERATIONS):
        eigenvector = matvec(eigenvector / np.linalg.norm(eigenvector))
    step_size = 0.9 / np.linalg.norm(eigenvector)
    current = initial_weights
    lookahead = initial_weights
    momentum_steps = 0
    for _ in range(_MAX_PROXIMAL_ITERATIONS):
        updated = lookahead - step_size * (
            gradient + matvec(lookahead - initial_weights)
        )
        previous = current
        current = updated - updated.clip(-step_size * l1, step_size * l1)
        if np.abs(current - lookahead).max() < _PROXIMAL_TOLERANCE:
            break
        momentum_steps = (
            momentum_steps + 1
            if (current - lookahead) @ (current - previous) > 0
            else 0
        )
        lookahead = current + momentum_steps / (momentum_steps + 3) * (
            current - previous
        )
    return current
