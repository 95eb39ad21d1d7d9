"""Logistic regression on a binary `label` with numeric and one-hot categorical features.

Experiments need many models on overlapping rows, so models are fitted together in shared passes
over the data, regardless of their number of terms. Rows with a non-finite numeric value are
counted, but excluded from fitting and scoring.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame

from flowtally.frames import run_concurrently
from flowtally.models.holdout import (
    FitResult,
    PassCallback,
    build_split_flags,
    no_timing,
)
from flowtally.models.logistic_family import FittedWeights, LogisticFamily, FitRequest
from flowtally.models.logistic_scoring import term_of
from flowtally.models.newton import NO_PENALTY, Penalty
from flowtally.operators.blocks import Blocks
from flowtally.schema import FeatureRoles


def fit_logistic(
    rows: DataFrame,
    roles: FeatureRoles,
    conditions: Sequence[Column],
    penalty: Penalty = NO_PENALTY,
    on_pass: PassCallback = no_timing,
) -> list[FitResult[FittedWeights]]:
    """Fit and evaluate one model per training condition, each with its own category vocabulary."""
    with logistic_trainer(rows, roles, conditions, on_pass) as fit:
        return fit([FitRequest(idx, penalty) for idx in range(len(conditions))])


def fit_logistic_variants(
    rows: DataFrame, variants: Sequence[FeatureRoles], conditions: Sequence[Column]
) -> list[list[FitResult[FittedWeights]]]:
    """Fit each feature set concurrently as in `fit_logistic`, preparing the input only once."""
    combined_roles = FeatureRoles(
        tuple(dict.fromkeys(name for roles in variants for name in roles.numeric)),
        tuple(dict.fromkeys(name for roles in variants for name in roles.categories)),
    )
    requests = [FitRequest(idx, NO_PENALTY) for idx in range(len(conditions))]
    with _build_blocks(rows, combined_roles, conditions).cached() as blocks:

        def fit_variant(roles: FeatureRoles) -> list[FitResult[FittedWeights]]:
            return LogisticFamily(blocks, roles, len(conditions), no_timing).fit(
                requests
            )

        # Materialise the cache with a count so the concurrent fits don't each try to populate it.
        blocks.most_batches()
        return run_concurrently(
            rows.sparkSession, [partial(fit_variant, roles) for roles in variants]
        )


@contextmanager
def logistic_trainer(
    rows: DataFrame,
    roles: FeatureRoles,
    conditions: Sequence[Column],
    on_pass: PassCallback = no_timing,
) -> Iterator[Callable[[Sequence[FitRequest]], list[FitResult[FittedWeights]]]]:
    """Prepare and cache the input once, and yield a function that runs fit requests against it."""
    with _build_blocks(rows, roles, conditions).cached() as blocks:
        yield LogisticFamily(blocks, roles, len(conditions), on_pass).fit


def _build_blocks(
    rows: DataFrame, roles: FeatureRoles, conditions: Sequence[Column]
) -> Blocks:
    extra_cols = [build_split_flags(conditions), *map(term_of, roles.categories)]
    return Blocks.of(rows, ["label", *roles.numeric], *extra_cols)
