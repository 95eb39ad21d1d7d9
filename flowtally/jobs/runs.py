"""Repeated holdout evaluation: one model per seeded split, fitted in shared data passes."""

import time
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flowtally.frames import create_small_dataframe
from flowtally.functions.sampling import in_training
from flowtally.models.holdout import FitResult
from flowtally.models.logistic import fit_logistic
from flowtally.models.tree import Tree
from flowtally.models.tree_family import fit_trees
from flowtally.schema import FEATURES, FeatureRoles

DEFAULT_RUNS = 10
FIRST_TREE_SEED = 221
FIRST_LOGISTIC_SEED = 1
# Task memory usage grows with the number of runs fitted together.
RUNS_PER_FAMILY = 20


class RunReport(NamedTuple):
    """Metrics for one run. `elapsed_seconds` sums its share of each fit or evaluation pass."""

    run: int
    seed: int
    train_count: int
    test_count: int
    train_accuracy: float
    test_accuracy: float
    elapsed_seconds: float


def build_report_table(spark: SparkSession, reports: Iterable[RunReport]) -> DataFrame:
    return create_small_dataframe(
        spark,
        reports,
        "run long, seed long, train_count long, test_count long,"
        " train_accuracy double, test_accuracy double, elapsed_seconds double",
    )


def run_tree_experiments(
    rows: DataFrame, key: str, label: str, seeds: Mapping[int, int]
) -> tuple[list[RunReport], list[Tree]]:
    """Fit and evaluate a tree for each run in `seeds`."""
    return _run_experiments(partial(fit_trees, rows, FEATURES, label=label), key, seeds)


def run_logistic_experiments(
    rows: DataFrame, key: str, roles: FeatureRoles, seeds: Mapping[int, int]
) -> list[RunReport]:
    """Fit and evaluate unregularised logistic regression for each run in `seeds`.

    Rows with a missing or invalid number count towards their split, but are not fitted or scored.
    """
    reports, _ = _run_experiments(partial(fit_logistic, rows, roles), key, seeds)
    return reports


class _RunTimer:
    """Splits the time elapsed since the previous pass evenly among the runs in the current pass."""

    def __init__(self, runs: int):
        self.seconds = [0.0] * runs
        self._last = time.perf_counter()

    def charge(self, runs: Collection[int]) -> None:
        start_time, self._last = self._last, time.perf_counter()
        for run in runs:
            self.seconds[run] += (self._last - start_time) / len(runs)


def _run_experiments[Model](
    fit_fn: Callable[..., list[FitResult[Model]]], key: str, seeds: Mapping[int, int]
) -> tuple[list[RunReport], list[Model]]:
    reports, models = [], []
    for batch in batched(seeds.items(), RUNS_PER_FAMILY):
        timer = _RunTimer(len(batch))
        fits = fit_fn(
            [in_training(key, seed) for _, seed in batch], on_pass=timer.charge
        )
        for (run, seed), (model, train, test), seconds in zip(
            batch, fits, timer.seconds
        ):
            metrics = train.rows, test.rows, train.accuracy, test.accuracy
            reports.append(RunReport(run, seed, *metrics, seconds))
            models.append(model)
    return reports, models
