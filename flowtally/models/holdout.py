"""Train/test split flags and evaluation results shared by the trainers.

Trainers take one *training condition* per model: a boolean column that is true for its training
rows, false for its test rows, and null for rows excluded from both.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKS_COLUMN = "_marks"
TRAIN, TEST = 1, 0

# Called after each pass over the data, with the indices of the conditions processed in that pass.
PassCallback = Callable[[Collection[int]], None]


def no_timing(_: Collection[int]) -> None:
    pass


class Tally(NamedTuple):
    """Evaluation counts for a model. Rows that could not be scored count only towards `rows`."""

    rows: int
    scored: int
    correct: int

    @property
    def accuracy(self) -> float:
        return self.correct / self.scored if self.scored else float("nan")

    @classmethod
    def total(cls, tallies: Sequence["Tally"]) -> "Tally":
        return cls(*map(sum, zip(*tallies)))


class FitResult[Model](NamedTuple):
    model: Model
    train: Tally
    test: Tally


def build_split_flags(conditions: Sequence[Column]) -> Column:
    """Build the MARKS_COLUMN array, with TRAIN, TEST or null for each training condition."""
    return F.array(*conditions).cast("array<tinyint>").alias(MARKS_COLUMN)


def get_split_flags(batch: pa.RecordBatch) -> np.ndarray:
    """Return a batch's MARKS_COLUMN as a matrix with one row per training condition."""
    return (
        batch[MARKS_COLUMN]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), -1)
        .T
    )
