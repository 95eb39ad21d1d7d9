"""Score text quality with regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over transformed text statistics. Its covariance is shrunk
towards the pooled covariance and a diagonal matrix, which keeps the fit stable for rare classes and
constant features. Spark aggregates the moments over all labelled rows, so only two small matrices
are collected to the driver.
"""

import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.batches import iter_utf8_bytes

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "stops": ".,;:",
    "outcries": "!?",
    "symbols": "#$%&*+=@^_~`\\",
    "dividers": "|/<>[]{}",
}
STATISTICS = (
    *BYTE_CLASSES,
    *(
        "doubled_words",
        "repeated_words",
        "repeated_lines",
        "word_length",
        "line_length",
        "size",
    ),
)

# Smoothing terms for ratio denominators, so one unusual byte cannot make a short text an outlier.
PADDING_BYTES = 30
PADDING_WORDS = 4
PADDING_LINES = 5


def text_statistics(text: Column | str) -> Column:
    """Return a text's STATISTICS as a feature array of square-rooted ratios and log lengths.

    Null is treated as empty text. Texts are never truncated, and identical texts get identical
    features and scores.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = _compute_statistics(texts)
        offsets = np.arange(len(features) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(offsets, features.ravel())

    return extract_features(text)


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by its class prior, stored as an inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0.0, -log_odds))

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text is good quality, given its `text_statistics`."""

        @F.arrow_udf("double")
        def quality_score(features: pa.Array) -> pa.Array:
            return pa.array(self.probability(_to_feature_matrix(features)))

        return quality_score(statistics)


def fit_quality_model(
    training_df: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
) -> QualityModel:
    """Fit a model to all (`statistics`, `quality`) rows, where quality is 1 (good) or 0 (poor).

    Each class covariance is blended with the pooled covariance using weight `pooling`, then with
    the overall variances using weight `shrinkage`. Rows with a null or any other label are ignored,
    as are extra columns. Rows are not deduplicated. If either class is missing, every text gets
    the same score: the proportion of good rows with add-one (Laplace) smoothing.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1].")
    moments = _class_moments(training_df)
    class_counts = moments[:, 0, 0]
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    if not class_counts.all():
        standard_normal = np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
        return QualityModel(
            *(ClassDensity.of(*standard_normal, prior) for prior in priors)
        )

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=class_counts)
    variances = np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-4)
    blended_covs = ((1 - pooling) * cov + pooling * pooled_cov for cov in covariances)
    shrunk_covs = (
        (1 - shrinkage) * cov + shrinkage * np.diag(variances) for cov in blended_covs
    )
    return QualityModel(*map(ClassDensity.of, means, shrunk_covs, priors))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return rows whose `text` scores at least `threshold`, unchanged. Null is scored as empty."""
    return documents.where(model.score(text_statistics("text")) >= threshold)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    membership = np.zeros((256, len(BYTE_CLASSES)))
    for class_idx, chars in enumerate(BYTE_CLASSES.values()):
        membership[list(chars.encode()), class_idx] = 1
    byte_class_counts = np.zeros((len(texts), len(BYTE_CLASSES)))
    counts = np.zeros((len(texts), 6))
    for row, text in enumerate(iter_utf8_bytes(texts)):
        byte_class_counts[row] = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ membership
        )
        words = text.split()
        lines = list(filter(None, text.splitlines()))
        adjacent_repeats = sum(map(operator.eq, words, words[1:]))
        counts[row] = (
            len(text),
            len(words),
            adjacent_repeats,
            len(set(words)),
            len(lines),
            len(set(lines)),
        )
    n_bytes, words, adjacent_repeats, distinct_words, lines, distinct_lines = counts.T
    return np.column_stack(
        [
            np.sqrt(byte_class_counts / (n_bytes + PADDING_BYTES)[:, None]),
            np.sqrt(adjacent_repeats / (words + PADDING_WORDS)),
            np.log((words + PADDING_WORDS) / (distinct_words + PADDING_WORDS)),
            np.sqrt((lines - distinct_lines) / (lines + PADDING_LINES)),
            np.log((n_bytes + PADDING_BYTES) / (words + PADDING_WORDS)),
            np.log1p(words / (lines + PADDING_LINES)),
            np.log1p(n_bytes / PADDING_BYTES),
        ]
    )


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _class_moments(training_df: DataFrame) -> np.ndarray:
    """Sum the outer product of (1, statistics) with itself over the rows of each class."""
    n_dims = len(STATISTICS) + 1
    sums_df = (
        training_df.where(F.col("quality").isin(0, 1))
        .select(
            F.col("quality").cast("int"),
            F.array_prepend("statistics", 1.0).alias("point"),
        )
        .select("quality", "point", F.posexplode_outer("point").alias("place", "value"))
        .groupBy("quality", "place")
        .agg(
            *(
                F.sum(F.col("value") * F.col("point")[col_idx])
                for col_idx in range(n_dims)
            )
        )
    )
    moments = np.zeros((2, n_dims, n_dims))
    for label, row_idx, *product_sums in sums_df.collect():
        if row_idx is not None:
            moments[label, row_idx] = product_sums
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
