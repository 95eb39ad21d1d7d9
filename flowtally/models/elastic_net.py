"""Binomial and multinomial elastic-net logistic regression on sparse vectors, using MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.frames import collect_bounded, run_concurrently, create_small_dataframe
from flowtally.functions.numbers import literal_array
from flowtally.models.holdout import Tally
from flowtally.models.logistic_scoring import finite_intercept
from flowtally.models.newton import Penalty
from flowtally.operators.blocks import reindex_lists
from flowtally.storage import scratch_path

DEFAULT_PENALTY = Penalty(strength=0.3, l1_share=0.8)
DEFAULT_ITERATIONS = 10
# MLlib holds all weights in one array and broadcasts it to every executor on each iteration.
MAX_WEIGHTS = 50_000_000


def distinct_features(df: DataFrame) -> np.ndarray:
    """Return the distinct feature ids in `indices`, in ascending order."""
    features = (
        df.select(F.explode("indices")).distinct().limit(MAX_WEIGHTS + 1).toArrow()[0]
    )
    if len(features) > MAX_WEIGHTS:
        raise ValueError(f"A model can hold at most {MAX_WEIGHTS:,} features.")
    return np.sort(features.to_numpy())


@dataclass(frozen=True)
class VectorSet:
    """Labelled vectors stored for MLlib: `rows` has `label`, `features` and any other columns.

    `features` lists the distinct feature ids, and `positions` their indices in a stored vector.
    """

    rows: DataFrame
    features: np.ndarray
    positions: np.ndarray

    @classmethod
    def store(cls, df: DataFrame) -> "VectorSet":
        """Write parsed vectors to shared storage, so iterations do not re-parse the source text."""
        spark = df.sparkSession
        features = distinct_features(df)
        positions = features
        indices = F.col("indices")
        features_broadcast = None
        if features.max(initial=0) > 2 * len(features) + 10_000:
            features_broadcast = spark.sparkContext.broadcast(features)
            positions = np.arange(len(features))
            indices = _reindex_features(features_broadcast)
        # Match the Parquet layout of an MLlib sparse vector, so the column reads back as one.
        sparse_vector = F.struct(
            F.lit(0).cast("byte").alias("type"),
            F.lit(int(positions.max(initial=0)) + 1).alias("size"),
            indices.alias("indices"),
            "values",
        )
        passthrough_df = df.drop("indices", "values")
        path = scratch_path(spark, "vectors")
        output_df = df.select(*passthrough_df.columns, sparse_vector.alias("features"))
        if df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism:
            # Small datasets train much faster from a few full files than one tiny file per core.
            output_df = output_df.hint("rebalance")
        output_df.write.parquet(path)
        if features_broadcast:
            features_broadcast.destroy()
        schema = passthrough_df.schema[:].add("features", VectorUDT())
        return cls(spark.read.schema(schema).parquet(path), features, positions)

    def where(self, condition: Column) -> "VectorSet":
        return VectorSet(self.rows.where(condition), self.features, self.positions)


@dataclass(frozen=True)
class ElasticNetModel:
    """A fitted model with its training set and the training row count per label."""

    family: str
    training: VectorSet
    label_counts: dict[float, int]
    classes: list[float]
    fitted: LogisticRegressionModel

    @property
    def entropy(self) -> float:
        """The label entropy, which is the loss of the best intercept-only model."""
        priors = np.array(list(self.label_counts.values())) / sum(
            self.label_counts.values()
        )
        return float(priors @ np.log(1 / priors))

    @property
    def losses(self) -> list[float]:
        """The solver's objective before training and after each iteration.

        MLlib initialises a softmax model from smoothed class priors, so its initial loss is
        slightly above the entropy.
        """
        return list(self.fitted.summary.objectiveHistory)

    @property
    def weights(self) -> np.ndarray:
        """Feature weights on the original scale: one row if binomial, otherwise one per class."""
        return self.fitted.coefficientMatrix.toArray()[:, self.training.positions] + 0.0

    @property
    def nonzero_weights(self) -> int:
        return int(np.count_nonzero(self.weights))

    def loss_history(self) -> DataFrame:
        spark = self.training.rows.sparkSession
        return create_small_dataframe(
            spark, enumerate(self.losses), "iteration int, loss double"
        )

    def coefficients(self) -> DataFrame:
        """Return `weight` per `feature` (-1 is the intercept) and, if multinomial, `class_index`."""
        intercepts = list(map(finite_intercept, self.fitted.interceptVector.toArray()))
        features = np.append(-1, self.training.features).astype(np.int32)
        columns = {
            "feature": np.tile(features, len(intercepts)),
            "weight": np.column_stack([intercepts, self.weights]).ravel(),
        }
        if self.family == "multinomial":
            classes = np.repeat(self.classes, len(features)).astype(np.int32)
            columns = {"class_index": classes, **columns}
        return self.training.rows.sparkSession.createDataFrame(pa.table(columns))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probabilities`, in `classes` order, and the most probable class as `prediction`."""
        argmax = F.array_position("probabilities", F.array_max("probabilities")).cast(
            "int"
        )
        return (
            self.fitted.transform(df)
            .select(
                *df.columns,
                vector_to_array(F.col("probability")).alias("probabilities"),
            )
            .withColumn(
                "prediction", F.get(literal_array(self.classes, "double"), argmax - 1)
            )
        )

    def tally(self, df: DataFrame) -> Tally:
        is_correct = F.col("prediction") == F.col("label")
        n_rows, n_correct = (
            self.score(df).agg(F.count("*"), F.count_if(is_correct)).first()
        )
        return Tally(n_rows, n_rows, n_correct)

    def class_probabilities(self, df: DataFrame) -> DataFrame:
        """Explode each row into one per class, with `class_index`, `probability` and `predicted`."""
        pairs = F.arrays_zip(
            literal_array(map(int, self.classes), "int"), "probabilities"
        )
        return (
            self.score(df)
            .select("*", F.inline(pairs).alias("class_index", "probability"))
            .withColumn("predicted", F.col("class_index") == F.col("prediction"))
            .drop("features", "probabilities", "prediction")
        )


def fit_elastic_net(
    training_set: VectorSet,
    family: str = "binomial",
    penalty: Penalty = DEFAULT_PENALTY,
    max_iterations: int = DEFAULT_ITERATIONS,
    tolerance: float = 1e-6,
) -> ElasticNetModel:
    """Fit a model on 0/1 labels ('binomial') or any integer class labels ('multinomial')."""
    label_counts_df = training_set.rows.groupBy("label").count()
    label_counts = dict(collect_bounded(label_counts_df, MAX_WEIGHTS, "classes"))
    if not label_counts:
        raise ValueError("There are no vectors to train on.")
    classes = sorted(label_counts) if family == "multinomial" else [0.0, 1.0]
    if (
        family == "multinomial"
        and len(classes) * len(training_set.features) > MAX_WEIGHTS
    ):
        raise ValueError(f"A model can hold at most {MAX_WEIGHTS:,} weights.")
    label_index = F.array_position(literal_array(classes, "double"), F.col("label")) - 1
    estimator = LogisticRegression(
        family=family,
        regParam=penalty.strength,
        elasticNetParam=penalty.l1_share,
        maxIter=max_iterations,
        tol=tolerance,
    )
    model = estimator.fit(
        training_set.rows.select(label_index.alias("label"), "features")
    )
    return ElasticNetModel(family, training_set, label_counts, classes, model)


def regularisation_path(
    training_set: VectorSet, strengths: Sequence[float]
) -> DataFrame:
    """Return the converged binomial objective, non-zero weight count and accuracy per strength."""
    spark = training_set.rows.sparkSession

    def fit_and_evaluate(strength: float) -> tuple:
        model = fit_elastic_net(
            training_set, "binomial", Penalty(strength), 1000, tolerance=1e-10
        )
        accuracy = model.tally(training_set.rows).accuracy
        return strength, model.losses[-1], model.nonzero_weights, accuracy

    schema = (
        "strength double, objective double, nonzero_weights long, train_accuracy double"
    )
    rows = run_concurrently(
        spark, [partial(fit_and_evaluate, strength) for strength in strengths]
    )
    return create_small_dataframe(spark, rows, schema)


def _reindex_features(features: Broadcast) -> Column:
    """Map `indices` to positions in `features`, so hashed ids do not inflate the model size."""

    @F.arrow_udf("array<int>")
    def reindex(indices: pa.Array) -> pa.Array:
        return reindex_lists(features.value, indices)

    return reindex("indices")
