"""Encode connections once into stored feature vectors, and train MLlib estimators on them."""

from functools import partial

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.frames import run_concurrently
from flowtally.jobs.prepare import prepare_labelled_records
from flowtally.models.newton import MAX_ITERATIONS
from flowtally.models.tree import TreeParams
from flowtally.operators import encoding
from flowtally.schema import (
    CATEGORICAL_FEATURES,
    DECLARED_ROLES,
    FEATURES,
    NUMERIC_FEATURES,
)
from flowtally.sinks.reports import OutputFolder

PASSTHROUGH_COLUMNS = ("record_id", "side", "label")
LEARNERS = {
    "tree": partial(
        DecisionTreeClassifier,
        maxDepth=TreeParams.depth,
        maxBins=TreeParams.bins,
        seed=0,
    ),
    "logistic": partial(LogisticRegression, family="binomial", maxIter=MAX_ITERATIONS),
}


def store_vectors(
    records: DataFrame, train_condition: Column, output: OutputFolder
) -> dict[str, DataFrame]:
    """Write `tree_vectors` and `logistic_vectors` with MLlib's `label` and `features` columns.

    Records matching `train_condition` get `side` 'train' and are used to fit the category encoder.
    Records that an encoding drops because of a non-finite value are counted in `counters`.
    """
    with_split_df = records.withColumn(
        "side", F.when(train_condition, "train").otherwise("test")
    )
    encoder = encoding.CategoryEncoder.learn(
        with_split_df, CATEGORICAL_FEATURES, F.col("side") == "train"
    )
    vectors_by_model = {
        "tree": encoding.assemble_dense(
            prepare_labelled_records(with_split_df), PASSTHROUGH_COLUMNS, FEATURES
        ),
        "logistic": encoding.assemble_one_hot(
            prepare_labelled_records(with_split_df, NUMERIC_FEATURES),
            PASSTHROUGH_COLUMNS,
            DECLARED_ROLES,
            encoder,
        ),
    }
    vector_tables = {
        model: output.table(f"{model}_vectors", encoding.to_mllib_vectors(vectors))
        for model, vectors in vectors_by_model.items()
    }
    total_count = records.count()
    output.counters(
        **{
            f"{model}_dropped": total_count - table.count()
            for model, table in vector_tables.items()
        }
    )
    return vector_tables


def train_on_vectors(vector_tables: dict[str, DataFrame]) -> DataFrame:
    """Fit each model on its training vectors and return a `prediction` for every vector.

    `size` and `nonzeros` count a vector's entries. Without training vectors, all predictions are 0.
    """
    trainers = [
        partial(_fit_and_predict, model, vectors)
        for model, vectors in vector_tables.items()
    ]
    tree_df, logistic_df = run_concurrently(
        vector_tables["tree"].sparkSession, trainers
    )
    return tree_df.union(logistic_df)


def _fit_and_predict(model: str, vectors: DataFrame) -> DataFrame:
    train_df = vectors.where(F.col("side") == "train")
    if train_df.isEmpty():
        scored_df = vectors.withColumn("prediction", F.lit(0.0))
    else:
        scored_df = LEARNERS[model]().fit(train_df).transform(vectors)
    vector_struct = F.unwrap_udt("features")
    return scored_df.select(
        F.lit(model).alias("model"),
        *PASSTHROUGH_COLUMNS,
        F.coalesce(vector_struct["size"], F.size(vector_struct["values"])).alias(
            "size"
        ),
        F.size(F.array_remove(vector_struct["values"], 0.0)).alias("nonzeros"),
        "prediction",
    )
