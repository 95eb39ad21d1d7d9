"""Reference MLlib logistic regression on numeric and one-hot features, used to validate ours."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import all_finite
from flowtally.models.holdout import FitResult, Tally
from flowtally.models.logistic_scoring import (
    INTERCEPT,
    Weights,
    finite_intercept,
    get_fixed_terms,
    score_rows,
    term_of,
    weights_to_df,
)
from flowtally.models.newton import MAX_ITERATIONS, Penalty
from flowtally.schema import FeatureRoles


def fit_pipeline(
    df: DataFrame, roles: FeatureRoles, is_train: Column, penalty: Penalty
) -> FitResult[Weights]:
    """Fit category indexes and weights where `is_train` is true, and test where it is false."""
    split_df = df.withColumn("_trains", is_train)
    model = _fit_weights(
        df.where(is_train & all_finite(df, roles.numeric)), roles, penalty
    )
    scored_df = score_rows(
        split_df, roles, weights_to_df(df.sparkSession, model), ["_trains", "label"]
    )
    is_correct = F.col("prediction") == F.col("label")
    counts_df = scored_df.groupBy("_trains").agg(F.count("*"), F.count_if(is_correct))
    counts_by_split = {split: counts for split, *counts in counts_df.collect()}
    totals = dict(split_df.groupBy("_trains").count().collect())
    train, test = (
        Tally(totals.get(split, 0), *counts_by_split.get(split, (0, 0)))
        for split in (True, False)
    )
    return FitResult(model, train, test)


def _fit_weights(train_df: DataFrame, roles: FeatureRoles, penalty: Penalty) -> Weights:
    weights = dict.fromkeys(get_fixed_terms(roles), 0.0)
    if train_df.isEmpty():
        return weights
    categorical_cols = list(roles.categories)
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "block")
    )
    stages = [
        # The encoder drops the last index, which is reserved for unseen labels and never occurs here.
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*roles.numeric, *one_hot_cols], outputCol="features"
        ),
        LogisticRegression(
            family="binomial",
            maxIter=MAX_ITERATIONS,
            regParam=penalty.strength,
            elasticNetParam=penalty.l1_share,
        ),
    ]
    features_df = train_df.select(
        "label", *roles.numeric, *map(term_of, categorical_cols)
    )
    indexer, *_, model = Pipeline(stages=stages).fit(features_df).stages
    terms = [
        *roles.numeric,
        *(term for labels in indexer.labelsArray for term in labels),
    ]
    fitted_weights = zip(terms, model.coefficients.toArray().tolist(), strict=True)
    return (
        weights | dict(fitted_weights) | {INTERCEPT: finite_intercept(model.intercept)}
    )
