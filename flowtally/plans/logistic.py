"""Queries that train or apply logistic regression on connection records and sparse vectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.jobs import diagnostics, file_scoring, logistic_studies, prepare, scoring
from flowtally.jobs.runs import DEFAULT_RUNS, FIRST_LOGISTIC_SEED
from flowtally.models.elastic_net import VectorSet, fit_elastic_net, regularisation_path
from flowtally.models.logistic_scoring import explain_alerts
from flowtally.models.tree import load_tree
from flowtally.operators.splits import generate_run_seeds
from flowtally.plans import sql_fragments as sql
from flowtally.plans.trees import LIVE_TREE
from flowtally.schema import (
    CATEGORICAL_FEATURES,
    DECLARED_ROLES,
    FEATURES,
    NUMERIC_FEATURES,
)
from flowtally.sinks.reports import OutputFolder
from flowtally.sources.sparse_vectors import has_binary_label, has_class_label
from flowtally.sources.tables import read_repartitioned, read_table, table_path

TUNED_STRENGTHS = (0.0, 0.001, 0.01, 0.1, 0.3)
TUNING_FOLDS = 3
PATH_STRENGTHS = (0.3, 0.1, 0.03, 0.01, 0.003)


def _read_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_labelled_records(
        read_repartitioned(spark, data_dir, "connection_records"), NUMERIC_FEATURES
    )


def _vectors(
    spark: SparkSession, data_dir: str, folder: str, usable: Column
) -> VectorSet:
    lines = read_repartitioned(spark, data_dir, "vector_lines").where(
        F.col("folder") == folder
    )
    return diagnostics.store_split_vectors(lines, usable, OutputFolder.scratch(spark))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unregularised model on all valid records, save it, and return its coefficients."""
    records = _read_training_records(spark, data_dir)
    return logistic_studies.train_logistic(records, OutputFolder.scratch(spark))


def logistic_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit category dictionaries and a model on a seeded training split; score train and test sets."""
    records = _read_training_records(spark, data_dir)
    return logistic_studies.holdout_predictions(records, FIRST_LOGISTIC_SEED)


def logistic_penalty_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularisation strength by cross-validation, then refit and save the model."""
    return logistic_studies.tune_penalty(
        _read_training_records(spark, data_dir),
        TUNED_STRENGTHS,
        TUNING_FOLDS,
        FIRST_LOGISTIC_SEED,
        OutputFolder.scratch(spark),
    )


def logistic_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict attack probabilities for connections using the stored weights, and save them."""
    records = read_table(spark, data_dir, "connection_records")
    weights = read_table(spark, data_dir, "stored_weights")
    return scoring.score_with_weights(records, weights, OutputFolder.scratch(spark))


_MARGIN_TERMS = [
    "coalesce(w['intercept'], 0)",
    *(f"""coalesce(w['{name}'], 0) * "{name}" """ for name in NUMERIC_FEATURES),
    *(
        f"coalesce(w['{name}=' || {name}], w['{name}=*'], 0)"
        for name in CATEGORICAL_FEATURES
    ),
]
LOGISTIC_BATCH_SCORING_SQL = f"""
    SELECT record_id, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::DOUBLE AS prediction
    FROM (
        SELECT record_id, {" + ".join(_MARGIN_TERMS)} AS margin
        FROM connection_records, (SELECT map(list(term), list(weight)) AS w FROM stored_weights)
        WHERE {sql.all_finite(NUMERIC_FEATURES)}
    )
"""


def logistic_alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each alert raised by the stored model."""
    records = read_repartitioned(spark, data_dir, "connection_records")
    weights = read_table(spark, data_dir, "stored_weights")
    return explain_alerts(records, DECLARED_ROLES, weights, "record_id")


_EFFECTS = dict(zip((*NUMERIC_FEATURES, *CATEGORICAL_FEATURES), _MARGIN_TERMS[1:]))
LOGISTIC_ALERT_REASONS_SQL = f"""
    WITH effects AS (
        SELECT record_id, {" + ".join(_MARGIN_TERMS)} > 0 AS alerts,
            unnest(range({len(FEATURES)})) AS place, unnest({sql.texts()}) AS feature,
            unnest([{", ".join(_EFFECTS[name] for name in FEATURES)}]) AS effect
        FROM connection_records, (SELECT map(list(term), list(weight)) AS w FROM stored_weights)
        WHERE {sql.all_finite(NUMERIC_FEATURES)}
    )
    SELECT record_id,
        row_number() OVER (PARTITION BY record_id ORDER BY contribution DESC, place)::INT AS rank,
        feature, contribution
    FROM (SELECT *, effect - avg(effect) OVER (PARTITION BY place) AS contribution FROM effects)
    WHERE alerts QUALIFY rank <= 3
"""


def unlabelled_file_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled schemaless files, then classify the unlabelled ones."""
    input_path = table_path(data_dir, "named_csv_lines")
    saved_model = file_scoring.train_on_files(input_path, OutputFolder.scratch(spark))
    return file_scoring.score_files(
        saved_model, input_path, OutputFolder.scratch(spark)
    )


def feature_interaction_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use tree leaves as regression features to test if interactions explain the performance gap."""
    return logistic_studies.evaluate_leaf_interactions(
        prepare.prepare_labelled_records(
            read_repartitioned(spark, data_dir, "connection_records")
        ),
        load_tree(read_table(spark, data_dir, "stored_trees"), LIVE_TREE),
        generate_run_seeds(DEFAULT_RUNS, FIRST_LOGISTIC_SEED),
        OutputFolder.scratch(spark),
    )


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a sparse binary elastic-net model; index -1 is the intercept."""
    return fit_elastic_net(
        _vectors(spark, data_dir, "binary", has_binary_label())
    ).coefficients()


def elastic_net_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elastic-net objective value before training and after each iteration."""
    return fit_elastic_net(
        _vectors(spark, data_dir, "binary", has_binary_label())
    ).loss_history()


def elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elastic-net fit and sparsity at decreasing regularisation strengths."""
    return regularisation_path(
        _vectors(spark, data_dir, "binary", has_binary_label()), PATH_STRENGTHS
    )


def elastic_net_training_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC curve of the elastic-net model on its training set."""
    vectors = _vectors(spark, data_dir, "binary", has_binary_label())
    model = fit_elastic_net(vectors.where(F.col("side") == "train"))
    return diagnostics.training_roc(model)


def elastic_net_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a binary model on the training set and return each vector's score and prediction."""
    vectors = _vectors(spark, data_dir, "binary", has_binary_label())
    model = fit_elastic_net(vectors.where(F.col("side") == "train"))
    return diagnostics.score_binary(model, vectors.rows)


def multinomial_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient matrix and intercepts of an elastic-net softmax model."""
    vectors = _vectors(spark, data_dir, "multiclass", has_class_label())
    return fit_elastic_net(vectors, "multinomial").coefficients()


def multinomial_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for train and test vectors with an elastic-net softmax model."""
    vectors = _vectors(spark, data_dir, "multiclass", has_class_label())
    model = fit_elastic_net(vectors.where(F.col("side") == "train"), "multinomial")
    return model.class_probabilities(vectors.rows).select(
        "line_id", "class_index", "side", "label", "probability", "predicted"
    )
