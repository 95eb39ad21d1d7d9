"""Check that single-tree training limits partition size and uses all training rows."""

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from flowtally.functions.sampling import in_training
from flowtally.jobs import tree_studies
from flowtally.models import single_tree
from flowtally.schema import FEATURES
from tests.support import collect_rows

RECORDS, TASK_ROWS = 3000, 400


@pytest.fixture
def records(spark):
    """Return one partition of synthetic connections, labelled as attacks when `src_bytes` > 6."""
    feature_exprs = (
        f"id % {10 if name == 'src_bytes' else 3} AS `{name}`" for name in FEATURES
    )
    ids_df = spark.range(RECORDS, numPartitions=1)
    return ids_df.selectExpr(
        "id AS record_id", "double(id % 10 > 6) AS label", *feature_exprs
    )


@pytest.fixture
def task_rows(monkeypatch):
    """Return a list that captures the row count of each input partition when `fit` is called."""
    partition_sizes = []
    original_fit = DecisionTreeClassifier.fit

    def fit_spy(estimator, df):
        partition_sizes.extend(
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", fit_spy)
    monkeypatch.setitem(vars(single_tree), "VALUES_PER_TASK", TASK_ROWS * len(FEATURES))
    return partition_sizes


def test_train_tree_limits_partition_size(records, task_rows, output):
    nodes_df = tree_studies.train_tree(records, output)
    assert max(task_rows) <= TASK_ROWS and sum(task_rows) == RECORDS
    assert collect_rows(
        nodes_df.select("node_path", "threshold", "row_count", "attack_count")
    ) == [
        ("T", 6.5, 3000, 900),
        ("TL", None, 2100, 0),
        ("TR", None, 900, 900),
    ]


def test_depth_sweep_limits_partition_size(records, task_rows):
    sweep_df = tree_studies.depth_sweep(records, 2, seed=1)
    assert max(task_rows) <= TASK_ROWS
    assert sum(task_rows) == records.where(in_training("record_id", 1)).count()
    assert collect_rows(sweep_df) == [(1, 2, 1.0, 1.0, True), (2, 2, 1.0, 1.0, False)]


def test_holdout_predictions_limit_partition_size(records, task_rows):
    scored_df = tree_studies.holdout_predictions(records, seed=1)
    assert max(task_rows) <= TASK_ROWS
    assert sum(task_rows) == scored_df.where("side = 'train'").count()
    assert scored_df.where("probability = label").count() == RECORDS
