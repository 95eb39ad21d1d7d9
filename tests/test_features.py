import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from flowtally.frames import create_small_dataframe
from flowtally.functions.labels import attack_label
from flowtally.functions.sampling import assign_fold
from flowtally.operators import encoding, profile, splits
from flowtally.operators.blocks import Blocks
from flowtally.plans import features
from flowtally.schema import FeatureRoles
from tests.support import read_pandas, collect_rows, to_pandas


def test_only_exact_normal_classes_are_labelled_benign(spark):
    classes = ["normal", "normal.", " normal ", "Normal", "normal\t", "anomaly", None]
    df = create_small_dataframe(spark, zip(classes), "attack string").select(
        attack_label("attack")
    )
    assert [label for (label,) in collect_rows(df)] == [0, 0, 0, 1, 1, 1, 1]


def test_apply_schema_checks_column_count_and_casts_invalid_values_to_null(spark):
    df = create_small_dataframe(
        spark, [("1.5", "tcp"), ("?", "2")], "a string, b string"
    )
    typed_df = encoding.apply_schema(df, {"f0": "double", "f1": "string"})
    assert typed_df.columns == ["f0", "f1"] and collect_rows(typed_df) == [
        (1.5, "tcp"),
        (None, "2"),
    ]
    with pytest.raises(ValueError, match="Expected 3 columns, but found 2"):
        encoding.apply_schema(df, dict.fromkeys(["f0", "f1", "f2"], "double"))


def test_strict_casting_rejects_invalid_values_but_allows_null(spark):
    df = create_small_dataframe(spark, [("1.5",), (None,), ("?",)], "a string")
    valid_df = encoding.apply_schema(df.limit(2), {"f0": "double"}, strict=True)
    assert collect_rows(valid_df) == [(1.5,), (None,)]
    with pytest.raises(SparkRuntimeException, match="A value of f0 is no double"):
        encoding.apply_schema(df, {"f0": "double"}, strict=True).collect()


def test_category_indices_match_mllib_string_indexer(spark):
    train_df = create_small_dataframe(
        spark, zip([2, 2, 10, 10, 7, 7, 7, 1, None]), "code long"
    )
    df = create_small_dataframe(spark, zip([1, 2, 7, 10, 99, None]), "code long")
    indexer = StringIndexer(
        inputCol="code", outputCol="slot", handleInvalid="keep"
    ).fit(train_df)
    indices = dict(
        collect_rows(
            encoding.CategoryEncoder.learn(train_df, ["code"], F.lit(True)).encode(df)
        )
    )
    assert indices == dict(collect_rows(indexer.transform(df)))
    assert indices == {7: 0, 10: 1, 2: 2, 1: 3, 99: 4, None: 4}


def test_empty_vocabulary_has_only_the_reserved_index(spark):
    df = create_small_dataframe(
        spark, [(1, 2.0, "x"), (2, math.nan, "x")], "id long, n double, c string"
    )
    encoder = encoding.CategoryEncoder.learn(df, ["c"], F.lit(False))
    vectors = encoding.assemble_one_hot(
        df, ["id"], FeatureRoles(("n",), ("c",)), encoder
    )
    assert collect_rows(vectors) == [(1, 2, [0, 1], [2.0, 1.0])]
    assert collect_rows(encoder.usage()) == [("c", 0, None, 0, 2)]


def test_split_is_complete_and_independent_of_partitioning(spark):
    train, test = (
        set(collect_rows(df)) for df in splits.split(spark.range(5000), "id", 221)
    )
    repartitioned_train_df, _ = splits.split(
        spark.range(5000).repartition(7), "id", 221
    )
    assert not train & test and len(train | test) == 5000
    assert set(collect_rows(repartitioned_train_df)) == train


def test_split_without_key_column(spark):
    duplicates_df = spark.range(5000).select(F.lit("same"))
    train, test = (df.count() for df in splits.split(duplicates_df, None, 1))
    assert train + test == 5000 and train == pytest.approx(3500, abs=2.5 * 5000**0.5)


def test_holdout_split_ratio_holds_within_each_group(spark, data_dir):
    records = read_pandas(data_dir, "connection_records")
    merged = records.merge(
        to_pandas(features.holdout_split(spark, data_dir)), validate="1:1"
    )
    assert len(merged) == len(records)
    for group_key in (
        merged.service,
        merged.attack,
        merged.captured_at.dt.date,
        merged.record_id // 500,
    ):
        counts = (merged.side == "train").groupby(group_key).agg(["sum", "size"])
        assert (
            abs(counts["sum"] - 0.7 * counts["size"]) <= 2.5 * counts["size"] ** 0.5
        ).all()


def test_repeated_splits_are_independent(spark, data_dir):
    assignments = to_pandas(features.repeated_holdout(spark, data_dir))
    is_test = (
        assignments.pivot(index="record_id", columns="run", values="side") == "test"
    )
    assert (
        list(is_test.columns) == list(range(1, 11))
        and (assignments.seed == assignments.run + 220).all()
    )
    assert np.allclose(is_test.mean(), 0.3, atol=2.5 / len(is_test) ** 0.5)
    overlaps = [(is_test[a] & is_test[b]).mean() for a, b in combinations(is_test, 2)]
    assert np.allclose(overlaps, 0.09, atol=2 / len(is_test) ** 0.5)


def test_fold_sizes_are_balanced(spark):
    sizes = dict(
        collect_rows(spark.range(9000).groupBy(assign_fold("id", 1, 3)).count())
    )
    assert sizes == pytest.approx({0: 3000, 1: 3000, 2: 3000}, abs=200)


def test_correlations_are_numerically_stable_at_extreme_scales_and_offsets(spark):
    x, noise = np.random.default_rng(0).normal(size=(2, 500))
    values = zip(x * 1e-150, (x + noise) * 1e150, x + 1e9, [0.1] * 500)
    df = create_small_dataframe(
        spark, values, "tiny double, huge double, far double, flat double"
    )
    actual = {
        (a, b): r for a, b, r in collect_rows(profile.correlations(df, df.columns))
    }
    assert actual["tiny", "huge"] == pytest.approx(np.corrcoef(x, x + noise)[0, 1])
    assert actual["tiny", "far"] == pytest.approx(1) and actual["far", "flat"] is None
    for row_count in (0, 1):
        correlations_df = profile.correlations(df.limit(row_count), df.columns)
        assert {row.correlation for row in correlations_df.collect()} == {None}


def test_gain_ties_are_broken_by_lowest_threshold(spark):
    values = [
        (x, 4, label) for x, label in enumerate([1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0])
    ]
    df = create_small_dataframe(spark, values, "x long, flat long, label double")
    assert sorted(collect_rows(profile.find_best_splits(df, ["x", "flat"]))) == [
        ("flat", None, 0.0, None),
        ("x", 0.5, pytest.approx(20 / 49 - 5 / 21), 1),
    ]


@pytest.mark.parametrize("collected_cells", [10**6, 0], ids=["collected", "shuffled"])
def test_block_sums(spark, settings, collected_cells):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "70")

    def accumulate_counts(acc, batch):
        acc += np.bincount(batch["id"].to_numpy() % 3, minlength=4).reshape(2, 2)

    with Blocks(spark.range(1000, numPartitions=5)).cached() as blocks:
        assert blocks.sum(accumulate_counts, (2, 2), collected_cells).tolist() == [
            [334, 333],
            [333, 0],
        ]


def test_assembled_vectors_work_with_mllib_estimators(spark):
    df = spark.range(40).selectExpr(
        "id % 4 AS c", "id % 5 AS n", "double(id % 4 = 1) AS label"
    )
    encoder = encoding.CategoryEncoder.learn(df, ["c"], F.lit(True))
    dense_df = encoding.assemble_dense(df, ["label"], ["n", "c"])
    sparse_df = encoding.assemble_one_hot(
        df, ["label"], FeatureRoles(("n",), ("c",)), encoder
    )
    for assembled_df, estimator in (
        (dense_df, DecisionTreeClassifier()),
        (sparse_df, LogisticRegression(maxIter=5)),
    ):
        vectors = encoding.to_mllib_vectors(assembled_df)
        assert (
            estimator.fit(vectors)
            .transform(vectors)
            .where("prediction = label")
            .count()
            == 40
        )
