"""Tests for physical plan properties that determine whether a query scales to large inputs."""

import re

import pytest

from flowtally.models.tree import load_tree
from flowtally.models.tree_inspection import score_rows
from flowtally.operators import detectors, words
from flowtally.plans import evaluation, features
from flowtally.plans import words as word_plans
from flowtally.schema import DECLARED_TYPES
from flowtally.sources.csv_records import parse_valid_rows
from flowtally.sources.sparse_vectors import has_binary_label, parse_vectors
from flowtally.sources.tables import read_table
from tests.support import assert_same_rows, get_query_plan, collect_rows


def test_word_count_reads_one_column_and_shuffles_partial_counts_once(
    spark, small_data_dir
):
    lines_df = read_table(spark, small_data_dir, "text_lines")
    plan = get_query_plan(words.count_words(lines_df, patterns=[r"\d+", ","]))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan and "Python" not in plan


def test_filters_do_not_duplicate_parse_expressions(spark, small_data_dir):
    csv_lines_df = read_table(spark, small_data_dir, "coded_csv_lines")
    plan = get_query_plan(
        parse_valid_rows(csv_lines_df, DECLARED_TYPES).where("service = 1")
    )
    assert plan.count("from_csv") == 1 and "Exchange" not in plan
    vectors_df = parse_vectors(read_table(spark, small_data_dir, "vector_lines"))
    assert (
        get_query_plan(vectors_df.where(has_binary_label())).count("regexp_extract_all")
        == 2
    )


def test_holdout_splits_avoid_sort_and_shuffle(spark, small_data_dir):
    plan = get_query_plan(features.repeated_holdout(spark, small_data_dir))
    assert "ReadSchema: struct<record_id:bigint>" in plan and not re.search(
        "Sort|Exchange", plan
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("query", [evaluation.roc_curve, word_plans.word_rank_coverage])
def test_global_windows_are_partitioned_by_slice(spark, small_data_dir, query):
    main_plan, _ = get_query_plan(query(spark, small_data_dir)).split(
        "BroadcastExchange"
    )
    (exchange,) = re.findall("Exchange .*", main_plan)
    assert "_slice" in exchange


@pytest.mark.parametrize(
    "query", [features.one_hot_encode, features.label_index, evaluation.worst_errors]
)
def test_lookup_joins_respect_broadcast_threshold(
    spark, small_data_dir, settings, query
):
    broadcast_join_df = query(spark, small_data_dir)
    assert "SortMergeJoin" not in get_query_plan(broadcast_join_df)
    expected = collect_rows(broadcast_join_df)
    settings("spark.sql.autoBroadcastJoinThreshold", "1")
    shuffle_join_df = query(spark, small_data_dir)
    assert "Broadcast" not in get_query_plan(shuffle_join_df)
    assert_same_rows(collect_rows(shuffle_join_df), expected)


def test_tree_lookup_table_is_constant_folded(spark, small_data_dir):
    tree = load_tree(read_table(spark, small_data_dir, "stored_trees"), "live")
    plan = get_query_plan(
        score_rows(read_table(spark, small_data_dir, "connection_records"), tree, [])
    )
    assert not re.search("from_json|Exchange|Python", plan)


def test_score_counts_use_skew_join_for_hot_key(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.shuffle.partitions", "32")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    ids_df = spark.range(30_000)
    scores_df = ids_df.selectExpr(
        "'a' AS detector",
        "if(id % 3 = 0, 0, id) AS record_id",
        "1D AS label",
        "id / 1e5 AS score",
    )
    records_df = ids_df.selectExpr("id AS record_id", "id % 7 AS service")
    counts_df = detectors.score_counts_by(scores_df, records_df, "service")
    assert len(counts_df.collect()) == 30_000 and "skew=true" in get_query_plan(
        counts_df
    )
