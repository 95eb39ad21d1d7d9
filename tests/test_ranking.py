import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from flowtally.frames import create_small_dataframe
from flowtally.operators.ranking import (
    SLICE_COLUMN,
    with_running_sums,
    assign_range_slices,
    top_k,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

GROUP_SIZES = {None: 300, "hot": 900, "one": 1, **{f"small {n}": 20 for n in range(10)}}


@pytest.fixture
def weights():
    rng = random.Random(3)
    return {key: rng.choices(range(-2, 9), k=size) for key, size in GROUP_SIZES.items()}


@pytest.fixture
def rows(spark, weights):
    data = [(key, *entry) for key in weights for entry in enumerate(weights[key])]
    random.Random(4).shuffle(data)
    return create_small_dataframe(spark, data, "key string, place long, weight long")


def test_running_sums_cross_slice_boundaries(rows, weights):
    expected = [
        (key, position, group_weights[position], running_sum, sum(group_weights))
        for key, group_weights in weights.items()
        for position, running_sum in enumerate(accumulate(group_weights))
    ]
    result_df = with_running_sums(
        rows, ["key"], [F.asc("place")], {"so_far": F.col("weight")}
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_hot_key_is_split_across_slices(rows):
    sizes = collect_rows(
        assign_range_slices(rows, ["key"], [F.asc("place")])
        .groupBy(SLICE_COLUMN)
        .count()
    )
    assert max(size for _, size in sizes) < GROUP_SIZES["hot"] / 3


@pytest.mark.parametrize(
    "threshold, limits_before_shuffle", [("1000", True), ("2", False)]
)
def test_top_k(rows, settings, threshold, limits_before_shuffle):
    settings("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    top_df = top_k(rows, ["key"], [F.asc("place")], 3).select("key", "place", "rank")
    expected = [
        (key, n, n + 1)
        for key, size in GROUP_SIZES.items()
        for n in range(min(size, 3))
    ]
    assert (
        "row_number(), 3, Partial" in get_query_plan(top_df)
    ) == limits_before_shuffle
    assert_same_rows(collect_rows(top_df), expected)
