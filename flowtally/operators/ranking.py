"""Ranks and running sums over groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.storage import materialize

SLICE_COLUMN = "_slice"


def assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition by (`group_cols`, `order_by`) and add the partition ID as SLICE_COLUMN.

    There are at most as many slices as shuffle partitions, and a large group spans many of them.
    Spark resamples the boundaries on every execution, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum `<name>` and a group total `<name>_total` for each of `sum_exprs`.

    Equivalent to a window partitioned by `group_cols`, but no task handles more than one slice of
    a group: rows are summed within their slice and then offset by the total of the preceding
    slices. `order_by` must not have ties within a group.
    """
    sliced_df = materialize(assign_range_slices(df, group_cols, order_by))
    offsets = F.broadcast(_compute_slice_offsets(sliced_df, group_cols, sum_exprs))
    join_condition = reduce(
        and_,
        (
            F.col(key).eqNullSafe(F.col(f"_of_{key}"))
            for key in (*group_cols, SLICE_COLUMN)
        ),
    )
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = []
    for name, value in sum_exprs.items():
        offset = F.coalesce(f"_{name}_before", F.lit(0))
        sum_cols.append((offset + F.sum(value).over(running_window)).alias(name))
        sum_cols.append(
            F.coalesce(f"_{name}_total", F.sum(value).over(full_window)).alias(
                f"{name}_total"
            )
        )
    return sliced_df.join(offsets, join_condition, "left").select(
        *df.columns, *sum_cols
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a consecutive, 1-based `rank` within each group, and the group size `rank_total`."""
    return with_running_sums(df, group_cols, order_by, {"rank": F.lit(1)})


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their `rank`.

    Up to the window group limit threshold, Spark applies the limit in every task before the
    shuffle, so a skewed group shuffles only `k` rows per task. A larger `k` uses `with_rank`.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= threshold:
        ranked = df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked = with_rank(df, group_cols, order_by).drop("rank_total")
    return ranked.where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute per-slice offsets and group totals for groups that span multiple slices.

    Only a slice's first and last group can cross its boundaries. That gives at most two rows per
    shuffle partition regardless of data size, so the result is safe to broadcast.
    """
    if len(sliced_df.inputFiles()) == 1:
        # One file means one slice. Spark optimizes away a join with a known-empty relation.
        sliced_df = sliced_df.limit(0)
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sliced_df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(*(F.sum(value).alias(f"_{name}") for name, value in sum_exprs.items()))
        .select(
            *(F.col(key).alias(f"_of_{key}") for key in (*group_cols, SLICE_COLUMN)),
            *(
                F.sum(f"_{name}").over(preceding_window).alias(f"_{name}_before")
                for name in sum_exprs
            ),
            *(
                F.sum(f"_{name}").over(group_window).alias(f"_{name}_total")
                for name in sum_exprs
            ),
            F.count("*").over(group_window).alias("_slices"),
        )
        .where(F.col("_slices") > 1)
    )
