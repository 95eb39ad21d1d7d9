"""Exact ROC curves and derived metrics.

Input is a DataFrame with a `label` of 0 or 1, a `score`, and any grouping columns. Rows are first
aggregated to counts per distinct score, which handles heavily tied scores; the running sums over
those are distributed across tasks, which handles groups with many distinct scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.operators.ranking import (
    SLICE_COLUMN,
    with_running_sums,
    assign_range_slices,
)

SLICE_TOTALS = ("positives", "negatives", "wins")
MAX_EXACT_POINTS = 1000
# Downsampling keeps both endpoints of every segment, and a segment covers less than 1/RATE_STEPS of
# fpr + tpr and less than 1/POINT_STEPS of the points. That keeps the AUC error below 1/1500.
RATE_STEPS = 375
POINT_STEPS = 128


def score_counts(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct score."""
    return scores.groupBy(*group_cols, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def cumulative_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add cumulative counts to `score_counts` output, using each score as an inclusive threshold.

    The new columns are `tp`, `fp` and the score's rank `point`, each with a per-group `_total`.
    """
    sum_exprs = {"point": F.lit(1), "tp": F.col("positives"), "fp": F.col("negatives")}
    return with_running_sums(counts, group_cols, [F.desc("score")], sum_exprs)


def curve(cumulative_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the origin and one ROC point per distinct score, for each group with both labels."""
    return _with_origin(
        _roc_points(cumulative_df, group_cols).drop("point_total"), group_cols
    )


def downsample_roc_curve(
    cumulative_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Like `curve`, but downsample curves longer than MAX_EXACT_POINTS to 100-2000 exact points."""
    point = F.col("point")
    num_points = F.col("point_total")
    progress = (
        F.col("fpr") + F.col("tpr")
    ) * RATE_STEPS + point / num_points * POINT_STEPS
    segment_id = F.when(num_points <= MAX_EXACT_POINTS, point).otherwise(
        F.floor(progress)
    )
    values = F.struct("threshold", "fpr", "tpr")
    # A group has at most MAX_EXACT_POINTS segments, so its sampled points fit in one row.
    sampled_points = (
        _roc_points(cumulative_df, group_cols)
        .groupBy(*group_cols, segment_id)
        .agg(F.array_distinct(F.array(F.min(values), F.max(values))).alias("ends"))
        .groupBy(*group_cols)
        .agg(F.sort_array(F.flatten(F.collect_list("ends")), asc=False).alias("kept"))
        .select(*group_cols, F.posexplode("kept").alias("place", "values"))
        .select(*group_cols, (F.col("place") + 1).alias("point"), "values.*")
    )
    return _with_origin(sampled_points, group_cols)


def compute_auc(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute label totals and the exact `auc` per group of `score_counts` output.

    `wins` is the Mann-Whitney U statistic: a positive-negative pair counts 1 if the positive scores
    higher and 0.5 if they tie. It is computed within each score slice first, which avoids
    materializing a table. `auc` is null if either label is absent.
    """
    order_by = [F.desc("score")]
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order_by)
    cumulative_positives = F.sum("positives").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_totals = (
        assign_range_slices(counts, group_cols, order_by)
        .withColumn(
            "wins", F.col("negatives") * (cumulative_positives - F.col("positives") / 2)
        )
        .groupBy(*group_cols, SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in SLICE_TOTALS))
    )
    return compute_auc_from_slices(slice_totals, group_cols)


def compute_auc_from_slices(
    slice_totals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge one row of SLICE_TOTALS per group and slice into the result of `compute_auc`."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    positives_above = F.coalesce(F.sum("positives").over(preceding_window), F.lit(0.0))
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        slice_totals.withColumn(
            "wins", F.col("wins") + F.col("negatives") * positives_above
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.try_divide(F.sum("wins"), num_pairs).alias("auc"),
        )
    )


def average_precision(cumulative_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute average precision per group; null for groups without positives.

    Unlike the AUC it depends on class balance, so the positive `base_rate` is also returned.
    """
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    positives = F.sum("positives")
    return cumulative_df.groupBy(*group_cols).agg(
        (positives / (positives + F.sum("negatives"))).alias("base_rate"),
        F.try_divide(F.sum(F.col("positives") * precision), positives).alias(
            "average_precision"
        ),
    )


def find_thresholds_at_fpr(
    cumulative_df: DataFrame, group_cols: Sequence[str], budgets_permille: Sequence[int]
) -> DataFrame:
    """Find the lowest threshold per group that stays within each false positive rate budget."""

    def build_operating_point(budget: int) -> Column:
        within_budget = F.col("fp") * 1000 <= F.col("fp_total") * budget
        return F.struct(
            F.lit(budget).alias("budget_permille"),
            F.min(F.when(within_budget, F.col("score"))).alias("threshold"),
            F.max(F.when(within_budget, _rate("fp")).otherwise(0.0)).alias("fpr"),
            F.max(F.when(within_budget, _rate("tp")).otherwise(0.0)).alias("tpr"),
        )

    operating_points = F.array(*map(build_operating_point, budgets_permille)).alias(
        "choices"
    )
    return (
        _filter_two_class_groups(cumulative_df)
        .groupBy(*group_cols)
        .agg(operating_points)
        .select(*group_cols, F.inline("choices"))
    )


def _rate(count_col: str) -> Column:
    return F.col(count_col) / F.col(f"{count_col}_total")


def _filter_two_class_groups(cumulative_df: DataFrame) -> DataFrame:
    return cumulative_df.where((F.col("tp_total") > 0) & (F.col("fp_total") > 0))


def _roc_points(cumulative_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return _filter_two_class_groups(cumulative_df).select(
        *group_cols,
        "point",
        "point_total",
        F.col("score").alias("threshold"),
        _rate("fp").alias("fpr"),
        _rate("tp").alias("tpr"),
    )


def _with_origin(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    point = "struct(point, threshold, fpr, tpr)"
    origin = "struct(0 AS point, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    points_with_origin = F.expr(
        f"if(point = 1, array({origin}, {point}), array({point}))"
    )
    return points.select(*group_cols, F.inline(points_with_origin))
