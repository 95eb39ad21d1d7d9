"""Profile classes and features before model training."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.frames import create_small_dataframe
from flowtally.functions.labels import attack_label
from flowtally.functions.numbers import array_of, is_finite, literal_array
from flowtally.functions.sketches import merge_salt
from flowtally.operators.blocks import Blocks, columns_to_matrix
from flowtally.operators.ranking import with_running_sums
from flowtally.schema import FeatureRoles
from flowtally.storage import materialize

# A KLL sketch of this size has a normalized rank error of at most 0.0004, with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192


def class_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per raw class value, including null, and add each class's binary `label`."""
    counts = df.groupBy(column).count()
    return counts.select(column, attack_label(column).alias("label"), "count")


def label_counts(classes: DataFrame) -> DataFrame:
    """Aggregate the result of `class_counts` into a `count` per label."""
    return classes.groupBy("label").agg(F.sum("count").alias("count"))


def summarize_classes(classes: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the first `limit` classes by name, with overall `label_count` and `total_count`."""
    label_totals = {0.0: 0, 1.0: 0} | dict(label_counts(classes).collect())
    label_count = F.when(F.col("label") == 0, label_totals[0.0]).otherwise(
        label_totals[1.0]
    )
    totals = {
        "label_count": label_count.cast("long"),
        "total_count": F.lit(sum(label_totals.values())).cast("long"),
    }
    return classes.orderBy(column).limit(limit).withColumns(totals)


def describe_features(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute summary statistics per feature and group.

    Null and non-finite values count as missing and are excluded from the min, max, mean and
    sample standard deviation.
    """
    value = F.when(is_finite(F.col("value")), F.col("value"))
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    stats = (
        _unpivot_features(df, features, *group_cols)
        .groupBy("position", *group_cols)
        .agg(
            F.count(value).alias("finite_count"),
            F.count_if(value.isNull()).alias("missing_count"),
            F.count_if(value != 0).alias("nonzero_count"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.avg(value).alias("mean"),
            F.when(is_constant, 0.0).otherwise(F.stddev_samp(value)).alias("stddev"),
        )
    )
    return stats.select(_feature_name(features), *stats.columns[1:])


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of finite columns; null if either is constant.

    One scan computes means and ranges, and a second sums the cross products of the centered, scaled
    values, which is numerically stable for columns of very different magnitudes.
    """
    num_cols = len(columns)
    means = np.zeros(num_cols)
    ranges = np.zeros(num_cols)
    grouped = _unpivot_features(df, columns).groupBy("position")
    for position, mean, value_range in grouped.agg(
        F.avg("value"), F.max("value") - F.min("value")
    ).collect():
        means[position], ranges[position] = mean, value_range
    scale = np.where(ranges > 0, ranges, 1.0)

    def add_cross_products(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        centered = (columns_to_matrix(batch, columns).T - means) / scale
        acc += centered.T @ centered

    gram_matrix = Blocks.of(df, columns).sum(add_cross_products, (num_cols, num_cols))
    norms = np.sqrt(gram_matrix.diagonal())

    def compute_correlation(i: int, j: int) -> float | None:
        if ranges[i] == 0 or ranges[j] == 0:
            return None
        return float(np.clip(gram_matrix[i, j] / (norms[i] * norms[j]), -1, 1))

    return create_small_dataframe(
        df.sparkSession,
        (
            (columns[i], columns[j], compute_correlation(i, j))
            for i, j in combinations(range(num_cols), 2)
        ),
        "first_name string, second_name string, correlation double",
    )


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute the inner edges of equal-frequency bins over each feature's finite values.

    One scan builds a quantile sketch per feature and task, and only the sketches are shuffled.
    """
    ranks = ", ".join(f"{edge / num_bins}D" for edge in range(1, num_bins))
    quantiles = F.expr(f"kll_sketch_get_quantile_double(sketch, array({ranks}))")
    return (
        _unpivot_features(df, features)
        .where(is_finite(F.col("value")))
        .groupBy("position", merge_salt())
        .agg(F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("position")
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select("position", F.posexplode(quantiles).alias("place", "value"))
        .select(_feature_name(features), (F.col("place") + 1).alias("edge"), "value")
    )


def find_best_splits(
    df: DataFrame, features: Sequence[str], label: str = "label"
) -> DataFrame:
    """Search all midpoint thresholds of each finite feature for the highest Gini gain.

    Rows are aggregated to counts per distinct value, and running sums over those give the left and
    right counts of every candidate split. A constant feature has gain 0 and a null threshold.
    """
    value_counts = materialize(
        _unpivot_features(df, features, label)
        .groupBy("position", "value")
        .agg(F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("ones"))
    )
    sum_exprs = {"left": F.col("rows"), "left_ones": F.col("ones")}
    candidates = with_running_sums(
        value_counts, ["position"], [F.asc("value")], sum_exprs
    )
    # The gain is 2 * cross_diff^2 / (n^2 * left * right). cross_diff uses exact decimal arithmetic
    # so that equal gains compare equal and ties resolve to the lowest threshold.
    cross_diff = (
        "CAST(left_ones AS decimal(19)) * CAST(left_total AS decimal(18))"
        " - CAST(left_ones_total AS decimal(19)) * CAST(left AS decimal(18))"
    )
    gain = f"2 * (pow({cross_diff}, 2) / (double(left) * (left_total - left))) / pow(left_total, 2)"
    best_candidates = materialize(
        candidates.where("left < left_total")
        .groupBy("position")
        .agg(
            F.expr(f"max(struct({gain} AS gain, -value, value AS below, left))").alias(
                "best"
            )
        )
        .select(
            "position",
            "best.gain",
            "best.below",
            F.col("best.left").alias("left_count"),
        )
    )
    splits = (
        value_counts.join(best_candidates, "position")
        .where(F.col("value") > F.col("below"))
        .groupBy(*best_candidates.columns)
        .agg((F.col("below") / 2 + F.min("value") / 2).alias("threshold"))
    )
    all_features = create_small_dataframe(
        df.sparkSession, enumerate(features), "position int, feature string"
    )
    return (
        all_features.join(splits, "position", "left")
        .select("feature", "threshold", "gain", "left_count")
        .fillna({"gain": 0.0})
    )


def compute_drift(df: DataFrame, roles: FeatureRoles, is_later: Column) -> DataFrame:
    """Compute each feature's drift and unseen value count between the earlier and later periods.

    `distance` is the Kolmogorov-Smirnov statistic for numeric features and the total variation
    distance for categorical ones. A value is unseen if it is outside the earlier range or is a new
    categorical code. Both metrics are null unless both periods have a finite value. Rows where
    `is_later` is null are excluded.
    """
    features = [*roles.numeric, *roles.categories]
    period_df = df.withColumn("_later", is_later).where(F.col("_later").isNotNull())
    value, earlier, later = map(F.col, ("value", "earlier", "later"))
    counts = (
        _unpivot_features(period_df, features, "_later")
        .groupBy("position", F.when(is_finite(value), value).alias("value"))
        .agg(
            F.count_if(~F.col("_later")).alias("earlier"),
            F.count_if("_later").alias("later"),
        )
    )
    periods = ("earlier", "later")
    is_present = value.isNotNull().cast("int")
    sum_exprs = {f"{period}_so_far": F.col(period) * is_present for period in periods}
    earlier_cumulative = F.col("earlier_so_far")
    earlier_total = F.col("earlier_so_far_total")

    def abs_proportion_diff(earlier_count: Column, later_count: Column) -> Column:
        return F.abs(
            F.try_divide(earlier_count, earlier_total)
            - F.try_divide(later_count, "later_so_far_total")
        )

    is_categorical = F.col("position") >= len(roles.numeric)
    is_unseen = (earlier == 0) & (
        is_categorical | earlier_cumulative.isin(0, earlier_total)
    )
    distance = F.when(
        is_categorical, F.sum(abs_proportion_diff(earlier, later) * is_present) / 2
    ).otherwise(F.max(abs_proportion_diff(earlier_cumulative, F.col("later_so_far"))))
    count_exprs = {
        **{f"{period}_count": F.sum(F.col(period) * is_present) for period in periods},
        **{
            f"{period}_missing": F.sum(F.col(period) * (1 - is_present))
            for period in periods
        },
    }
    unseen_count = F.when(
        distance.isNotNull(), F.sum(later * is_present * is_unseen.cast("int"))
    )
    metrics = (
        with_running_sums(counts, ["position"], [value], sum_exprs)
        .groupBy("position")
        .agg(*count_exprs.values(), distance, unseen_count)
        .toDF("position", *count_exprs, "distance", "unseen_count")
    )
    all_features = create_small_dataframe(
        df.sparkSession, enumerate(features), "position int, feature string"
    )
    return (
        all_features.join(metrics, "position", "left")
        .fillna(0, list(count_exprs))
        .drop("position")
    )


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *keep_cols: str
) -> DataFrame:
    return df.select(
        *keep_cols, F.posexplode(array_of(features)).alias("position", "value")
    )


def _feature_name(features: Sequence[str]) -> Column:
    return F.get(literal_array(features, "string"), "position").alias("feature")
