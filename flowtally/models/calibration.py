"""Platt scaling: fit one logistic curve per group to convert raw scores into probabilities.

The parameters of all groups are kept in a DataFrame. Each Newton step joins it to the counts,
aggregates by group, and solves the 2x2 system with column expressions. The number of passes is
therefore independent of the number of groups, and no group's rows are ever collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.models.newton import MAX_ITERATIONS
from flowtally.storage import materialize

TOLERANCE = 1e-20

# Curves are fitted as a + b * x, where x is the score min-max scaled to [0, 1].
_TRIAL_EXPRS = (
    "positives + negatives AS rows",
    "(score - low) / span AS x",
    "a + step_a + (b + step_b) * x AS margin",
    "rows / (1 + exp(-margin)) - positives AS residual",
    "rows / (2 + 2 * cosh(margin)) AS variance",
)
_AGGREGATE_EXPRS = (
    "sum(rows * (greatest(margin, 0) + log1p(exp(-abs(margin)))) - positives * margin) AS tried",
    "sum(residual) AS g0",
    "sum(residual * x) AS g1",
    "sum(variance) AS h00",
    "sum(variance * x) AS h01",
    "sum(variance * x * x) * (1 + 1e-12) AS h11",
)
_NEWTON_STEP_EXPRS = (
    "tried <= loss + 1e-12 * row_count AS better",
    "try_divide(h01, h00) AS centre",
    "try_divide(g0 * centre - g1, h11 - h01 * centre) AS next_b",
    "try_divide(-g0, h00) - centre * next_b AS next_a",
)
# Accept the trial step and set the next one, or backtrack if the loss increased.
_UPDATE_EXPRS = (
    "if(better, a + step_a, a) AS a",
    "if(better, b + step_b, b) AS b",
    "if(better, next_a, step_a / 4) AS step_a",
    "if(better, next_b, step_b / 4) AS step_b",
    "if(better, tried, loss) AS loss",
    f"NOT better OR -(g0 * next_a + g1 * next_b) / 2 > {TOLERANCE} * row_count AS active",
)


def calibrate(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Return `row_count` and the maximum-likelihood `intercept` and `slope` for each group.

    `counts_df` comes from `roc.score_counts`. Both parameters are null where the classes' score
    ranges do not overlap, as no finite maximum exists in that case.
    """
    counts_df = materialize(
        counts_df.select(
            F.struct(group_col).alias("key"), "score", "positives", "negatives"
        )
    )
    pos_score, neg_score = (
        F.when(F.col(c) > 0, F.col("score")) for c in ("positives", "negatives")
    )
    has_overlap = (F.max(pos_score) > F.min(neg_score)) & (
        F.max(neg_score) > F.min(pos_score)
    )
    params_df = materialize(
        counts_df.groupBy("key").agg(
            F.sum(F.col("positives") + F.col("negatives")).alias("row_count"),
            F.min("score").alias("low"),
            (F.max("score") - F.min("score")).alias("span"),
            *(
                F.when(has_overlap, 0.0).alias(name)
                for name in ("a", "b", "step_a", "step_b")
            ),
            F.lit(float("inf")).alias("loss"),
            has_overlap.alias("active"),
        )
    )
    for _ in range(MAX_ITERATIONS):
        if params_df.where("active").isEmpty():
            break
        finished_df = params_df.where("active IS NOT TRUE")
        params_df = materialize(
            finished_df.unionByName(
                _run_newton_iteration(params_df.where("active"), counts_df)
            )
        )
    slope = F.try_divide("b", "span")
    intercept = F.col("a") - slope * F.col("low")
    return params_df.select(
        "key.*", "row_count", intercept.alias("intercept"), slope.alias("slope")
    )


def _run_newton_iteration(params_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    return (
        counts_df.join(params_df, "key")
        .selectExpr("*", *_TRIAL_EXPRS)
        .groupBy(*params_df.columns)
        .agg(*map(F.expr, _AGGREGATE_EXPRS))
        .selectExpr("*", *_NEWTON_STEP_EXPRS)
        .selectExpr("key", "row_count", "low", "span", *_UPDATE_EXPRS)
    )
