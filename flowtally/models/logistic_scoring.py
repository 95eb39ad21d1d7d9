"""Represent logistic models as term-weight tables and score rows with them.

The terms are 'intercept', each numeric column's name, each known category value (e.g.
'service=12'), and one fallback per category for null and unknown values (e.g. 'service=*'). Weights
apply to unscaled values and the terms define the category vocabulary, so the table fully describes
the model.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.frames import create_small_dataframe
from flowtally.functions.numbers import all_finite, literal_array, quoted, sigmoid
from flowtally.schema import FeatureRoles

INTERCEPT = "intercept"
OTHER_CATEGORY = "*"
# At or above this margin, the probability rounds to 1 in double precision.
SATURATION_MARGIN = 40.0

Weights = dict[str, float]


def get_fixed_terms(roles: FeatureRoles) -> list[str]:
    """Return the terms that every model has regardless of its training data."""
    return [
        INTERCEPT,
        *roles.numeric,
        *(f"{name}={OTHER_CATEGORY}" for name in roles.categories),
    ]


def term_of(category: str) -> Column:
    """Build the 'category=value' term for a categorical column, aliased to that column's name."""
    value = F.coalesce(F.col(category).cast("string"), F.lit(OTHER_CATEGORY))
    return F.concat(F.lit(f"{category}="), value).alias(category)


def finite_intercept(intercept: float) -> float:
    """Cap the infinite intercept that MLlib returns for a single-class training set."""
    return (
        math.copysign(SATURATION_MARGIN, intercept)
        if math.isinf(intercept)
        else intercept
    )


def weights_to_df(spark: SparkSession, model: Weights) -> DataFrame:
    return create_small_dataframe(spark, model.items(), "term string, weight double")


def score_rows(
    df: DataFrame, roles: FeatureRoles, weights_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols`, `probability` and `prediction` for each row with finite numeric features.

    The few weights that apply to every row are inlined as literals, defaulting to 0 if missing.
    Category weights are joined, and Spark only broadcasts the weights table if it is small.
    """
    fixed_weights = _collect_fixed_weights(roles, weights_df)
    margin = (
        _weighted_sum({name: fixed_weights[name] for name in roles.numeric})
        + fixed_weights[INTERCEPT]
    )
    term_cols = [term_of(name).alias(f"_{name}") for name in roles.categories]
    valid_df = df.where(all_finite(df, roles.numeric))
    scored_df = valid_df.select(*keep_cols, *term_cols, margin.alias("margin"))
    for name in roles.categories:
        weighted_df = _lookup_category_weights(
            scored_df, name, f"_{name}", weights_df, fixed_weights
        )
        scored_df = weighted_df.withColumn(
            "margin", F.col("margin") + F.col(f"_{name}")
        )
    return scored_df.select(
        *keep_cols,
        sigmoid(F.col("margin")).alias("probability"),
        (F.col("margin") > 0).cast("double").alias("prediction"),
    )


def explain_alerts(
    df: DataFrame,
    roles: FeatureRoles,
    weights_df: DataFrame,
    key_col: str,
    top_k: int = 3,
) -> DataFrame:
    """Return the `top_k` features contributing most towards label 1 for each row predicted positive.

    A feature's `contribution` is its effect on the margin minus its mean effect over all rows with
    finite numeric features. Ties are broken by column order.
    """
    fixed_weights = _collect_fixed_weights(roles, weights_df)
    features = [
        name for name in df.columns if name in (*roles.numeric, *roles.categories)
    ]
    valid_df = df.where(all_finite(df, roles.numeric)).select(key_col, *features)
    for name in roles.categories:
        valid_df = _lookup_category_weights(
            valid_df.withColumn(name, term_of(name)),
            name,
            name,
            weights_df,
            fixed_weights,
        )
    effect_exprs = (
        f"{quoted(name)} * {fixed_weights.get(name, 1.0)!r}D" for name in features
    )
    effects_df = valid_df.selectExpr(
        quoted(key_col), f"array({', '.join(effect_exprs)}) AS effects"
    )
    # Clamp so a constant feature's mean is exactly its value; otherwise rounding would decide ties.
    mean = F.least(F.greatest(F.avg("col"), F.min("col")), F.max("col"))
    mean_rows = sorted(
        effects_df.select(F.posexplode("effects")).groupBy("pos").agg(mean).collect()
    )
    mean_effects = literal_array((value for _, value in mean_rows), "double")
    sort_keys = F.transform(
        "effects",
        lambda effect, i: F.struct(
            (mean_effects[i] - effect).alias("shortfall"), i.alias("place")
        ),
    )
    margin = F.aggregate("effects", F.lit(0.0), lambda acc, effect: acc + effect)
    return (
        effects_df.where(margin + fixed_weights[INTERCEPT] > 0)
        .select(key_col, F.posexplode(F.slice(F.sort_array(sort_keys), 1, top_k)))
        .select(
            key_col,
            (F.col("pos") + 1).alias("rank"),
            F.get(literal_array(features, "string"), "col.place").alias("feature"),
            (0.0 - F.col("col.shortfall")).alias("contribution"),
        )
    )


def _collect_fixed_weights(roles: FeatureRoles, weights_df: DataFrame) -> Weights:
    defaults = dict.fromkeys(get_fixed_terms(roles), 0.0)
    fixed_weights_df = weights_df.where(F.col("term").isin(*defaults)).select(
        "term", "weight"
    )
    return defaults | dict(fixed_weights_df.collect())


def _lookup_category_weights(
    df: DataFrame,
    category: str,
    term_col: str,
    weights_df: DataFrame,
    fixed_weights: Weights,
) -> DataFrame:
    """Replace each term in `term_col` with its weight, or the category's fallback if unmatched."""
    lookup_df = weights_df.select(
        F.col("term").alias(term_col), F.col("weight").alias("_weight")
    )
    weight = F.coalesce("_weight", F.lit(fixed_weights[f"{category}={OTHER_CATEGORY}"]))
    return (
        df.join(lookup_df, term_col, "left")
        .withColumn(term_col, weight)
        .drop("_weight")
    )


def _weighted_sum(weights: Weights) -> Column:
    # Scale down by a power of two before summing. This loses no precision and prevents products
    # from overflowing to opposite infinities, which would sum to NaN.
    _, exponent = math.frexp(max([1.0, *map(abs, weights.values())]))
    scale = math.ldexp(1.0, min(exponent + len(weights).bit_length(), 1023))
    products = [
        f"{quoted(name)} * {weight / scale!r}D" for name, weight in weights.items()
    ]
    return F.expr(f"({' + '.join(products) or '0D'}) * {scale!r}D")
