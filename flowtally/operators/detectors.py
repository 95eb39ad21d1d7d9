"""Evaluate detectors using the scores they assigned to connections.

A score row has `detector`, `record_id`, `scored_at`, the true `label` and the `score`. Duplicates
are aggregated before scores are joined to the connection table; if a record is still a hot key
after that, Spark's adaptive skew join splits its partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import safe_ratio
from flowtally.operators.ranking import top_k
from flowtally.operators.roc import score_counts
from flowtally.storage import materialize

DECISION_THRESHOLD = 0.5


def has_valid_score() -> Column:
    return F.col("score").between(0.0, 1.0)


def is_usable() -> Column:
    """Check whether a row has both a valid score and a label of 0 or 1."""
    return has_valid_score() & F.col("label").isin(0.0, 1.0)


def is_flagged() -> Column:
    return F.col("score") > DECISION_THRESHOLD


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Compute confusion counts, skipped row count, accuracy and error rate per detector.

    Accuracy and error rate are NaN for a detector with no usable rows.
    """
    is_attack = F.col("label") == 1
    conditions = {
        "tp": is_flagged() & is_attack,
        "fp": is_flagged() & ~is_attack,
        "tn": ~is_flagged() & ~is_attack,
        "fn": ~is_flagged() & is_attack,
    }
    usable_count = F.count_if(is_usable())
    accuracy = safe_ratio(
        F.count_if(is_usable() & (is_flagged() == is_attack)), usable_count
    )
    return scores.groupBy("detector").agg(
        *(
            F.count_if(is_usable() & condition).alias(name)
            for name, condition in conditions.items()
        ),
        (F.count("*") - usable_count).alias("skipped"),
        accuracy.alias("accuracy"),
        (1 - accuracy).alias("error"),
    )


def score_counts_by(scores: DataFrame, records: DataFrame, column: str) -> DataFrame:
    """Compute `roc.score_counts` grouped by detector and the given column of `records`."""
    record_counts = score_counts(scores.where(is_usable()), ["detector", "record_id"])
    return (
        record_counts.join(records.select("record_id", column), "record_id")
        .groupBy("detector", column, "score")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )


def detection_rates(scores: DataFrame, records: DataFrame, column: str) -> DataFrame:
    """Compute the share of scored records flagged at least once, per detector and `column`."""
    record_flags = (
        scores.where(has_valid_score())
        .groupBy("detector", "record_id")
        .agg(F.bool_or(is_flagged()).alias("flagged"))
    )
    return (
        record_flags.join(records.select("record_id", column), "record_id")
        .groupBy("detector", column)
        .agg(
            F.count("*").alias("scored_count"),
            F.count_if("flagged").alias("flagged_count"),
            (F.count_if("flagged") / F.count("*")).alias("flagged_share"),
        )
    )


def mcnemar_test(scores: DataFrame) -> DataFrame:
    """Run McNemar's test for each detector pair on their latest predictions for shared records.

    Records are counted per outcome pattern, i.e. which detectors were correct and incorrect.
    Detector pairs are generated only for those few distinct patterns, never per record.
    """
    latest_scores = (
        scores.where(is_usable())
        .groupBy("record_id", "detector")
        .agg(F.max(F.struct("scored_at", "score", "label")).alias("latest"))
        .select("record_id", "detector", "latest.*")
    )
    outcome = F.struct(
        "detector", (is_flagged() == (F.col("label") == 1)).alias("right")
    )
    pattern_counts = (
        latest_scores.groupBy("record_id")
        .agg(F.sort_array(F.collect_list(outcome)).alias("pattern"))
        .groupBy("pattern")
        .agg(F.count("*").alias("records"))
    )
    remaining_outcomes = F.slice("pattern", F.col("place") + 2, F.size("pattern"))
    pairs = pattern_counts.select(
        "*", F.posexplode("pattern").alias("place", "a")
    ).select("records", "a", F.explode(remaining_outcomes).alias("b"))

    def count_records(a_correct: bool, b_correct: bool) -> Column:
        matches = (F.col("a.right") == a_correct) & (F.col("b.right") == b_correct)
        return F.sum(F.when(matches, F.col("records")).otherwise(0))

    only_a = count_records(True, False)
    only_b = count_records(False, True)
    return pairs.groupBy(
        F.col("a.detector").alias("detector_a"), F.col("b.detector").alias("detector_b")
    ).agg(
        count_records(True, True).alias("both_right"),
        only_a.alias("only_a_right"),
        only_b.alias("only_b_right"),
        count_records(False, False).alias("both_wrong"),
        F.try_divide(F.pow(only_a - only_b, 2), only_a + only_b).alias("chi_square"),
    )


def top_misclassifications(scores: DataFrame, records: DataFrame, k: int) -> DataFrame:
    """Return each detector's `k` most confident false positives and false negatives.

    The result is enriched with the columns of `records`.
    """
    misclassified = scores.where(is_usable() & (is_flagged() != (F.col("label") == 1)))
    error_type = F.when(is_flagged(), "false_alarm").otherwise("miss")
    severity = F.when(is_flagged(), F.col("score")).otherwise(-F.col("score"))
    record_errors = misclassified.groupBy(
        "detector", error_type.alias("kind"), "record_id"
    ).agg(F.max(severity).alias("badness"))
    ranked = top_k(
        record_errors, ["detector", "kind"], [F.desc("badness"), F.asc("record_id")], k
    )
    top_errors = materialize(
        ranked.select(
            "detector", "kind", "rank", "record_id", F.abs("badness").alias("score")
        )
    )
    # Semi-join on the small top-k result first; an outer join would shuffle all connections.
    details = records.join(top_errors, "record_id", "left_semi")
    detail_cols = [name for name in records.columns if name != "record_id"]
    return top_errors.join(details, "record_id", "left").select(
        *top_errors.columns, *detail_cols
    )
