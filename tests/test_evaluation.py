import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from flowtally.frames import create_small_dataframe
from flowtally.functions.sampling import uniform
from flowtally.models.calibration import calibrate
from flowtally.operators import bootstrap, roc, run_reports
from tests.support import assert_same_rows, counted_jobs, collect_rows

COUNTS_SCHEMA = "detector string, score double, positives long, negatives long"


@pytest.fixture
def noisy(spark):
    """Return labelled scores, one third of which are tied at 0.5."""
    score = F.when(F.col("id") % 3 == 0, 0.5).otherwise(uniform("id", 1))
    label = (uniform("id", 2) < score).cast("double")
    return (
        spark.range(6000)
        .select(F.lit("a").alias("detector"), label, score)
        .toDF("detector", "label", "score")
    )


def test_tied_scores_produce_single_roc_point(spark):
    rows = [(1.0, 0.9), (1.0, 0.8), (0.0, 0.8), (1.0, 0.4), (0.0, 0.3), (0.0, 0.1)]
    scored_df = create_small_dataframe(spark, rows, "label double, score double")
    counts_df = roc.score_counts(scored_df, [])
    assert sorted(
        collect_rows(roc.curve(roc.cumulative_counts(counts_df, []), []))
    ) == [
        (0, None, 0, 0),
        (1, 0.9, 0, 1 / 3),
        (2, 0.8, 1 / 3, 2 / 3),
        (3, 0.4, 1 / 3, 1),
        (4, 0.3, 2 / 3, 1),
        (5, 0.1, 1, 1),
    ]
    assert collect_rows(roc.compute_auc(counts_df, [])) == [
        (3, 3, pytest.approx(5 / 6))
    ]


def test_auc_matches_mllib_across_many_partitions(noisy, many_partitions):
    exact_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(noisy)
    counts_df = roc.score_counts(noisy, [])
    assert roc.compute_auc(counts_df, []).first().auc == pytest.approx(
        exact_auc, abs=1e-12
    )


def test_auc_does_not_overflow_with_trillions_of_rows(spark):
    counts_df = create_small_dataframe(
        spark, [("a", 0.9, 3 * 10**12, 10**12), ("a", 0.1, 0, 10**12)], COUNTS_SCHEMA
    )
    assert roc.compute_auc(counts_df, []).first().auc == 0.75


def test_downsampling_keeps_enough_points_when_one_score_dominates(spark):
    low_count_rows = [("a", n / 3000, n % 2, 1 - n % 2) for n in range(1200)]
    counts_df = create_small_dataframe(
        spark, [*low_count_rows, ("a", 0.2001, 10**7, 10**6)], COUNTS_SCHEMA
    )
    cumulative_df = roc.cumulative_counts(counts_df, [])
    _, _, fpr, tpr = zip(
        *sorted(collect_rows(roc.downsample_roc_curve(cumulative_df, [])))
    )
    assert 100 < len(fpr) <= 2000
    assert np.trapezoid(tpr, fpr) == pytest.approx(
        roc.compute_auc(counts_df, []).first().auc, abs=0.001
    )


def test_bootstrap_depends_on_seed_but_not_partitioning(noisy, settings):
    def compute_interval(seed):
        counts_df = roc.score_counts(noisy, ["detector"])
        return collect_rows(
            bootstrap.bootstrap_auc_interval(counts_df, ["detector"], 200, seed)
        )

    baseline = compute_interval(1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "90")
    assert compute_interval(1) == baseline != compute_interval(2)


def test_bootstrap_interval_matches_binomial_width_with_many_ties(spark):
    counts_df = create_small_dataframe(
        spark, [("a", 1.0, 8 * 10**7, 0), ("a", 0.0, 2 * 10**7, 10**8)], COUNTS_SCHEMA
    )
    ((auc, low, high),) = collect_rows(
        bootstrap.bootstrap_auc_interval(counts_df, [], 2000, 1)
    )
    half_width = 1.96 * math.sqrt(0.8 * 0.2 / 10**8) / 2
    assert auc == 0.9 and [auc - low, high - auc] == pytest.approx(
        [half_width] * 2, rel=0.1
    )


def test_calibration_returns_nulls_without_class_overlap(spark):
    counts = [
        ("two values", 0.5, 1, 3),
        ("two values", 0.5000001, 9, 1),
        (None, 0.0, 2, 1),
        (None, 1.0, 1, 2),
        ("touching", 0.2, 0, 5),
        ("touching", 0.5, 1, 1),
        ("touching", 0.8, 5, 0),
        ("reversed", 0.2, 5, 0),
        ("reversed", 0.8, 0, 5),
        ("constant", 0.5, 2, 2),
    ]
    slope = math.log(27) / (0.5000001 - 0.5)
    assert_same_rows(
        collect_rows(
            calibrate(create_small_dataframe(spark, counts, COUNTS_SCHEMA), "detector")
        ),
        [
            ("two values", 14, math.log(1 / 3) - slope / 2, slope),
            (None, 6, math.log(2), -math.log(4)),
            ("touching", 12, None, None),
            ("reversed", 10, None, None),
            ("constant", 4, None, None),
        ],
    )


def test_summary_uses_population_stddev_and_comparison_uses_sample_stddev(spark):
    runs_df = create_small_dataframe(
        spark,
        [("tree", 0.9, accuracy, 2.0) for accuracy in (0.6, 0.8)],
        "model string, train_accuracy double, test_accuracy double, elapsed_seconds double",
    )
    assert_same_rows(
        collect_rows(run_reports.summarize_runs(runs_df)),
        [("train", 2, 0.9, 0.9, 0.9, 0.0), ("test", 2, 0.8, 0.6, 0.7, 0.1)],
    )
    assert_same_rows(
        collect_rows(run_reports.compare_models(runs_df)),
        [("tree", 2, 0.7, 0.02**0.5, 0.6, 0.8, 0.2, 4.0)],
    )


def test_calibration_job_count_does_not_scale_with_group_count(spark):
    def count_calibration_jobs(n_groups):
        # At score 0 the odds are 1 to 3, and at score 1 they are 2 to 1. Group 0 has most rows.
        counts_df = spark.range(2 * n_groups).selectExpr(
            "id div 2 AS detector",
            "double(id % 2) AS score",
            "if(id < 2, 1000000, 1) * (1 + id % 2) AS positives",
            "if(id < 2, 1000000, 1) * (3 - 2 * (id % 2)) AS negatives",
        )
        with counted_jobs(spark) as job_ids:
            curves = collect_rows(
                calibrate(counts_df, "detector").select("intercept", "slope")
            )
        assert curves == [pytest.approx((math.log(1 / 3), math.log(6)))] * n_groups
        return len(job_ids)

    assert count_calibration_jobs(20_000) <= count_calibration_jobs(3) + 5
