"""Queries that evaluate external detectors from their scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.models.calibration import calibrate
from flowtally.operators import bootstrap, detectors, roc
from flowtally.plans import sql_fragments as sql
from flowtally.sources.tables import read_table

BY_DETECTOR = ["detector"]
ALARM_BUDGETS_PERMILLE = (1, 10, 50, 100)
LISTED_ERRORS = 20
RESAMPLES = 200
RESAMPLING_SEED = 1


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detector_scores")


def _score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.score_counts(
        _read_scores(spark, data_dir).where(detectors.is_usable()), BY_DETECTOR
    )


def _cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.cumulative_counts(_score_counts(spark, data_dir), BY_DETECTOR)


_RUNNING_COUNTS = f"""(
    SELECT detector, score, row_number() OVER descending AS point,
        sum(sum(label)) OVER descending AS tp, sum(sum(1 - label)) OVER descending AS fp,
        sum(sum(label)) OVER entire AS positives, sum(sum(1 - label)) OVER entire AS negatives
    FROM {sql.USABLE_SCORES} GROUP BY detector, score
    WINDOW entire AS (PARTITION BY detector),
        descending AS (PARTITION BY detector ORDER BY score DESC)
)"""
_ALARMS = f"(SELECT * FROM {_RUNNING_COUNTS} WHERE positives > 0 AND negatives > 0)"


def _rank_sum_auc_sql(scores_sql: str, group_cols_sql: str) -> str:
    return f"""
        SELECT {group_cols_sql}, count(*) FILTER (label = 1) AS positives,
            count(*) FILTER (label = 0) AS negatives,
            (sum(label * midrank) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS midrank
            FROM {scores_sql} WINDOW ascending AS (PARTITION BY {group_cols_sql} ORDER BY score)
        ) GROUP BY {group_cols_sql}
    """


def accuracy_and_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's confusion matrix, accuracy and error rate."""
    return detectors.confusion_matrix(_read_scores(spark, data_dir))


ACCURACY_AND_ERROR_SQL = """
    SELECT detector,
        count(*) FILTER (label = 1 AND score > 0.5 AND score <= 1) AS tp,
        count(*) FILTER (label = 0 AND score > 0.5 AND score <= 1) AS fp,
        count(*) FILTER (label = 0 AND score BETWEEN 0 AND 0.5) AS tn,
        count(*) FILTER (label = 1 AND score BETWEEN 0 AND 0.5) AS fn,
        count(*) - (tp + fp + tn + fn) AS skipped,
        coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 'NaN'::DOUBLE) AS accuracy,
        1 - accuracy AS error
    FROM detector_scores GROUP BY detector
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's full ROC curve, with one point per distinct score."""
    return roc.curve(_cumulative_counts(spark, data_dir), BY_DETECTOR)


ROC_CURVE_SQL = f"""
    SELECT detector, point, score AS threshold, fp / negatives AS fpr, tp / positives AS tpr
    FROM {_ALARMS}
    UNION ALL SELECT DISTINCT detector, 0, NULL, 0, 0 FROM {_ALARMS}
"""


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each detector's ROC curve to about 1,000 points for plotting."""
    points = roc.downsample_roc_curve(_cumulative_counts(spark, data_dir), BY_DETECTOR)
    return points.withColumn("point", F.col("point").cast("int"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact ROC AUC."""
    return roc.compute_auc(_score_counts(spark, data_dir), BY_DETECTOR)


ROC_AUC_SQL = _rank_sum_auc_sql(sql.USABLE_SCORES, "detector")


def roc_auc_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per detector and network service to find where a detector underperforms."""
    records = read_table(spark, data_dir, "connection_records")
    counts = detectors.score_counts_by(
        _read_scores(spark, data_dir), records, "service"
    )
    return roc.compute_auc(counts, ["detector", "service"])


ROC_AUC_BY_SERVICE_SQL = _rank_sum_auc_sql(
    f"{sql.USABLE_SCORES} JOIN connection_records USING (record_id)",
    "detector, service",
)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's average precision over all thresholds."""
    return roc.average_precision(_cumulative_counts(spark, data_dir), BY_DETECTOR)


AVERAGE_PRECISION_SQL = f"""
    SELECT detector, avg(label) AS base_rate,
        avg(tp / (tp + fp)) FILTER (label = 1) AS average_precision
    FROM {sql.USABLE_SCORES} JOIN {_RUNNING_COUNTS} USING (detector, score) GROUP BY detector
"""


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each detector's ROC AUC."""
    counts = _score_counts(spark, data_dir)
    return bootstrap.bootstrap_auc_interval(
        counts, BY_DETECTOR, RESAMPLES, RESAMPLING_SEED
    )


def alarm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each detector's threshold and true positive rate at each false positive rate limit."""
    cumulative_counts = _cumulative_counts(spark, data_dir)
    return roc.find_thresholds_at_fpr(
        cumulative_counts, BY_DETECTOR, ALARM_BUDGETS_PERMILLE
    )


ALARM_THRESHOLDS_SQL = f"""
    SELECT detector, budget_permille, min(score) FILTER (fits) AS threshold,
        coalesce(max(fp / negatives) FILTER (fits), 0) AS fpr,
        coalesce(max(tp / positives) FILTER (fits), 0) AS tpr
    FROM (
        SELECT *, 1000 * fp <= budget_permille * negatives AS fits
        FROM {_ALARMS}, (SELECT unnest({list(ALARM_BUDGETS_PERMILLE)}) AS budget_permille)
    ) GROUP BY detector, budget_permille
"""


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration model per detector to map its scores to probabilities."""
    return calibrate(_score_counts(spark, data_dir), "detector")


def detection_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's detection rate per attack class and its false positive rate."""
    records = read_table(spark, data_dir, "connection_records")
    return detectors.detection_rates(_read_scores(spark, data_dir), records, "attack")


DETECTION_BY_CLASS_SQL = f"""
    SELECT detector, attack, count(DISTINCT record_id) AS scored_count,
        count(DISTINCT record_id) FILTER (score > 0.5) AS flagged_count,
        flagged_count / scored_count AS flagged_share
    FROM detector_scores JOIN connection_records USING (record_id)
    WHERE {sql.VALID_SCORE} GROUP BY detector, attack
"""


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test on each detector pair's shared records to assess accuracy differences."""
    return detectors.mcnemar_test(_read_scores(spark, data_dir))


PAIRED_MODEL_COMPARISON_SQL = f"""
    WITH verdicts AS (
        SELECT detector, record_id, (score > 0.5) = (label = 1) AS ok FROM {sql.USABLE_SCORES}
        QUALIFY row_number() OVER (
            PARTITION BY detector, record_id
            ORDER BY scored_at DESC NULLS LAST, score DESC, label DESC
        ) = 1
    )
    SELECT a.detector AS detector_a, b.detector AS detector_b,
        count(*) FILTER (a.ok AND b.ok) AS both_right,
        count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
        count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
        count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
        pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS chi_square
    FROM verdicts AS a JOIN verdicts AS b ON a.record_id = b.record_id AND a.detector < b.detector
    GROUP BY a.detector, b.detector
"""


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each detector's most confident false positives and negatives, with record details."""
    records = read_table(spark, data_dir, "connection_records")
    details = records.select("record_id", "service", "attack")
    return detectors.top_misclassifications(
        _read_scores(spark, data_dir), details, LISTED_ERRORS
    )


WORST_ERRORS_SQL = f"""
    WITH errors AS (
        SELECT detector, 'false_alarm' AS kind, record_id, max(score) AS score
        FROM {sql.USABLE_SCORES} WHERE label = 0 AND score > 0.5 GROUP BY detector, record_id
        UNION ALL
        SELECT detector, 'miss', record_id, min(score)
        FROM {sql.USABLE_SCORES} WHERE label = 1 AND score <= 0.5 GROUP BY detector, record_id
    )
    SELECT detector, kind, row_number() OVER (
            PARTITION BY detector, kind ORDER BY if(kind = 'miss', score, -score), record_id
        )::INT AS rank, record_id, score, service, attack
    FROM errors LEFT JOIN connection_records USING (record_id) QUALIFY rank <= {LISTED_ERRORS}
"""
