"""Queries that run end-to-end experiments, and summarise and publish stored results."""

from contextlib import suppress
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.numbers import all_finite
from flowtally.jobs import experiments, launcher, model_studies, prepare
from flowtally.jobs.diagnostics import run_diagnostics
from flowtally.jobs.resume import continue_experiment
from flowtally.jobs.runs import DEFAULT_RUNS, FIRST_TREE_SEED
from flowtally.operators import run_reports
from flowtally.sinks.reports import OutputFolder, read_report, write_report
from flowtally.sources.tables import read_repartitioned, read_table, table_path
from flowtally.storage import materialize, scratch_path

BACKTEST_CUTOFFS = (date(2025, 3, 8), date(2025, 3, 15), date(2025, 3, 22))
LEARNING_SHARES = (0.01, 0.03, 0.1, 0.3, 1.0)
RUNS_BEFORE_STOP = 4


def _read_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_labelled_records(
        read_repartitioned(spark, data_dir, "connection_records")
    )


def tree_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the coded CSV files and report ten seeded decision tree runs."""
    lines_path = table_path(data_dir, "coded_csv_lines")
    return experiments.run_tree_experiment(
        DEFAULT_RUNS, lines_path, OutputFolder.scratch(spark)
    )


def logistic_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and profile the schemaless CSVs, then report ten timed logistic regression runs."""
    lines_path = table_path(data_dir, "named_csv_lines")
    return experiments.run_logistic_experiment(
        DEFAULT_RUNS, lines_path, OutputFolder.scratch(spark)
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both experiments on the coded files and compare test accuracy and runtime."""
    lines_path = table_path(data_dir, "coded_csv_lines")
    return experiments.run_model_comparison(
        DEFAULT_RUNS, lines_path, OutputFolder.scratch(spark)
    )


def regularized_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report objective, sparsity, training AUC and test error for both elastic-net families."""
    lines = read_repartitioned(spark, data_dir, "vector_lines").where(
        F.col("folder") == "binary"
    )
    return run_diagnostics(lines, OutputFolder.scratch(spark))


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both models by training up to each cutoff and testing on the following week."""
    records = _read_training_records(spark, data_dir)
    return model_studies.backtest(records, BACKTEST_CUTOFFS, timedelta(weeks=1))


def model_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' test accuracy for increasing training set fractions, up to 100%."""
    records = _read_training_records(spark, data_dir)
    return model_studies.learning_curve(records, LEARNING_SHARES, FIRST_TREE_SEED)


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the accuracy gap between the two models by class, on the same test set."""
    return model_studies.compare_model_errors(
        _read_training_records(spark, data_dir), "attack", FIRST_TREE_SEED
    )


def experiment_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a ten-run decision tree experiment after four runs, then resume it to completion."""
    records = _read_training_records(spark, data_dir)
    output_dir = scratch_path(spark, "experiment")
    continue_experiment(records, DEFAULT_RUNS, output_dir, stop_after=RUNS_BEFORE_STOP)
    return continue_experiment(records, DEFAULT_RUNS, output_dir)


def all_jobs_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the three jobs between the tree job's writes, restart, and return job status."""
    tables = ("text_lines", "coded_csv_lines", "named_csv_lines")
    jobs = launcher.standard_jobs(
        *(table_path(data_dir, name) for name in tables), DEFAULT_RUNS
    )
    output_dir = scratch_path(spark, "jobs")

    def interrupt_after_tree_summary(job_name: str, report_name: str) -> None:
        if (job_name, report_name) == ("tree_experiment", "summary"):
            raise InterruptedError

    with suppress(InterruptedError):
        launcher.launch(spark, jobs, output_dir, on_write=interrupt_after_tree_summary)
    launcher.launch(spark, jobs, output_dir)
    return launcher.get_job_status(spark, jobs, output_dir)


ALL_JOBS_WITH_RESTART_SQL = f"""
    SELECT 'word_count_verbatim' AS job, 1 AS finished_in, count(DISTINCT word) AS output_rows
    FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
    UNION ALL SELECT 'tree_experiment', 2, {DEFAULT_RUNS} + 2
    UNION ALL SELECT 'logistic_experiment', 2, {DEFAULT_RUNS}
"""


def run_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write run reports to one CSV directory in each save mode and return a snapshot per stage."""
    reports = read_table(spark, data_dir, "run_reports").withColumnRenamed(
        "split_no", "seed"
    )
    output_dir = scratch_path(spark, "published")
    model = F.col("model")
    has_line_breaks = not reports.where(model.rlike("[\r\n]")).isEmpty()

    def read_snapshot(stage: str) -> DataFrame:
        stored_reports = read_report(spark, output_dir, reports.schema, has_line_breaks)
        return stored_reports.select(F.lit(stage).alias("stage"), "*")

    write_report(reports.where(model == "tree"), output_dir)
    snapshots = [read_snapshot("create")]
    with suppress(FileExistsError):
        write_report(reports, output_dir)
    snapshots.append(read_snapshot("refuse"))
    write_report(reports.where(model != "tree"), output_dir, "append")
    snapshots.append(read_snapshot("append"))
    # Reads are lazy, so materialize the snapshots before the overwrite deletes their listed files.
    earlier_snapshots = materialize(reduce(DataFrame.union, snapshots))
    write_report(reports.where(model == "logistic"), output_dir, "overwrite")
    return earlier_snapshots.union(read_snapshot("overwrite"))


RUN_REPORT_EXPORT_SQL = """
    SELECT stage, reports.*
    FROM (SELECT * RENAME (split_no AS seed) FROM run_reports) AS reports,
        (SELECT unnest(['create', 'refuse', 'append', 'overwrite']) AS stage)
    WHERE stage = 'append' OR model = if(stage = 'overwrite', 'logistic', 'tree')
"""


def accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max, min, mean and standard deviation of accuracy for each stored experiment."""
    reports = read_table(spark, data_dir, "run_reports").distinct()
    return run_reports.summarize_runs(reports, ["experiment_id", "model"])


ACCURACY_SUMMARY_SQL = """
    WITH accuracies AS (
        SELECT experiment_id, model, unnest(['train', 'test']) AS name,
            unnest([train_accuracy, test_accuracy]) AS accuracy
        FROM (SELECT DISTINCT * FROM run_reports)
    )
    SELECT experiment_id, model, name, count(*) AS runs, max(accuracy) AS max,
        min(accuracy) + 0 * sum(accuracy) AS min, avg(accuracy) AS average,
        stddev_pop(if(isnan(accuracy), 0, accuracy)) + 0 * sum(accuracy) AS stddev
    FROM accuracies GROUP BY experiment_id, model, name
"""


def run_history_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in each stored experiment, with their train-test gap and total runtime."""
    reports = read_table(spark, data_dir, "run_reports")
    valid_reports = reports.where(
        all_finite(reports, ["train_accuracy", "test_accuracy"])
    ).distinct()
    comparison = run_reports.compare_models(valid_reports, ["experiment_id"])
    return run_reports.rank_models(comparison, "experiment_id")


RUN_HISTORY_COMPARISON_SQL = """
    WITH models AS MATERIALIZED (
        SELECT experiment_id, model, count(*) AS runs, avg(test_accuracy) AS average,
            stddev_samp(test_accuracy) AS stddev, min(test_accuracy) AS min,
            max(test_accuracy) AS max, avg(train_accuracy - test_accuracy) AS gap,
            sum(elapsed_seconds) FILTER (isfinite(elapsed_seconds)) AS total_seconds
        FROM (SELECT DISTINCT * FROM run_reports)
        WHERE isfinite(train_accuracy) AND isfinite(test_accuracy) GROUP BY experiment_id, model
    )
    SELECT *, (
        SELECT 1 + count(*) FROM models AS other
        WHERE other.experiment_id = own.experiment_id AND other.average - own.average > 1e-12
    )::INT AS rank
    FROM models AS own
"""
