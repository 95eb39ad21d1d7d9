"""Run and compare decision-tree and logistic-regression experiments on connection CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.frames import cached
from flowtally.functions.labels import attack_label
from flowtally.jobs import runs as holdout
from flowtally.jobs.ingest import (
    parse_named_lines,
    validate_coded_files,
    validate_named_files,
)
from flowtally.operators import profile
from flowtally.operators.run_reports import compare_models, summarize_runs
from flowtally.operators.splits import generate_run_seeds, split
from flowtally.schema import DECLARED_ROLES, POSITIONAL_ROLES, COLUMN_COUNT
from flowtally.sinks.reports import OutputFolder
from flowtally.sources.lines import LINE_KEY, Paths, with_line_key

PREVIEW_ROWS = 5
MAX_LISTED_CLASSES = 100


def run_tree_experiment(
    runs: int,
    inputs: Paths,
    output: OutputFolder,
    strict: bool = False,
    quotes: bool = False,
) -> DataFrame:
    """Fit a decision tree on the raw class labels for each of `runs` seeded 70/30 splits.

    Writes `quarantine`, the first run's `tree` and a `preview` of its test predictions, an
    accuracy `summary`, and the `runs` report. Returns the `runs` report.
    """
    seeds = generate_run_seeds(runs, holdout.FIRST_TREE_SEED)
    valid_df, _ = validate_coded_files(inputs, output, strict, quotes)
    records_df = with_line_key(valid_df)
    reports, (first_tree, *_) = holdout.run_tree_experiments(
        records_df, LINE_KEY, "attack", seeds
    )
    _, test_df = split(records_df, LINE_KEY, seeds[1])
    predictions_df = test_df.select(
        F.col("attack").alias("label"),
        first_tree.prediction("string").alias("prediction"),
    )
    output.text("tree", first_tree.describe())
    output.report("preview", predictions_df.limit(PREVIEW_ROWS))
    return _write_runs(
        holdout.build_report_table(output.spark, reports).drop("elapsed_seconds"),
        output,
    )


def run_logistic_experiment(
    runs: int,
    inputs: Paths,
    output: OutputFolder,
    strict: bool = False,
    quotes: bool = False,
) -> DataFrame:
    """Profile schemaless files, then fit logistic regression on `runs` seeded 70/30 splits.

    Writes `refused_files`, the total row count in `counters`, per-label and per-class counts in
    `labels` and `classes`, and the `summary`. Writes and returns the `runs` report with timings.
    """
    seeds = generate_run_seeds(runs, holdout.FIRST_LOGISTIC_SEED)
    lines_df, class_counts_df = validate_named_files(inputs, output, strict, quotes)
    _write_profile(class_counts_df, output)
    records_df = with_line_key(parse_named_lines(lines_df, quotes))
    reports = holdout.run_logistic_experiments(
        records_df, LINE_KEY, POSITIONAL_ROLES, seeds
    )
    return _write_runs(holdout.build_report_table(output.spark, reports), output)


def run_model_comparison(
    runs: int, inputs: Paths, output: OutputFolder, quotes: bool = False
) -> DataFrame:
    """Run both experiments on the same coded files; each timing includes reading the input.

    Writes `tree_runs`, `logistic_runs` and `comparison`. Returns the `comparison` report.
    """
    valid_df, _ = validate_coded_files(inputs, output, quotes=quotes)
    records_df = with_line_key(valid_df).withColumn("label", attack_label("attack"))
    tree_seeds = generate_run_seeds(runs, holdout.FIRST_TREE_SEED)
    logistic_seeds = generate_run_seeds(runs, holdout.FIRST_LOGISTIC_SEED)
    tree_reports, _ = holdout.run_tree_experiments(
        records_df, LINE_KEY, "attack", tree_seeds
    )
    logistic_reports = holdout.run_logistic_experiments(
        records_df, LINE_KEY, DECLARED_ROLES, logistic_seeds
    )

    def write_model_report(
        model_name: str, reports: list[holdout.RunReport]
    ) -> DataFrame:
        report_df = output.report(
            f"{model_name}_runs", holdout.build_report_table(output.spark, reports)
        )
        return report_df.withColumn("model", F.lit(model_name))

    runs_df = write_model_report("tree", tree_reports).union(
        write_model_report("logistic", logistic_reports)
    )
    return output.report(
        "comparison", compare_models(runs_df).drop("gap").orderBy(F.desc("average"))
    )


def _write_runs(runs_df: DataFrame, output: OutputFolder) -> DataFrame:
    output.report(
        "summary", summarize_runs(runs_df).drop("runs").orderBy(F.desc("name"))
    )
    return output.report("runs", runs_df)


def _write_profile(class_counts_df: DataFrame, output: OutputFolder) -> None:
    label = attack_label("class_label").alias("label")
    with cached(class_counts_df.select("class_label", label, "count")) as classes_df:
        label_counts_df = output.report(
            "labels", profile.label_counts(classes_df).orderBy("label")
        )
        total_rows = sum(count for _, count in label_counts_df.collect())
        if total_rows == 0:
            raise ValueError(f"None of the input files has {COLUMN_COUNT} columns.")
        output.counters(rows=total_rows)
        output.report(
            "classes", classes_df.orderBy("class_label").limit(MAX_LISTED_CLASSES)
        )
