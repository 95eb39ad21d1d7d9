"""A resumable tree experiment that checkpoints finished runs to avoid refitting them."""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from flowtally import storage
from flowtally.frames import create_small_dataframe
from flowtally.jobs.launcher import record_launch
from flowtally.jobs.runs import FIRST_TREE_SEED, run_tree_experiments
from flowtally.models.tree import trees_to_df
from flowtally.operators.splits import generate_run_seeds
from flowtally.sinks.reports import OutputFolder

RUNS_PER_CHECKPOINT = 10
_REPORT_TYPES = {
    "run": "long",
    "seed": "long",
    "launch": "int",
    "train_count": "long",
    "test_count": "long",
    "train_accuracy": "double",
    "test_accuracy": "double",
}


def continue_experiment(
    records: DataFrame,
    num_runs: int,
    folder: str,
    stop_after: int | None = None,
    runs_per_checkpoint: int = RUNS_PER_CHECKPOINT,
) -> DataFrame | None:
    """Fit the runs not yet checkpointed in `folder`, on labelled records with finite features.

    A run is finished once its model and then its marker are written; partially saved runs are
    refitted. Splits and trees depend only on the rows and the seed, so the result matches an
    uninterrupted experiment as long as every launch receives the same records. Each batch of
    `runs_per_checkpoint` runs shares its data passes, and an interruption loses the whole batch.

    `stop_after` caps the runs in this launch, e.g. to fit a short maintenance window. Writes and
    returns the `runs` report once all runs are finished; until then, returns None.
    """
    spark = records.sparkSession
    launch_number = record_launch(spark, folder)
    seeds = generate_run_seeds(num_runs, FIRST_TREE_SEED)
    pending_runs = [run for run in seeds if not _load_run_report(spark, folder, run)]
    for batch in batched(pending_runs[:stop_after], runs_per_checkpoint):
        _fit_and_save(
            records, {run: seeds[run] for run in batch}, folder, launch_number
        )

    saved_reports = [_load_run_report(spark, folder, run) for run in seeds]
    if not all(saved_reports):
        return None
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _REPORT_TYPES.items()
    )
    report_df = create_small_dataframe(
        spark,
        ([report[name] for name in _REPORT_TYPES] for report in saved_reports),
        schema,
    )
    return OutputFolder(spark, folder, replace=True).report("runs", report_df)


def _load_run_report(spark: SparkSession, folder: str, run: int) -> dict | None:
    return storage.read_marker(spark, f"{folder}/finished/{run}")


def _fit_and_save(
    records: DataFrame, seeds: Mapping[int, int], folder: str, launch_number: int
) -> None:
    spark = records.sparkSession
    reports, trees = run_tree_experiments(records, "record_id", "label", seeds)
    nodes_df = trees_to_df(
        spark, {f"run-{run}": tree for run, tree in zip(seeds, trees)}
    )
    writer = nodes_df.coalesce(1).write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(f"{folder}/models", mode="overwrite", partitionBy="tree_name")
    for report in reports:
        marker_path = f"{folder}/finished/{report.run}"
        storage.write_marker(
            spark, marker_path, {**report._asdict(), "launch": launch_number}
        )
