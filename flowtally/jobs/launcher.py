"""Run the word count and both experiments in one launch, skipping jobs that are up to date."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally import storage
from flowtally.frames import create_small_dataframe
from flowtally.jobs import experiments, word_count
from flowtally.sinks.reports import OutputFolder
from flowtally.sources.lines import Paths, to_path_list

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """A job definition. `run` is called with `inputs`, `output` and the `settings`.

    `results` maps each output that contains result rows to its number of header lines.
    """

    name: str
    run: Callable[..., DataFrame]
    inputs: Paths
    results: dict[str, int]
    settings: dict[str, object] = field(default_factory=dict)


def standard_jobs(
    text_paths: Paths, coded: Paths, named: Paths, runs: int
) -> list[Job]:
    """Build the word count (`text_paths`), tree (`coded`) and logistic (`named`) jobs."""
    count_fn = partial(word_count.count_verbatim, store=False)
    tree_fn = experiments.run_tree_experiment
    logistic_fn = experiments.run_logistic_experiment
    return [
        Job("word_count_verbatim", count_fn, text_paths, {word_count.COUNTS: 0}),
        Job(
            "tree_experiment", tree_fn, coded, {"summary": 1, "runs": 1}, {"runs": runs}
        ),
        Job("logistic_experiment", logistic_fn, named, {"runs": 1}, {"runs": runs}),
    ]


def record_launch(spark: SparkSession, folder: str) -> int:
    """Record a new launch in `folder` and return its 1-based launch number."""
    launch_number = len(storage.list_names(spark, f"{folder}/launches")) + 1
    metadata = {"application": spark.sparkContext.applicationId}
    storage.write_marker(spark, f"{folder}/launches/{launch_number}", metadata)
    return launch_number


def launch(
    spark: SparkSession,
    jobs: Sequence[Job],
    folder: str,
    on_write: Callable[[str, str], None] | None = None,
) -> None:
    """Run the jobs in order, each writing to its own subfolder.

    A job is skipped if it has finished with the same settings and input files. Otherwise it is
    marked unfinished, overwrites its previous output, and is only then marked finished.
    `on_write` is called with the job name and output name after each output is written.
    """
    launch_number = record_launch(spark, folder)
    for job in jobs:
        marker_path = f"{folder}/state/{job.name}"
        signature = {
            "inputs": _fingerprint(spark, job.inputs),
            "settings": job.settings,
        }
        if (storage.read_marker(spark, marker_path) or {}).get("basis") == signature:
            log.info("Skipping %s, which is up to date.", job.name)
            continue
        storage.write_marker(spark, marker_path, {"started_in": launch_number})
        callback = on_write and partial(on_write, job.name)
        output = OutputFolder(
            spark, f"{folder}/{job.name}", replace=True, on_write=callback
        )
        job.run(inputs=job.inputs, output=output, **job.settings)
        storage.write_marker(
            spark, marker_path, {"finished_in": launch_number, "basis": signature}
        )


def get_job_status(spark: SparkSession, jobs: Sequence[Job], folder: str) -> DataFrame:
    """Return the launch that finished each job and its output row count, or nulls if unfinished."""

    def build_status_row(job: Job) -> tuple:
        state = storage.read_marker(spark, f"{folder}/state/{job.name}") or {}
        if "finished_in" not in state:
            return job.name, None, None
        line_count = spark.read.text(
            [f"{folder}/{job.name}/{name}" for name in job.results]
        ).count()
        return job.name, state["finished_in"], line_count - sum(job.results.values())

    return create_small_dataframe(
        spark,
        map(build_status_row, jobs),
        "job string, finished_in int, output_rows long",
    )


def _fingerprint(spark: SparkSession, inputs: Paths) -> list[int]:
    """Fingerprint input files by path, size and modification time, without reading their data."""
    files_df = spark.read.load(
        to_path_list(inputs), "binaryFile", recursiveFileLookup=True
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return list(files_df.agg(F.count("*"), F.sum("length"), digest).first())
