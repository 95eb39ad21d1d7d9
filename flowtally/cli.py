"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowtally.jobs import (
    diagnostics,
    experiments,
    file_scoring,
    ingest,
    launcher,
    logistic_studies,
    prepare,
    scoring,
    tree_studies,
    word_count,
)
from flowtally.jobs.resume import continue_experiment
from flowtally.jobs.runs import DEFAULT_RUNS
from flowtally.jobs.word_totals import WordCountStore
from flowtally.models.tree import load_tree
from flowtally.operators.words import count_words, frequency_sort_order
from flowtally.plans import (
    evaluation,
    features,
    loading,
    logistic,
    streams,
    trees,
    words,
)
from flowtally.plans import experiments as experiment_plans
from flowtally.schema import NUMERIC_FEATURES
from flowtally.session import build_session
from flowtally.sinks.reports import OutputFolder
from flowtally.sources.lines import read_lines, read_numbered_lines, stream_lines
from flowtally.streaming.ingest import CsvIngestStream
from flowtally.streaming.words import WordCountStream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
PLAN_MODULES = (
    evaluation,
    experiment_plans,
    features,
    loading,
    logistic,
    streams,
    trees,
    words,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def tree_experiment(spark: SparkSession, args: Arguments) -> None:
    """Run a seeded decision-tree experiment on coded connection CSV files."""
    output = OutputFolder(spark, args.output)
    experiments.run_tree_experiment(
        args.runs, args.input, output, args.strict, args.quotes
    )


def logistic_experiment(spark: SparkSession, args: Arguments) -> None:
    """Run seeded logistic regression on schemaless connection CSV files, overwriting results."""
    output = OutputFolder(spark, args.output, replace=True)
    experiments.run_logistic_experiment(
        args.runs, args.inputs, output, args.strict, args.quotes
    )


def compare_models(spark: SparkSession, args: Arguments) -> None:
    """Run the tree and logistic experiments on the same coded files and compare the results."""
    output = OutputFolder(spark, args.output)
    experiments.run_model_comparison(args.runs, args.input, output, args.quotes)


def resume_experiment(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a tree experiment on a Parquet table of connection records."""
    records_df = prepare.prepare_labelled_records(spark.read.parquet(args.input))
    continue_experiment(records_df, args.runs, args.output, args.stop_after)


def diagnose(spark: SparkSession, args: Arguments) -> None:
    """Fit elastic-net models on sparse-vector files; report coefficients, loss, ROC, test error."""
    output = OutputFolder(spark, args.output)
    diagnostics.run_diagnostics(read_numbered_lines(spark, args.inputs), output)


def load_csv(spark: SparkSession, args: Arguments) -> None:
    """Load coded connection CSV files into a typed table and quarantine invalid lines."""
    ingest.load_complete(
        args.inputs, OutputFolder(spark, args.output), args.strict, args.quotes
    )


def load_typed(spark: SparkSession, args: Arguments) -> None:
    """Load all coded connection CSV lines, setting malformed fields to null; safe to rerun."""
    ingest.load_typed(
        args.inputs, OutputFolder(spark, args.output, replace=True), args.quotes
    )


def load_labelled(spark: SparkSession, args: Arguments) -> None:
    """Load schemaless connection CSV files with the expected column count into a labelled table."""
    ingest.load_labelled(
        args.inputs, OutputFolder(spark, args.output), args.strict, args.quotes
    )


def train_tree(spark: SparkSession, args: Arguments) -> None:
    """Fit and save a decision tree on a Parquet table of connection records."""
    records_df = prepare.prepare_labelled_records(spark.read.parquet(args.input))
    tree_studies.train_tree(records_df, OutputFolder(spark, args.output), args.tree)


def train_logistic(spark: SparkSession, args: Arguments) -> None:
    """Fit and save a logistic model on a Parquet table of connection records."""
    records_df = prepare.prepare_labelled_records(
        spark.read.parquet(args.input), NUMERIC_FEATURES
    )
    logistic_studies.train_logistic(records_df, OutputFolder(spark, args.output))


def score(spark: SparkSession, args: Arguments) -> None:
    """Score a Parquet table of connection records with a saved tree or logistic model."""
    records_df = spark.read.parquet(args.input)
    model_df = spark.read.parquet(args.model)
    output = OutputFolder(spark, args.output)
    if "node_path" in model_df.columns:
        scoring.score_with_tree(records_df, load_tree(model_df, args.tree), output)
    else:
        scoring.score_with_weights(records_df, model_df, output)


def train_on_files(spark: SparkSession, args: Arguments) -> None:
    """Fit and save a logistic model on labelled schemaless connection files."""
    file_scoring.train_on_files(args.inputs, OutputFolder(spark, args.output))


def score_files(spark: SparkSession, args: Arguments) -> None:
    """Classify unlabelled schemaless connection files; safe to rerun."""
    output = OutputFolder(spark, args.output, replace=True)
    file_scoring.score_files(spark.read.parquet(args.model), args.inputs, output)


def count_verbatim(spark: SparkSession, args: Arguments) -> None:
    """Count space-separated words without normalization and write one tuple per line."""
    word_count.count_verbatim(args.input, OutputFolder(spark, args.output), args.parts)


def count(spark: SparkSession, args: Arguments) -> None:
    """Count words and write the results as tab-separated lines."""
    output = OutputFolder(spark, args.output)
    word_count.count_words(args.inputs, output, args.case_sensitive, args.skip_patterns)


def merge_counts(spark: SparkSession, args: Arguments) -> None:
    """Sum partial word counts from tab-separated files."""
    word_count.merge_counts(args.inputs, OutputFolder(spark, args.output))


def add_delivery(spark: SparkSession, args: Arguments) -> None:
    """Idempotently add the word counts from a batch of text files to the stored totals."""
    counts_df = count_words(read_lines(spark, args.inputs))
    if not WordCountStore(spark, args.output).add(args.delivery, counts_df):
        log.info("The delivery %s is already in the totals.", args.delivery)


def follow_words(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update stored word totals from text files added since the last run."""
    totals_df = WordCountStream(spark, args.output).catch_up(
        stream_lines(spark, args.input)
    )
    totals_df.orderBy(frequency_sort_order()).show()


def follow_csv(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load coded connection CSV files added since the last run."""
    files_df = CsvIngestStream(spark, args.output).catch_up(
        stream_lines(spark, args.input)
    )
    files_df.show(truncate=False)


def run_all(spark: SparkSession, args: Arguments) -> None:
    """Run the word count and both experiments, skipping jobs that are complete and up to date."""
    jobs = launcher.standard_jobs(args.text, args.coded, args.named, args.runs)
    launcher.launch(spark, jobs, args.output)
    launcher.get_job_status(spark, jobs, args.output).show()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a folder of Parquet tables, and show or save its result."""
    result_df = discover_queries()[args.name](spark, args.input)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def positive_integer(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


_ARGUMENTS = {
    "runs": {"type": positive_integer, "help": "number of seeded 70/30 splits"},
    "input": {"help": "a file, folder or pattern"},
    "inputs": {"nargs": "+", "help": "files, folders or patterns"},
    "output": {"help": "the folder for the results"},
    "model": {"help": "a table of tree nodes, or of terms and weights"},
    "delivery": {"help": "a name that identifies these files"},
    "text": {"help": "text files"},
    "coded": {"help": "connection CSV files with category codes"},
    "named": {"help": "connection CSV files with category names"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "%(choices)s",
    },
    "--runs": {"type": positive_integer, "default": DEFAULT_RUNS},
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "--quotes": {
        "action": "store_true",
        "help": "fields may be enclosed in double quotes",
    },
    "--parts": {
        "type": positive_integer,
        "default": 1,
        "help": "write this many files",
    },
    "--stop-after": {
        "type": positive_integer,
        "help": "fit at most this many runs now",
    },
    "--tree": {"default": trees.LIVE_TREE, "help": "the name of the tree in its table"},
    "--case-sensitive": {"default": "false", "help": "'true' keeps letter case"},
    "--skip-patterns": {
        "help": "a file of regular expressions whose matches are deleted"
    },
    "--save": {"help": "write the result to this new Parquet table"},
}

_COMMANDS = {
    tree_experiment: ("runs", "input", "output", "--strict", "--quotes"),
    logistic_experiment: ("runs", "inputs", "output", "--strict", "--quotes"),
    compare_models: ("runs", "input", "output", "--quotes"),
    resume_experiment: ("runs", "input", "output", "--stop-after"),
    diagnose: ("inputs", "output"),
    load_csv: ("inputs", "output", "--strict", "--quotes"),
    load_typed: ("inputs", "output", "--quotes"),
    load_labelled: ("inputs", "output", "--strict", "--quotes"),
    train_tree: ("input", "output", "--tree"),
    train_logistic: ("input", "output"),
    score: ("model", "input", "output", "--tree"),
    train_on_files: ("inputs", "output"),
    score_files: ("model", "inputs", "output"),
    count_verbatim: ("input", "output", "--parts"),
    count: ("inputs", "output", "--case-sensitive", "--skip-patterns"),
    merge_counts: ("inputs", "output"),
    add_delivery: ("delivery", "inputs", "output"),
    follow_words: ("input", "output"),
    follow_csv: ("input", "output"),
    run_all: ("text", "coded", "named", "output", "--runs"),
    query: ("name", "input", "--save"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowtally")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(run=command)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("flowtally").setLevel(logging.INFO)
    args.run(build_session(f"flowtally {args.command}"), args)
