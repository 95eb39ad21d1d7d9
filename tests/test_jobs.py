"""End-to-end tests of jobs and their outputs, using real files and mostly run through the CLI."""

import ast
import statistics
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flowtally import cli
from flowtally.jobs import prepare, tree_studies
from flowtally.jobs.word_totals import WordCountStore
from flowtally.models.tree import load_trees
from flowtally.schema import FEATURES, NUMERIC_FEATURES
from flowtally.sources.tables import read_table
from flowtally.streaming.ingest import CsvIngestStream
from flowtally.streaming.words import WordCountStream
from tests import brute_force
from tests.awkward_tables import TEXT_LINES, make_csv_line
from tests.support import (
    list_part_files,
    read_pandas,
    collect_rows,
    to_pandas,
    write_lines,
    read_output_lines,
    read_csv_report,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def as_files(small_data_dir, tmp_path):
    def write_files(table):
        (tmp_path / table).mkdir()
        for name, group in read_pandas(small_data_dir, table).groupby("file_name"):
            write_lines(tmp_path / table / name, group.sort_values("line_id").line)
        return tmp_path / table

    return write_files


@pytest.fixture
def records(spark, small_data_dir):
    return read_table(spark, small_data_dir, "connection_records")


def read_counter(output_dir):
    (row,) = read_csv_report(Path(output_dir, "counters"))
    return row["name"], int(row["value"])


@pytest.mark.parametrize(
    "arguments",
    [
        "tree-experiment 10 in",
        "tree-experiment 10 in more out",
        "tree-experiment 0 in out",
        "logistic-experiment 10 out",
        "count-verbatim in",
        "count-verbatim in more out",
        "query no_such_query tables",
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())


def test_verbatim_count_writes_single_file_and_does_not_overwrite(run, tmp_path, out):
    text_path = write_lines(tmp_path / "text", TEXT_LINES)
    run("count-verbatim", text_path, out)
    assert len(list_part_files(out / "counts")) == 1
    counts = dict(map(ast.literal_eval, read_output_lines(out / "counts")))
    assert counts == Counter(" ".join(TEXT_LINES).split(" "))
    with pytest.raises(FileExistsError):
        run("count-verbatim", text_path, out)


@pytest.mark.parametrize(
    "setting, expected",
    [("TrUe", ["Cat\t1", "cat\t1"]), ("yes", ["cat\t2", "note\t1"])],
)
def test_configurable_count(run, tmp_path, out, setting, expected):
    text_path = write_lines(tmp_path / "text", ["NOTE ‘Cat’", "", "cat"])
    patterns_path = write_lines(tmp_path / "patterns", ["[‘’]", "NOTE"])
    run(
        "count",
        text_path,
        out,
        "--case-sensitive",
        setting,
        "--skip-patterns",
        patterns_path,
    )
    assert sorted(read_output_lines(out / "counts")) == expected
    assert read_counter(out) == ("INPUT_WORDS", sum(int(line[-1]) for line in expected))


def test_merge_counts_is_idempotent(run, as_files, tmp_path, out):
    run("merge-counts", as_files("count_lines"), out)
    run("merge-counts", out / "counts", tmp_path / "again")
    first_output = sorted(read_output_lines(out / "counts"))
    assert (
        first_output
        and sorted(read_output_lines(tmp_path / "again" / "counts")) == first_output
    )


def test_duplicate_delivery_is_counted_once(spark, run, tmp_path, out):
    text_path = write_lines(tmp_path / "text", ["a A b"])
    for delivery_id in ("monday", "tuesday", "monday"):
        run("add-delivery", delivery_id, text_path, out)
    assert dict(collect_rows(WordCountStore(spark, str(out)).read())) == {
        "a": 4,
        "b": 2,
    }


@pytest.mark.parametrize("command", ["follow-words", "follow-csv"])
def test_file_stream_processes_each_file_exactly_once(
    spark, run, tmp_path, out, command
):
    (tmp_path / "inbox").mkdir()
    for name in ("a", "b"):
        write_lines(tmp_path / "inbox" / name, [make_csv_line(), "Stray"])
        run(command, tmp_path / "inbox", out)
    if command == "follow-words":
        assert dict(collect_rows(WordCountStream(spark, out).result())) == {
            make_csv_line(): 2,
            "stray": 2,
        }
    else:
        per_file_counts = collect_rows(
            CsvIngestStream(spark, out).result().drop("file_name")
        )
        assert per_file_counts == [(1, 1, 0, 1)] * 2


def test_tree_experiment(spark, run, as_files, out):
    input_dir = as_files("coded_csv_lines")
    run("tree-experiment", 3, input_dir, out)
    runs = read_csv_report(out / "runs")
    text = "".join(file.read_text() for file in input_dir.iterdir())
    line_count = sum(bool(line.strip(" ")) for line in text.split("\n"))
    valid_count = line_count - spark.read.parquet(str(out / "quarantine")).count()
    assert [row["seed"] for row in runs] == [
        "221",
        "222",
        "223",
    ] and valid_count < line_count
    assert {int(row["train_count"]) + int(row["test_count"]) for row in runs} == {
        valid_count
    }
    for row, name in zip(
        read_csv_report(out / "summary"), ["train", "test"], strict=True
    ):
        values = [float(run_row[f"{name}_accuracy"]) for run_row in runs]
        expected = [
            max(values),
            min(values),
            statistics.mean(values),
            statistics.pstdev(values),
        ]
        assert row.pop("name") == name and list(row) == [
            "max",
            "min",
            "average",
            "stddev",
        ]
        assert list(map(float, row.values())) == pytest.approx(expected)
    assert read_output_lines(out / "tree")[0].startswith("Decision tree of depth 5")
    assert [list(row) for row in read_csv_report(out / "preview")] == [
        ["label", "prediction"]
    ] * 5
    with pytest.raises(FileExistsError):
        run("tree-experiment", 3, input_dir, out)


def test_load_quarantines_invalid_lines_or_fails_in_strict_mode(
    spark, run, tmp_path, out
):
    path = write_lines(
        tmp_path / "a.csv", [make_csv_line(), "", make_csv_line({1: "tcp"})]
    )
    for command in (["load-csv"], ["tree-experiment", 1]):
        with pytest.raises(
            ValueError, match=r"Line 3 of .*a\.csv .* protocol_type is unparsable"
        ):
            run(*command, path, out, "--strict")
    run("load-csv", path, out)
    assert [
        row.line_id for row in spark.read.parquet(f"{out}/connections").collect()
    ] == [1]
    assert spark.read.parquet(f"{out}/quarantine").first().line == make_csv_line(
        {1: "tcp"}
    )


def test_typed_load_is_idempotent(spark, run, tmp_path, out):
    path = write_lines(
        tmp_path / "a.csv",
        [make_csv_line(), make_csv_line(), "", make_csv_line({0: "?"})],
    )
    for _ in range(2):
        run("load-typed", path, out)
        loaded_rows = spark.read.parquet(f"{out}/connections").collect()
        assert Counter(row.duration for row in loaded_rows) == {1: 2, None: 1}


def test_labelled_load_combines_files_and_rejects_wrong_column_count(
    spark, run, tmp_path, out
):
    contents = {
        "a": make_csv_line({1: "tcp"}),
        "b": make_csv_line({1: "udp"}, "probe."),
        "c": "1,2",
    }
    paths = [write_lines(tmp_path / name, [line]) for name, line in contents.items()]
    with pytest.raises(ValueError, match="Expected 42 columns in .*/c, but found 2"):
        run("load-labelled", *paths, out, "--strict")
    run("load-labelled", *paths, out)
    loaded_df = spark.read.parquet(f"{out}/connections").select("f1", "label")
    assert sorted(collect_rows(loaded_df)) == [("tcp", 0), ("udp", 1)]


def test_logistic_experiment_profiles_input_and_overwrites_output(
    spark, run, as_files, out
):
    files = sorted(as_files("named_csv_lines").iterdir())
    run("logistic-experiment", 2, *files, out)
    run("logistic-experiment", 1, *files, out)
    (report,) = read_csv_report(out / "runs")
    total = int(report["train_count"]) + int(report["test_count"])
    assert read_counter(out) == ("rows", total)
    for name in ("labels", "classes"):
        assert sum(int(row["count"]) for row in read_csv_report(out / name)) == total
    classes = [row["class_label"] for row in read_csv_report(out / "classes")]
    assert classes == sorted(classes)
    assert {41, 43} <= {
        row.width for row in spark.read.parquet(f"{out}/refused_files").collect()
    }


def test_logistic_experiment_fails_without_valid_input_file(run, tmp_path, out):
    with pytest.raises(ValueError, match="None of the input files has 42 columns"):
        run("logistic-experiment", 1, write_lines(tmp_path / "a.csv", ["1,2"]), out)


def test_model_comparison_matches_run_reports(run, as_files, out):
    run("compare-models", 2, as_files("coded_csv_lines"), out)
    comparison = read_csv_report(out / "comparison")
    assert {row["model"] for row in comparison} == {"tree", "logistic"}
    for row in comparison:
        runs = read_csv_report(out / f"{row['model']}_runs")
        accuracies = [float(run_row["test_accuracy"]) for run_row in runs]
        seconds = sum(float(run_row["elapsed_seconds"]) for run_row in runs)
        actual = [float(row[name]) for name in ("average", "stddev", "total_seconds")]
        expected = [statistics.mean(accuracies), statistics.stdev(accuracies), seconds]
        assert actual == pytest.approx(expected)


def test_diagnostics(spark, run, as_files, out):
    run("diagnose", as_files("vector_lines") / "binary*", out)

    def read_output(name):
        return to_pandas(spark.read.parquet(str(out / name)))

    binomial, _ = read_csv_report(out / "summary")
    assert (
        read_csv_report(out / "loss_history")[-1]["loss"] == binomial["final_objective"]
    )
    assert len(read_csv_report(out / "preview")) == 5
    assert set(read_output("quarantine").reason) == {"malformed", "label"}
    assert sorted(read_output("false_positive_rates").fpr) == sorted(
        read_output("roc").fpr
    )
    assert len(read_output("multinomial_coefficients")) == 2 * len(
        read_output("binomial_coefficients")
    )
    nonzero_weights = read_output("binomial_coefficients").query(
        "feature >= 0 and weight != 0"
    )
    assert len(nonzero_weights) == int(binomial["nonzero_weights"])


@pytest.mark.parametrize(
    "kind, finite", [("tree", FEATURES), ("logistic", NUMERIC_FEATURES)]
)
def test_saved_model_scores_records(
    spark, run, records, small_data_dir, out, kind, finite
):
    table_path = f"{small_data_dir}/connection_records.parquet"
    train_dir = out.with_name("trained")
    run(f"train-{kind}", table_path, train_dir)
    run("score", train_dir / "model", table_path, out)
    valid_records = brute_force.read_valid_records(small_data_dir, finite)
    scored = valid_records.merge(
        to_pandas(spark.read.parquet(f"{out}/predictions")), how="outer"
    )
    assert (
        len(scored) == len(valid_records)
        and (scored.prediction == scored.label).mean() > 0.88
    )
    assert read_counter(out) == (
        "unscored_records",
        records.count() - len(valid_records),
    )


def test_tree_is_saved_for_each_group(spark, records, output):
    summary = tree_studies.train_tree_per_group(
        prepare.prepare_labelled_records(records), "flag", output
    )
    trees = load_trees(spark.read.parquet(output.path_of("trees")))
    leaf_counts = {name: len(tree.leaves) for name, tree in trees.items()}
    assert leaf_counts == {f"flag={row.flag}": row.leaves for row in summary.collect()}


@pytest.mark.parametrize("job", [prepare.index_classes, prepare.assemble_for_trees])
def test_preparation_quarantines_invalid_records_or_fails_in_strict_mode(
    spark, records, output, job
):
    with pytest.raises(ValueError, match=r"Record \d+ has"):
        job(records, output, strict=True)
    valid_count = job(records, output).count()
    assert (
        0
        < spark.read.parquet(output.path_of("quarantine")).count()
        == records.count() - valid_count
    )


def test_lenient_assembly_reports_dropped_record_count(records, output):
    valid_count = prepare.assemble_for_logistic(records, F.lit(True), output).count()
    assert read_counter(output.path) == (
        "dropped_records",
        records.count() - valid_count,
    )


def test_query_result_can_be_saved(spark, run, small_data_dir, out):
    run("query", "csv_inferred_load", small_data_dir, "--save", out)
    saved_df = spark.read.parquet(str(out))
    labelled_df = cli.discover_queries()["csv_labelled_load"](spark, small_data_dir)
    assert saved_df.columns == labelled_df.columns[:-1]
    string_cols = ["f2", "class_label"]
    assert Counter(collect_rows(saved_df[string_cols])) == Counter(
        collect_rows(labelled_df[string_cols])
    )
