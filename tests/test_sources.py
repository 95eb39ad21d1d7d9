import gzip
import math
import random

import pytest
from pyspark.sql import functions as F

from flowtally import storage
from flowtally.functions.sampling import in_training
from flowtally.schema import DECLARED_TYPES
from flowtally.sources import csv_files, csv_records
from flowtally.sources.count_lines import parse_counts
from flowtally.sources.lines import (
    LINE_KEY,
    read_lines,
    read_numbered_lines,
    with_line_key,
)
from flowtally.sources.pattern_files import read_optional_patterns, read_patterns
from flowtally.sources.sparse_vectors import (
    has_binary_label,
    has_class_label,
    parse_vectors,
    find_rejected_lines,
)
from tests.awkward_tables import make_csv_line
from tests.support import (
    assert_same_rows,
    counted_jobs,
    make_lines_df,
    collect_rows,
    write_lines,
)

COLUMN_TYPES = {"n": "bigint", "x": "double", "name": "string"}


def test_line_numbers_are_independent_of_input_splits(spark, settings, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 400)]
    write_lines(tmp_path / "plain.txt", lines)
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"first\r\nsecond"))
    settings("spark.sql.files.maxPartitionBytes", "300")
    rows = read_numbered_lines(spark, str(tmp_path)).collect()
    actual = sorted(
        (row.file_name.rsplit("/")[-1], row.line_id, row.line) for row in rows
    )
    gzip_rows = [("packed.gz", 1, "first"), ("packed.gz", 2, "second")]
    assert actual == gzip_rows + [
        ("plain.txt", *line) for line in enumerate(lines, start=1)
    ]


def test_nonconsecutive_ids_preserve_line_order_without_extra_scan(
    spark, settings, tmp_path
):
    path = write_lines(tmp_path / "a.txt", range(400))
    settings("spark.sql.files.maxPartitionBytes", "300")
    with counted_jobs(spark) as jobs:
        numbered_df = read_numbered_lines(spark, path, consecutive=False)
    lines_by_id = {row.line_id: int(row.line) for row in numbered_df.collect()}
    assert not jobs and [
        lines_by_id[line_id] for line_id in sorted(lines_by_id)
    ] == list(range(400))


def test_line_numbering_does_not_materialize_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_root", lambda _: str(tmp_path / "scratch"))
    path = write_lines(
        tmp_path / "a.txt", (random.randbytes(500).hex() for _ in range(2000))
    )
    assert read_numbered_lines(spark, path).agg(F.max("line_id")).first()[0] == 2000
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.glob("scratch/**/part-*"))
        < 50_000
    )


def test_line_numbering_raises_if_input_splits_change(spark, settings, tmp_path):
    numbered_df = read_numbered_lines(
        spark, write_lines(tmp_path / "a.txt", range(400))
    )
    settings("spark.sql.files.maxPartitionBytes", "300")
    with pytest.raises(Exception, match="changed during the job"):
        numbered_df.collect()


def test_identical_files_get_independent_train_test_splits(spark, tmp_path):
    for file_index in range(200):
        write_lines(tmp_path / f"{file_index}.txt", range(25))
    keyed_df = with_line_key(read_numbered_lines(spark, str(tmp_path)))
    train_sizes = keyed_df.agg(
        *(F.count_if(in_training(LINE_KEY, seed)) for seed in range(221, 231))
    ).first()
    assert all(abs(size - 3500) <= 2.5 * math.sqrt(5000) for size in train_sizes)


def test_quoted_csv_parsing_matches_spark_reader(spark, tmp_path):
    lines = [
        '"1","2.5","normal"',
        '1,2.5,"a, b"',
        r'"","x"," say \"hi\" \\ "',
        '"3",,',
        '7,"1,5",n"o,"more"',
    ]
    path = write_lines(tmp_path / "quoted.csv", lines)
    parsed_df = csv_records.parse_lines(
        read_lines(spark, path), COLUMN_TYPES, quotes=True
    ).select(*COLUMN_TYPES)
    assert_same_rows(
        collect_rows(parsed_df),
        collect_rows(spark.read.csv(path, csv_records.layout_to_ddl(COLUMN_TYPES))),
    )
    invalid_df = csv_records.find_invalid_lines(
        make_lines_df(spark, lines), COLUMN_TYPES, quotes=True
    )
    assert [row[3:] for row in sorted(collect_rows(invalid_df))] == [
        (3, 2, "n", "missing"),
        (3, 2, "x", "missing"),
        (4, 1, "x", "unparsable"),
    ]
    quotes_disabled_df = csv_records.parse_lines(
        make_lines_df(spark, lines[:1]), COLUMN_TYPES
    )
    assert collect_rows(quotes_disabled_df.select(*COLUMN_TYPES)) == [
        (None, None, '"normal"')
    ]


def test_multiple_paths_are_read_without_deduplication(spark, tmp_path):
    paths = [write_lines(tmp_path / name, ["same", "", "same"]) for name in ("a", "b")]
    assert (
        sorted(row.line for row in read_lines(spark, paths).collect())
        == [""] * 2 + ["same"] * 4
    )
    with pytest.raises(ValueError, match="all of text files"):
        read_lines(spark, [paths[0], "lines.parquet"])


def test_malformed_field_does_not_affect_other_fields(spark):
    expected = {
        "+3,.25, a ": (3, 0.25, " a "),
        "007,NaN,b\t,extra": (7, math.nan, "b\t"),
        '2.0,1e3,"c': (None, 1000.0, '"c'),
        " 1,1d,": (None, None, None),
        "99999999999999999999,Infinity,d": (None, None, "d"),
        "4": (4, None, None),
    }
    parsed_df = csv_records.parse_lines(
        make_lines_df(spark, [*expected, "", "  "]), COLUMN_TYPES
    )
    assert_same_rows(
        collect_rows(parsed_df.select("line", *COLUMN_TYPES)),
        [(line, *row) for line, row in expected.items()],
    )


def test_unquoted_csv_parsing_matches_spark_reader(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv",
        [make_csv_line({4: "3000000000", 30: "0.07"}), make_csv_line()],
    )
    expected_df = spark.read.csv(path, csv_records.layout_to_ddl(DECLARED_TYPES))
    parsed_df = csv_records.parse_lines(read_lines(spark, path), DECLARED_TYPES)
    assert_same_rows(
        collect_rows(parsed_df.select(expected_df.columns)), collect_rows(expected_df)
    )


def test_non_blank_lines_are_either_valid_or_invalid(spark):
    lines_df = make_lines_df(
        spark, ["1,1,a", "-1,1e1,a,b", "NaN,NaN,a", "1,NaN,", "1,1", ""]
    )
    invalid_df = csv_records.find_invalid_lines(lines_df, COLUMN_TYPES)
    assert sorted(collect_rows(invalid_df.drop("file_name", "line"))) == [
        (3, 3, 2, "n", "unparsable"),
        (4, 3, 2, "x", "nan"),
        (5, 2, 1, "name", "missing"),
    ]
    assert {
        row.line_id
        for row in csv_records.parse_valid_rows(lines_df, COLUMN_TYPES).collect()
    } == {1, 2}


def test_column_count_validation_uses_first_non_blank_line(spark, caplog):
    lines_df = make_lines_df(spark, [" ", "1,2,3", "1"], "good").union(
        make_lines_df(spark, ["1,2", "1,2,3"], "torn")
    )
    accepted_df, rejected_df = csv_files.validate_file_widths(lines_df, 3)
    assert {row.file_name for row in accepted_df.collect()} == {"good"}
    assert collect_rows(rejected_df) == [("torn", 2, 2, 1, 0)] and "torn" in caplog.text
    with pytest.raises(ValueError, match="Expected 3 columns in torn, but found 2"):
        csv_files.validate_file_widths(lines_df, 3, strict=True)


def test_schema_inference_matches_spark_csv_reader(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv", ["1,1,1,tcp,", "-2,3000000000,0.5,7,", "3,,NaN,udp,"]
    )
    expected_df = spark.read.csv(path, inferSchema=True)
    inferred_df = csv_files.parse_with_inferred_schema(
        read_lines(spark, path), expected_df.columns
    )
    assert inferred_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_rows(inferred_df), collect_rows(expected_df))


def test_vector_parsing_matches_spark_libsvm_reader(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.txt", ["0 1:1.5 3:2", "# comment", "", "1 2:4", "2"]
    )
    expected = [
        (label, vector.indices.tolist(), vector.values.tolist())
        for label, vector in spark.read.format("libsvm").load(path).collect()
    ]
    parsed_df = parse_vectors(read_lines(spark, path)).select(
        "label", "indices", "values"
    )
    assert sorted(collect_rows(parsed_df)) == sorted(expected)


def test_rejected_vector_lines_include_reason(spark):
    lines = ["1.0 1:1", "-1 1:1", "2 1:1", "0.5", "1 2:1 1:1", "1 1:1e999", "1e999"]
    parsed_df = parse_vectors(make_lines_df(spark, lines))
    reasons = dict(
        collect_rows(
            find_rejected_lines(parsed_df, has_binary_label()).select("line", "reason")
        )
    )
    assert reasons == dict(zip(lines[1:], ["label"] * 3 + ["malformed"] * 3))
    assert sorted(
        row.label for row in parsed_df.where(has_class_label()).collect()
    ) == [1, 2]


def test_long_vector_is_not_truncated(spark):
    line = "1 " + " ".join(f"{index}:1" for index in range(1, 50_001))
    assert parse_vectors(make_lines_df(spark, [line])).first().indices == list(
        range(50_000)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_count_lines_are_skipped(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    lines = [
        "a\t1",
        "a\t2",
        "b\tx",
        "c\t-1",
        "d\t1\t2",
        "e\t1.0",
        "f",
        "g\t" + "9" * 20,
    ]
    counts_df = parse_counts(make_lines_df(spark, lines))
    assert sorted(collect_rows(counts_df)) == [("a", 1), ("a", 2), ("c", -1)]


def test_read_patterns_preserves_order(spark, tmp_path):
    path = write_lines(tmp_path / "patterns", ["z", "", " a\t", "z ", "m"])
    assert read_patterns(spark, path) == ["z", "a", "m"]


def test_unreadable_optional_pattern_file_logs_warning(spark, tmp_path, caplog):
    assert read_optional_patterns(spark, str(tmp_path / "absent")) == []
    assert "Nothing is skipped" in caplog.text
