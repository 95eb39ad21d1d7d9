import ast
import sys
from itertools import batched, product

import pytest

from flowtally import storage
from flowtally.frames import create_small_dataframe
from flowtally.sinks.count_lines import format_tsv_lines, format_tuple_lines
from flowtally.sinks.keyed_table import KeyedTable, merge_by_sum
from flowtally.sinks.reports import OutputFolder, write_report
from tests.support import list_part_files, get_query_plan, collect_rows, read_csv_report

COUNTS_SCHEMA = "word string, count long"


def test_tuple_lines_are_python_literals(spark):
    words = [
        "",
        "vu",
        "it's",
        '"so"',
        "'a\"",
        "a\\b",
        "a\tb",
        "a b",
        "\x07\xa0",
        "%s",
        "é",
    ]
    words += [chr(0x200B), chr(0xE0001), chr(0x1FAE0)]
    counts = [(word, index - 1) for index, word in enumerate(words)]
    lines = [
        line
        for (line,) in collect_rows(
            format_tuple_lines(create_small_dataframe(spark, counts, COUNTS_SCHEMA))
        )
    ]
    assert sorted(lines) == sorted(map(repr, counts))
    assert sorted(map(ast.literal_eval, lines)) == sorted(counts)


def test_tuple_lines_match_python_repr_for_all_characters(spark):
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    words = map("".join, [*batched(characters, 500), *product("a'\"\\\t\0", repeat=3)])
    counts = [(word, 1) for word in words]
    lines = [
        line
        for (line,) in collect_rows(
            format_tuple_lines(create_small_dataframe(spark, counts, COUNTS_SCHEMA))
        )
    ]
    assert sorted(lines) == sorted(map(repr, counts))


def test_tuple_lines_use_single_scan_and_no_python_worker(spark):
    counts_df = storage.materialize(
        create_small_dataframe(spark, [("a", 1), ("a\tb", 2)], COUNTS_SCHEMA)
    )
    plan = get_query_plan(format_tuple_lines(counts_df))
    assert plan.count("FileScan") == 1 and "Arrow" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "words",
    [[], [None], ["a", "a", ""], ["\t", "\t"], [None, "None", "nan", "\\", None]],
)
def test_tuple_lines_keep_duplicates_and_drop_null_words(spark, words):
    counts_df = storage.materialize(
        create_small_dataframe(spark, [(word, 1) for word in words], COUNTS_SCHEMA)
    )
    expected = [(repr((word, 1)),) for word in words if word is not None]
    assert sorted(collect_rows(format_tuple_lines(counts_df))) == sorted(expected)


def test_tsv_lines_are_not_quoted(spark):
    assert collect_rows(
        format_tsv_lines(create_small_dataframe(spark, [('"a",', -2)], COUNTS_SCHEMA))
    ) == [('"a",\t-2',)]


def test_each_save_mode_writes_one_file_with_header(spark, tmp_path):
    path = str(tmp_path / "report")
    write_report(spark.range(3), path)
    (original_file,) = list_part_files(path)
    with pytest.raises(FileExistsError):
        write_report(spark.range(9), path)
    assert list_part_files(path) == [original_file] and len(read_csv_report(path)) == 3
    write_report(spark.range(2), path, "append")
    assert [file.read_text().split()[0] for file in list_part_files(path)] == [
        "id",
        "id",
    ]
    write_report(spark.range(7, 8), path, "overwrite")
    assert read_csv_report(path) == [{"id": "7"}]


def test_writes_requested_file_count_regardless_of_row_count(spark, tmp_path):
    for row_count in (0, 300_000):
        write_report(
            spark.range(row_count, numPartitions=4), str(tmp_path / f"{row_count}")
        )
        assert len(read_csv_report(tmp_path / f"{row_count}")) == row_count
    write_report(spark.range(25), str(tmp_path / "parts"), parts=3)
    assert len(list_part_files(tmp_path / "parts")) == 3


def test_overwriting_results_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        OutputFolder(spark, str(tmp_path))
    for value in (1, 2):
        OutputFolder(spark, str(tmp_path), replace=True).counters(rows=value)
    assert read_csv_report(tmp_path / "counters") == [{"name": "rows", "value": "2"}]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path), COUNTS_SCHEMA, merge_by_sum(["word"]), fan_in=2
        )

    def test_batches_are_merged_and_compacted(self, spark, table):
        assert collect_rows(table.read()) == []
        for version in range(5):
            assert table.upsert(
                version,
                create_small_dataframe(
                    spark, [("a", 1), (f"w{version}", 2)], COUNTS_SCHEMA
                ),
            )
        assert dict(collect_rows(table.read())) == {
            "a": 5,
            **{f"w{n}": 2 for n in range(5)},
        }
        assert dict(collect_rows(table.read(1))) == {"a": 2, "w0": 2, "w1": 2}
        assert list(next(table.commits())["folders"].values()) == [4, 1]

    def test_batch_replay_is_idempotent(self, spark, table):
        batch_df = create_small_dataframe(spark, [("a", 1)], COUNTS_SCHEMA)
        assert [table.upsert(0, batch_df), table.upsert(0, batch_df)] == [True, False]
        assert collect_rows(table.read()) == [("a", 1)]

    def test_uncommitted_upsert_leaves_table_unchanged(self, spark, table, monkeypatch):
        batch_df = create_small_dataframe(spark, [("a", 1)], COUNTS_SCHEMA)
        table.upsert(0, batch_df)
        with monkeypatch.context() as patch:
            patch.setattr(storage, "write_marker", lambda *_: None)
            table.upsert(1, batch_df)
        assert collect_rows(table.read()) == [("a", 1)]
        assert table.upsert(1, batch_df) and collect_rows(table.read()) == [("a", 2)]
