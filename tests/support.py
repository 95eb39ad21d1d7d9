"""Helpers for building inputs and comparing results."""

import contextlib
import csv
import io
import math
import uuid
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from flowtally.frames import create_small_dataframe


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_pandas(df):
    return df.toArrow().to_pandas()


def read_pandas(data_dir, table):
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def run_sql(data_dir, statement):
    """Run SQL in DuckDB on the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _order(row):
    return [
        f"{round(v, 11) + 0.0:.6e}" if isinstance(v, float) else repr(v) for v in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted and type(got) is type(wanted)


def make_lines_df(spark, lines, file_name="a.txt"):
    rows = ((line_id, file_name, line) for line_id, line in enumerate(lines, start=1))
    return create_small_dataframe(
        spark, rows, "line_id long, file_name string, line string"
    )


def write_lines(path, lines):
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_tables(data_dir, **tables):
    """Write each table, given as a dict of columns, to `<data_dir>/<name>.parquet`."""
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def list_part_files(output_dir):
    return sorted(Path(output_dir).glob("part-*"))


def read_output_lines(output_dir):
    texts = (path.read_bytes().decode() for path in list_part_files(output_dir))
    return [line for text in texts for line in text.split("\n")[:-1]]


def read_csv_report(output_dir):
    """Read rows from `output_dir`, which must contain exactly one CSV part file with a header."""
    (path,) = list_part_files(output_dir)
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.DictReader(file))


@contextlib.contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
