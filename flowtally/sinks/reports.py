"""CSV report I/O and job output folders."""

import logging
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowtally import storage
from flowtally.frames import collect_bounded, create_small_dataframe

log = logging.getLogger(__name__)

MAX_SUMMARY_ROWS = 100_000


def write_report(
    df: DataFrame, path: str, mode: str = "errorifexists", parts: int = 1
) -> None:
    """Write a CSV report with a header, using save mode 'errorifexists', 'append' or 'overwrite'.

    Rows are computed in parallel, but by default a single task writes a single file. Increase
    `parts` if the write is a bottleneck.
    """
    if mode == "errorifexists" and storage.exists(df.sparkSession, path):
        raise FileExistsError(f"The report {path} already exists.")
    _write_csv(df.repartition(parts), path, mode)


def read_report(
    spark: SparkSession, path: str, schema: StructType | str, multiline: bool = True
) -> DataFrame:
    """Read a report written by `write_report`, preserving nulls, NaN, whitespace and line breaks.

    Set `multiline=False` if no value contains a line break; only then are the files splittable.
    """
    # Use a null sentinel that never occurs in the data to distinguish quoted empty strings from nulls.
    options = {"header": True, "escape": '"', "nullValue": "\0"}
    return spark.read.csv(path, schema, multiLine=multiline, **options)


class OutputFolder:
    """A job's output folder. Each result has its own subfolder so it can be read as a table.

    Raises FileExistsError if the folder exists, unless `replace` is set. With `replace`, the job's
    results are overwritten individually and other contents are left untouched. Report and text
    contents are also logged, and `on_write` is called with each result's name after it is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        replace: bool = False,
        on_write: Callable[[str], None] | None = None,
    ):
        if not replace and storage.exists(spark, path):
            raise FileExistsError(f"The output folder {path} already exists.")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._mode = "overwrite" if replace else "errorifexists"
        self._on_write = on_write

    @classmethod
    def scratch(cls, spark: SparkSession) -> "OutputFolder":
        """Return a scratch folder on shared storage for results that need not outlive the application."""
        return cls(spark, storage.scratch_path(spark, "output"))

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str, df: DataFrame, append: bool = False) -> DataFrame:
        """Write or append to a Parquet table of any size, and return the stored table."""
        stored_df = storage.write_table(
            df, self.path_of(name), "append" if append else self._mode
        )
        self._written(name)
        return stored_df

    def quarantine(self, df: DataFrame) -> DataFrame:
        """Write the `quarantine` table. Tasks have few rows each, so rebalance to avoid small files."""
        return self.table("quarantine", df.hint("rebalance"))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a summary as one CSV file and return it. Its size must not grow with the input."""
        rows = collect_bounded(df, MAX_SUMMARY_ROWS, f"rows in the summary {name}")
        summary_df = create_small_dataframe(self.spark, rows, df.schema)
        _write_csv(summary_df.coalesce(1), self.path_of(name), self._mode)
        self._written(
            name, pd.DataFrame(rows, columns=df.columns).to_string(index=False)
        )
        return summary_df

    def lines(self, name: str, lines: DataFrame) -> None:
        """Write a single string column as UTF-8 text."""
        lines.write.mode(self._mode).text(self.path_of(name))
        self._written(name)

    def text(self, name: str, text: str) -> None:
        """Write a short string as a single text file."""
        lines = create_small_dataframe(self.spark, [(text,)], "line string").coalesce(1)
        lines.write.mode(self._mode).text(self.path_of(name))
        self._written(name, text)

    def counters(self, **values: int) -> None:
        """Write the job's counters to the `counters` report."""
        self.report(
            "counters",
            create_small_dataframe(
                self.spark, values.items(), "name string, value long"
            ),
        )

    def _written(self, name: str, content: str = "") -> None:
        log.info("Wrote %s%s", self.path_of(name), content and f"\n{content}")
        if self._on_write:
            self._on_write(name)


def _write_csv(df: DataFrame, path: str, mode: str) -> None:
    df.write.mode(mode).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
