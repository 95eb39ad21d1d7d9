"""Helpers for materialising intermediate tables on shared storage and joining against them.

A materialised table survives executor loss and has a known size. Materialising an aggregate before
joining it back also helps with skew: Spark splits a hot join key only if both sides of the join
come directly from a shuffle.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.storage import scratch_folder, scratch_path

Store = Callable[[DataFrame], DataFrame]

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

MAX_BROADCAST_ENTRIES = 1_000_000

STEP_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def row_key() -> Column:
    """Build a join key that identifies documents even when `doc_id` is null or duplicated.

    Rows share a key only if they have the same ID and text. The key struct is never null, and
    Spark treats null fields as equal when comparing structs.
    """
    # Cast to the stored key type so joins can reuse an existing partitioning on the key.
    return F.struct("doc_id", F.xxhash64("text")).cast(ROW_KEY_TYPE)


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each document's `row` key and `text`, replacing null text with an empty string."""
    return documents.select(
        row_key().alias("row"), F.coalesce("text", F.lit("")).alias("text")
    )


def keyed_documents(documents: DataFrame) -> DataFrame:
    """Select the `row` key and nest all columns in a `document` struct to avoid name collisions."""
    return documents.select(row_key().alias("row"), F.struct("*").alias("document"))


@contextmanager
def writing_step(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable skew join optimisation, small Arrow batches and shuffle file cleanup."""
    previous_conf = {key: spark.conf.get(key) for key in STEP_SETTINGS}
    for key, value in STEP_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a table that persists for the lifetime of the application."""
    return _write(df, scratch_path(df.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes DataFrames to temporary tables, which are deleted on exit.

    Use `materialise` for results that must outlive the context.
    """
    table_ids = count()
    with scratch_folder(spark) as scratch_dir:
        yield lambda df: _write(df, f"{scratch_dir}/{next(table_ids)}")


def broadcast_if_small(df: DataFrame, size: int, max_size: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if the measured `size` is at most `max_size`."""
    return F.broadcast(df) if size <= max_size else df


def broadcast_stored_if_small(
    stored_df: DataFrame, array_col: str | None = None
) -> DataFrame:
    """Broadcast a materialised table if it is small, so the texts joined to it are not shuffled.

    Size is the row count, or the total number of elements in `array_col` if given.
    """
    entry_count = (
        F.count("*")
        if array_col is None
        else F.sum(F.greatest(F.size(array_col), F.lit(1)))
    )
    return broadcast_if_small(
        stored_df, stored_df.agg(entry_count).first()[0] or 0, MAX_BROADCAST_ENTRIES
    )


def _write(df: DataFrame, path: str) -> DataFrame:
    with writing_step(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
