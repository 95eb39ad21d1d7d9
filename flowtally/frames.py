"""Small DataFrame utilities shared by the whole package."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_CHAINS = 8


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small local dataset, such as a model or report.

    Converting via Arrow produces a relation of known size that can be read without a Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a model or auxiliary file to the driver, raising if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return collected


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if a batch input has too few partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() * 2 > parallelism:
        return rows
    return rows.repartition(parallelism)


def limit_partition_size(rows: DataFrame, max_rows: int) -> DataFrame:
    """Limit partitions to roughly `max_rows` rows, repartitioning only if one exceeds the limit.

    Checking partition sizes requires a scan. Repartitioned rows have a deterministic order.
    """
    partition_sizes_df = rows.groupBy(F.spark_partition_id()).count()
    largest_size, total_rows = partition_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    if not total_rows or largest_size <= max_rows:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = rows.repartition(
        parallelism * math.ceil(total_rows / max_rows / parallelism)
    )
    return repartitioned_df.sortWithinPartitions(F.xxhash64(*repartitioned_df.columns))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run a few independent jobs in a thread pool to reduce cluster idle time."""
    with ThreadPoolExecutor(MAX_CONCURRENT_CHAINS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lost partitions are recomputed from lineage."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
