"""Shared streaming job infrastructure: output directory, checkpointing and idempotent appends."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowtally import storage
from flowtally.frames import create_small_dataframe

# Use RocksDB to keep state that grows with the vocabulary on disk instead of on the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that keep their tables and checkpoint in one directory on shared storage.

    Restarting with the same directory resumes the job without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New and updated rows are passed to `write_batch`."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its stored tables."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query in the background.

        `trigger` accepts Spark's trigger options, such as processingTime='1 minute'.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write_batch)
        )
        with _apply_default_settings(self.spark, STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


class BatchLog:
    """An append-only Parquet table partitioned by batch ID. Replays overwrite their partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, batch long"

    def append(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Write a batch to its partition and return a DataFrame backed by the written files."""
        return storage.write_table(
            batch_df, f"{self._path}/batch={batch_id}", "overwrite"
        )

    def read(self) -> DataFrame:
        """Read all rows, with the batch ID in the `batch` column."""
        if not storage.exists(self._spark, self._path):
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(self._path)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. Queries retain their startup config."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
