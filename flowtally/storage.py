"""Shared storage utilities for scratch tables that survive executor loss, and small marker files.

Paths are resolved through the Hadoop FileSystem API, so any path Spark can read is supported.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def read_small_file(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a small file on the driver. Raises OSError if the file itself cannot be opened or read."""
    try:
        fs, hadoop_path = _locate(spark, path)
        stream = fs.open(hadoop_path)
        try:
            content = bytes(stream.readNBytes(max_bytes + 1))
        finally:
            stream.close()
    except Py4JJavaError as error:
        if is_instance_of(
            spark.sparkContext._gateway, error.java_exception, "java.io.IOException"
        ):
            raise OSError(error.java_exception.getMessage()) from error
        raise
    if len(content) > max_bytes:
        raise ValueError(
            f"Expected at most {max_bytes:,} bytes in {path}, but found more."
        )
    return content


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON marker file that records the state of a larger output."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a marker file, returning None if it is missing or truncated by an interrupted write."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowtally-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path on shared storage, valid for the application's lifetime.

    Each call creates a new parent directory, and only that directory is deleted on exit.
    """
    return f"{_create_scratch_folder(spark)}/{name}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory on shared storage and delete it when the context exits."""
    folder = _create_scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, hadoop_path = _locate(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _create_scratch_folder(spark: SparkSession) -> str:
    folder = make_folder(spark, f"{shared_root(spark)}/flowtally-{uuid.uuid4().hex}")
    fs, hadoop_path = _locate(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def write_table(rows: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a Parquet table and return a DataFrame backed by the written files."""
    rows.write.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate a DataFrame once by writing it to a scratch table and reading it back.

    This truncates the lineage, freezes partition-dependent values, and gives the planner accurate
    size statistics, so it only broadcasts the result in a join if it is actually small.
    """
    return write_table(rows, scratch_path(rows.sparkSession, "table"))
