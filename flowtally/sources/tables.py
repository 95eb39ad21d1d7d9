"""Read Parquet tables stored as `<name>.parquet` under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.frames import ensure_min_partitions

BATCH_BYTES_PER_CORE = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning so CPU-heavy work uses all cores even for one small file."""
    return ensure_min_partitions(read_table(spark, data_dir, name))


def with_batch_limits(spark: SparkSession, **options: object) -> dict[str, object]:
    """Add a default micro-batch size limit to the file source `options` unless one is set."""
    if options.keys() & {"maxFilesPerTrigger", "maxBytesPerTrigger"}:
        return options
    num_cores = spark.sparkContext.defaultParallelism
    return {**options, "maxBytesPerTrigger": BATCH_BYTES_PER_CORE * num_cores}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Read a table as a file stream, passing `options` to Spark's file source."""
    options = with_batch_limits(spark, **options)
    schema = read_table(spark, data_dir, name).schema
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    glob_pattern = table_path(data_dir, "{" + name + "}")
    return spark.readStream.schema(schema).options(**options).parquet(glob_pattern)
