"""Read text input as one row per line.

Jobs accept either text files or a *line table*: a Parquet table with a path ending in `.parquet`
and the columns `line_id`, `file_name` and `line`.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.frames import ensure_min_partitions
from flowtally.operators.ranking import with_running_sums
from flowtally.sources.tables import with_batch_limits
from flowtally.storage import materialize

LINE_KEY = "line_key"
FILE_NUMBER = "file_number"
MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
# Offsets take about 60 bytes per block, and this limit covers roughly 500 TB of input.
MAX_BROADCAST_BLOCKS = 4_000_000

Paths = str | Sequence[str]


def to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def is_line_table(paths: Paths) -> bool:
    parquet_flags = {
        path.rstrip("/").endswith(".parquet") for path in to_path_list(paths)
    }
    if len(parquet_flags) != 1:
        raise ValueError(
            "Give one or more paths, either all of text files or all of line tables."
        )
    return parquet_flags.pop()


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `file_name` and `line` for every input line, including blank lines."""
    if is_line_table(paths):
        return ensure_min_partitions(spark.read.parquet(*to_path_list(paths)))
    return ensure_min_partitions(
        _scan_text_files(spark, paths).select("file_name", "line")
    )


def read_numbered_lines(
    spark: SparkSession, paths: Paths, consecutive: bool = True
) -> DataFrame:
    """Read lines like `read_lines`, with a `line_id` that increases in line order within each file.

    For text files, the ID is the line number, regardless of input splits. Unless the input is a
    single line table, IDs restart in each file or table, and FILE_NUMBER holds its position in
    sorted path order. The input is not copied: one scan counts the lines in each block, and
    subsequent scans add each block's offset.

    If only line order within a file matters, set `consecutive=False` to skip the counting scan.
    Text files then have no FILE_NUMBER, and their IDs have gaps and may differ between scans.
    """
    if is_line_table(paths):
        tables = [spark.read.parquet(path) for path in sorted(to_path_list(paths))]
        numbered = (
            table.withColumn(FILE_NUMBER, F.lit(n)) for n, table in enumerate(tables, 1)
        )
        return ensure_min_partitions(
            tables[0] if len(tables) == 1 else reduce(DataFrame.unionByName, numbered)
        )
    if spark.conf.get(MIN_PARTITIONS_CONF, None) is None:
        # Pin this setting, or input splits depend on the core count, which can change between scans.
        spark.conf.set(MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    lines = _scan_text_files(spark, paths).withColumns(
        {
            "position": F.monotonically_increasing_id(),
            "block_key": F.xxhash64("file_name", "block", F.spark_partition_id()),
        }
    )
    position = F.col("position")
    if not consecutive:
        # Positions increase within a block and have at most 19 digits; blocks sort by byte offset.
        line_id = F.col("block") * F.lit(Decimal(10**19)) + position
        return ensure_min_partitions(
            lines.select(line_id.alias("line_id"), "file_name", "line")
        )
    input_changed_error = F.raise_error(
        "The input files, or how they are split, changed during the job."
    )
    line_id = F.when(
        position.between(F.col("first"), F.col("last")), position + F.col("shift")
    )
    return (
        ensure_min_partitions(lines)
        .join(_block_offsets(lines), "block_key", "left")
        .select(
            line_id.otherwise(input_changed_error).alias("line_id"),
            "file_name",
            "line",
            FILE_NUMBER,
        )
    )


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream `file_name` and `line` from text files as they arrive in a directory."""
    stream_df = spark.readStream.options(**with_batch_limits(spark)).text(input_dir)
    return stream_df.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def with_line_key(lines: DataFrame) -> DataFrame:
    """Add LINE_KEY, a hash key for seeded splits.

    Identical lines in different files are sampled independently. The key is stable when files are
    moved or renamed, as long as their sort order is preserved.
    """
    file_number_cols = [FILE_NUMBER] if FILE_NUMBER in lines.columns else []
    return lines.withColumn(LINE_KEY, F.xxhash64(*file_number_cols, "line_id", "line"))


def _scan_text_files(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.text(to_path_list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def _block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each file block's `first` and `last` position and its line number offset, `shift`."""
    blocks = materialize(
        lines.groupBy("block_key", "file_name", "block").agg(
            F.min("position").alias("first"), F.max("position").alias("last")
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("block", "first")
    last_line_number = F.sum(F.col("last") - F.col("first") + 1).over(file_window)
    blocks_with_offsets = blocks.withColumns(
        {
            "shift": last_line_number - F.col("last"),
            "opens": (F.row_number().over(file_window) == 1).cast("int"),
        }
    )
    order_cols = [F.col(name) for name in ("file_name", "block", "first")]
    numbered = with_running_sums(
        blocks_with_offsets, [], order_cols, {FILE_NUMBER: F.col("opens")}
    )
    offsets = materialize(
        numbered.select("block_key", "first", "last", "shift", FILE_NUMBER)
    )
    return F.broadcast(offsets) if offsets.count() <= MAX_BROADCAST_BLOCKS else offsets
