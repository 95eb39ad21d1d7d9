"""Streaming ingestion of connection records from CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.frames import ensure_min_partitions
from flowtally.functions.labels import attack_label
from flowtally.schema import DECLARED_TYPES
from flowtally.sources.csv_records import (
    parse_valid_rows,
    find_invalid_lines,
    layout_to_ddl,
)
from flowtally.streaming.base import BatchLog, StreamJob

_ERROR_SCHEMA = (
    "field_count int, bad_fields int, first_bad_column string, reason string"
)


class CsvIngestStream(StreamJob):
    """Appends valid rows to the typed `connections` table and invalid lines to `quarantine`.

    The input stream must have `file_name` and `line` columns. The result contains ingestion
    statistics for each file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        connections_schema = f"file_name string, {layout_to_ddl(DECLARED_TYPES)}"
        quarantine_schema = f"file_name string, line string, {_ERROR_SCHEMA}"
        self.connections = BatchLog(
            spark, f"{self.folder}/connections", connections_schema
        )
        self.quarantine = BatchLog(
            spark, f"{self.folder}/quarantine", quarantine_schema
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = ensure_min_partitions(batch_df)
        self.connections.append(
            batch_id, parse_valid_rows(lines, DECLARED_TYPES).drop("line")
        )
        self.quarantine.append(batch_id, find_invalid_lines(lines, DECLARED_TYPES))

    def result(self) -> DataFrame:
        loaded_df = self.connections.read().select(
            "file_name", attack_label("attack").alias("label"), "src_bytes"
        )
        quarantined_df = self.quarantine.read().select("file_name")
        return (
            loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.count("label").alias("loaded"),
                F.count_if(F.col("label").isNull()).alias("quarantined"),
                F.count_if(F.col("label") == 1).alias("attacks"),
                F.max("src_bytes").alias("max_src_bytes"),
            )
        )
