"""Streaming classification of connections with a decision tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.frames import cached
from flowtally.functions.numbers import all_finite
from flowtally.models.tree import Tree
from flowtally.models.tree_inspection import score_rows
from flowtally.schema import FEATURES
from flowtally.sinks.keyed_table import KeyedTable, merge_by_sum
from flowtally.streaming.base import BatchLog, StreamJob


class TreeAlertStream(StreamJob):
    """Appends predicted attacks to `alerts` and maintains per-service counts in `hourly`.

    The result includes only the hour and service pairs with at least one alert.
    """

    def __init__(self, spark: SparkSession, folder: str, tree: Tree):
        super().__init__(spark, folder)
        self._tree = tree
        self.alerts = BatchLog(
            spark,
            f"{self.folder}/alerts",
            "record_id long, captured_at timestamp_ntz, service long, node_path string",
        )
        self._hourly = KeyedTable(
            spark,
            f"{self.folder}/hourly",
            "hour_start timestamp_ntz, service long, scored long, alerts long",
            merge_by_sum(["hour_start", "service"]),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(all_finite(stream_df, FEATURES))
        scored_df = score_rows(
            valid_df, self._tree, ["record_id", "captured_at", "service"]
        )
        return scored_df.drop("probability")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_alert = F.col("prediction") == 1
        # Truncate to the hour without date_trunc, which converts through the session time zone.
        hour_start = F.to_date("captured_at").cast(
            "timestamp_ntz"
        ) + F.make_dt_interval(hours=F.hour("captured_at"))
        with cached(batch_df):
            self.alerts.append(batch_id, batch_df.where(is_alert).drop("prediction"))
            hourly_counts = batch_df.groupBy(
                hour_start.alias("hour_start"), "service"
            ).agg(F.count("*").alias("scored"), F.count_if(is_alert).alias("alerts"))
            self._hourly.upsert(batch_id, hourly_counts)

    def result(self) -> DataFrame:
        return self._hourly.read().where(F.col("alerts") > 0)
