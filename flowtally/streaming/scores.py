"""Streaming jobs that track the latest detector scores and monitor detector accuracy."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally import storage
from flowtally.frames import cached
from flowtally.functions.labels import attack_label
from flowtally.operators.detectors import has_valid_score, is_flagged
from flowtally.sinks.keyed_table import KeyedTable, merge_by_sum, merge_by_max
from flowtally.streaming.base import StreamJob

MATCH_WINDOW = timedelta(hours=1)
ID_BUCKET_BITS = 6


class LatestScoresStream(StreamJob):
    """Upserts the most recent valid score per detector and connection into the `latest` table.

    Null timestamps sort as oldest and ties are broken by highest score, so the result is
    independent of arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._newest = merge_by_max(["detector", "record_id"])
        schema = (
            "detector string, record_id long, scored_at timestamp_ntz, score double"
        )
        self._latest = KeyedTable(spark, f"{self.folder}/latest", schema, self._newest)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(has_valid_score()).select(
            "detector", "record_id", "scored_at", "score"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._latest.upsert(batch_id, self._newest(batch_df))

    def result(self) -> DataFrame:
        return self._latest.read()


class AccuracyMonitorStream(StreamJob):
    """Tracks each detector's accuracy against the connection labels in the `daily` table.

    A deduplicated score matches its record if it was produced within MATCH_WINDOW after capture.
    Either side can arrive first or arbitrarily late, so a stream-stream join would need unbounded
    state for both streams and would send all rows for a hot key to one task. Instead, incoming
    events are written to the `events` table, partitioned by day and sorted by record ID. Each batch
    reads only the relevant partitions and record ID ranges, and adds its newly completed matches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._log = f"{self.folder}/events"
        schema = "detector string, day date, matched long, correct long"
        self._daily = KeyedTable(
            spark, f"{self.folder}/daily", schema, merge_by_sum(["detector", "day"])
        )

    @staticmethod
    def events(scores: DataFrame, records: DataFrame) -> DataFrame:
        """Union the score and record streams into the event stream that this job consumes."""
        score_events = scores.where(has_valid_score()).select(
            "record_id", F.col("scored_at").alias("time"), "detector", "score"
        )
        record_events = records.select(
            "record_id",
            F.col("captured_at").alias("time"),
            (attack_label("attack") == 1).alias("is_attack"),
        )
        all_events = score_events.unionByName(record_events, allowMissingColumns=True)
        return all_events.where(F.col("time").isNotNull()).withColumn(
            "day", F.to_date("time")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.withColumn("batch", F.lit(batch_id))) as new_events:
            events_with_history = self._with_history(new_events, batch_id)
            self._daily.upsert(
                batch_id, _count_completed_matches(events_with_history, batch_id)
            )
            (
                new_events.repartitionByRange("day", "record_id", "time", "score")
                .sortWithinPartitions("day", "batch", "record_id")
                .write.option("partitionOverwriteMode", "dynamic")
                .parquet(self._log, mode="overwrite", partitionBy=["day", "batch"])
            )

    def result(self) -> DataFrame:
        return self._daily.read().withColumn(
            "accuracy", F.col("correct") / F.col("matched")
        )

    def _with_history(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        """Add events from earlier batches that could match or duplicate the new events."""
        existing_partitions = set(storage.list_names(self.spark, self._log))
        partitions = existing_partitions and existing_partitions & {
            f"day={day}" for day in _get_match_window_dates(new_events)
        }
        if not partitions:
            return new_events
        prior_events = (
            self.spark.read.schema(new_events.schema)
            .option("basePath", self._log)
            .parquet(*(f"{self._log}/{name}" for name in partitions))
            .where(
                (F.col("batch") < batch_id) & build_record_id_range_filter(new_events)
            )
        )
        batch_keys = new_events.select("record_id", "day").distinct()
        return new_events.unionByName(
            prior_events.join(batch_keys, "record_id", "left_semi")
        )


def build_record_id_range_filter(events: DataFrame) -> Column:
    """Build a filter of a few narrow ranges covering every `record_id`, for Parquet data skipping."""
    min_id, max_id = events.agg(F.min("record_id"), F.max("record_id")).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.shiftright(
        "record_id", max((max_id - min_id).bit_length() - ID_BUCKET_BITS, 0)
    )
    ranges = (
        events.groupBy(bucket)
        .agg(F.min("record_id"), F.max("record_id"))
        .dropna()
        .collect()
    )
    return F.expr(
        " OR ".join(
            f"record_id >= {lo}L AND record_id <= {hi}L" for _, lo, hi in ranges
        )
    )


def _get_match_window_dates(events: DataFrame) -> list[date]:
    boundary_dates = F.array(
        *(F.to_date(F.col("time") + offset) for offset in (-MATCH_WINDOW, MATCH_WINDOW))
    )
    return [
        day for (day,) in events.select(F.explode(boundary_dates)).distinct().collect()
    ]


def _count_completed_matches(events: DataFrame, batch_id: int) -> DataFrame:
    """Count score-record matches per detector and day whose later event arrived in this batch."""
    is_record = F.col("is_attack").isNotNull()
    records = events.where(is_record).select(
        "record_id", "day", "is_attack", F.col("time").alias("captured_at"), "batch"
    )
    scores = (
        events.where(~is_record)
        .groupBy("record_id", "detector", "time", "score")
        .agg(F.min("batch").alias("first_batch"))
    )
    return (
        scores.join(records, "record_id")
        .where(
            F.col("time").between(
                F.col("captured_at"), F.col("captured_at") + MATCH_WINDOW
            )
        )
        .where(F.greatest("first_batch", "batch") == batch_id)
        .groupBy("detector", "day")
        .agg(
            F.count("*").alias("matched"),
            F.count_if(is_flagged() == F.col("is_attack")).alias("correct"),
        )
    )
