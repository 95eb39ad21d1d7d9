"""Streaming word count jobs.

Running counts are kept in Spark's state store, and each micro-batch emits only the updated counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.frames import cached
from flowtally.operators.ranking import top_k
from flowtally.operators.words import count_words, frequency_sort_order
from flowtally.sinks.keyed_table import KeyedTable, merge_by_max
from flowtally.streaming.base import StreamJob


class WordCountStream(StreamJob):
    """Maintains lowercase word counts in `totals`. Counts only increase, so upserts keep the max."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = KeyedTable(
            spark,
            f"{self.folder}/totals",
            "word string, count long",
            merge_by_max(["word"]),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_words(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        _upsert_batch(self._totals, batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._totals.read()


class DailyTopWordsStream(StreamJob):
    """Maintains the `k` most frequent words per `written_at` date in the `leaders` table.

    Counts only increase, so a word can enter a day's top k only in a batch that updates its count.
    Late-arriving data can therefore be re-ranked from just the stored top k and the current batch,
    and each batch rewrites only the affected days.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int):
        super().__init__(spark, folder)
        self._k = k
        schema = "day date, rank int, batch long, word string, count long"
        merge_latest = merge_by_max(["day", "rank"])
        self._leaders = KeyedTable(
            spark, f"{self.folder}/leaders", schema, merge_latest
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.withColumn("day", F.to_date("written_at")).where(
            F.col("day").isNotNull()
        )
        return count_words(dated_df, ["day"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._rank(batch_df)) as updates_df:
            stored_df = (
                self._leaders.read(batch_id - 1)
                .join(updates_df, "day", "left_semi")
                .drop("batch")
            )
            candidates_df = updates_df.unionByName(stored_df)
            counts_df = candidates_df.groupBy("day", "word").agg(
                F.max("count").alias("count")
            )
            rankings_df = self._rank(counts_df).withColumn(
                "batch", F.lit(batch_id).cast("long")
            )
            _upsert_batch(self._leaders, batch_id, rankings_df)

    def result(self) -> DataFrame:
        return self._leaders.read().drop("batch")

    def _rank(self, counts_df: DataFrame) -> DataFrame:
        return top_k(counts_df, ["day"], frequency_sort_order(), self._k)


def _upsert_batch(table: KeyedTable, batch_id: int, updates_df: DataFrame) -> None:
    if not table.upsert(batch_id, updates_df):
        # This replayed batch is already in the table, but must be evaluated to update the state store.
        updates_df.write.format("noop").mode("overwrite").save()
