"""A persistent table of word totals, updated incrementally from named batches."""

import hashlib
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally import storage
from flowtally.sinks.keyed_table import KeyedTable, merge_by_sum


class WordCountStore:
    """Word totals with atomic updates: readers never see a partially applied batch.

    Each batch gets a receipt marker keyed by its ID, so lookups avoid scanning the full commit log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._table = KeyedTable(
            spark, path, "word string, count long", merge_by_sum(["word"])
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def add(self, batch_id: str, counts_df: DataFrame) -> bool:
        """Add counts (one row per word) to the totals. Return False for an already applied batch."""
        # Write receipts oldest first, so that an interruption never leaves a gap in the sequence.
        for commit in reversed(self._without_receipt()):
            receipt = {"version": commit["version"]}
            storage.write_marker(
                self._spark, self._receipt_path(commit["source"]), receipt
            )
        if self._receipt(batch_id):
            return False
        latest_commit = next(self._table.commits(), {"version": -1})
        return self._table.upsert(latest_commit["version"] + 1, counts_df, batch_id)

    def effect_of(self, batch_id: str) -> DataFrame:
        """Return the totals after a batch, with `old_count` (null if new) and the delta `added`."""
        recent_commits = {
            commit["source"]: commit for commit in self._without_receipt()
        }
        version = (self._receipt(batch_id) or recent_commits[batch_id])["version"]
        previous_df = self._table.read(version - 1).withColumnRenamed(
            "count", "old_count"
        )
        delta = F.col("count") - F.coalesce("old_count", F.lit(0))
        return (
            self._table.read(version)
            .join(previous_df, "word", "left")
            .select("word", "old_count", delta.alias("added"), "count")
        )

    def _without_receipt(self) -> list[dict]:
        """Return commits with no receipt, newest first. The next `add` writes their receipts."""
        commits = self._table.commits()
        return list(
            takewhile(lambda commit: not self._receipt(commit["source"]), commits)
        )

    def _receipt(self, batch_id: str) -> dict | None:
        return storage.read_marker(self._spark, self._receipt_path(batch_id))

    def _receipt_path(self, batch_id: str) -> str:
        return f"{self._path}/receipts/{hashlib.sha256(batch_id.encode()).hexdigest()}"
