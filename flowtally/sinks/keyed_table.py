"""A merge-on-read Parquet table with one row per key and versioned batch upserts.

Parquet cannot be updated in place, and rewriting a large table for every small batch is too
expensive, so each batch is written separately and merged on read. Once `fan_in` folders cover the
same number of batches, they are compacted into one. This tiered compaction keeps both the folder
count and write amplification low.

    <path>/rows/<version>-*     data for one batch, or compacted batches up to this version
    <path>/commits/<version>    commit marker, written last, listing the table's data folders

A batch becomes visible atomically when its commit marker is written, and a committed version is
never rewritten. A single writer is assumed. Nothing is deleted: folders that the latest commit does
not reference only hold history, and can be cleaned up by a retention policy.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally import storage
from flowtally.frames import create_small_dataframe

# Reduces rows to one per key. The result must not depend on batch boundaries.
MergeFunction = Callable[[DataFrame], DataFrame]


def merge_by_sum(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums all non-key columns per key."""

    def merge(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sum_exprs)

    return merge


def merge_by_max(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the maximum row per key.

    Rows are compared by their non-key columns, in column order, with nulls sorting lowest.
    """

    def merge(df: DataFrame) -> DataFrame:
        value_struct = F.struct(*(name for name in df.columns if name not in keys))
        return (
            df.groupBy(*keys)
            .agg(F.max(value_struct).alias("kept"))
            .select(*keys, "kept.*")
        )

    return merge


class KeyedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction,
        fan_in: int = 8,
    ):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._schema = schema
        self._merge = merge
        self._fan_in = fan_in

    def commits(self) -> Iterator[dict]:
        """Yield the commit markers of all committed batches, newest first."""
        marker_names = storage.list_names(self._spark, f"{self._path}/commits")
        for version in sorted(map(int, marker_names), reverse=True):
            if commit := self._commit(version):
                yield commit

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the given version."""
        return self._merged(self._folders(version))

    def upsert(
        self, version: int, changes: DataFrame, source: str | None = None
    ) -> bool:
        """Upsert a batch, inserting new keys and updating existing ones.

        `changes` must have one row per key; `source` records its origin in the commit marker. If the
        version is already committed, e.g. on a streaming replay, this is a no-op and returns False.
        """
        if self._commit(version):
            return False
        folders = self._folders(version - 1) | {self._write(version, changes): 1}
        batch_count = 1
        while (
            len(
                tier_folders := [
                    name for name in folders if folders[name] == batch_count
                ]
            )
            >= self._fan_in
        ):
            batch_count *= self._fan_in
            folders = {
                name: count
                for name, count in folders.items()
                if name not in tier_folders
            }
            folders[self._write(version, self._merged(tier_folders))] = batch_count
        commit = {"version": version, "source": source, "folders": folders}
        storage.write_marker(self._spark, f"{self._path}/commits/{version}", commit)
        return True

    def _commit(self, version: int) -> dict | None:
        return storage.read_marker(self._spark, f"{self._path}/commits/{version}")

    def _folders(self, version: int | None) -> dict[str, int]:
        """Return the table's data folders as of a version, mapped to their batch counts."""
        if version is not None and (commit := self._commit(version)):
            return commit["folders"]
        prior_commits = (
            c for c in self.commits() if version is None or c["version"] <= version
        )
        return next(prior_commits, {"folders": {}})["folders"]

    def _merged(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self._spark, [], self._schema)
        paths = (f"{self._path}/{folder}" for folder in folders)
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return df if len(folders) == 1 else self._merge(df)

    def _write(self, version: int, df: DataFrame) -> str:
        # Each attempt writes to a unique folder, so uncommitted data is never referenced.
        folder = f"rows/{version}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self._path}/{folder}")
        return folder
