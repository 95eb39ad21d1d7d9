"""Online logistic regression on a stream of labelled sparse vectors in LIBSVM format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.frames import ensure_min_partitions
from flowtally.models.online import update_model
from flowtally.sinks.keyed_table import KeyedTable, merge_by_max
from flowtally.sources.sparse_vectors import has_binary_label, parse_vectors
from flowtally.streaming.base import StreamJob


class OnlineLogisticStream(StreamJob):
    """Trains on well-formed lines labelled 0 or 1 and updates the `model` table after each batch.

    Each batch starts from the previous batch's model, so a replay cannot apply an update twice.
    The result contains the `weight` of each `feature`, where feature -1 is the intercept.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "feature int, batch long, weight double, precision double"
        merge_latest = merge_by_max(["feature"])
        self._model = KeyedTable(spark, f"{self.folder}/model", schema, merge_latest)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("line")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        vectors = parse_vectors(ensure_min_partitions(batch_df)).where(
            has_binary_label()
        )
        updated_model = update_model(vectors, self._model.read(batch_id - 1)).coalesce(
            1
        )
        self._model.upsert(
            batch_id, updated_model.withColumn("batch", F.lit(batch_id).cast("long"))
        )

    def result(self) -> DataFrame:
        return self._model.read().select("feature", "weight")
