"""Salting for merging sketches across a large number of tasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MERGE_SALT_BUCKETS = 512


def merge_salt() -> Column:
    """Return a salt key for two-stage aggregation that is constant within a task.

    Each sketch is many kilobytes. Merging with the salt first, and then without it, avoids
    shuffling the sketches from every task to a single reducer.
    """
    return F.spark_partition_id() % MERGE_SALT_BUCKETS
