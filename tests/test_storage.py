from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from flowtally import storage
from flowtally.frames import (
    cached,
    collect_bounded,
    limit_partition_size,
    ensure_min_partitions,
)


def test_scratch_tables_are_written_to_checkpoint_dir(spark, settings, tmp_path):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    settings("spark.checkpoint.dir", str(tmp_path))
    materialized_df = storage.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        path.startswith(tmp_path.as_uri()) for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_checkpoint_dir_if_unset():
    context = SimpleNamespace(master="local[2]", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        storage.shared_root(session) == storage.shared_root(session) == context.folder
    )
    assert Path(context.folder).is_dir()


def test_truncated_marker_is_treated_as_missing(spark, tmp_path):
    storage.write_marker(spark, f"{tmp_path}/whole", {"wörd": 1})
    Path(tmp_path, "torn").write_text('{"run": ')
    markers = [
        storage.read_marker(spark, f"{tmp_path}/{n}")
        for n in ("whole", "torn", "absent")
    ]
    assert markers == [{"wörd": 1}, None, None]
    assert storage.list_names(spark, str(tmp_path)) == ["torn", "whole"]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="at most 3 ids"):
        collect_bounded(spark.range(4), 3, "ids")


def test_repartitions_only_when_oversized_and_avoids_skew_from_duplicates(spark):
    balanced_df = spark.range(1000, numPartitions=10)
    empty_df = spark.range(0)
    assert (
        limit_partition_size(balanced_df, 100) is balanced_df
        and limit_partition_size(empty_df, 100) is empty_df
    )
    skewed_df = balanced_df.union(
        spark.range(2000, numPartitions=1).select(F.lit(None).cast("long"))
    )
    result_df = limit_partition_size(skewed_df, 400)
    assert (
        max(n for _, n in result_df.groupBy(F.spark_partition_id()).count().collect())
        <= 400
    )
    assert Counter(result_df.collect()) == Counter(skewed_df.collect())


def test_repartitions_only_below_min_partition_count(spark):
    partitioned_df = spark.range(100, numPartitions=50)
    assert ensure_min_partitions(partitioned_df) is partitioned_df
    assert (
        ensure_min_partitions(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        > 1
    )


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(7)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
