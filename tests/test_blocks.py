"""Check that peak task memory does not grow with partition size."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from flowtally.models.tree_bins import find_thresholds
from flowtally.operators.blocks import Blocks


def test_cached_partition_is_read_in_small_batches(spark, monkeypatch):
    df = spark.range(500_000, numPartitions=1).select(
        "id",
        *(F.xxhash64("id", F.lit(seed)).alias(f"noise{seed}") for seed in range(3)),
    )
    original_map_in_arrow = type(df).mapInArrow

    def check_batch_size(batch):
        assert batch.nbytes < 3_000_000
        return batch

    def map_with_size_check(input_df, function, schema):
        return original_map_in_arrow(
            input_df, lambda batches: function(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(df), "mapInArrow", map_with_size_check)
    with Blocks(df).cached() as blocks:
        result = blocks.flat_map(lambda batch: [batch], df.schema).toArrow()
        assert blocks.most_batches() == blocks.merged(1).most_batches() == 50
    assert result.columns == df.toArrow().columns


def test_merged_batches_are_not_duplicated_in_memory():
    batches = (pa.record_batch({"id": pa.repeat(i, 10_000)}) for i in range(14))
    stub_df = SimpleNamespace(mapInArrow=lambda function, _: list(function(batches)))
    baseline_bytes = pa.total_allocated_bytes()

    def measure_memory(batch):
        return [
            (len(batch), (pa.total_allocated_bytes() - baseline_bytes) / batch.nbytes)
        ]

    batch_sizes, memory_ratios = zip(
        *Blocks(stub_df).merged(50_000).flat_map(measure_memory, "id long")
    )
    assert batch_sizes == (50_000, 50_000, 40_000) and max(memory_ratios) < 1.5


def test_find_thresholds_does_not_copy_entire_batch(spark, monkeypatch):
    feature_names = [f"x{i}" for i in range(41)]
    column_exprs = (f"id % 3 + {i} AS {name}" for i, name in enumerate(feature_names))
    df = spark.range(10_000, numPartitions=1).selectExpr(*column_exprs)
    original_flat_map = Blocks.flat_map

    def flat_map_with_memory_check(blocks, function, schema):
        def process_batch(batch):
            # The first call may import modules, so the second one is measured.
            results = list(function(batch))
            tracemalloc.start()
            list(function(batch))
            _, peak_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            assert peak_bytes < batch.nbytes
            return results

        return original_flat_map(blocks, process_batch, schema)

    monkeypatch.setattr(Blocks, "flat_map", flat_map_with_memory_check)
    blocks = Blocks.of(df, feature_names)
    thresholds = find_thresholds(
        blocks, feature_names, lambda batch: [np.arange(len(batch))] * 3, 3, 3
    )
    assert thresholds.tolist() == [[[i + 0.5, i + 1.5] for i in range(41)]] * 3
