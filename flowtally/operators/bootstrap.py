"""Bootstrap confidence intervals for the area under the ROC curve.

Uses the Poisson bootstrap, the standard approximation to sampling with replacement on distributed
data: each row is drawn Poisson(1) times. The c rows that share a score and label are then drawn
Poisson(c) times, so resampling operates on per-score counts, and all resamples are computed
together without duplicating rows.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.operators.ranking import SLICE_COLUMN, assign_range_slices
from flowtally.operators.roc import SLICE_TOTALS, compute_auc_from_slices

_SCORES_PER_CHUNK = 512


def bootstrap_auc_interval(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    num_resamples: int,
    seed: int,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the exact `auc` and percentile bounds `low` and `high` per group with both labels.

    `counts_df` comes from `roc.score_counts`. Each task processes a range of scores and emits only
    its label totals and pairwise wins within that range, per group and resample. Random draws are
    derived from the seed, group and score, so they do not depend on the range partitioning.
    """
    sort_order = [F.desc("score")]
    sorted_df = (
        assign_range_slices(counts_df, group_cols, sort_order)
        .sortWithinPartitions(*group_cols, *sort_order)
        .select(
            F.struct(*group_cols, SLICE_COLUMN).alias("part"),
            F.to_json(F.struct(*group_cols, SLICE_COLUMN)).alias("part_name"),
            F.xxhash64(F.lit(seed), *group_cols, "score").alias("key"),
            "positives",
            "negatives",
        )
    )

    def aggregate_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resample_ids = np.arange(num_resamples + 1)
        for _, chunks in groupby(
            _iter_chunks(batches), lambda chunk: chunk["part_name"][0]
        ):
            totals = np.zeros((len(SLICE_TOTALS), len(resample_ids)))
            for chunk in chunks:
                _accumulate_chunk(totals, chunk)
            slice_keys = chunk["part"].take(np.zeros_like(resample_ids))
            yield pa.record_batch(
                [slice_keys, resample_ids, *totals], ["part", "resample", *SLICE_TOTALS]
            )

    schema = sorted_df.select("part").schema.toDDL()
    schema += ", resample long, positives double, negatives double, wins double"
    slice_totals_df = sorted_df.mapInArrow(aggregate_slices, schema).select(
        "part.*", "resample", *SLICE_TOTALS
    )
    is_original = F.col("resample") == 0
    tail_probability = (1 - confidence) / 2
    resampled_auc = F.when(~is_original, F.col("auc"))
    return (
        compute_auc_from_slices(slice_totals_df, [*group_cols, "resample"])
        .groupBy(*group_cols)
        .agg(
            F.max(F.when(is_original, F.col("auc"))).alias("auc"),
            F.percentile(resampled_auc, tail_probability).alias("low"),
            F.percentile(resampled_auc, 1 - tail_probability).alias("high"),
        )
        .where(F.col("auc").isNotNull())
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small chunks that each belong to a single group and slice."""
    for batch in batches:
        slice_keys = batch["part_name"].to_numpy(zero_copy_only=False)
        boundaries = np.flatnonzero(slice_keys[1:] != slice_keys[:-1]) + 1
        starts = np.union1d(
            boundaries, np.arange(0, len(slice_keys), _SCORES_PER_CHUNK)
        )
        for start, end in pairwise([*starts, len(slice_keys)]):
            yield batch.slice(start, end - start)


def _accumulate_chunk(totals: np.ndarray, chunk: pa.RecordBatch) -> None:
    """Add the next chunk, in descending score order, to the original and resampled totals."""
    seeds = chunk["key"].to_numpy().view(np.uint64)
    num_resamples = totals.shape[1] - 1
    positives = _resample_counts(chunk["positives"].to_numpy(), seeds, num_resamples)
    negatives = _resample_counts(chunk["negatives"].to_numpy(), ~seeds, num_resamples)
    positives_above = totals[0] + positives.cumsum(axis=0) - positives / 2
    totals += [positives.sum(0), negatives.sum(0), (negatives * positives_above).sum(0)]


def _resample_counts(
    counts: np.ndarray, seeds: np.ndarray, num_resamples: int
) -> np.ndarray:
    """Return one row per count: the original count, then a Poisson(count) draw per resample."""
    samples = np.zeros((len(counts), num_resamples + 1))
    samples[:, 0] = counts
    for mean in np.unique(counts[counts > 0]):
        row_indices = np.flatnonzero(counts == mean)
        samples[row_indices, 1:] = _poisson_quantile(
            _generate_uniforms(seeds[row_indices], num_resamples), int(mean)
        )
    return samples


def _generate_uniforms(seeds: np.ndarray, num_draws: int) -> np.ndarray:
    """Return the first `num_draws` SplitMix64 outputs for each seed, scaled to [0, 1)."""
    state = (
        seeds[:, None]
        + np.arange(1, num_draws + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return ((state ^ (state >> 31)) >> 11) / 2.0**53


def _poisson_quantile(uniforms: np.ndarray, mean: int) -> np.ndarray:
    half_width = 8 * math.isqrt(mean) + 12
    support = np.arange(max(0, mean - half_width), mean + half_width)
    log_mass = np.concatenate([[0.0], np.log(mean / support[1:]).cumsum()])
    cumulative_mass = np.exp(log_mass - log_mass.max()).cumsum()
    return support[0] + np.searchsorted(
        cumulative_mass / cumulative_mass[-1], uniforms, side="right"
    )
