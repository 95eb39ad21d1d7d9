"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

The algorithm avoids building a suffix array over the whole corpus:

1. Bucket each window by one of its q-grams, the anchor (see `AnchorBucketer`), and count anchors
   per bucket. Windows whose anchor occurs once are unique, which rules out most of the text.
2. Extract the remaining runs of windows as segments. Deduplicate them and keep a count, so even a
   passage shared by a third of all documents is sorted only once.
3. Split oversized buckets using longer q-grams, up to the full window length.
4. Sort the suffixes of each bucket within one task (see `compute_bucket_pointers`) and emit the
   unique windows.

Hashes are used only for partitioning. Duplicates are identified by comparing bytes.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.batches import (
    iter_utf8_bytes,
    expand_ranges,
    get_bytes_and_offsets,
    chunk_by_weight,
    find_run_starts,
    rebatch_by_group,
)
from flowtally.llm.staging import (
    ROW_KEY_TYPE,
    Store,
    materialise,
    keyed_documents,
    keyed_texts,
    broadcast_stored_if_small,
    workspace,
)
from flowtally.llm.suffix_sort import AnchorBucketer, compute_bucket_pointers

MAX_BUCKET_BYTES = 1 << 17
CHUNK_BYTES = 1 << 17

RUN_COLUMNS = ("bucket", "start", "stop", "anchors")
RUN_SCHEMA = f"row {ROW_KEY_TYPE}, bucket long, start long, stop long, anchors long"
SEGMENT_SCHEMA = (
    f"row {ROW_KEY_TYPE}, copies long, bucket long, start long, bytes binary"
)
RANGE_SCHEMA = f"row {ROW_KEY_TYPE}, start long, stop long"


def find_repeated_spans(
    documents: DataFrame,
    window_bytes: int = 200,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Return each row as a `document` struct, with the repeated `spans` of its UTF-8 text.

    Spans are maximal byte ranges [`start`, `stop`) covered by substrings of `window_bytes` bytes
    that also occur at another position, in the same or another document. All occurrences are
    marked, including overlapping ones. Substrings never cross document boundaries.

    Texts that are null, empty or shorter than the window have no spans. Duplicate rows count as
    repeats of each other, and rows with a null or duplicate ID are evaluated on their own text.
    Other columns pass through unchanged. Texts are never truncated, and empty input returns no
    rows.
    """
    if window_bytes < 1:
        raise ValueError("length must be positive.")
    texts_df = keyed_texts(documents).where(F.octet_length("text") >= window_bytes)
    initial_gram_bytes, *longer_gram_lengths = _gram_lengths(window_bytes)
    with workspace(documents.sparkSession) as store:
        candidates_df = _find_candidate_runs(
            texts_df, window_bytes, initial_gram_bytes, store
        )
        segments_df, sortable_dfs = (
            store(
                _deduplicate_segments(
                    _extract_segments(texts_df, candidates_df, window_bytes)
                )
            ),
            [],
        )
        for gram_bytes in longer_gram_lengths:
            bucket_sizes_df = segments_df.groupBy("bucket").agg(
                F.sum("size").alias("size")
            )
            large_buckets_df = store(
                bucket_sizes_df.where(F.col("size") > max_bucket_bytes).select("bucket")
            )
            if large_buckets_df.isEmpty():
                break
            sortable_dfs.append(segments_df.join(large_buckets_df, "bucket", "anti"))
            skewed_df = segments_df.join(large_buckets_df, "bucket", "semi")
            segments_df = store(
                _deduplicate_segments(
                    _rebucket_segments(skewed_df, window_bytes, gram_bytes)
                )
            )
        unique_df = _find_unique_windows(
            reduce(DataFrame.unionByName, sortable_dfs, segments_df), window_bytes
        )
        spans_df = materialise(
            _build_repeated_spans(candidates_df, unique_df, window_bytes)
        )
    return (
        keyed_documents(documents)
        .join(broadcast_stored_if_small(spans_df, "spans"), "row", "left")
        .select("document", F.coalesce("spans", F.array()).alias("spans"))
    )


def with_kept_bytes(spans_df: DataFrame) -> DataFrame:
    """Add `kept`, the concatenated bytes outside all spans, to `find_repeated_spans` output."""
    return spans_df.withColumn(
        "kept", F.coalesce(_join_outside_spans("binary", b"".join), F.lit(b""))
    )


def remove_repeated_spans(documents: DataFrame, window_bytes: int = 200) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, preserving nulls.

    Characters partially covered by a span are also removed, so the text remains valid UTF-8.
    """

    def decode_and_join(parts: list[bytes]) -> str:
        return "".join(part.decode(errors="ignore") for part in parts)

    cleaned_document = F.col("document").withField(
        "text", _join_outside_spans("string", decode_and_join)
    )
    return (
        find_repeated_spans(documents, window_bytes)
        .select(cleaned_document.alias("cut"))
        .select("cut.*")
    )


def _gram_lengths(window_bytes: int) -> list[int]:
    """Return increasing anchor lengths that reach the window length in at most two steps.

    The first is short enough to produce long runs, but long enough to rarely repeat by chance.
    """
    initial = max(window_bytes * 2 // 5, 1)
    return sorted(
        {initial, window_bytes - math.isqrt(window_bytes - initial), window_bytes}
    )


def _iter_anchor_runs(
    batch: pa.RecordBatch, column: str, bucketer: AnchorBucketer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (source row indices, anchor runs) for each chunk of values in `column`."""
    for chunk in chunk_by_weight(
        np.diff(get_bytes_and_offsets(batch[column])[1]), 8 * CHUNK_BYTES
    ):
        row_indices, runs = zip(
            *(
                (row_idx, runs)
                for row_idx, text in enumerate(
                    iter_utf8_bytes(batch[column][chunk]), chunk.start
                )
                for runs in bucketer.runs(text)
            )
        )
        yield np.repeat(row_indices, list(map(len, runs))), np.concatenate(runs)


def _find_candidate_runs(
    texts_df: DataFrame, window_bytes: int, gram_bytes: int, store: Store
) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once in the corpus."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucketer = AnchorBucketer(window_bytes, gram_bytes)
        for batch in batches:
            for row_indices, runs in _iter_anchor_runs(batch, "text", bucketer):
                yield pa.record_batch(
                    [batch["row"].take(row_indices), *runs.T], ["row", *RUN_COLUMNS]
                )

    with workspace(texts_df.sparkSession) as temp_store:
        runs_df = temp_store(texts_df.mapInArrow(find_runs, RUN_SCHEMA))
        anchor_counts_df = runs_df.groupBy("bucket").agg(
            F.sum("anchors").alias("anchors")
        )
        shared_buckets_df = temp_store(
            anchor_counts_df.where(F.col("anchors") > 1).select("bucket")
        )
        return store(
            runs_df.join(shared_buckets_df, "bucket", "semi")
            .groupBy("row")
            .agg(F.collect_set(F.struct("bucket", "start", "stop")).alias("runs"))
        )


def _extract_segments(
    texts_df: DataFrame, candidates_df: DataFrame, window_bytes: int
) -> DataFrame:
    size = F.col("stop") - F.col("start") + window_bytes - 1
    return (
        texts_df.join(candidates_df, "row")
        .select("row", "runs", F.col("text").cast("binary").alias("bytes"))
        .select("row", "bytes", F.inline("runs"))
        .withColumns(
            {
                "bytes": F.substring("bytes", F.col("start") + 1, size),
                "copies": F.lit(1),
            }
        )
    )


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its occurrence count in `copies`.

    An arbitrary source location is kept, since it only matters for segments that occur once.
    """
    location_aggs = (
        F.first(name).alias(name) for name in ("doc_id", "text_hash", "start")
    )
    return (
        segments_df.select("*", "row.*")
        .groupBy("bucket", "bytes")
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .select(
            F.struct("doc_id", "text_hash").alias("row"),
            *("copies", "bucket", "start", "bytes"),
            F.length("bytes").alias("size"),
        )
    )


def _rebucket_segments(
    segments_df: DataFrame, window_bytes: int, gram_bytes: int
) -> DataFrame:
    """Split segments and reassign their windows to buckets using longer anchors."""

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucketer = AnchorBucketer(window_bytes, gram_bytes)
        for batch in batches:
            segments = batch["bytes"].to_pylist()
            for row_indices, runs in _iter_anchor_runs(batch, "bytes", bucketer):
                buckets, starts, stops, _ = runs.T
                slices = zip(
                    row_indices.tolist(),
                    starts.tolist(),
                    (stops + window_bytes - 1).tolist(),
                )
                yield pa.record_batch(
                    {
                        "row": batch["row"].take(row_indices),
                        "copies": batch["copies"].take(row_indices),
                        "bucket": buckets,
                        "start": batch["start"].to_numpy()[row_indices] + starts,
                        "bytes": [
                            segments[row_idx][start:stop]
                            for row_idx, start, stop in slices
                        ],
                    }
                )

    return segments_df.mapInArrow(split_segments, SEGMENT_SCHEMA)


def _find_unique_windows(segments_df: DataFrame, window_bytes: int) -> DataFrame:
    """Return the ranges of windows that occur exactly once across all segments."""

    def find_unique_ranges(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = get_bytes_and_offsets(batch["bytes"])
        counts = np.diff(offsets) - window_bytes + 1
        windows = expand_ranges(offsets[:-1], counts)
        row_indices = np.arange(len(counts)).repeat(counts)
        pointers = compute_bucket_pointers(data, window_bytes)[windows]
        is_unique = (
            np.bincount(pointers, batch["copies"].to_numpy()[row_indices])[pointers]
            == 1
        )
        windows = windows[is_unique]
        row_indices = row_indices[is_unique]
        run_starts = find_run_starts(row_indices, windows - np.arange(len(windows)))
        starts = (
            windows[run_starts]
            + (batch["start"].to_numpy() - offsets[:-1])[row_indices[run_starts]]
        )
        stops = starts + np.diff(run_starts, append=len(windows))
        return pa.record_batch(
            {
                "row": batch["row"].take(row_indices[run_starts]),
                "start": starts,
                "stop": stops,
            }
        )

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket"):
            bucket_starts = find_run_starts(batch["bucket"].to_numpy())
            bounds = [*bucket_starts.tolist(), len(batch)]
            for chunk in chunk_by_weight(
                np.add.reduceat(batch["size"].to_numpy(), bucket_starts), CHUNK_BYTES
            ):
                yield find_unique_ranges(
                    batch[bounds[chunk.start] : bounds[chunk.stop]]
                )

    partitioned_df = segments_df.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(sort_buckets, RANGE_SCHEMA)


def _build_repeated_spans(
    candidates_df: DataFrame, unique_df: DataFrame, window_bytes: int
) -> DataFrame:
    """Return the byte spans covered by non-unique candidate windows in each document.

    These windows form ranges bounded by the offsets where an odd number of candidate or unique
    ranges start or stop. Ranges whose bytes are adjacent or overlapping are then merged.
    """
    ranges_df = (
        candidates_df.select("row", F.inline("runs"))
        .drop("bucket")
        .unionByName(unique_df)
    )
    boundaries_df = (
        ranges_df.select("row", F.explode(F.array("start", "stop")).alias("edge"))
        .groupBy("row", "edge")
        .count()
        .where(F.col("count") % 2 == 1)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )

    def has_gap(stop: Column, start: Column) -> Column:
        return F.coalesce(stop + window_bytes - 1 < start, F.lit(True))

    starts = F.filter(
        "edges", lambda edge, i: (i % 2 == 0) & has_gap(F.get("edges", i - 1), edge)
    )
    stops = F.filter(
        "edges", lambda edge, i: (i % 2 == 1) & has_gap(edge, F.get("edges", i + 1))
    )
    spans = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(
            start.alias("start"), (stop + window_bytes - 1).alias("stop")
        ),
    )
    return boundaries_df.select("row", spans.alias("spans"))


def _join_outside_spans(
    return_type: str, concat: Callable[[list[bytes]], bytes | str]
) -> Column:
    """Concatenate the parts of the text outside its spans. Texts without spans stay in the JVM."""

    def slice_outside_spans(data: bytes, spans: list[dict]) -> list[bytes]:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "stop")),
            len(data),
        ]
        return [data[start:stop] for start, stop in batched(bounds, 2)]

    @F.arrow_udf(return_type)
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        retained_parts = map(
            slice_outside_spans, iter_utf8_bytes(texts), spans.to_pylist()
        )
        return pa.array(map(concat, retained_parts), pa.type_for_alias(return_type))

    text = F.col("document.text")
    has_spans = F.size("spans") > 0
    return F.when(has_spans, remove_spans(F.when(has_spans, text), "spans")).otherwise(
        text.cast(return_type)
    )
