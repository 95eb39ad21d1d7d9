"""Process DataFrames in Arrow batches, for aggregations best computed with NumPy.

Histograms, Gram matrices and gradients have thousands of cells and are far cheaper to compute for
a batch of rows at once than as separate SQL aggregates. Their size depends on the model, never on
the number of rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.frames import cached
from flowtally.functions.numbers import array_of

# Collect up to this many cells across all tasks directly; above that, aggregate with a shuffle.
COLLECTED_CELLS = 4_000_000
# Spark caches rows and sends them to Python in batches of 10,000, or 2.5 MB at this chunk size.
CHUNK_BYTES = 256

Batches = Iterable[pa.RecordBatch]


class Blocks:
    """A DataFrame viewed as Arrow batches. `decode` converts its raw batches to logical batches.

    If a logical batch can end only at certain rows of the DataFrame, `batch_end_col` flags them.
    """

    def __init__(
        self,
        df: DataFrame,
        decode: Callable[[Batches], Batches] = iter,
        batch_end_col: str | None = None,
    ):
        self._frame = df
        self._decode = decode
        self._ends = batch_end_col

    @classmethod
    def of(
        cls, df: DataFrame, numeric_cols: Sequence[str], *extra_cols: Column | str
    ) -> "Blocks":
        """Create batches with `numeric_cols` as doubles (null as NaN) and `extra_cols` unchanged.

        Numeric columns are sent as one array, which Spark converts twice as fast as many columns.
        """

        def unpack_numeric_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = batch[0].flatten().to_numpy(zero_copy_only=False)
            columns = np.ascontiguousarray(
                values.reshape(len(batch), len(numeric_cols)).T
            )
            column_names = [*numeric_cols, *batch.column_names[1:]]
            return pa.record_batch([*columns, *batch.columns[1:]], column_names)

        return cls(
            df.select(array_of(numeric_cols).alias("_numbers"), *extra_cols)
        ).map(unpack_numeric_columns)

    def map(self, func: Callable[[pa.RecordBatch], pa.RecordBatch]) -> "Blocks":
        decode = self._decode
        return Blocks(
            self._frame, lambda batches: map(func, decode(batches)), self._ends
        )

    def flat_map(
        self, func: Callable[[pa.RecordBatch], Batches], schema: str
    ) -> DataFrame:
        """Apply `func` to each batch and flatten the results into a DataFrame."""
        return self._per_task(
            lambda batches: (result for batch in batches for result in func(batch)),
            schema,
        )

    def merged(self, min_rows: int) -> "Blocks":
        """Concatenate consecutive batches to at least `min_rows`; a task's last may be smaller."""
        decode = self._decode

        def merge_batches(batches: Batches) -> Batches:
            buffer = []
            for batch in decode(batches):
                buffer.append(batch)
                if sum(map(len, buffer)) >= min_rows:
                    yield _concat_and_clear(buffer)
            if buffer:
                yield _concat_and_clear(buffer)

        return Blocks(self._frame, merge_batches, self._ends)

    def most_batches(self) -> int:
        """Return an upper bound on the batch count. It is tight and cheap for cached blocks."""
        return (self._frame.where(self._ends) if self._ends else self._frame).count()

    def sum(
        self,
        accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
        shape: tuple[int, ...],
        max_collected_cells: int = COLLECTED_CELLS,
    ) -> np.ndarray:
        """Aggregate all batches into an array that `accumulate(total, batch)` updates in place.

        Each task emits the non-zero cells of its partial sum once.
        """

        def sum_partition(batches: Batches) -> Batches:
            total = np.zeros(shape)
            for batch in batches:
                accumulate(total, batch)
            cells = np.flatnonzero(total)
            yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

        num_cells = math.prod(shape)
        totals_df = self._per_task(sum_partition, "cell long, value double")
        if self._frame.rdd.getNumPartitions() * num_cells > max_collected_cells:
            totals_df = totals_df.groupBy("cell").agg(F.sum("value").alias("value"))
        cells, values = (column.to_numpy() for column in totals_df.toArrow().columns)
        return (
            np.bincount(cells, values, num_cells)
            .astype(float, copy=False)
            .reshape(shape)
        )

    @contextmanager
    def cached(self) -> Iterator["Blocks"]:
        """Cache the batches for repeated passes, each compressed and split into small chunks.

        This uses a fraction of the memory of cached rows and avoids converting them on every pass.
        Tasks receive the chunks a few batches at a time, regardless of partition size.
        """
        with cached(
            self._per_task(_compress, "piece binary, is_last boolean")
        ) as cached_df:
            yield Blocks(cached_df, _decompress, "is_last")

    def _per_task(self, func: Callable[[Batches], Batches], schema: str) -> DataFrame:
        decode = self._decode
        return self._frame.mapInArrow(lambda batches: func(decode(batches)), schema)


def columns_to_matrix(batch: pa.RecordBatch, column_names: Sequence[str]) -> np.ndarray:
    """Stack the named numeric columns as the rows of a matrix."""
    return np.array([batch[name].to_numpy() for name in column_names]).reshape(
        len(column_names), len(batch)
    )


def lookup_indices(values: list, column: pa.Array) -> np.ndarray:
    """Return the index in `values` of each element of `column`, or -1 if it is not found."""
    return pc.index_in(column, pa.array(values, column.type)).fill_null(-1).to_numpy()


def reindex_lists(vocabulary: np.ndarray, lists: pa.ListArray) -> pa.ListArray:
    """Map list elements to indices in `vocabulary`, which must be sorted and contain them all."""
    indices = vocabulary.searchsorted(lists.values.to_numpy()).astype(np.int32)
    return pa.ListArray.from_arrays(lists.offsets, indices)


def _concat_and_clear(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the buffer to avoid keeping two copies in memory."""
    combined = pa.concat_batches(buffer)
    buffer.clear()
    return combined


def _compress(batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        payload = sink.getvalue()
        offsets = np.append(
            np.arange(0, payload.size, CHUNK_BYTES), payload.size
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), payload]
        chunks = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        yield pa.record_batch({"piece": chunks, "is_last": offsets[1:] == payload.size})


def _decompress(batches: Batches) -> Batches:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    pending_chunks = []
    for batch in batches:
        chunks = batch["piece"].to_numpy(zero_copy_only=False)
        *final_segments, remainder = np.split(
            chunks, np.flatnonzero(batch["is_last"]) + 1
        )
        for segment in final_segments:
            payload = b"".join([*pending_chunks, *segment])
            pending_chunks = []
            yield from pa.ipc.open_stream(payload, options=options)
        pending_chunks.extend(remainder)
