"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each string, or empty bytes for null."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one int64 list per input array."""
    offsets = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([np.empty(0, np.int64), *arrays])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, treating `keys` as a composite key."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def chunk_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices that may exceed `budget` by less than their last item."""
    starts = find_run_starts((np.cumsum(weights) - weights) // budget).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group spans two batches."""
    buffered = None
    for batch in batches:
        if not batch.num_rows:
            continue
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_group_start = find_run_starts(*(buffered[key].to_numpy() for key in keys))[
            -1
        ]
        if last_group_start:
            yield buffered.slice(0, last_group_start)
            buffered = buffered.slice(last_group_start)
    if buffered is not None:
        yield buffered
