"""NumPy routines used by `repeats`: minimizer-based window bucketing and suffix sorting."""

from collections.abc import Iterator

import numpy as np

from flowtally.llm.batches import find_run_starts

MAX_RUN_WINDOWS = 4096
HASH_BASE = 0x9E3779B97F4A7C15
FIRST_BUCKET_BYTES = 8


class AnchorBucketer:
    """Buckets each window of `length` bytes by its anchor (minimizer), the lowest-hash q-gram.

    The anchor depends only on the window's bytes, so identical windows share a bucket.
    Adjacent windows usually share an anchor too, and are processed together as a run.
    """

    def __init__(self, length: int, gram_bytes: int):
        self._length = length
        self._gram_bytes = gram_bytes
        max_bytes = MAX_RUN_WINDOWS + length
        self._powers = np.full(max_bytes, HASH_BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            max_bytes, pow(HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()
        self._inverse_powers *= np.uint64(HASH_BASE)
        self._places = np.arange(max_bytes, dtype=np.uint64)
        self._place_bits = np.uint64(max_bytes.bit_length())

    def runs(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield arrays of (bucket, start window, end window, anchor count) rows covering the text.

        The end is exclusive. A run with a single anchor cannot contain duplicate windows.
        """
        data = np.frombuffer(text, np.uint8)
        for offset in range(0, len(data) - self._length + 1, MAX_RUN_WINDOWS):
            anchors = self._anchors(
                data[offset : offset + MAX_RUN_WINDOWS + self._length - 1]
            )
            changes = find_run_starts(anchors)
            buckets = (anchors[changes] >> self._place_bits).view(np.int64)
            starts = find_run_starts(buckets)
            runs = np.empty((len(starts), 4), np.int64)
            runs[:, 0], runs[:, 1] = buckets[starts], offset + changes[starts]
            runs[:-1, 2], runs[-1, 2] = runs[1:, 1], offset + len(anchors)
            runs[:-1, 3], runs[-1, 3] = (
                starts[1:] - starts[:-1],
                len(changes) - starts[-1],
            )
            yield runs

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimum q-gram hash, with the q-gram's position in the low bits."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        (data * self._powers[: len(data)]).cumsum(out=prefix_sums[1:])
        hashes = prefix_sums[self._gram_bytes :] - prefix_sums[: -self._gram_bytes]
        hashes *= self._inverse_powers[: len(hashes)]
        hashes >>= self._place_bits
        hashes <<= self._place_bits
        hashes |= self._places[: len(hashes)]
        grams_covered = 1
        grams_per_window = self._length - self._gram_bytes + 1
        while step := min(grams_covered, grams_per_window - grams_covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            grams_covered += step
        return hashes


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of `data` by their first `depth` bytes using bucket-pointer refinement.

    Returns the start index of each suffix's bucket in the suffix array. Among suffixes of at least
    `depth` bytes, pointers compare exactly as the first `depth` bytes do.

    Suffixes are initially bucketed by their first q-gram. Each bucket with multiple suffixes is
    then sorted by the pointers at a fixed offset, and split. Each iteration reuses the pointers
    updated by the previous one, so the sorted depth doubles. Singleton buckets are excluded from
    later iterations.
    """
    size = len(data)
    sorted_depth = min(FIRST_BUCKET_BYTES, depth)
    padded = np.concatenate([data, np.zeros(FIRST_BUCKET_BYTES, np.uint8)])
    keys = np.ndarray(size, ">u8", padded, strides=(1,)) >> 8 * (
        FIRST_BUCKET_BYTES - sorted_depth
    )
    pointers = np.full(size + depth, -1)
    suffixes = ranks = np.arange(size)
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bucket_starts = find_run_starts(keys[order])
        bucket_sizes = np.diff(bucket_starts, append=len(suffixes))
        pointers[suffixes] = np.repeat(ranks[bucket_starts], bucket_sizes)
        is_tied = np.repeat(bucket_sizes > 1, bucket_sizes)
        suffixes = suffixes[is_tied]
        ranks = ranks[is_tied]
        if sorted_depth == depth or not len(suffixes):
            return pointers[:size]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] * (size + 1) + pointers[suffixes + offset]
        sorted_depth += offset
