"""Sliding-window SimHash fingerprints and multi-index Hamming search in native Spark SQL."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.columns import explode_range

BLOCKS, BLOCK_BITS = 4, 16
FEATURES_PER_METHOD = 8


def window_fingerprints(df: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Explode the `features` hash array into one row per sliding window of each odd size given.

    Adds `position`, `size` and `fingerprint`. Each fingerprint bit is the majority vote of the
    window's features. Bit-sliced counters track all 64 bits in parallel: column `plane<k>` holds
    bit k of every count. Each projection adds two features, so longer windows reuse the counts of
    shorter ones.
    """
    if any(size < 3 or size % 2 == 0 for size in window_sizes):
        raise ValueError("Window sizes must be odd and at least 3.")
    window_sizes = sorted(set(window_sizes))
    passthrough_cols = [f"`{name}`" for name in df.columns if name != "features"]
    base_cols = [*passthrough_cols, "features", "position"]

    def build_feature_expr(offset: int) -> str:
        return f"coalesce(get(features, position + {offset}), 0L)"

    windows_df = df.withColumn(
        "position", explode_range(F.size("features") - window_sizes[0] + 1)
    )
    planes, simhash_exprs = [build_feature_expr(0)], []
    for n_features in range(1, window_sizes[-1] + 1, 2):
        plane_exprs = [f"{plane} AS plane{bit}" for bit, plane in enumerate(planes)]
        next_features = (
            f"{build_feature_expr(n_features)} AS a",
            f"{build_feature_expr(n_features + 1)} AS b",
        )
        windows_df = windows_df.selectExpr(
            *base_cols, *simhash_exprs, *plane_exprs, *next_features
        )
        if n_features % FEATURES_PER_METHOD == 1:
            windows_df = _split_codegen_method(windows_df)
        simhash_exprs = [f"simhash{size}" for size in window_sizes if size < n_features]
        if n_features in window_sizes:
            simhash_exprs.append(
                f"{_count_at_least_mask(n_features // 2 + 1, len(planes))} AS simhash{n_features}"
            )
        planes = _add_two_votes(len(planes))[: (n_features + 2).bit_length()]
    fingerprints = F.posexplode(F.array(*(f"simhash{size}" for size in window_sizes)))
    return (
        windows_df.selectExpr(*base_cols, *simhash_exprs)
        .select(*base_cols, fingerprints.alias("step", "fingerprint"))
        .withColumn("size", F.get(F.lit(window_sizes), F.col("step")))
        .where(F.col("position") + F.col("size") <= F.size("features"))
        .select(*passthrough_cols, "position", "size", "fingerprint")
    )


def probe_keys(windows_df: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per block, with the block's lookup `key`."""
    shifted = F.call_function(
        "shiftright", F.col("fingerprint"), F.col("block") * BLOCK_BITS
    )
    key_prefix = F.shiftleft(
        (F.col("size") * BLOCKS + F.col("block")).cast("long"), BLOCK_BITS
    )
    return (
        windows_df.withColumn("block", F.explode(F.lit(list(range(BLOCKS)))))
        .withColumn(
            "key", key_prefix.bitwiseOR(shifted.bitwiseAND((1 << BLOCK_BITS) - 1))
        )
        .drop("block")
    )


def block_flip_masks(radius: int) -> list[int]:
    """Return all XOR masks that flip at most radius // BLOCKS bits of a block.

    Fingerprints within Hamming distance `radius` differ by at most that many bits in some block.
    """
    return [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), n_flips)
    ]


def index_keys(windows_df: DataFrame, radius: int) -> DataFrame:
    """Generate index keys so any fingerprint of the same `size` within `radius` probes one."""
    expanded_df = probe_keys(windows_df).withColumn(
        "flip", F.explode(F.lit(block_flip_masks(radius)))
    )
    return expanded_df.withColumn("key", F.col("key").bitwiseXOR(F.col("flip"))).drop(
        "flip"
    )


def _split_codegen_method(df: DataFrame) -> DataFrame:
    """Insert a no-op explode to make Spark's whole-stage codegen start a new method. Otherwise, a
    long chain of projections becomes a single method that is too large for the JVM to compile.
    """
    return df.withColumn("once", F.explode(F.lit([0]))).drop("once")


def _add_two_votes(n_planes: int) -> list[str]:
    """Build SQL for the counter bit planes after adding `a` and `b`, plus a final carry plane."""
    sums = ["plane0 ^ a ^ b"]
    carry = "((a & b) | (plane0 & (a ^ b)))"
    for bit in range(1, n_planes):
        sums.append(f"plane{bit} ^ {carry}")
        carry = f"(plane{bit} & {carry})"
    return [*sums, carry]


def _count_at_least_mask(min_count: int, n_planes: int) -> str:
    """Build SQL for the mask of bits with count >= `min_count`, comparing lowest plane first."""
    mask_expr = "-1L"
    for bit in range(n_planes):
        mask_expr = f"(plane{bit} {'&' if min_count >> bit & 1 else '|'} {mask_expr})"
    return mask_expr
