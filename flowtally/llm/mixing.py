"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated, and split into blocks with a fixed
word count. The mix is a sequence of slots, one per block. Slot i maps to the golden-ratio point
frac(i / phi) and is assigned to the source whose cumulative weight interval contains that point; a
source's n-th slot receives its n-th block. Any contiguous range of slots then approximates the
target proportions, which random sampling achieves only in the long run.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import is_finite
from flowtally.llm.columns import ceil_div, find_all, floor_div, explode_range
from flowtally.llm.staging import materialise, keyed_texts, row_key
from flowtally.operators.ranking import with_running_sums, top_k, with_rank

# In Java regexes, whitespace is the space and the characters from tab to carriage return.
WORD, WORD_WITH_SPACE = r"\S+", r"\S+\s*"
INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
POINTS_PER_CELL = 4096


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    `sizes` has one row per document. `sources` has `source`, `source_size`, `weight` and `target`.
    `pieces` has one row per document segment in a block: its `slot` and `slot_offset`, its word
    range (`n_words` words starting at `first_word`), and the `epoch` in which it is sampled.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, source size and target, and words sampled (`taken`)."""
        sampled_counts = self.pieces.groupBy("serial").agg(
            F.sum("n_words").alias("taken")
        )
        return (
            self.sizes.join(self.sources, "group")
            .join(sampled_counts, "serial", "left")
            .fillna({"taken": 0})
            .select("row.doc_id", "size", "source_size", "target", "taken", "source")
        )

    def texts(self, documents: DataFrame) -> DataFrame:
        """Return the segments with their `text`, sliced from the documents used to plan the mix."""
        segment_columns = (
            "slot",
            "slot_offset",
            "source",
            "epoch",
            "first_word",
            "n_words",
        )
        texts = top_k(keyed_texts(documents), ["row"], [F.col("row")], 1)
        document_segments = self.pieces.groupBy("serial", "row").agg(
            F.collect_list(F.struct(*segment_columns)).alias("pieces")
        )
        words = F.slice("words", F.col("first_word") + 1, F.col("n_words"))
        return (
            document_segments.join(texts, "row")
            .select("row", "pieces", find_all("text", WORD_WITH_SPACE).alias("words"))
            .select("row", "words", F.inline("pieces"))
            .select(
                "row.doc_id", F.array_join(words, "").alias("text"), *segment_columns
            )
        )


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Compute and materialise each document's word count as `size`. A null text has size 0."""
    return materialise(
        documents.select(
            row_key().alias("row"),
            F.monotonically_increasing_id().alias("serial"),
            F.struct("source").alias("group"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
            .cast("long")
            .alias("size"),
        )
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources in code-point order, with the null source last."""
    sources = sizes.select("group.source").distinct()
    weight_index = (F.col("rank") - 1) % len(weights)
    return with_rank(sources, [], [F.col("source").asc_nulls_last()]).select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total word count in `sizes` (from `compute_document_sizes`).

    The word budget is allocated to sources by `weights` (`source`, `weight`). Each target is capped
    at `max_epochs` times the source's size, and the excess is redistributed to the other sources by
    weight. Each source contributes its target, rounded to a whole word, so only its last block can
    be partial. The plan depends on the rows and the seed, not on row order or partitioning.

    A null source is treated like any other. Sources without a positive weight contribute nothing,
    and multiple weights for one source are summed. Documents without words are never sampled.
    Duplicate rows and rows with a null or duplicate id are separate documents. Empty input produces
    an empty mix. A long document spans multiple blocks, and columns other than `doc_id`, `text` and
    `source` are ignored.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative; max_epochs and block_words must be positive."
        )
    sources = materialise(
        _with_quota_intervals(
            _with_targets(sizes, weights, share, max_epochs), block_words
        )
    )
    blocks = _blocks(sizes, sources, block_words, seed)
    # Force a sort-merge join: the schedule grows with the mix, but compresses so well that Spark
    # would underestimate its size and broadcast it.
    schedule = _schedule_blocks(sources).hint("merge")
    return MixPlan(sizes, sources, blocks.join(schedule, ["group", "block"]))


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride near `n_slots` / phi that is coprime to `n_slots` and has low discrepancy.

    Placing the golden-ratio points on a grid of `n_slots` points gives every source its exact slot
    count. The smaller the continued fraction terms of stride / n_slots, the lower the discrepancy.
    """

    def score_discrepancy(stride: int) -> float:
        quotient_sum, dividend = 0, n_slots
        while stride:
            quotient_sum, dividend, stride = (
                quotient_sum + dividend // stride,
                stride,
                dividend % stride,
            )
        return quotient_sum if dividend == 1 else math.inf

    ideal_stride = round(n_slots * INVERSE_GOLDEN_RATIO)
    return min(
        range(max(ideal_stride - 100, 1), ideal_stride + 100), key=score_discrepancy
    )


def _with_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` by water-filling: min(weight * common level, capacity).

    Sources saturate in order of capacity per unit weight. Assuming that all sources before a given
    one are saturated gives a lower bound on the level, and the largest such bound is exact.
    """
    source_weights = (
        weights.where(is_finite(F.col("weight")) & (F.col("weight") > 0))
        .groupBy(F.struct("source").alias("group"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    size = F.col("source_size")
    weight = F.col("weight")
    sources = materialise(
        sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "group", "left")
        .fillna({"weight": 0.0})
    )
    saturation_order = [F.try_divide(size, weight).asc_nulls_last(), F.col("group")]
    running_sums = with_running_sums(
        sources, [], saturation_order, {"sizes": size, "weights": weight}
    )
    remaining_words = share * F.col("sizes_total") - max_epochs * (
        F.col("sizes") - size
    )
    remaining_weight = F.col("weights_total") - F.col("weights") + weight
    level = (
        running_sums.where(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    target = F.least(weight * level, (size * max_epochs).cast("double"))
    return sources.withColumns({"source": F.col("group.source"), "target": target})


def _with_quota_intervals(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's integer word `quota` and cumulative block interval [`start`, `stop`)."""
    quotas = sources.withColumn("quota", F.round("target").cast("long"))
    n_blocks = ceil_div(F.col("quota"), block_words)
    return with_running_sums(quotas, [], [F.col("group")], {"stop": n_blocks}).select(
        *quotas.columns, (F.col("stop") - n_blocks).alias("start"), "stop"
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign each `slot` a source `group` and a `block` index within that source."""
    n_slots = sources.agg(F.max("stop")).first()[0] or 0
    point = (
        F.col("id").cast("decimal(19)") * golden_ratio_stride(n_slots) % max(n_slots, 1)
    ).cast("long")
    points = sources.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"),
        point.alias("point"),
        floor_div(point, POINTS_PER_CELL).alias("cell"),
    )
    first_point = F.col("start")
    last_point = F.col("stop") - 1
    cells = F.sequence(
        floor_div(first_point, POINTS_PER_CELL), floor_div(last_point, POINTS_PER_CELL)
    )
    intervals = sources.where(first_point <= last_point).withColumn(
        "cell", F.explode(cells)
    )
    assigned_slots = points.join(intervals, "cell").where(
        F.col("point").between(first_point, last_point)
    )
    return with_rank(
        assigned_slots.select("group", "slot"), ["group"], [F.col("slot")]
    ).select("group", "slot", (F.col("rank") - 1).alias("block"))


def _blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch and split them into blocks, up to its quota."""
    document_epochs = (
        sizes.where(F.col("size") > 0)
        .join(sources.select("group", "source_size", "quota"), "group")
        .withColumn(
            "epoch", explode_range(ceil_div(F.col("quota"), F.col("source_size")))
        )
        .drop("source_size")
    )
    shuffle_order = [
        F.col("epoch"),
        F.xxhash64(F.lit(seed), "epoch", "row"),
        F.col("row"),
        F.col("serial"),
    ]
    document_offsets = with_running_sums(
        document_epochs, ["group"], shuffle_order, {"end": F.col("size")}
    )
    start = F.col("end") - F.col("size")
    stop = F.least("end", "quota")
    overlapping_blocks = F.sequence(
        floor_div(start, block_words), floor_div(stop - 1, block_words)
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    return (
        document_offsets.where(start < stop)
        .withColumn("block", F.explode(overlapping_blocks))
        .select(
            *("row", "serial", "group", "group.source", "epoch", "block"),
            (segment_start - block_start).alias("slot_offset"),
            (segment_start - start).alias("first_word"),
            (F.least(stop, block_start + block_words) - segment_start).alias("n_words"),
        )
    )
