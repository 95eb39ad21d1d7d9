"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix sources.

spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.frames import ensure_min_partitions
from flowtally.llm import queries
from flowtally.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
)
from flowtally.llm.jaccard_join import drop_near_duplicates
from flowtally.llm.quality import fit_quality_model, filter_by_quality, text_statistics
from flowtally.llm.repeats import remove_repeated_spans
from flowtally.llm.staging import materialise, workspace
from flowtally.session import build_session
from flowtally.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality model on the labelled documents and drop documents below the threshold.

    Texts are scored without truncation, and null text is treated as empty. The threshold is
    inclusive, and duplicate rows get the same result. Rows with a null id are scored but excluded
    from training. If a class is missing from the labels, the model cannot distinguish texts.
    """
    labelled_df = queries.with_training_labels(docs.select("doc_id", "text"), sf_dir)
    model = fit_quality_model(
        labelled_df.withColumn("statistics", text_statistics("text"))
    )
    return filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group.

    Texts are compared without truncation. Null and empty texts never match and are always kept.
    Among identical rows, or duplicates tied for the smallest id, one is kept. Null ids sort last.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every text span that occurs more than once and recompute `n_chars`.

    Texts are searched without truncation, regardless of id. All occurrences are removed, so
    duplicate rows are emptied unless they are shorter than the minimum span. Documents whose text
    is null, or ends up empty or whitespace-only, are dropped.
    """
    deduplicated_df = remove_repeated_spans(docs, queries.REPEAT_BYTES)
    # Use explode instead of a filter: predicate pushdown would evaluate the span removal twice.
    non_blank_text = F.explode(F.when(F.col("text").rlike(r"\S"), F.array("text")))
    return deduplicated_df.withColumn("text", non_blank_text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Texts are searched without truncation, and each row is checked independently of its id.
    Duplicate rows therefore get the same result, and null and empty texts are kept.
    """
    return remove_contaminated_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks that form the training text when ordered by `slot` and `slot_offset`.

    Null and empty texts produce no chunks; long texts produce several. Duplicate rows and rows with
    a null or duplicate id count as separate documents, and null counts as its own source. Extra
    columns are dropped.
    """
    return queries.build_default_mix_plan(docs).texts(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_copies", remove_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run STAGES on the `documents` table, materializing each result as the next stage's input.

    Every stage returns an empty result for empty input. All but the last preserve their input
    columns, passing through extra columns of any name along with their nulls.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark) as store:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, ensure_min_partitions(docs), sf_dir))
        return materialise(final_stage(spark, ensure_min_partitions(docs), sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
