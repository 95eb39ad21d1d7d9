"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm import decontamination, mixing, quality, repeats, warc
from flowtally.llm.embedding_dedup import find_near_duplicate_vectors
from flowtally.llm.extraction import extract_main_text
from flowtally.llm.jaccard_join import cluster_similar_documents
from flowtally.llm.license_templates import COMMON_NAMES, TEMPLATES
from flowtally.llm.licenses import scan_licenses
from flowtally.llm.staging import materialise, broadcast_stored_if_small
from flowtally.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from flowtally.sources.tables import read_repartitioned, read_table
from flowtally.storage import scratch_folder

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
REPEAT_BYTES = 200
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through seekable WARC archives, writing duplicates as revisits."""
    with scratch_folder(spark) as scratch_dir:
        warc.write_pages(read_table(spark, data_dir, "pages"), f"{scratch_dir}/whole")
        warc.normalise_archives(
            spark, f"{scratch_dir}/whole", f"{scratch_dir}/seekable"
        )
        return warc.describe_pages(
            warc.fetch_records(warc.read_index(spark, f"{scratch_dir}/seekable"))
        )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences named or quoted in each document. The base columns cover COMMON_NAMES."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    common_template_ids = [TEMPLATES.index(template) for template in COMMON_NAMES]
    return (
        scan_licenses(read_repartitioned(spark, data_dir, "documents"), TEMPLATES)
        .withColumn(
            "base",
            F.filter(
                "matches", lambda match: match["template"].isin(common_template_ids)
            ),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.first_word").alias("first_word"),
            F.array_max("base.first_word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("matches").alias("labels"),
            F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to URL keywords."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_terms",
        "soft_weight",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all repeated 200-byte substrings."""
    spans_df = repeats.find_repeated_spans(
        read_repartitioned(spark, data_dir, "documents"), REPEAT_BYTES
    )
    n_bytes = F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long")
    return repeats.with_kept_bytes(spans_df).select(
        "document.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_repartitioned(spark, data_dir, "pages"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return cluster_similar_documents(
        read_repartitioned(spark, data_dir, "documents"), words=4, threshold=0.85
    )


def held_out() -> Column:
    """Return whether a document is in the 20% held-out test split. Null IDs are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def with_training_labels(rows: DataFrame, data_dir: str) -> DataFrame:
    """Inner join `rows` to their `quality` labels on `doc_id`, excluding the held-out split."""
    labels_df = read_table(rows.sparkSession, data_dir, "labels")
    train_labels_df = materialise(
        labels_df.where(~held_out()).select("doc_id", "quality").distinct()
    )
    return rows.join(broadcast_stored_if_small(train_labels_df), "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the 80% training split and score every document."""
    documents = read_repartitioned(spark, data_dir, "documents")
    features_df = materialise(
        documents.select("doc_id", quality.text_statistics("text").alias("statistics"))
    )
    model = quality.fit_quality_model(with_training_labels(features_df, data_dir))
    return features_df.select(
        "doc_id", held_out().alias("held_out"), model.score("statistics").alias("score")
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with the closest match."""
    documents = read_repartitioned(spark, data_dir, "documents")
    matches_df = decontamination.find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(documents, matches_df)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.9, keeping the first per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def build_default_mix_plan(documents: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix with SOURCE_WEIGHTS assigned round-robin and at most three epochs."""
    sizes = mixing.compute_document_sizes(documents)
    return mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), 1.0, max_epochs=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    return build_default_mix_plan(
        read_repartitioned(spark, data_dir, "documents")
    ).usage()
