"""Queries that read a table as a stream, process all available data, and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.models.tree import load_tree
from flowtally.plans import sql_fragments as sql
from flowtally.plans.loading import CSV_BAD_LINE_QUARANTINE_SQL
from flowtally.plans.trees import LIVE_TREE
from flowtally.plans.words import WORD_COUNT_NORMALIZED_SQL
from flowtally.sources.tables import read_table, stream_table
from flowtally.storage import scratch_path
from flowtally.streaming.alerts import TreeAlertStream
from flowtally.streaming.ingest import CsvIngestStream
from flowtally.streaming.learning import OnlineLogisticStream
from flowtally.streaming.scores import AccuracyMonitorStream, LatestScoresStream
from flowtally.streaming.words import DailyTopWordsStream, WordCountStream

DAILY_TOP_WORDS = 10


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts over a text stream."""
    job = WordCountStream(spark, scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "text_lines"))


STREAM_WORD_COUNT_SQL = WORD_COUNT_NORMALIZED_SQL


def stream_daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten most frequent words per day, updating past days when late data arrives."""
    job = DailyTopWordsStream(spark, scratch_path(spark, "stream"), DAILY_TOP_WORDS)
    return job.catch_up(stream_table(spark, data_dir, "text_lines"))


STREAM_DAILY_TOP_WORDS_SQL = f"""
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, word)::INT AS rank,
        word, count(*) AS count
    FROM (SELECT written_at::DATE AS day, word FROM {sql.WORDS} WHERE written_at IS NOT NULL)
    GROUP BY day, word QUALIFY rank <= {DAILY_TOP_WORDS}
"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV lines into a typed table and a quarantine table, exactly once."""
    job = CsvIngestStream(spark, scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "coded_csv_lines"))


STREAM_CSV_INGEST_SQL = f"""
    SELECT file_name, count(*) - count(reason) AS loaded, count(reason) AS quarantined,
        count(*) FILTER (reason IS NULL AND {sql.label("split_part(line, ',', 42)")} = 1)
            AS attacks,
        max(try_cast(split_part(line, ',', 5) AS BIGINT)) FILTER (reason IS NULL) AS max_src_bytes
    FROM coded_csv_lines LEFT JOIN ({CSV_BAD_LINE_QUARANTINE_SQL}) USING (line_id, file_name)
    WHERE trim(line, ' ') <> '' GROUP BY file_name
"""


def stream_tree_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming connections with the live tree; maintain hourly alert counts per service."""
    tree = load_tree(read_table(spark, data_dir, "stored_trees"), LIVE_TREE)
    job = TreeAlertStream(spark, scratch_path(spark, "stream"), tree)
    return job.catch_up(stream_table(spark, data_dir, "connection_records"))


STREAM_TREE_ALERTS_SQL = f"""
    SELECT date_trunc('hour', captured_at) AS hour_start, service, count(*) AS scored,
        count(*) FILTER (prediction = 1) AS alerts
    FROM {sql.TREE_VISITS} WHERE tree_name = '{LIVE_TREE}' AND is_leaf
    GROUP BY hour_start, service HAVING alerts > 0
"""


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest score per detector and connection, handling duplicate and late rows."""
    job = LatestScoresStream(spark, scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "detector_scores"))


STREAM_LATEST_SCORES_SQL = f"""
    SELECT detector, record_id, scored_at, score FROM detector_scores WHERE {sql.VALID_SCORE}
    QUALIFY row_number() OVER (
        PARTITION BY detector, record_id ORDER BY scored_at DESC NULLS LAST, score DESC
    ) = 1
"""


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the score and connection streams to track each detector's daily accuracy."""
    job = AccuracyMonitorStream(spark, scratch_path(spark, "stream"))
    scores = stream_table(spark, data_dir, "detector_scores")
    return job.catch_up(
        job.events(scores, stream_table(spark, data_dir, "connection_records"))
    )


STREAM_ACCURACY_MONITOR_SQL = f"""
    SELECT detector, captured_at::DATE AS day, count(*) AS matched,
        count(*) FILTER ((score > 0.5) = ({sql.label()} = 1)) AS correct,
        correct / matched AS accuracy
    FROM (SELECT DISTINCT record_id, detector, scored_at, score FROM detector_scores)
    JOIN connection_records USING (record_id)
    WHERE {sql.VALID_SCORE} AND scored_at BETWEEN captured_at AND captured_at + INTERVAL 1 HOUR
    GROUP BY detector, day
"""


def stream_online_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression model incrementally on a stream of labelled vectors."""
    lines = stream_table(spark, data_dir, "vector_lines").where(
        F.col("folder") == "binary"
    )
    return OnlineLogisticStream(spark, scratch_path(spark, "stream")).catch_up(lines)
