"""Check that streaming results match batch results despite out-of-order rows and crash recovery."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowtally.frames import create_small_dataframe
from flowtally.models.tree import load_tree
from flowtally.plans import streams
from flowtally.sources import tables as table_sources
from flowtally.sources.tables import read_table, stream_table
from flowtally.streaming.alerts import TreeAlertStream
from flowtally.streaming.base import STATE_SETTINGS
from flowtally.streaming.ingest import CsvIngestStream
from flowtally.streaming.learning import OnlineLogisticStream
from flowtally.streaming.scores import (
    AccuracyMonitorStream,
    LatestScoresStream,
    build_record_id_range_filter,
)
from flowtally.streaming.words import DailyTopWordsStream, WordCountStream
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_lines_df,
    get_query_plan,
    collect_rows,
    run_sql,
)

BATCHES = 3


@pytest.fixture
def arriving(spark, data_dir, tmp_path):
    """Return a function that streams a table as micro-batches of randomly ordered rows."""

    def create_stream(table_name):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        table_dir = tmp_path / "in" / f"{table_name}.parquet"
        table_dir.mkdir(parents=True)
        shuffled_indices = np.random.default_rng(0).permutation(len(table))
        for file_index, row_indices in enumerate(
            np.array_split(shuffled_indices, BATCHES)
        ):
            pq.write_table(table.take(row_indices), table_dir / f"{file_index}.parquet")
        return stream_table(
            spark, str(tmp_path / "in"), table_name, maxFilesPerTrigger=1
        )

    return create_stream


@pytest.fixture
def with_crash(spark, tmp_path):
    """Return a runner that crashes a job after its second batch write so the restart replays it."""

    def crash_and_restart(job_class, stream_df, *job_args):
        class CrashingJob(job_class):
            def write_batch(self, batch_df, batch_id):
                super().write_batch(batch_df, batch_id)
                if batch_id == 1:
                    raise InterruptedError

        job_dir = str(tmp_path / "job")
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            CrashingJob(spark, job_dir, *job_args).catch_up(stream_df)
        job = job_class(spark, job_dir, *job_args)
        job.catch_up(stream_df)
        return job

    return crash_and_restart


def assert_result_matches_sql(job, data_dir, statement):
    assert_same_rows(collect_rows(job.result()), run_sql(data_dir, statement)[1])


def test_word_count(spark, arriving, with_crash, data_dir):
    job = with_crash(WordCountStream, arriving("text_lines"))
    assert_result_matches_sql(job, data_dir, streams.STREAM_WORD_COUNT_SQL)
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_daily_top_words(arriving, with_crash, data_dir):
    job = with_crash(
        DailyTopWordsStream, arriving("text_lines"), streams.DAILY_TOP_WORDS
    )
    assert_result_matches_sql(job, data_dir, streams.STREAM_DAILY_TOP_WORDS_SQL)


def test_csv_ingest(arriving, with_crash, data_dir):
    job = with_crash(CsvIngestStream, arriving("coded_csv_lines"))
    assert_result_matches_sql(job, data_dir, streams.STREAM_CSV_INGEST_SQL)


def test_tree_alerts(spark, arriving, with_crash, data_dir):
    tree = load_tree(read_table(spark, data_dir, "stored_trees"), "live")
    job = with_crash(TreeAlertStream, arriving("connection_records"), tree)
    assert_result_matches_sql(job, data_dir, streams.STREAM_TREE_ALERTS_SQL)
    alerted_ids = collect_rows(job.alerts.read().select("record_id"))
    assert (
        len(alerted_ids)
        == len(set(alerted_ids))
        == sum(row.alerts for row in job.result().collect())
    )


def test_latest_scores(arriving, with_crash, data_dir):
    job = with_crash(LatestScoresStream, arriving("detector_scores"))
    assert_result_matches_sql(job, data_dir, streams.STREAM_LATEST_SCORES_SQL)


def test_accuracy_monitor(arriving, with_crash, data_dir):
    scores_df = arriving("detector_scores")
    records_df = arriving("connection_records")
    job = with_crash(
        AccuracyMonitorStream, AccuracyMonitorStream.events(scores_df, records_df)
    )
    assert_result_matches_sql(job, data_dir, streams.STREAM_ACCURACY_MONITOR_SQL)


def test_accuracy_monitor_enables_aqe_for_skew_joins(spark, small_data_dir, tmp_path):
    aqe_per_batch = []

    class PlanInspectingMonitor(AccuracyMonitorStream):
        def write_batch(self, batch_df, batch_id):
            aqe_per_batch.append(
                "AdaptiveSparkPlan"
                in get_query_plan(batch_df.join(batch_df, "record_id"))
            )

    table_names = ("detector_scores", "connection_records")
    stream_dfs = (stream_table(spark, small_data_dir, name) for name in table_names)
    PlanInspectingMonitor(spark, str(tmp_path)).catch_up(
        AccuracyMonitorStream.events(*stream_dfs)
    )
    assert aqe_per_batch == [True]


def test_accuracy_monitor_joins_across_midnight_in_either_arrival_order(
    spark, tmp_path
):
    captured_at = datetime(2025, 3, 1, 23, 30)
    scores = [
        (record_id, "a", captured_at + timedelta(hours=1), 0.9) for record_id in (1, 2)
    ]
    records = [(1, captured_at, "normal"), (2, captured_at, "probe")]
    job = AccuracyMonitorStream(spark, str(tmp_path))
    batches = [
        ([], records[:1]),
        (scores, []),
        ([], records[1:]),
        (scores, []),
        ([], []),
    ]
    for batch_id, (new_scores, new_records) in enumerate(batches):
        events_df = job.events(
            create_small_dataframe(
                spark,
                new_scores,
                "record_id long, detector string, scored_at timestamp_ntz, score double",
            ),
            create_small_dataframe(
                spark,
                new_records,
                "record_id long, captured_at timestamp_ntz, attack string",
            ),
        )
        job.write_batch(events_df, batch_id)
    assert collect_rows(job.result()) == [("a", captured_at.date(), 2, 1, 0.5)]


def test_online_model_trains_on_each_batch_exactly_once(
    spark, arriving, with_crash, tmp_path
):
    lines_df = arriving("vector_lines").where("folder = 'binary'")
    uninterrupted_df = OnlineLogisticStream(spark, str(tmp_path / "whole")).catch_up(
        lines_df
    )
    restarted_df = with_crash(OnlineLogisticStream, lines_df).result()
    assert_same_rows(collect_rows(restarted_df), collect_rows(uninterrupted_df))


def test_online_model_generalizes_after_uneven_batches(spark, data_dir, tmp_path):
    labels, features = brute_force.read_dense_vectors(data_dir, "binary")
    lines_pdf = (
        pq.read_table(f"{data_dir}/vector_lines.parquet")
        .to_pandas()
        .set_index("line_id")
    )
    lines = list(lines_pdf.line[labels.index])
    holdout_ids = labels.index[1100:]
    job = OnlineLogisticStream(spark, str(tmp_path))
    for batch_id, batch in enumerate(
        [lines[:1], ["malformed"], lines[1:1095], lines[1095:1100]]
    ):
        job.write_batch(job.transform(make_lines_df(spark, batch)), batch_id)
    weights = dict(collect_rows(job.result()))
    margins = (
        features.loc[holdout_ids] @ [weights.get(name, 0.0) for name in features]
        + weights[-1]
    )
    assert np.mean((margins > 0) == labels[holdout_ids]) > 0.85


def test_backlog_is_split_into_batches_that_rewrite_only_affected_days(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_sources, "BATCH_BYTES_PER_CORE", 1)
    (table_dir := tmp_path / "text_lines.parquet").mkdir()
    for day in (1, 2, 3):
        lines = {"written_at": [datetime(2025, 3, day)], "line": ["a b a"]}
        pq.write_table(pa.table(lines), table_dir / f"{day}.parquet")
    job = DailyTopWordsStream(spark, str(tmp_path / "job"), 10)
    assert job.catch_up(stream_table(spark, str(tmp_path), "text_lines")).count() == 6
    batch_dirs = (tmp_path / "job" / "leaders" / "rows").iterdir()
    assert [
        len(pq.read_table(batch_dir)["day"].unique()) for batch_dir in batch_dirs
    ] == [1, 1, 1]


def test_record_id_range_filter_is_pushed_down(spark, tmp_path):
    spark.range(100_000).toDF("record_id").write.parquet(str(tmp_path / "log"))
    batch_df = create_small_dataframe(
        spark, [(5,), (7,), (50_000,), (99_000,), (None,)], "record_id long"
    )
    lookup_df = spark.read.parquet(str(tmp_path / "log")).where(
        build_record_id_range_filter(batch_df)
    )
    assert sorted(collect_rows(lookup_df)) == [(5,), (6,), (7,), (50_000,), (99_000,)]
    assert "PushedFilters: [Or(" in get_query_plan(lookup_df)
