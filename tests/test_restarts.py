import pyarrow as pa
import pytest

from flowtally import storage
from flowtally.jobs import launcher, prepare, resume, word_count
from flowtally.models.tree import load_trees
from flowtally.sources.tables import read_table, table_path
from tests.support import (
    collect_rows,
    write_lines,
    write_tables,
    read_output_lines,
    read_csv_report,
)


class TestLauncher:
    @pytest.fixture
    def jobs(self, tmp_path):
        paths = {
            name: write_lines(tmp_path / name, ["a b"]) for name in ("first", "second")
        }
        return [
            launcher.Job(n, word_count.count_words, paths[n], {"counts": 0})
            for n in paths
        ]

    @pytest.fixture
    def launch(self, spark, jobs, tmp_path):
        def launch_and_get_status(stop_at=None):
            def on_write(*write_event):
                if write_event == stop_at:
                    raise InterruptedError

            try:
                launcher.launch(spark, jobs, f"{tmp_path}/out", on_write)
            except InterruptedError:
                assert stop_at
            return [
                row[1:]
                for row in collect_rows(
                    launcher.get_job_status(spark, jobs, f"{tmp_path}/out")
                )
            ]

        return launch_and_get_status

    def test_reruns_only_interrupted_job(self, launch):
        assert launch(stop_at=("second", "counts")) == [(1, 2), (None, None)]
        assert launch() == [(1, 2), (2, 2)]
        assert launch() == [(1, 2), (2, 2)]

    def test_changed_input_or_settings_invalidate_completed_job(self, launch, jobs):
        launch()
        write_lines(jobs[0].inputs, ["a b c"])
        assert launch(stop_at=("first", "counts")) == [(None, None), (1, 2)]
        jobs[1].settings["case_setting"] = "true"
        assert launch() == [(3, 3), (3, 2)]


@pytest.mark.parametrize(
    ("lines", "counts"),
    [
        (["a  b\tc", "a  b\tc", None, ""], {"a": 2, "": 3, "b\tc": 2}),
        ([None], {}),
        ([], {}),
    ],
)
def test_word_count_job_writes_no_scratch_table(
    spark, tmp_path, monkeypatch, lines, counts
):
    monkeypatch.setattr(storage, "shared_root", lambda _: str(tmp_path / "scratch"))
    table = {
        "line_id": pa.array([1] * len(lines), "int64"),
        "line": pa.array(lines, "string"),
    }
    text_path = table_path(write_tables(tmp_path, text=table), "text")
    jobs = launcher.standard_jobs(text_path, coded=(), named=(), runs=1)[:1]
    launcher.launch(spark, jobs, f"{tmp_path}/out")
    output_lines = read_output_lines(tmp_path / "out/word_count_verbatim/counts")
    assert sorted(output_lines) == sorted(map(repr, counts.items()))
    assert launcher.get_job_status(
        spark, jobs, f"{tmp_path}/out"
    ).first().output_rows == len(counts)
    assert not (tmp_path / "scratch").exists()


def test_resumed_experiment_matches_uninterrupted_results(
    spark, data_dir, tmp_path, monkeypatch
):
    records_df = prepare.prepare_labelled_records(
        read_table(spark, data_dir, "connection_records")
    )
    baseline_dir = f"{tmp_path}/whole"
    resumed_dir = f"{tmp_path}/stopped"
    expected_df = resume.continue_experiment(records_df, 4, baseline_dir)

    assert resume.continue_experiment(records_df, 4, resumed_dir, stop_after=1) is None
    original_write_marker = storage.write_marker

    def fail_on_run_3_marker(session, path, content):
        if content.get("run") == 3:
            raise InterruptedError
        original_write_marker(session, path, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_marker", fail_on_run_3_marker)
        resume.continue_experiment(records_df, 4, resumed_dir)
    report_df = resume.continue_experiment(records_df.repartition(3), 4, resumed_dir)

    assert [row["launch"] for row in read_csv_report(f"{resumed_dir}/runs")] == [
        "1",
        "2",
        "3",
        "3",
    ]
    assert collect_rows(report_df.drop("launch")) == collect_rows(
        expected_df.drop("launch")
    )
    models = [
        load_trees(spark.read.parquet(f"{root}/models"))
        for root in (baseline_dir, resumed_dir)
    ]
    assert models[0] == models[1] and len(models[0]) == 4
    node_count = sum(len(tree.nodes) for tree in models[0].values())
    assert spark.read.parquet(f"{resumed_dir}/models").count() == node_count
