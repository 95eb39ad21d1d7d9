from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from flowtally.llm.staging import materialise
from flowtally.sources.tables import read_table
from tests.llm.corpus import CONFLICTING_COLUMNS, mutate_text, generate_text
from tests.support import assert_same_rows, collect_rows, write_tables

ITEM = generate_text(900, 20)
PASSAGE = generate_text(901, 60)
SHORT = generate_text(902, 8)
TWICE = generate_text(903, 80)
TIED = generate_text(904, 80)
LONG = generate_text(905, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    *[(4, SHORT), (5, TWICE)] * 2,
    (6, TIED),
    (None, TIED),
    (7, generate_text(906, 80)),
    (7, f"{LONG} {ITEM}"),
    (None, generate_text(907, 80)),
]


def write_input_tables(directory, rows, labels):
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = [row[1] for row in rows]
    return write_tables(
        directory,
        documents={
            "doc_id": ids,
            "text": pa.array(texts, pa.string()),
            "source": pa.array(
                [("a", "b", None)[i % 3] for i in range(len(rows))], pa.string()
            ),
            "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
            "lang": pa.nulls(len(rows), pa.string()),
            **dict.fromkeys(
                [
                    *CONFLICTING_COLUMNS,
                    "quality",
                    "statistics",
                    "cut",
                    "slot",
                    "row.doc_id",
                ],
                ids,
            ),
        },
        labels={
            "doc_id": pa.array(labels, pa.int64()),
            "quality": pa.array(labels.values(), pa.int32()),
        },
        benchmark={"item_id": [1], "text": [ITEM]},
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 1 + 8 * doc_id) for doc_id in range(50)}
    # The low-quality documents are synthetic test data.
    low_quality = {
        doc_id: generate_text(doc_id, 99).upper().replace(" ", "!! ")
        for doc_id in range(100, 110)
    }
    duplicates = {200: clean[40], 201: mutate_text(clean[41], 1, 2)}
    overlapping = {
        n: f"{generate_text(n, 70)} {PASSAGE} {generate_text(n + 10, 70)}"
        for n in (300, 301)
    }
    contaminated = {400: f"{generate_text(400, 70)} {ITEM}"}
    empty = {500: None, 501: ""}
    clean[None] = generate_text(600, 100)
    rows = [
        *(
            clean | low_quality | duplicates | overlapping | contaminated | empty
        ).items(),
        (30, clean[30]),
    ]
    input_dir = write_input_tables(
        tmp_path, rows, dict.fromkeys(range(45), 1) | dict.fromkeys(range(100, 108), 0)
    )

    documents_df = original_df = read_table(spark, input_dir, "documents")
    remaining_ids = {doc_id for doc_id, _ in rows}
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), removed in zip(
        filter_stages, (low_quality, duplicates, empty, contaminated), strict=True
    ):
        documents_df, remaining_ids = (
            materialise(stage(spark, documents_df, input_dir)),
            remaining_ids - removed.keys(),
        )
        assert (
            documents_df.dtypes == original_df.dtypes
            and {row.doc_id for row in documents_df.collect()} == remaining_ids
        )

    texts = dict(
        collect_rows(
            documents_df.where("n_chars = length(text)").select("doc_id", "text")
        )
    )
    assert documents_df.count() == len(texts) and clean.items() <= texts.items()
    assert all(
        PASSAGE[:50] not in texts[n] and texts[n].startswith(generate_text(n, 69))
        for n in overlapping
    )
    chunks = mix_stage(spark, documents_df, input_dir).collect()
    assert all(chunk.text in texts[chunk.doc_id] for chunk in chunks)
    assert (
        abs(
            sum(chunk.n_words for chunk in chunks)
            - sum(len(text.split()) for text in texts.values())
        )
        <= 2
    )


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("quality", []),
        ("near_copies", [(4, SHORT), (5, TWICE), (None, TIED)]),
        (
            "repeated_passages",
            [*EDGE_CASE_ROWS[:3], (5, TWICE), (5, TWICE), (6, TIED), (None, TIED)],
        ),
        ("benchmark_leaks", [(7, f"{LONG} {ITEM}")]),
    ],
)
def test_filter_stage_handles_edge_cases_in_isolation(spark, tmp_path, stage, dropped):
    input_dir = write_input_tables(tmp_path, EDGE_CASE_ROWS, {4: 1, 5: 1, 6: None})
    documents_df = read_table(spark, input_dir, "documents")
    filtered_df = materialise(
        dict(corpus_pipeline.STAGES)[stage](spark, documents_df, input_dir)
    )
    assert filtered_df.dtypes == documents_df.dtypes
    assert filtered_df.where(
        "NOT (`row.doc_id` <=> doc_id) OR lang IS NOT NULL"
    ).isEmpty()
    expected = Counter(EDGE_CASE_ROWS) - Counter(dropped)
    assert_same_rows(
        collect_rows(filtered_df.select("doc_id", "text")), list(expected.elements())
    )


def test_mix_sources_handles_edge_cases_in_isolation(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, EDGE_CASE_ROWS, {})
    documents_df = read_table(spark, input_dir, "documents")
    chunks = corpus_pipeline.mix_sources(spark, documents_df, input_dir).collect()
    texts = [(doc_id, text) for doc_id, text in EDGE_CASE_ROWS if text]
    for chunk in chunks:
        assert len(chunk.text.split()) == chunk.n_words > 0
        assert any(
            chunk.text in text for doc_id, text in texts if doc_id == chunk.doc_id
        )
    assert len({(chunk.slot, chunk.slot_offset) for chunk in chunks}) == len(chunks)
    total_words = sum(len(text.split()) for _, text in texts)
    assert sum(chunk.n_words for chunk in chunks) == pytest.approx(total_words, abs=2)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(tmp_path, [], {})).count() == 0
