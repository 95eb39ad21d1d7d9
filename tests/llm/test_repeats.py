import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtally.llm import queries
from flowtally.llm.repeats import (
    with_kept_bytes,
    remove_repeated_spans,
    find_repeated_spans,
)
from flowtally.llm.suffix_sort import AnchorBucketer, compute_bucket_pointers
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    get_segments_outside_spans,
    generate_text,
    find_repeated_byte_spans,
)
from tests.support import assert_same_rows, read_pandas, collect_rows

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from(b"\x00a\xff"), min_size=1, max_size=150
).map(bytes)


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 3), st.integers(1, 40))
def test_bucket_pointers_order_suffixes_lexicographically(pattern, repeats, depth):
    data = pattern * repeats
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), depth)[
        : len(windows)
    ]
    sorted_windows = sorted(set(windows))
    assert np.unique(pointers, return_inverse=True)[1].tolist() == list(
        map(sorted_windows.index, windows)
    )


@settings(deadline=None, database=None, max_examples=30)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 12))
def test_runs_cover_every_window_once_and_equal_windows_share_a_bucket(
    pattern, gram_bytes
):
    text = pattern * 40 + pattern[::-1] * 3
    bucket_by_window = {}
    covered_offsets = []
    for runs in AnchorBucketer(12, gram_bytes).runs(text):
        for bucket, start, stop, anchors in runs.tolist():
            windows = [text[offset : offset + 12] for offset in range(start, stop)]
            covered_offsets += range(start, stop)
            assert all(
                bucket_by_window.setdefault(window, bucket) == bucket
                for window in windows
            )
            assert anchors > 1 or len(set(windows)) == len(windows)
    assert covered_offsets == list(range(len(text) - 11))


def make_edge_case_rows():
    passage = generate_text(1, 60)
    line = generate_text(2, 20)
    long_text = generate_text(3, 30_000)
    return [
        *(
            (i, f"{generate_text(100 + i, 40)} {passage} {generate_text(200 + i, i)}")
            for i in range(30)
        ),
        *(
            (
                30 + i,
                f"{generate_text(300 + i, 40)} {line} {generate_text(400 + i, 40)}",
            )
            for i in range(30)
        ),
        (60, long_text),
        (61, mutate_text(long_text[50_000:90_000], 4, 60)),
        (62, "a" * 200),
        (63, "b" * 201),
        (64, "né " * 3000),
        (65, None),
        (66, ""),
        *[(67, generate_text(5, 50))] * 2,
        (68, generate_text(6, 50)),
        (68, generate_text(7, 50) * 2),
        (None, passage[:199]),
        (None, "c" * 150),
        (69, "c" * 150),
    ]


@pytest.mark.parametrize(
    "length, max_bucket_bytes", [(200, 1 << 20), (200, 600), (9, 1000)]
)
def test_repeated_spans_match_brute_force(spark, length, max_bucket_bytes):
    rows = make_edge_case_rows()
    spans_df = with_kept_bytes(
        find_repeated_spans(make_documents_df(spark, rows), length, max_bucket_bytes)
    )
    actual = [
        (row.document.doc_id, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in spans_df.collect()
    ]
    expected_spans = find_repeated_byte_spans([text for _, text in rows], length)
    assert_same_rows(
        actual,
        [
            (i, s, b"".join(get_segments_outside_spans(t, s)))
            for (i, t), s in zip(rows, expected_spans)
        ],
    )


def test_span_removal_preserves_utf8_boundaries_nulls_and_other_columns(spark):
    # The repeated span starts and ends mid-character: é and © share a UTF-8 suffix, 😀 and 😁 a prefix.
    rows = [
        (1, "one é0123456789😀 two"),
        (2, "six ©0123456789😁 ten"),
        (3, None),
        (4, "alone"),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = remove_repeated_spans(documents_df, 10)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(1, "one  two", 7), (2, "six  ten", 7), (3, None, 7), (4, "alone", 7)]
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "text", "spans")), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).count() == 0


def test_repeated_passages_query_matches_brute_force(spark, small_data_dir):
    documents = read_pandas(small_data_dir, "documents")
    expected = []
    for doc_id, text, spans in zip(
        documents.doc_id, documents.text, find_repeated_byte_spans(documents.text, 200)
    ):
        n_bytes = len(text.encode())
        kept_bytes = b"".join(get_segments_outside_spans(text, spans))
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(
        collect_rows(queries.repeated_passages(spark, small_data_dir)), expected
    )
