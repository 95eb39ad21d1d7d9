import random
import re

import numpy as np
import pytest

from flowtally.frames import create_small_dataframe
from flowtally.llm import decontamination, queries
from flowtally.llm.decontamination import (
    find_contamination,
    build_contamination_report,
    remove_contaminated_documents,
)
from flowtally.llm.simhash import index_keys, probe_keys, window_fingerprints
from tests.llm.corpus import make_documents_df, mutate_text, generate_text
from tests.support import assert_same_rows, get_query_plan, read_pandas, collect_rows


def make_benchmark_df(spark, rows):
    return create_small_dataframe(
        spark, ((*row, 7) for row in rows), "item_id long, text string, words int"
    )


def words_of(text):
    return re.findall(r"[^\W_]+", text.lower())


def weighted_dice(left, right):
    left, right = (
        {" ".join(w[i : i + 5]) for i in range(len(w) - 4)} for w in (left, right)
    )
    return (
        2 * sum(map(len, left & right)) / (sum(map(len, left)) + sum(map(len, right)))
    )


def test_fingerprints_match_bitwise_majority(spark):
    features = np.random.default_rng(1).integers(-(2**63), 2**63, 120)
    window_sizes = [3, 7, 9, 35, 95]
    features_df = create_small_dataframe(
        spark, [(1, features.tolist()), (2, [5, 6])], "id int, features array<long>"
    )
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    expected = [
        (
            1,
            start,
            size,
            np.packbits(bits[start : start + size].mean(0) > 0.5).view(np.int64).item(),
        )
        for size in window_sizes
        for start in range(len(features) - size + 1)
    ]
    fingerprints_df = window_fingerprints(features_df, window_sizes)
    assert_same_rows(collect_rows(fingerprints_df), expected)
    assert "Python" not in get_query_plan(fingerprints_df)


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_index_finds_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    target = -0x1234_5678_9ABC_DEF1
    bit_flips = [rng.sample(range(64), radius) for _ in range(300)]
    bit_flips.append([16 * (bit % 4) + 15 - bit // 4 for bit in range(radius)])
    neighbours = {
        target ^ np.uint64(sum(1 << bit for bit in bits)).view(np.int64).item()
        for bits in bit_flips
    }
    schema = "size int, fingerprint long"
    index_df = index_keys(
        create_small_dataframe(spark, [(9, target)], schema), radius
    ).select("key")
    probes_df = probe_keys(
        create_small_dataframe(
            spark, [(7, target), *((9, neighbour) for neighbour in neighbours)], schema
        )
    )
    assert {
        row.fingerprint for row in probes_df.join(index_df, "key").collect()
    } == neighbours


@pytest.mark.parametrize("sharded", [False, True])
def test_flags_and_removes_only_contaminated_documents(
    spark, monkeypatch, settings, sharded
):
    if sharded:
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_KEYS", 3000)
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_WORDS", 0)
    short_text = "Quelle réponse vaut 42 ici"
    medium_text = generate_text(1, 30)
    long_text = generate_text(2, 150)
    items = [
        (1, short_text),
        (2, medium_text),
        (2, medium_text),
        (3, long_text),
        (4, "of the"),
        (5, None),
        (6, ""),
    ]
    rows = [
        (1, short_text.upper() + "?"),
        (2, f"{generate_text(10, 20_000)} {medium_text.replace(' ', ',\n ')}"),
        *[(3, f"{long_text} {generate_text(11, 50)} {medium_text}")] * 2,
        (3, generate_text(12, 300)),
        (
            4,
            f"{generate_text(13, 40)} {' '.join(medium_text.split()[:15])} {generate_text(14, 40)}",
        ),
        (5, " ".join(sorted(medium_text.split()))),
        (None, f"{medium_text} {medium_text}"),
        (6, None),
        (7, ""),
    ]
    documents_df = make_documents_df(spark, rows)
    matches_df = find_contamination(documents_df, make_benchmark_df(spark, items))
    clean_rows = [(doc_id, False, 0, None, 0.0) for doc_id in (3, 4, 5, 6, 7)]
    contaminated_rows = [
        (1, True, 1, 1, 1.0),
        (2, True, 1, 2, 1.0),
        (None, True, 1, 2, 1.0),
    ]
    assert_same_rows(
        collect_rows(build_contamination_report(documents_df, matches_df)),
        clean_rows + contaminated_rows + [(3, True, 2, 2, 1.0)] * 2,
    )
    clean_df = remove_contaminated_documents(documents_df, matches_df)
    assert clean_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [3, 4, 5, 6, 7]


def test_fuzzy_matching_precision_and_recall_against_brute_force(spark):
    items = [(item_id, generate_text(item_id, 30 + item_id)) for item_id in range(40)]
    rows = [
        (
            i,
            f"{generate_text(100 + i, 30)} {mutate_text(text, i, 1)} {generate_text(200 + i, 30)}",
        )
        for i, text in items
    ]
    expected_ids = set()
    for (item_id, item_text), (_, text) in zip(items, rows):
        item_words, doc_words = words_of(item_text), words_of(text)
        if any(
            weighted_dice(item_words, doc_words[i : i + len(item_words)]) >= 0.8
            for i in range(len(doc_words))
        ):
            expected_ids.add(item_id)
    matches = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    for match in matches:
        span = words_of(rows[match.row.doc_id][1])[match.first_word :][: match.n_words]
        assert match.similarity == pytest.approx(
            weighted_dice(words_of(items[match.item_id][1]), span)
        )
    matched_ids = {match.row.doc_id for match in matches}
    assert (
        matched_ids <= expected_ids and len(matched_ids) >= 0.9 * len(expected_ids) > 30
    )


def test_empty_input_has_no_contamination(spark):
    single_row = [(1, generate_text(1, 9))]
    for rows, items in ((single_row, []), ([], single_row)):
        documents_df = make_documents_df(spark, rows)
        matches_df = find_contamination(documents_df, make_benchmark_df(spark, items))
        assert remove_contaminated_documents(documents_df, matches_df).count() == len(
            rows
        )


def test_query_flags_all_exact_matches_without_false_positives(spark, data_dir):
    documents_pdf = read_pandas(data_dir, "documents")
    benchmark_pdf = read_pandas(data_dir, "benchmark")
    report = {
        row.doc_id: row for row in queries.benchmark_leaks(spark, data_dir).collect()
    }
    words_by_item_id = dict(
        zip(benchmark_pdf.item_id, map(words_of, benchmark_pdf.text))
    )
    assert len(report) == len(documents_pdf) and any(
        row.contaminated for row in report.values()
    )
    for doc_id, text in zip(documents_pdf.doc_id, documents_pdf.text):
        if any(item_text in text for item_text in benchmark_pdf.text):
            assert report[doc_id].similarity == 1
        elif report[doc_id].contaminated:
            item_words, doc_words = words_by_item_id[report[doc_id].item_id], words_of(
                text
            )
            assert (
                max(
                    weighted_dice(item_words, doc_words[i : i + len(item_words)])
                    for i in range(len(doc_words))
                )
                >= 0.8
            )
