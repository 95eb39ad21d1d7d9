from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtally.frames import create_small_dataframe
from flowtally.llm import jaccard_join, queries
from flowtally.llm.batches import to_list_array
from flowtally.llm.components import connected_components
from flowtally.llm.jaccard_join import (
    compute_distances_from_deltas,
    drop_near_duplicates,
    cluster_similar_documents,
)
from flowtally.llm.prefix_index import skip_scan_pairs
from flowtally.llm.staging import workspace
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    brute_force_jaccard_components,
    generate_text,
    find_component_ids,
)
from tests.support import assert_same_rows, read_pandas, collect_rows

SETS = st.frozensets(st.integers(-9, 9))
ENTRIES = st.tuples(st.integers(1, 3), st.integers(1, 8), st.integers(-2, 10))


@settings(deadline=None, database=None)
@given(st.lists(ENTRIES, min_size=1, max_size=40))
def test_skip_scan_returns_exactly_the_pairs_within_size_bounds(entries):
    entries.sort(key=lambda entry: (entry[0], entry[1], -entry[2]))
    actual_pairs = [
        pair for batch in skip_scan_pairs(*np.array(entries).T) for pair in zip(*batch)
    ]
    assert sorted(actual_pairs) == [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(entries), 2)
        if left[0] == right[0] and right[1] <= left[2] and left[1] <= right[2]
    ]


@settings(deadline=None, database=None)
@given(
    SETS,
    SETS,
    st.lists(SETS, min_size=1, max_size=4),
    st.lists(SETS, min_size=1, max_size=4),
)
def test_distances_from_deltas_match_symmetric_difference(
    left_pivot, right_pivot, left_sets, right_sets
):
    def compute_deltas(sets, pivot):
        return to_list_array(
            [np.array(list(tokens ^ pivot), np.int64) for tokens in sets]
        )

    pivot_delta = np.array(list(left_pivot ^ right_pivot), np.int64)
    distances = compute_distances_from_deltas(
        pivot_delta,
        compute_deltas(left_sets, left_pivot),
        compute_deltas(right_sets, right_pivot),
    )
    assert distances.tolist() == [
        [len(left ^ right) for right in right_sets] for left in left_sets
    ]


def make_edge_case_rows():
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 20_000)
    footer = generate_text(3, 30)
    edit_chain = [generate_text(4, 100)]
    for step in range(25):
        edit_chain.append(mutate_text(edit_chain[-1], step, 1))
    tokens = [str(i) for i in range(23)]
    texts = [
        *(mutate_text(base_text, seed, seed % 6) for seed in range(70)),
        *edit_chain,
        *(f"{generate_text(50 + seed, seed % 9)} {footer}" for seed in range(30)),
        *(long_text, mutate_text(long_text, 1, 100), mutate_text(long_text, 2, 2000)),
        # This pair shares 17 of 20 four-word shingles, for a Jaccard similarity of exactly 0.85.
        *(" ".join(tokens), " ".join(tokens[:20])),
        *(
            "Two Words",
            "two\t\x0bwords\r\n",
            "two\xa0words",
            "É",
            "é",
            "so " * 500,
            "so " * 9,
        ),
        *(None, None, "", " \n "),
    ]
    rows = [(1000 - i, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *[(5, generate_text(5, 30))] * 2,
        (5, generate_text(6, 30)),
        (None, base_text),
        (None, generate_text(7, 9)),
    ]


@pytest.mark.parametrize(
    "words, percent, tile_rows, sketch_distance",
    [
        pytest.param(4, 85, 8, 14, id="families"),
        pytest.param(4, 85, 8, -1, id="index only"),
        pytest.param(5, 80, 1024, 4, id="split families"),
    ],
)
def test_clusters_match_brute_force(
    spark, monkeypatch, words, percent, tile_rows, sketch_distance
):
    monkeypatch.setattr(jaccard_join, "MAX_SKETCH_DISTANCE", sketch_distance)
    rows = make_edge_case_rows()
    result_df = cluster_similar_documents(
        make_documents_df(spark, rows), words, percent / 100, tile_rows
    )
    assert_same_rows(
        collect_rows(result_df), brute_force_jaccard_components(rows, words, percent)
    )


def test_deduplication_keeps_one_row_per_component(spark):
    rows = make_edge_case_rows()
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df, tile_rows=16)
    assert deduplicated_df.columns == documents_df.columns
    expected = {
        row
        for row, assignment in zip(rows, brute_force_jaccard_components(rows, 5, 80))
        if assignment[0] == assignment[2]
    }
    assert_same_rows(collect_rows(deduplicated_df.select("doc_id", "text")), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(make_documents_df(spark, [])).count() == 0


def test_connected_components_on_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [*zip(path, path[1:]), *((300, leaf) for leaf in range(41, 300)), (40, 40)]
    with workspace(spark) as staging:
        roots = collect_rows(
            connected_components(
                create_small_dataframe(spark, edges, "node long, root long"), staging
            )
        )
    expected = enumerate(find_component_ids(range(301), edges))
    assert_same_rows(roots, [(node, root) for node, root in expected if node != root])


def test_query_matches_brute_force(spark, data_dir):
    documents_pdf = read_pandas(data_dir, "documents")
    expected = brute_force_jaccard_components(
        list(zip(documents_pdf.doc_id, documents_pdf.text)), 4, 85
    )
    assert_same_rows(collect_rows(queries.near_copy_groups(spark, data_dir)), expected)
