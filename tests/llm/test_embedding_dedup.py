import math

import numpy as np
import pytest

from flowtally.frames import create_small_dataframe
from flowtally.llm import queries
from flowtally.llm.embedding_dedup import (
    Quantised,
    find_near_duplicate_vectors,
    iter_candidate_pairs,
)
from tests.llm.corpus import find_component_ids
from tests.support import assert_same_rows, read_pandas, collect_rows


def make_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<double>, node int, width int"
    return create_small_dataframe(
        spark, ((*row, 7, 7) for row in rows), schema
    ).repartition(3)


def brute_force_cosine_components(rows, threshold):
    def normalise(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)

    unit_vectors = [normalise(vector) for _, vector in rows]
    ids = [vec_id for vec_id, _ in rows]
    edges = [
        (i, j)
        for i, left in enumerate(unit_vectors)
        for j, right in enumerate(unit_vectors[:i])
        if len(left) == len(right) and left @ right >= threshold
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return [
        (i, n, c, i == c)
        for i, n, c in zip(ids, degrees, find_component_ids(ids, edges))
    ]


def generate_near_threshold_vectors(num_vectors, dim, seed):
    """Generate vectors with pairwise cosine similarities close to 0.9."""
    rng = np.random.default_rng(seed)
    return rng.normal(size=dim) + rng.normal(size=(num_vectors, dim)) / 3


@pytest.mark.parametrize("width", [2, 64, 2000])
def test_similarity_bound_keeps_all_matches_and_prunes_dissimilar_pairs(width):
    vectors = np.vstack(
        [generate_near_threshold_vectors(150, width, seed) for seed in (1, 2)]
    )
    vectors[::7, 0] *= 50
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = np.triu(unit_vectors @ unit_vectors.T, 1)
    candidate_mask = np.zeros((300, 300), bool)
    quantised = Quantised.of(vectors)
    for rows, columns, block_mask in iter_candidate_pairs(quantised, quantised, 0.9):
        candidate_mask[np.ix_(rows, columns)] = block_mask
    assert (similarities >= 0.9).sum() > 500 and candidate_mask[
        similarities >= 0.9
    ].all()
    assert not candidate_mask[similarities < 0.7].any()


def test_clusters_match_brute_force(spark):
    arc_vectors = [
        [math.cos(step * 0.4), math.sin(step * 0.4), 0.0] for step in range(12)
    ]
    vectors = [
        *generate_near_threshold_vectors(80, 16, 1).tolist(),
        *np.random.default_rng(2).normal(size=(60, 16)).tolist(),
        *arc_vectors,
        *([0.0, 0.0, scale] for scale in (1e-200, 1.0, 1.0, 1e200, -1.0)),
        *[None, [], [0.0, -0.0, 0.0], [1.0, None, 0.0], [math.nan, 1.0, 0.0]] * 2,
        *[[math.inf, 0.0, 0.0], [-math.inf, 1.0, 0.0]] * 2,
    ]
    rows = [(1000 - i, vector) for i, vector in enumerate(vectors)]
    rows += [(5, [1.0]), (5, [1.0]), (5, [-1.0]), (None, [2.0]), (None, [1.0, 1.0])]
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, rows), 0.9, block_vectors=25
    )
    assert_same_rows(collect_rows(result_df), brute_force_cosine_components(rows, 0.9))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    embeddings_pdf = read_pandas(data_dir, "embeddings")
    rows = [
        (vec_id, vector.tolist())
        for vec_id, vector in zip(embeddings_pdf.vec_id, embeddings_pdf.embedding)
    ]
    result_df = queries.near_duplicate_embeddings(spark, data_dir)
    assert_same_rows(collect_rows(result_df), brute_force_cosine_components(rows, 0.9))
