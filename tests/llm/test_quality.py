import zlib

import numpy as np
import pytest

from flowtally.frames import create_small_dataframe
from flowtally.llm import queries
from flowtally.llm.quality import (
    STATISTICS,
    fit_quality_model,
    filter_by_quality,
    text_statistics,
)
from tests import brute_force
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import read_pandas, collect_rows, to_pandas

EXAMPLES_SCHEMA = "statistics array<double>, quality int"


def test_scores_match_reference_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    n_features = len(STATISTICS)
    class_points = [
        rng.normal(size=(n, n_features))
        @ (np.eye(n_features) + rng.random((n_features, n_features)) / 5)
        for n in (80, 220)
    ]
    rows = [
        (point.tolist(), quality)
        for quality, points in enumerate(class_points)
        for point in points
    ]
    invalid_rows = [([9.0] * n_features, None), ([9.0] * n_features, 2), (None, 1)]
    model = fit_quality_model(
        create_small_dataframe(spark, rows + invalid_rows, EXAMPLES_SCHEMA).repartition(
            3
        ),
        0.2,
        0.1,
    )

    all_points = np.vstack(class_points)
    covariances = [np.cov(points.T, ddof=0) for points in class_points]
    pooled_covariance = (80 * covariances[0] + 220 * covariances[1]) / 300
    densities = []
    for points, covariance in zip(class_points, covariances):
        shrunk_covariance = 0.9 * (
            0.8 * covariance + 0.2 * pooled_covariance
        ) + 0.1 * np.diag(all_points.var(axis=0))
        centered = all_points - points.mean(axis=0)
        distances = (centered @ np.linalg.inv(shrunk_covariance) * centered).sum(axis=1)
        densities.append(
            (len(points) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(shrunk_covariance))
        )
    assert model.probability(all_points) == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize(
    "qualities, score", [([], 0.5), ([1, 1, 1], 0.8), ([0], 1 / 3)]
)
def test_score_is_constant_when_a_class_is_missing(spark, qualities, score):
    examples_df = create_small_dataframe(
        spark, (([1.0] * len(STATISTICS), q) for q in qualities), EXAMPLES_SCHEMA
    )
    points = np.random.default_rng(0).random((5, len(STATISTICS)))
    assert fit_quality_model(examples_df).probability(points) == pytest.approx(score)


def test_scores_edge_cases_and_filters_low_quality_text(spark):
    # The low-quality text is synthetic test data.
    def generate_low_quality_text(seed):
        return generate_text(seed, 100).upper().replace(" ", "!! ")

    labelled_rows = [
        *((generate_text(seed, 5 * seed), 1) for seed in range(60)),
        *((generate_low_quality_text(seed), 0) for seed in range(9)),
    ]
    examples_df = create_small_dataframe(
        spark, labelled_rows, "text string, quality int"
    )
    model = fit_quality_model(
        examples_df.withColumn("statistics", text_statistics("text"))
    )
    rows = [
        *[(1, generate_text(100, 80))] * 2,
        (2, generate_low_quality_text(101)),
        (None, None),
        (3, ""),
    ]
    filtered_df = filter_by_quality(make_documents_df(spark, rows), model, 0.3)
    assert sorted(collect_rows(filtered_df.select("doc_id", "size")), key=str) == [
        (1, 7),
        (1, 7),
        (3, 7),
        (None, 7),
    ]
    edge_cases_df = make_documents_df(
        spark, enumerate([generate_text(1, 500_000), "\0" * 10**6, "\n", "😀"])
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_rows(
            edge_cases_df.select(model.score(text_statistics("text")))
        )
    )
    assert filter_by_quality(make_documents_df(spark, []), model, 0.3).count() == 0


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scores = to_pandas(queries.quality_scores(spark, data_dir)).sort_values("doc_id")
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    labels = read_pandas(data_dir, "labels")
    holdout = scores[scores.held_out].merge(labels)
    assert (holdout.predicted == holdout.quality).mean() > 0.97
    assert brute_force.auc(holdout.quality, holdout.score) > 0.97

    labels.loc[labels.doc_id.isin(holdout.doc_id), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    read_pandas(data_dir, "documents")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    scores_after_flip = to_pandas(
        queries.quality_scores(spark, str(tmp_path))
    ).sort_values("doc_id")
    assert scores_after_flip.score.tolist() == pytest.approx(scores.score.tolist())
