"""Check approximate queries against exact results."""

from collections import Counter

import numpy as np
import pytest

from flowtally.plans import evaluation, features, words
from flowtally.schema import FEATURES
from tests import brute_force
from tests.support import read_pandas, to_pandas


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def get_valid_scores_by_detector(data_dir):
    scores = read_pandas(data_dir, "detector_scores")
    valid_scores = scores[scores.label.isin([0, 1]) & scores.score.between(0, 1)]
    return dict(list(valid_scores.groupby("detector")))


def test_bin_edges_are_observed_values_near_exact_quantiles(spark, tables):
    records = read_pandas(tables, "connection_records")
    edges = to_pandas(features.approx_bin_edges(spark, tables)).sort_values("edge")
    assert set(edges.feature) == set(FEATURES)
    for feature, feature_edges in edges.groupby("feature"):
        values = np.sort(records[feature][np.isfinite(records[feature])])
        assert (
            list(feature_edges.edge) == list(range(1, 32))
            and feature_edges.value.is_monotonic_increasing
        )
        assert np.isin(feature_edges.value, values).all()
        lower_ranks, upper_ranks = (
            values.searchsorted(feature_edges.value, side) / len(values)
            for side in ("left", "right")
        )
        assert (lower_ranks <= feature_edges.edge / 32 + 0.002).all() and (
            upper_ranks >= feature_edges.edge / 32 - 0.002
        ).all()


def test_approx_vocabulary_size_is_within_tolerance(spark, tables):
    lines = read_pandas(tables, "text_lines").dropna(subset="written_at")
    expected, seen = [], set()
    for day, day_lines in lines.groupby(lines.written_at.dt.date):
        tokens = " ".join(day_lines.line).lower().split()
        seen.update(tokens)
        sizes = (
            pytest.approx(size, rel=0.05, abs=3)
            for size in (len(set(tokens)), len(seen))
        )
        expected.append((day, len(tokens), *sizes))
    assert sorted(words.approx_vocabulary_size(spark, tables).collect()) == expected


def test_approx_frequent_words_are_within_error_bounds(spark, tables):
    counts = Counter(" ".join(read_pandas(tables, "text_lines").line).lower().split())
    total = counts.total()
    actual = words.approx_frequent_words(spark, tables).collect()
    assert {row.word for row in actual} >= {
        word for word in counts if counts[word] >= total / 1000
    }
    for word, estimate, total_words in actual:
        assert total_words == total and counts[word] >= total / 2000
        assert abs(estimate - counts[word]) <= total / 2000


def test_downsampled_roc_curves_preserve_exact_points_and_auc(spark, tables):
    scores = get_valid_scores_by_detector(tables)
    points = to_pandas(evaluation.approx_roc_curve(spark, tables)).sort_values("point")
    assert set(points.detector) == {
        name for name in scores if scores[name].label.nunique() == 2
    }
    for detector, curve in points.groupby("detector"):
        group = scores[detector]
        thresholds = curve.threshold.to_numpy()[1:]
        assert (
            list(curve.point) == list(range(len(curve)))
            and (np.diff(thresholds) < 0).all()
        )
        if group.score.nunique() <= 1000:
            assert set(thresholds) == set(group.score)
        else:
            assert (
                100 <= len(thresholds) <= 2000 and thresholds[-1] == group.score.min()
            )
        for label, rates in enumerate([curve.fpr, curve.tpr]):
            predicted_positive = (
                group.score[group.label == label].to_numpy() >= thresholds[:, None]
            )
            assert np.allclose(rates, [0, *predicted_positive.mean(axis=1)])
        exact_auc = brute_force.auc(group.label, group.score)
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(exact_auc, abs=0.001)


def test_bootstrap_interval_matches_naive_resampling(spark, tables):
    scores = get_valid_scores_by_detector(tables)
    rng = np.random.default_rng(0)
    intervals = evaluation.auc_bootstrap_interval(spark, tables).collect()
    assert len(intervals) == sum(
        group.label.nunique() == 2 for group in scores.values()
    )
    for detector, auc, low, high in intervals:
        rows = scores[detector][["label", "score"]].to_numpy()
        assert (
            auc == pytest.approx(brute_force.auc(*rows.T))
            and 0 <= low < auc < high <= 1
        )
        if scores[detector].label.value_counts().min() >= 500:
            resampled_aucs = [
                brute_force.auc(*rng.choice(rows, len(rows)).T) for _ in range(2000)
            ]
            bounds = np.percentile(resampled_aucs, [2.5, 97.5])
            assert [low, high] == pytest.approx(bounds, abs=np.ptp(bounds) / 4)


def test_recalibration_converges_to_maximum_likelihood(spark, tables):
    scores = get_valid_scores_by_detector(tables)
    curves = evaluation.score_recalibration(spark, tables).collect()
    assert sorted(row[:2] for row in curves) == [
        (name, len(group)) for name, group in scores.items()
    ]
    for detector, _, intercept, slope in curves:
        group = scores[detector]
        if group.label.nunique() == 1:
            assert intercept is None and slope is None
        else:
            residuals = 1 / (1 + np.exp(-intercept - slope * group.score)) - group.label
            assert (
                abs(residuals.mean()) < 1e-9
                and abs((residuals * group.score).mean()) < 1e-9
            )
