import itertools
import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowtally.frames import create_small_dataframe
from flowtally.functions.sampling import in_training
from flowtally.jobs import runs
from flowtally.models.elastic_net import VectorSet, fit_elastic_net
from flowtally.models.holdout import Tally
from flowtally.models.logistic import fit_logistic
from flowtally.models.logistic_scoring import score_rows, weights_to_df
from flowtally.models.newton import (
    Curvature,
    LossEvaluation,
    Penalty,
    NewtonOptimizer,
    minimize,
)
from flowtally.schema import FeatureRoles
from flowtally.sources.sparse_vectors import parse_vectors
from tests.mllib_logistic import fit_pipeline
from tests.support import make_lines_df, collect_rows

ROLES = FeatureRoles(("small", "large", "flat"), ("kind",))


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(2000, 2)) * [1e-3, 1e6], columns=["small", "large"]
    )
    pdf["flat"], pdf["kind"] = 0.1, rng.choice(["a", "b", "c", None], len(pdf))
    margins = 1e3 * pdf.small - 5e-7 * pdf.large + (pdf.kind == "a") - pdf.kind.isna()
    pdf["label"] = 1.0 * (rng.logistic(size=len(pdf)) < margins)
    pdf.loc[::50, "small"] = math.nan
    return spark.createDataFrame(pdf.reset_index(names="id")).cache()


def predict_probabilities(df, model):
    scored_df = score_rows(df, ROLES, weights_to_df(df.sparkSession, model), ["id"])
    return [probability for _, probability, _ in sorted(collect_rows(scored_df))]


def make_vector_set(spark, lines):
    parsed_df = parse_vectors(make_lines_df(spark, lines))
    return VectorSet.store(parsed_df.select("line_id", "label", "indices", "values"))


@pytest.mark.parametrize(
    "penalty", [Penalty(), Penalty(0.03), Penalty(0.1, l1_share=0)], ids=str
)
def test_shared_pass_fit_matches_mllib_pipeline(rows, penalty):
    (fit,) = fit_logistic(rows, ROLES, [in_training("id", 1)], penalty)
    mllib_fit = fit_pipeline(rows, ROLES, in_training("id", 1), penalty)
    assert fit.model.keys() == mllib_fit.model.keys() and fit.model["flat"] == 0
    assert predict_probabilities(rows, fit.model) == pytest.approx(
        predict_probabilities(rows, mllib_fit.model), abs=0.002
    )
    for actual, expected in zip(fit[1:], mllib_fit[1:]):
        assert actual == (
            expected.rows,
            expected.scored,
            pytest.approx(expected.correct, abs=2),
        )
    assert Tally.total([fit.train, fit.test])[:2] == (2000, 1960)


@pytest.mark.parametrize("values", [50, 2500])
def test_fit_converges_with_low_and_high_cardinality_categories(spark, values):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.integers(0, values, (40_000, 2)), columns=["host", "port"])
    pdf["x"], effects = rng.normal(size=len(pdf)), rng.normal(size=(2, values))
    margins = pdf.x + effects[0, pdf.host] + effects[1, pdf.port]
    pdf["label"] = 1.0 * (rng.logistic(size=len(pdf)) < margins)

    def log_loss(model):
        host_weights, port_weights = (
            (f"{name}=" + pdf[name].astype(str)).map(model) for name in ("host", "port")
        )
        margins = model["intercept"] + model["x"] * pdf.x + host_weights + port_weights
        return np.mean(np.logaddexp(0, margins) - pdf.label * margins)

    df = spark.createDataFrame(pdf)
    roles = FeatureRoles(("x",), ("host", "port"))
    passes = []
    (fit,) = fit_logistic(df, roles, [F.lit(True)], on_pass=passes.append)
    assert len(fit.model) == 2 * values + 4 and len(passes) < 40
    assert (
        log_loss(fit.model)
        < log_loss(fit_pipeline(df, roles, F.lit(True), Penalty()).model) + 1e-4
    )


def test_run_with_more_passes_reports_longer_elapsed_time(rows, monkeypatch):
    separable = F.when((F.col("large") > 0) == (F.col("label") == 1), True)
    monkeypatch.setattr(
        runs, "in_training", lambda _, seed: [F.lit(True), separable][seed]
    )
    monkeypatch.setattr(
        runs, "time", SimpleNamespace(perf_counter=itertools.count().__next__)
    )
    fast_run, slow_run = runs.run_logistic_experiments(rows, "id", ROLES, {1: 0, 2: 1})
    assert 0 < fast_run.elapsed_seconds < slow_run.elapsed_seconds - 3
    assert (
        fast_run.elapsed_seconds + slow_run.elapsed_seconds
        == runs.time.perf_counter() - 1
    )


def test_single_binary_feature_recovers_log_odds(spark):
    values = [(0, 1.0), *[(0, 0.0)] * 3, *[(1, 1.0)] * 4, *[(1, 0.0)] * 2]
    df = create_small_dataframe(spark, values, "x long, label double")
    (fit,) = fit_logistic(df, FeatureRoles(("x",)), [F.lit(True)])
    assert fit.model == pytest.approx(
        {"intercept": math.log(1 / 3), "x": math.log(6)}, abs=0.01
    )


def test_unseen_categories_share_index_with_null(rows):
    (fit,) = fit_logistic(rows, ROLES, [~F.col("kind").eqNullSafe("c")])
    assert "kind=c" not in fit.model and fit.model["kind=*"] < fit.model["kind=b"]
    unseen_df = rows.where("kind = 'c'")
    assert predict_probabilities(unseen_df, fit.model) == predict_probabilities(
        unseen_df.withColumn("kind", F.lit(None)), fit.model
    )
    scored_df = score_rows(
        unseen_df, ROLES, weights_to_df(rows.sparkSession, fit.model), ["label"]
    )
    assert fit.test.correct == scored_df.where("prediction = label").count()


def test_degenerate_training_sets_give_finite_weights(rows):
    separable = F.when((F.col("large") > 0) == (F.col("label") == 1), True)
    empty_fit, *fits = fit_logistic(
        rows, ROLES, [F.lit(False), F.col("label") == 1, separable]
    )
    assert set(empty_fit.model.values()) == {0} and math.isnan(empty_fit.train.accuracy)
    for fit in fits:
        assert np.isfinite(list(fit.model.values())).all() and fit.train.accuracy == 1


def test_probabilities_saturate_at_extreme_margins(spark):
    values = [
        (1, 1e308, 1e307),
        (2, 1e307, 1e308),
        (3, 1e308, 1e308),
        (4, math.inf, 0.0),
    ]
    df = create_small_dataframe(spark, values, "id long, a double, b double")
    weights_df = weights_to_df(spark, {"a": 1e300, "b": -1e300, "unknown": 5.0})
    scored_df = score_rows(df, FeatureRoles(("a", "b")), weights_df, ["id"])
    assert collect_rows(scored_df) == [(1, 1.0, 1.0), (2, 0.0, 0.0), (3, 0.5, 0.0)]


def test_optimizer_backtracks_when_step_overshoots():
    optimizer = NewtonOptimizer(np.zeros(1), Penalty(), 1e-12)

    def evaluate_loss(_):
        residual = optimizer.trial - 5
        loss = np.hypot(1, residual)
        curvature = Curvature(np.diag(loss**-3), np.zeros(0))
        return [LossEvaluation(loss[0], residual / loss, curvature)]

    minimize([optimizer], evaluate_loss)
    assert optimizer.converged and optimizer.weights == pytest.approx([5])


def test_large_feature_and_class_indices_do_not_increase_model_size(spark):
    lines = ["7 5:1 9:2", "2000000000 9:2 2147483647:1", "0 9:2 70000:1"] * 10
    vectors = make_vector_set(spark, lines)
    model = fit_elastic_net(vectors, "multinomial", Penalty(0.01))
    weights = {
        (label, feature): weight
        for label, feature, weight in collect_rows(model.coefficients())
    }
    assert model.fitted.numFeatures == 4 and model.tally(vectors.rows).accuracy == 1
    assert len(weights) == 15 and weights[2000000000, 2147483646] > 0 == weights[7, 8]


@pytest.mark.parametrize("family", ["binomial", "multinomial"])
@pytest.mark.parametrize(
    "lines", [["1 1:1", "1 1:2"], ["0 1:1"], ["0", "1", "1"]], ids=str
)
def test_vectors_with_one_label_or_no_features(spark, family, lines):
    vectors = make_vector_set(spark, lines)
    model = fit_elastic_net(vectors, family)
    assert {row.prediction for row in model.score(vectors.rows).collect()} == {
        float(lines[-1][0])
    }
    assert model.nonzero_weights == 0 and model.losses[-1] == pytest.approx(
        model.entropy
    )
    assert all(math.isfinite(row.weight) for row in model.coefficients().collect())
