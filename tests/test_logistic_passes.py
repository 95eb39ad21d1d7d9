"""Tests that logistic models fitted in shared data passes match independently fitted models."""

import re

import numpy as np
import pandas as pd
import pytest

from flowtally.functions.sampling import in_training
from flowtally.jobs import logistic_studies, prepare
from flowtally.models.logistic import fit_logistic
from flowtally.models.logistic_family import _AccumulatorView
from flowtally.models.tree import Split, Tree
from flowtally.operators.blocks import Blocks
from flowtally.schema import (
    CATEGORICAL_FEATURES,
    DECLARED_ROLES,
    FEATURES,
    NUMERIC_FEATURES,
    FeatureRoles,
)

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


def test_accumulated_gradient_and_hessian_match_one_hot_matrix():
    rng = np.random.default_rng(3)
    row_count = 500
    height = 9
    width = 17
    nonzero_mask = rng.random((5, row_count)) < np.c_[[1, 0.05, 0.9, 0.1, 0]]
    dense = rng.normal(size=(5, row_count)) * nonzero_mask
    dense[0] = 1
    category_indices = [
        offset + 3 * rng.integers(0, 4, row_count) for offset in (5, 6, 7)
    ]
    residuals, variances = rng.random((2, 3, row_count))
    buffers = np.zeros((3, _AccumulatorView.size(height, width)))
    _AccumulatorView(buffers, height, width).add_rows(
        dense, category_indices, residuals, variances
    )
    matrix = sum(np.eye(width)[:, indices] for indices in category_indices)
    matrix[:5] = dense
    for buffer, model_residuals, model_variances in zip(buffers, residuals, variances):
        evaluation = _AccumulatorView(buffer, height, width).as_trial()
        hessian = matrix * model_variances @ matrix.T
        assert evaluation.gradient == pytest.approx(matrix @ model_residuals)
        assert evaluation.curvature.head == pytest.approx(hessian[:height])
        assert evaluation.curvature.tail == pytest.approx(
            hessian[height:, height:].sum(axis=1)
        )


def test_interaction_study_prepares_rows_once_within_jit_method_limit(
    spark, tmp_path, output, monkeypatch, capsys
):
    # Synthetic connection records with random features and classes.
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.integers(0, 4, (2000, len(FEATURES))), columns=FEATURES)
    pdf["attack"] = rng.choice(["normal", "probe"], len(pdf))
    pdf.reset_index(names="record_id").to_parquet(tmp_path / "records")
    records = prepare.prepare_labelled_records(
        spark.read.parquet(str(tmp_path / "records"))
    )
    paths = [
        "T" + f"{node:b}"[1:].replace("0", "L").replace("1", "R")
        for node in range(1, 64)
    ]
    splits = {
        path: Split(name, 1.5) for path, name in zip(paths[:31], NUMERIC_FEATURES)
    }
    tree = Tree(splits, dict.fromkeys(paths[31:], 0.0))
    cached_blocks, original_cached = [], Blocks.cached
    monkeypatch.setattr(
        Blocks,
        "cached",
        lambda blocks: cached_blocks.append(blocks) or original_cached(blocks),
    )

    runs = logistic_studies.evaluate_leaf_interactions(
        records, tree, {1: 1, 2: 2}, output
    )

    assert len(cached_blocks) == 1
    cached_blocks[0]._frame.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
    with_leaf_df = records.withColumn("leaf", tree.leaf_number())
    roles_by_model = {
        "plain": DECLARED_ROLES,
        "with_leaves": FeatureRoles(NUMERIC_FEATURES, (*CATEGORICAL_FEATURES, "leaf")),
    }
    second_run = {row.model: row for row in runs.where("run = 2").collect()}
    for name, roles in roles_by_model.items():
        (standalone_fit,) = fit_logistic(
            with_leaf_df, roles, [in_training("record_id", 2)]
        )
        assert second_run[name].train_loss == pytest.approx(
            standalone_fit.model.loss, abs=1e-12
        )
        assert second_run[name].test_accuracy == standalone_fit.test.accuracy
