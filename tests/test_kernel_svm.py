"""Tests for the kernel SVM: kernel approximation, nonlinear separation and calibration."""

import threading
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tests.support import brute_force
from tests.support.frames import create_prepared_df
from txnrisk.errors import NotConvergedError, TrainingDataError
from txnrisk.models import kernel_svm
from txnrisk.models.kernel_svm import KernelMap, fit_kernel_svm
from txnrisk.models.spark_classifier import SVM_ITERATION_LIMIT
from txnrisk.sources.storage import get_shared_folder


def test_feature_map_dot_products_approximate_rbf_kernel():
    points = np.random.default_rng(0).normal(size=(600, 5))
    mapped_features = KernelMap.around(
        points[:256], gamma=0.1, dimensions=128
    ).coordinates(points)
    kernel = np.exp(-0.1 * brute_force.pairwise_distances(points, points) ** 2)
    assert np.abs(mapped_features @ mapped_features.T - kernel).mean() < 1e-3


def test_separates_concentric_classes(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(1_200) < 0.2).astype(int)
    angles = rng.uniform(0, 2 * np.pi, len(labels))
    radii = rng.normal(1 + 2 * labels, 0.3)
    df = create_prepared_df(
        spark, np.c_[radii * np.cos(angles), radii * np.sin(angles)], labels
    )
    svm = fit_kernel_svm(df.where("txn_id < 800").coalesce(1))
    holdout_pdf = svm.score(df.where("txn_id >= 800")).toPandas().sort_values("margin")
    assert ((holdout_pdf.margin > 0) == holdout_pdf.is_fraud).mean() > 0.98
    assert holdout_pdf.score.is_monotonic_increasing
    assert holdout_pdf.score.mean() == pytest.approx(
        holdout_pdf.is_fraud.mean(), abs=0.02
    )


def test_fit_stops_at_tolerance_and_raises_at_iteration_limit(spark):
    rng = np.random.default_rng(2)
    labels = (rng.random(600) < 0.2).astype(int)
    df = create_prepared_df(
        spark, rng.normal(size=(600, 3)) + labels[:, None], labels
    ).coalesce(1)
    default_model, high_limit_model = (
        fit_kernel_svm(df, iteration_limit=limit, calibrate=False)
        for limit in (SVM_ITERATION_LIMIT, 10 * SVM_ITERATION_LIMIT)
    )
    np.testing.assert_array_equal(default_model.plane, high_limit_model.plane)
    with pytest.raises(NotConvergedError):
        fit_kernel_svm(df, iteration_limit=3)


def test_score_equals_fraud_rate_for_constant_features(spark):
    df = create_prepared_df(spark, np.ones((60, 2)), [0, 0, 0, 1] * 15).coalesce(1)
    assert fit_kernel_svm(df).score(df).first().score == pytest.approx(0.25, abs=0.01)


def test_fit_requires_both_classes(spark):
    with pytest.raises(TrainingDataError, match="both classes"):
        fit_kernel_svm(create_prepared_df(spark, np.eye(3)))


def test_mapped_feature_checkpoint_is_deleted_after_fit(spark, monkeypatch):
    df = create_prepared_df(
        spark, np.random.default_rng(3).normal(size=(2_000, 8)), [0, 1] * 1_000
    )
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("part-*"))
    file_sizes = {}

    def fake_fit(mapped_df, *_):
        file_sizes.update(
            {
                file: file.stat().st_size
                for file in set(shared_dir.rglob("part-*")) - existing_files
            }
        )
        return SimpleNamespace(
            coefficients=Vectors.dense(mapped_df.first().features), intercept=0.0
        )

    monkeypatch.setattr(kernel_svm, "fit_linear_svm", fake_fit)
    fit_kernel_svm(df.coalesce(1), calibrate=False)
    assert sum(file_sizes.values()) > 1_000_000
    assert sum(size for file, size in file_sizes.items() if file.exists()) < 100_000


def test_mapped_features_over_limit_skip_checkpoint_without_changing_fit(
    spark, monkeypatch
):
    df = create_prepared_df(
        spark, np.random.default_rng(3).normal(size=(2_000, 8)), [0, 1] * 1_000
    )
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    new_files, fingerprints, thread_ids = [], [], []

    def fake_fit(mapped_df, *_):
        new_files.append(set(shared_dir.rglob("part-*")) - existing_files)
        fingerprints.append(
            mapped_df.selectExpr(
                "count(*)", "bit_xor(xxhash64(is_fraud, fold_no))"
            ).first()
        )
        thread_ids.append(threading.get_ident())
        mean = np.stack(mapped_df.toPandas().features).mean(axis=0)
        return SimpleNamespace(coefficients=Vectors.dense(mean), intercept=0.0)

    monkeypatch.setattr(kernel_svm, "fit_linear_svm", fake_fit)
    models = []
    for limit in (100_000, 1_000_000):
        monkeypatch.setattr(kernel_svm, "_STORED_COORDINATES", limit)
        existing_files = set(shared_dir.rglob("part-*"))
        models.append(fit_kernel_svm(df.coalesce(1)))
    assert (
        not any(new_files[:4]) and all(new_files[4:]) and len(set(thread_ids[:4])) == 1
    )
    assert (
        sorted(fingerprints[:4]) == sorted(fingerprints[4:])
        and fingerprints[0][0] == 2_000
    )
    np.testing.assert_allclose(models[0].plane, models[1].plane, atol=1e-12)
    assert models[0].intercept == pytest.approx(models[1].intercept)
