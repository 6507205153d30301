"""Tests for model training jobs, evaluated on held-out data."""

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force, tables
from txnrisk.plans import preparation, sampling, training
from txnrisk.schema import FEATURES
from txnrisk.sources.tables import read_table


@pytest.fixture(scope="module")
def prepared(spark, medium_dir):
    pdf = preparation.split_and_preprocess(spark, medium_dir).toPandas()
    return pdf.sort_values("txn_id", ignore_index=True)


def check_scores(result_df, prepared, min_auc: float) -> pd.DataFrame:
    """Assert each labelled payment is scored once in its split and test AUC exceeds ``min_auc``."""
    scored_pdf = result_df.toPandas().sort_values("txn_id", ignore_index=True)
    key_columns = ["txn_id", "is_fraud", "split_name"]
    pd.testing.assert_frame_equal(scored_pdf[key_columns], prepared[key_columns])
    assert scored_pdf.score.between(0, 1).all()
    test_pdf = scored_pdf[scored_pdf.split_name == "test"]
    assert brute_force.roc_auc(test_pdf.is_fraud, test_pdf.score) > min_auc
    return scored_pdf


def check_threshold(scored_pdf: pd.DataFrame) -> None:
    """Assert that all predictions use the best threshold from the validation split."""
    validation_pdf = scored_pdf[scored_pdf.split_name == "validation"]
    assert set(scored_pdf.threshold) == {
        brute_force.best_threshold(validation_pdf.is_fraud, validation_pdf.score)
    }
    assert (scored_pdf.prediction == (scored_pdf.score >= scored_pdf.threshold)).all()


def check_report(report: pd.DataFrame, prepared) -> None:
    """Assert that the confusion matrix covers the test split and matches the reported metrics."""
    test_pdf = prepared[prepared.split_name == "test"]
    assert (report.eval("tp + fp + fn + tn") == len(test_pdf)).all()
    assert (report.test_rows == len(test_pdf)).all()
    assert (report.test_frauds == test_pdf.is_fraud.sum()).all()
    np.testing.assert_allclose(report.recall, report.eval("tp / test_frauds"))
    np.testing.assert_allclose(
        report.precision, report.eval("tp / (tp + fp)").fillna(0)
    )
    np.testing.assert_allclose(report.f1, report.eval("2 * tp / (2 * tp + fp + fn)"))


@pytest.mark.parametrize(
    "job, least_area",
    [
        (training.decision_tree, 0.6),
        (training.random_forest, 0.85),
        (training.balanced_random_forest, 0.85),
    ],
)
def test_tree_models(spark, medium_dir, prepared, job, least_area):
    scored_pdf = check_scores(job(spark, medium_dir), prepared, least_area)
    assert (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()


def test_rbf_svm(spark, medium_dir, prepared):
    scored_pdf = check_scores(training.rbf_svm(spark, medium_dir), prepared, 0.85)
    train_features = prepared[prepared.split_name == "train"][list(FEATURES)].to_numpy()
    np.testing.assert_allclose(scored_pdf.gamma, 1 / (31 * train_features.var()))
    assert (scored_pdf.prediction == (scored_pdf.margin > 0)).all()
    assert scored_pdf.score.mean() == pytest.approx(
        scored_pdf.is_fraud.mean(), abs=0.01
    )


def test_smote_retrain_oversamples_only_training_split(spark, medium_dir, prepared):
    scored_pdf = check_scores(training.smote_retrain(spark, medium_dir), prepared, 0.85)
    n_legit = len(prepared.query("split_name == 'train' and is_fraud == 0"))
    assert (set(scored_pdf.fit_legit), set(scored_pdf.fit_frauds)) == (
        {n_legit},
        {n_legit // 10},
    )


def test_cross_validation_returns_out_of_fold_scores(spark, medium_dir):
    scored_pdf = training.cross_validated_scores(spark, medium_dir).toPandas()
    folds_pdf = sampling.stratified_folds(spark, medium_dir).toPandas()
    assert len(scored_pdf.merge(folds_pdf)) == len(scored_pdf) == len(folds_pdf)
    for _, fold in scored_pdf.groupby("fold_no"):
        assert 0.85 < brute_force.roc_auc(fold.is_fraud, fold.score) < 1
        np.testing.assert_allclose(
            fold.fold_recall, fold[fold.is_fraud == 1].prediction.mean()
        )


def test_reloaded_bundle_reproduces_scores_for_all_raw_payments(
    spark, hostile_dir, tmp_path
):
    scored_pdf = training.bundle_save_and_reload(
        spark, hostile_dir, str(tmp_path)
    ).toPandas()
    assert len(scored_pdf) == tables.read(hostile_dir, "card_txns").num_rows
    assert scored_pdf.split_name.isna().equals(~scored_pdf.is_fraud.isin([0, 1]))
    assert scored_pdf.score.between(0, 1).all() and scored_pdf.score.equals(
        scored_pdf.score_before
    )
    check_threshold(scored_pdf)
