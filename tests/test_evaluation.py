"""Tests for metrics on hand-computed examples, sketch error bounds and calibration."""

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.comparing import run_sql
from tests.support.frames import create_scored_df
from txnrisk.errors import TrainingDataError
from txnrisk.functions.verdicts import predict_by_threshold
from txnrisk.operators import curves, sketched_curves
from txnrisk.operators.calibration import fit_sigmoids
from txnrisk.plans import common_sql, evaluation

FRAUDS = [0.9, 0.8, 0.5]
LEGIT = [0.8, 0.5, 0.3, 0.1, 0.1]


def test_metrics_match_hand_computed_values(spark):
    scored_df = create_scored_df(spark, FRAUDS, LEGIT)
    metrics = curves.evaluate(
        scored_df.withColumn("prediction", predict_by_threshold("score"))
    ).first()
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn) == (3, 2, 0, 3)
    assert (metrics.accuracy, metrics.precision, metrics.recall, metrics.f1) == (
        0.75,
        0.6,
        1.0,
        0.75,
    )
    assert metrics.roc_auc == 13 / 15
    curve_df = curves.threshold_curve(scored_df)
    assert curve_df.count() == 5
    assert curves.best_threshold_from_curve(curve_df) == 0.5


def test_threshold_selection_raises_on_empty_input(spark):
    empty_df = create_scored_df(spark, [], [])
    assert curves.compare_default_and_best(empty_df).count() == 0
    with pytest.raises(TrainingDataError):
        curves.best_threshold_from_curve(curves.threshold_curve(empty_df))


@pytest.fixture(scope="module")
def hard_scores(spark):
    """Return scores that stress the sketches: over capacity, skewed to zero, tied or uninformative."""
    rng = np.random.default_rng(3)
    labels = (rng.random(120_000) < 0.2).astype("int32")
    signal = 1 / (1 + np.exp(-rng.normal(1.5 * labels)))
    scores_by_model = {
        "crowded": signal**200,
        "tied": np.where(rng.random(len(labels)) < 0.4, 0.6, signal),
        "coarse": signal.round(1),
        "blind": rng.random(len(labels)),
    }
    frames = [
        pd.DataFrame({"model": k, "is_fraud": labels, "score": v})
        for k, v in scores_by_model.items()
    ]
    return spark.createDataFrame(pd.concat(frames)).repartition(16)


def test_approx_roc_auc_is_within_error_bound(hard_scores):
    exact = {row.model: row for row in curves.roc_auc(hard_scores, ["model"]).collect()}
    estimates = sketched_curves.estimate_roc_auc(hard_scores, "model").collect()
    assert len(estimates) == 4
    for row in estimates:
        assert row[:3] == exact[row.model][:3]
        assert row.roc_auc == pytest.approx(exact[row.model].roc_auc, abs=0.001)


def assert_thresholds_are_nearly_best(
    threshold_rows: list, scored_pdf: pd.DataFrame
) -> None:
    groups = dict(list(scored_pdf.groupby(scored_pdf.columns[0])))
    assert {row[0] for row in threshold_rows} == set(groups)
    for row in threshold_rows:
        group = groups[row[0]]
        flagged = group[group.score >= row.threshold].is_fraud
        assert group.score.min() <= row.threshold <= group.score.max()
        assert (row.fraud, row.fraud + row.legit) == (group.is_fraud.sum(), len(group))
        assert (row.tp, row.tp + row.fp) == (flagged.sum(), len(flagged))
        assert row.f1 == 2 * row.tp / (row.tp + row.fp + row.fraud)
        cumulative = (
            group.groupby("score").is_fraud.agg(["sum", "size"]).iloc[::-1].cumsum()
        )
        assert (
            row.f1
            >= (2 * cumulative["sum"] / (cumulative["size"] + row.fraud)).max() - 0.005
        )


def test_approx_best_threshold_is_within_error_bound(hard_scores):
    threshold_rows = sketched_curves.estimate_best_threshold(
        hard_scores, "model"
    ).collect()
    assert_thresholds_are_nearly_best(threshold_rows, hard_scores.toPandas())


def test_approx_jobs_handle_edge_case_tables(spark, hostile_dir):
    sql = f"SELECT model_name, is_fraud, score FROM {common_sql.LABELLED_SCORES}"
    labelled_pdf = run_sql(sql, hostile_dir).to_pandas()
    threshold_rows = evaluation.approx_best_threshold(spark, hostile_dir).collect()
    assert_thresholds_are_nearly_best(threshold_rows, labelled_pdf)
    auc_by_model = {
        row[0]: row.roc_auc
        for row in evaluation.approx_roc_auc(spark, hostile_dir).collect()
    }
    for name, group in labelled_pdf.groupby("model_name"):
        has_both_classes = group.is_fraud.nunique() == 2
        expected = (
            brute_force.roc_auc(group.is_fraud, group.score)
            if has_both_classes
            else None
        )
        assert auc_by_model[name] == pytest.approx(expected, abs=0.001)


def assert_is_optimal(labels, margins, slope: float, intercept: float) -> None:
    """Assert a zero gradient, which proves optimality because the log-likelihood is concave."""
    n_fraud = labels.sum()
    n_legit = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_fraud + 1) / (n_fraud + 2), 1 / (n_legit + 2))
    residuals = targets - np.exp(-np.logaddexp(0, -(slope * margins + intercept)))
    assert residuals.mean() == pytest.approx(0, abs=1e-9)
    standardised = (margins - margins.mean()) / margins.std()
    assert (residuals * standardised).mean() == pytest.approx(0, abs=1e-9)


def test_sigmoid_fit_converges_on_edge_case_margins(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(3_000) < 0.05).astype("int32")
    base_margins = rng.normal(2.0 * labels)
    margins_by_model = {
        "usual": base_margins,
        "separable": labels + rng.random(3_000) / 10,
        "reversed and tiny": -1e-7 * base_margins,
        "far from zero": 1e5 + base_margins,
        "two values": (base_margins > 1).astype(float),
        "with an outlier": np.where(
            np.arange(3_000) == labels.argmax(), 1e7, base_margins
        ),
    }
    frames = [
        pd.DataFrame({"model": name, "is_fraud": labels, "margin": margins})
        for name, margins in {
            **margins_by_model,
            "constant": np.full(3_000, 0.1),
        }.items()
    ]
    frames.append(frames[0].assign(model="one class").query("is_fraud == 0"))
    sigmoids = fit_sigmoids(spark.createDataFrame(pd.concat(frames)), "model").collect()
    assert {row.model for row in sigmoids} == set(margins_by_model)
    for name, slope, intercept in sigmoids:
        assert_is_optimal(labels, margins_by_model[name], slope, intercept)


def test_calibration_includes_unlabelled_attempts(spark, hostile_dir):
    sql = f"SELECT * FROM {common_sql.ATTEMPTS} LEFT JOIN card_txns USING (txn_id)"
    attempts_pdf = run_sql(sql, hostile_dir).to_pandas()[
        ["score_id", "margin", "is_fraud"]
    ]
    calibrated_pdf = (
        evaluation.platt_calibration(spark, hostile_dir).toPandas().merge(attempts_pdf)
    )
    assert len(calibrated_pdf) == attempts_pdf.margin.count()
    assert calibrated_pdf[calibrated_pdf.model_name == "flat"].probability.isna().all()
    svm_pdf = calibrated_pdf[calibrated_pdf.model_name == "SVM"]
    expected = 1 / (1 + np.exp(-svm_pdf.slope * svm_pdf.margin - svm_pdf.intercept))
    np.testing.assert_allclose(svm_pdf.probability, expected)
    labelled_pdf = svm_pdf[svm_pdf.is_fraud.isin([0, 1])]
    assert len(labelled_pdf) < len(svm_pdf)
    assert_is_optimal(
        labelled_pdf.is_fraud,
        labelled_pdf.margin,
        svm_pdf.slope.max(),
        svm_pdf.intercept.max(),
    )
