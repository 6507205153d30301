"""Model quality checks on the largest sample tables, using the jobs' default settings."""

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.comparing import run_sql
from txnrisk.plans import training
from txnrisk.streaming import serving, serving_sql

INFORMATIVE_FEATURES = {"v3", "v4", "v10", "v11", "v12", "v14", "v17"}


def get_holdout_rows(result_df):
    holdout_pdf = result_df.where("split_name = 'test'").toPandas()
    assert holdout_pdf.is_fraud.sum() >= 250
    return holdout_pdf


def compute_auc(scored_pdf) -> float:
    return brute_force.roc_auc(scored_pdf.is_fraud, scored_pdf.score)


@pytest.fixture(scope="module")
def streamed(spark, large_dir, tmp_path_factory):
    """Return the streaming predictions of a newly trained forest and the path to its bundle."""
    output_dir = str(tmp_path_factory.mktemp("forest"))
    return (
        serving.stream_score_new_bundle(spark, large_dir, output_dir).toPandas(),
        f"{output_dir}/bundle",
    )


def test_decision_tree_auc(spark, large_dir):
    assert (
        compute_auc(get_holdout_rows(training.decision_tree(spark, large_dir))) > 0.72
    )


def test_new_bundle_agrees_with_deployed_model(large_dir, streamed):
    deployed_pdf = (
        run_sql(serving_sql.SCORED_REQUESTS, large_dir)
        .to_pandas()
        .set_index("request_id")
    )
    mean_scores = (
        streamed[0]
        .score.groupby(streamed[0].request_id.map(deployed_pdf.verdict))
        .mean()
    )
    assert mean_scores["Fraud"] > 0.4 and mean_scores["Legit"] < 0.1


def test_balanced_random_forest_auc_and_recall(spark, large_dir):
    holdout_pdf = get_holdout_rows(training.balanced_random_forest(spark, large_dir))
    assert (
        compute_auc(holdout_pdf) > 0.93
        and holdout_pdf[holdout_pdf.is_fraud == 1].prediction.mean() > 0.8
    )


def test_rbf_svm_auc_and_calibration(spark, large_dir):
    holdout_pdf = get_holdout_rows(training.rbf_svm(spark, large_dir))
    assert compute_auc(holdout_pdf) > 0.93
    assert holdout_pdf.score.mean() == pytest.approx(
        holdout_pdf.is_fraud.mean(), abs=0.01
    )


def test_linear_svm_auc(spark, large_dir):
    assert (
        compute_auc(get_holdout_rows(training.serve_margin_model(spark, large_dir)))
        > 0.93
    )


def test_each_fold_auc_is_within_plausible_range(spark, large_dir):
    scored_pdf = training.cross_validated_scores(spark, large_dir).toPandas()
    assert [
        0.93 < compute_auc(fold) < 0.995 for _, fold in scored_pdf.groupby("fold_no")
    ] == [True] * 3
