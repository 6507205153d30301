"""Check that physical plans avoid shuffles and global sorts that would not scale."""

import re

import pytest

from tests.support.frames import get_query_plan
from txnrisk.models.bundle import ModelBundle
from txnrisk.plans import evaluation, preparation, sampling, scoring
from txnrisk.sources.tables import read_table


def test_scoring_avoids_shuffle_and_evaluates_udf_once(spark, small_dir):
    scored_df = ModelBundle.load(spark, small_dir).decide(
        read_table(spark, small_dir, "card_txns")
    )
    plan = get_query_plan(scored_df.where("prediction = 1"))
    assert "Exchange" not in plan
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1


@pytest.mark.parametrize(
    "job",
    [
        sampling.stratified_split,
        sampling.stratified_folds,
        preparation.split_and_preprocess,
    ],
)
def test_splitting_and_preprocessing_avoid_shuffle(spark, small_dir, job):
    assert "Exchange" not in get_query_plan(job(spark, small_dir))


@pytest.mark.parametrize(
    "job",
    [
        evaluation.threshold_curve,
        evaluation.roc_auc,
        scoring.metrics_by_merchant,
        scoring.stored_forest_backtest,
    ],
)
def test_score_windows_are_partitioned_by_range(spark, small_dir, job):
    plan = get_query_plan(job(spark, small_dir))
    windows = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan)
    score_windows = [window for window in windows if "score#" in window]
    assert score_windows and all("_range_no" in window for window in score_windows)
