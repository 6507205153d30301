"""Check that jobs match their reference SQL on both sample and edge-case tables."""

import pytest

from tests.support.comparing import assert_matches_sql
from txnrisk.plans import (
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    sampling,
    sampling_sql,
    scoring,
    scoring_sql,
)
from txnrisk.streaming import monitoring, monitoring_sql, serving, serving_sql

JOBS_AND_SQL = [
    (preparation.feature_rows, preparation_sql.FEATURE_ROWS),
    (preparation.fit_preprocessor, preparation_sql.FITTED_STATISTICS),
    (preparation.median_impute, preparation_sql.MEDIAN_IMPUTE),
    (preparation.standard_scale, preparation_sql.STANDARD_SCALE),
    (preparation.preprocess_new, preparation_sql.PREPARED_REQUESTS),
    (preparation.complete_requests, preparation_sql.COMPLETE_REQUESTS),
    (sampling.class_weights, sampling_sql.CLASS_WEIGHTS),
    (evaluation.attach_labels, evaluation_sql.ATTACH_LABELS),
    (evaluation.format_verdicts, evaluation_sql.FORMAT_VERDICTS),
    (evaluation.margin_minmax_scores, evaluation_sql.MARGIN_MINMAX_SCORES),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.classification_report, evaluation_sql.CLASSIFICATION_REPORT),
    (evaluation.best_model_by_recall, evaluation_sql.BEST_MODEL_BY_RECALL),
    (evaluation.evaluate_at_threshold, evaluation_sql.EVALUATE_AT_THRESHOLD),
    (evaluation.threshold_curve, evaluation_sql.THRESHOLD_CURVE),
    (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP),
    (evaluation.best_threshold, evaluation_sql.BEST_THRESHOLD),
    (evaluation.roc_auc, evaluation_sql.ROC_AUC),
    (evaluation.metrics_by_hour, evaluation_sql.METRICS_BY_HOUR),
    (scoring.predict_fraud, scoring_sql.PREDICT_FRAUD),
    (scoring.batch_summary, scoring_sql.BATCH_SUMMARY),
    (scoring.scored_csv_export, scoring_sql.SCORED_CSV_EXPORT),
    (scoring.stored_forest_backtest, scoring_sql.STORED_FOREST_BACKTEST),
    (scoring.metrics_by_merchant, scoring_sql.METRICS_BY_MERCHANT),
    (scoring.best_threshold_by_merchant, scoring_sql.BEST_THRESHOLD_BY_MERCHANT),
    (monitoring.stream_fraud_by_hour, monitoring_sql.HOURLY_FRAUD_SHARE),
    (monitoring.stream_model_metrics, monitoring_sql.DAILY_MODEL_METRICS),
    (monitoring.latest_scores_upsert, monitoring_sql.LATEST_SCORES),
    (serving.stream_score_requests, serving_sql.SCORED_REQUESTS),
    (serving.stream_flag_rate, serving_sql.HOURLY_FLAG_RATE),
    (serving.stream_upload_summary, serving_sql.STARTED_UPLOAD_SUMMARY),
]

parametrize_jobs = pytest.mark.parametrize(
    "job, sql", JOBS_AND_SQL, ids=[job.__name__ for job, _ in JOBS_AND_SQL]
)


@parametrize_jobs
def test_job_matches_sql_on_sample_tables(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


@parametrize_jobs
@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"], ids=["broadcast", "salted"])
def test_job_matches_sql_on_edge_case_tables(
    spark, hostile_dir, configured, job, sql, broadcast_bytes
):
    configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    assert_matches_sql(job(spark, hostile_dir), sql, hostile_dir)
