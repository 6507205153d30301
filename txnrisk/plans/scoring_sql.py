"""DuckDB reference queries for the jobs that score with the saved forest."""

from txnrisk.plans.common_sql import (
    PAYMENTS,
    best_f1_point_sql,
    repeat_sql,
    evaluation_metrics_sql,
    forest_scores_sql,
)
from txnrisk.schema import PAYMENT_COLUMNS

PREDICT_FRAUD = f"""
SELECT *, (fraud_probability >= 0.5)::INT AS prediction FROM {forest_scores_sql("card_txns", "txn_id")}
"""

BATCH_SUMMARY = f"""
SELECT count(*) AS scored_rows, count(*) FILTER (prediction = 1) AS flagged,
       100 * flagged / nullif(scored_rows, 0) AS flagged_pct
FROM ({PREDICT_FRAUD})
"""

SCORED_CSV_EXPORT = f"""
SELECT txn_id, merchant_id, {repeat_sql("{0}", PAYMENT_COLUMNS)}, fraud_probability, prediction,
       if(prediction = 1, 'Fraud', 'Legit') AS verdict
FROM {PAYMENTS} JOIN ({PREDICT_FRAUD}) USING (txn_id)
"""

_WITH_SCORED = f"""
WITH scored AS MATERIALIZED (
    SELECT 'all' AS everyone, merchant_id, is_fraud, round(fraud_probability, 9) AS score
    FROM card_txns JOIN ({PREDICT_FRAUD}) USING (txn_id)
    WHERE is_fraud IN (0, 1)
)"""

STORED_FOREST_BACKTEST = f"""
{_WITH_SCORED}, ruled AS (
    SELECT is_fraud, score, unnest(['default', 'best']) AS rule_name,
           unnest([0.5, best.threshold]) AS threshold
    FROM scored JOIN {best_f1_point_sql("scored", "everyone")} AS best USING (everyone)
)
SELECT rule_name, threshold, recall, precision, f1, roc_auc, tp, fp, fn, tn
FROM {evaluation_metrics_sql("ruled", "rule_name, threshold", "score >= threshold")}
"""

METRICS_BY_MERCHANT = f"""
{_WITH_SCORED}
SELECT * EXCLUDE (accuracy) FROM {evaluation_metrics_sql("scored", "merchant_id")} WHERE merchant_id IS NOT NULL
"""

BEST_THRESHOLD_BY_MERCHANT = f"""
{_WITH_SCORED}
SELECT merchant_id, fraud, legit, threshold, precision, recall, f1
FROM {best_f1_point_sql("scored", "merchant_id")}
WHERE merchant_id IS NOT NULL AND fraud > 0
"""
