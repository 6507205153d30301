"""DuckDB reference queries for the evaluation jobs."""

from txnrisk.plans.common_sql import (
    ATTEMPTS,
    LABELLED_SCORES,
    LABELLED_ATTEMPTS,
    METRICS,
    PAYMENTS,
    best_f1_point_sql,
    confusion_counts_sql,
    threshold_curve_sql,
    evaluation_metrics_sql,
)

ATTACH_LABELS = f"""
SELECT score_id, model_name, txn_id, score, p.txn_id IS NOT NULL AS matched,
       merchant_id, amount, is_fraud
FROM {ATTEMPTS} LEFT JOIN {PAYMENTS} AS p USING (txn_id)
"""

FORMAT_VERDICTS = f"""
SELECT score_id, score, (score >= 0.5)::INT AS prediction,
       CASE prediction WHEN 1 THEN 'Fraud' WHEN 0 THEN 'Legit' END AS verdict,
       printf('%.4f', score) AS score_text, printf('%.1f%%', score * 100) AS percent_text
FROM {ATTEMPTS}
"""

_RESCALED_MARGIN = """
    (margin - min(margin) OVER model) / (max(margin) OVER model - min(margin) OVER model + 1e-9)"""

MARGIN_MINMAX_SCORES = f"""
SELECT *, (score >= 0.5)::INT AS prediction
FROM (
    SELECT score_id, model_name, {_RESCALED_MARGIN} AS score
    FROM {ATTEMPTS} WHERE margin IS NOT NULL
    WINDOW model AS (PARTITION BY model_name)
)
"""

CONFUSION_MATRIX = f"""
SELECT model_name, unnest([1, 0, 1, 0]) AS actual, unnest([1, 1, 0, 0]) AS predicted,
       unnest([tp, fp, fn, tn]) AS n
FROM (SELECT model_name, {confusion_counts_sql("score >= 0.5")} FROM {LABELLED_SCORES} GROUP BY model_name)
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, positive::VARCHAR AS row_name, {confusion_counts_sql("chosen")}, {METRICS},
           tp + fn AS support
    FROM (
        SELECT model_name, positive, (is_fraud = positive)::INT AS is_fraud,
               (score > 0.5)::INT = positive AS chosen
        FROM (SELECT *, unnest([0, 1]) AS positive FROM {LABELLED_SCORES})
    )
    GROUP BY model_name, positive
)
SELECT model_name, row_name, precision, recall, f1, support FROM classes
UNION ALL
SELECT model_name, 'accuracy', max(accuracy), max(accuracy), max(accuracy), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', wavg(precision, support), wavg(recall, support),
       wavg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

BEST_MODEL_BY_RECALL = f"""
SELECT *, row_number() OVER (
           ORDER BY recall DESC, list_position(['KNN', 'SVM', 'DT', 'RF'], model_name) NULLS LAST,
                    model_name
       )::INT AS model_rank,
       model_rank = 1 AS is_best
FROM (
    SELECT model_name, count(*) FILTER (is_fraud = 1) AS fraud,
           count(*) FILTER (is_fraud = 1 AND coalesce(score > 0.5, margin > 0)) AS caught,
           coalesce(caught / nullif(fraud, 0), 0) AS recall
    FROM {LABELLED_ATTEMPTS}
    WHERE score IS NOT NULL OR margin IS NOT NULL
    GROUP BY model_name
)
"""

_SCORES_OR_MARGINS = f"""(
    SELECT model_name, is_fraud, either AS score
    FROM (
        SELECT *, if(count(score) OVER model > 0, score, {_RESCALED_MARGIN}) AS either
        FROM {LABELLED_ATTEMPTS}
        WINDOW model AS (PARTITION BY model_name)
    )
    WHERE either IS NOT NULL
)"""

EVALUATE_AT_THRESHOLD = f"""
SELECT model_name, 0.5::DOUBLE AS threshold, accuracy, recall, precision, f1, roc_auc,
       tp, fp, fn, tn
FROM {evaluation_metrics_sql(_SCORES_OR_MARGINS, "model_name")}
"""

THRESHOLD_CURVE = f"""
SELECT model_name, threshold, tp, fp, precision, recall, f1 FROM {threshold_curve_sql(LABELLED_SCORES, "model_name")}
"""

THRESHOLD_SWEEP = f"""
SELECT * EXCLUDE (accuracy)
FROM (
    SELECT model_name, threshold_pct, {confusion_counts_sql("score >= threshold_pct / 100")}, {METRICS}
    FROM (SELECT *, unnest(range(10, 91))::INT AS threshold_pct FROM {LABELLED_SCORES})
    GROUP BY model_name, threshold_pct
)
"""

BEST_THRESHOLD = f"""
SELECT model_name, threshold, precision, recall, f1 FROM {best_f1_point_sql(LABELLED_SCORES, "model_name")}
"""

ROC_AUC = f"""
SELECT model_name, tp + fn AS fraud, fp + tn AS legit, roc_auc
FROM {evaluation_metrics_sql(LABELLED_SCORES, "model_name")}
"""

METRICS_BY_HOUR = f"""
SELECT model_name, hour_of_day::INT AS hour_of_day, tp, fp, fn, tn, precision, recall, f1, roc_auc
FROM {evaluation_metrics_sql(LABELLED_SCORES, "model_name, hour_of_day")}
WHERE hour_of_day IS NOT NULL
"""
