"""DuckDB reference queries for the monitoring streams' results after all input is processed."""

from txnrisk.plans.common_sql import (
    ATTEMPTS,
    LABELLED_SCORES,
    METRICS,
    confusion_counts_sql,
)
from txnrisk.plans.profiling_sql import FRAUD_BY_HOUR

HOURLY_FRAUD_SHARE = (
    f"SELECT *, 100 * fraud / (fraud + legit) AS fraud_pct FROM ({FRAUD_BY_HOUR})"
)

DAILY_MODEL_METRICS = f"""
SELECT * EXCLUDE (accuracy, flagged_pct)
FROM (
    SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date,
           {confusion_counts_sql("score >= 0.5")}, {METRICS}
    FROM {LABELLED_SCORES}
    GROUP BY model_name, score_date
)
"""

LATEST_SCORES = f"""
SELECT model_name, txn_id, score_id, scored_at, score, margin
FROM {ATTEMPTS}
WHERE score IS NOT NULL OR margin IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY model_name, txn_id ORDER BY scored_at DESC, score_id DESC
) = 1
"""
