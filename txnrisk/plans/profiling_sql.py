"""DuckDB reference queries for the profiling jobs."""

from txnrisk.plans.common_sql import LABELLED, PAYMENTS, repeat_sql
from txnrisk.schema import COMPONENTS

DATASET_SHAPE = """
SELECT count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE card_txns)
        WHERE column_name NOT IN ('txn_id', 'merchant_id'))::INT AS column_count,
       count(*) FILTER (is_fraud = 0) AS legit_rows,
       count(*) FILTER (is_fraud = 1) AS fraud_rows,
       count(*) FILTER (is_fraud IS NULL OR is_fraud NOT IN (0, 1)) AS unlabelled_rows
FROM card_txns
"""

CLASS_DISTRIBUTION = """
SELECT is_fraud, CASE is_fraud WHEN 0 THEN 'Legit' WHEN 1 THEN 'Fraud' END AS class_name,
       count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM card_txns
WHERE is_fraud IS NOT NULL
GROUP BY is_fraud
"""

FRAUD_AMOUNTS = (
    "SELECT txn_id, amount FROM card_txns WHERE is_fraud = 1 AND isfinite(amount)"
)

AMOUNT_HISTOGRAM = f"""
WITH ranges AS (
    SELECT is_fraud, if(min(amount) = max(amount), 0.5, 0) AS padding,
           min(amount) - padding AS low, max(amount) + padding AS high
    FROM {LABELLED} WHERE amount IS NOT NULL GROUP BY is_fraud
), binned AS (
    SELECT is_fraud, txn_id, least(floor((amount - low) * 100 / (high - low)), 99)::INT AS bin_no
    FROM {LABELLED} JOIN ranges USING (is_fraud) WHERE amount IS NOT NULL
)
SELECT is_fraud, bin_no, low + bin_no * (high - low) / 100 AS bin_low,
       low + (bin_no + 1) * (high - low) / 100 AS bin_high, count(txn_id) AS n
FROM (SELECT *, unnest(range(100))::INT AS bin_no FROM ranges)
LEFT JOIN binned USING (is_fraud, bin_no)
GROUP BY ALL
"""

_CORRELATION_COLUMNS = [*COMPONENTS, "amount", "is_fraud"]

CORRELATION_MATRIX = f"""
WITH once AS (
    SELECT cells, unnest({_CORRELATION_COLUMNS}) AS col_a, unnest(cells) AS a
    FROM (SELECT [{repeat_sql("{0}", _CORRELATION_COLUMNS)}] AS cells FROM {PAYMENTS} UNION ALL SELECT [])
), twice AS (
    SELECT col_a, a, unnest({_CORRELATION_COLUMNS}) AS col_b, unnest(cells) AS b FROM once
), paired AS (
    SELECT col_a, col_b, if(b IS NULL, NULL, a) AS x, if(a IS NULL, NULL, b) AS y FROM twice
)
SELECT col_a, col_b, count(x) AS pair_rows,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM paired
GROUP BY col_a, col_b
"""

TOP_LABEL_CORRELATIONS = f"""
SELECT feature, row_number() OVER (ORDER BY abs(correlation) DESC, feature)::INT AS feature_rank,
       correlation, pair_rows
FROM (
    SELECT feature, corr(value, is_fraud) AS correlation, count(*) AS pair_rows
    FROM (UNPIVOT {LABELLED} ON amount, {repeat_sql("{0}", COMPONENTS)} INTO NAME feature VALUE value)
    GROUP BY feature
    HAVING min(value) < max(value) AND min(is_fraud) < max(is_fraud)
)
QUALIFY feature_rank <= 15
"""

FRAUD_BY_HOUR = f"""
SELECT hour_of_day::INT AS hour_of_day,
       count(*) FILTER (is_fraud = 1) AS fraud, count(*) FILTER (is_fraud = 0) AS legit
FROM {LABELLED}
WHERE time_s IS NOT NULL
GROUP BY ALL
"""

PROFILE_REPORT = f"""
SELECT *,
       (SELECT count(*) FROM ({CLASS_DISTRIBUTION})) AS class_rows,
       (SELECT count(*) FROM ({AMOUNT_HISTOGRAM})) AS histogram_rows,
       (SELECT count(*) FROM ({CORRELATION_MATRIX})) AS correlation_rows,
       (SELECT count(*) FROM ({FRAUD_BY_HOUR})) AS hour_rows
FROM ({DATASET_SHAPE})
"""
