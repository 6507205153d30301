"""Brute-force DuckDB reference queries for the exact k-NN jobs; for small test tables only."""

from txnrisk.plans.common_sql import repeat_sql
from txnrisk.plans.preparation_sql import PREPARED_PAYMENTS, PREPARED_REQUESTS
from txnrisk.schema import FEATURES

_DISTANCE = f"sqrt({repeat_sql('(q.{0} - c.{0}) * (q.{0} - c.{0})', FEATURES, ' + ')})"

KNN_JOIN = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY distance, neighbour_id)::INT
           AS neighbour_rank,
       neighbour_id, distance
FROM (
    SELECT request_id, txn_id AS neighbour_id, {_DISTANCE} AS distance
    FROM ({PREPARED_REQUESTS}) AS q, ({PREPARED_PAYMENTS}) AS c
)
QUALIFY neighbour_rank <= 5
"""

KNN_CLASSIFIER = f"""
SELECT request_id, sum(is_fraud)::INT AS fraud_votes, avg(is_fraud) AS score,
       (score > 0.5)::INT AS prediction
FROM ({KNN_JOIN}) JOIN card_txns ON txn_id = neighbour_id
GROUP BY request_id
"""

FRAUD_NEIGHBOURS = f"""
WITH frauds AS MATERIALIZED (SELECT * FROM ({PREPARED_PAYMENTS}) WHERE is_fraud = 1)
SELECT txn_id,
       row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbour_id)::INT
           AS neighbour_rank,
       neighbour_id, distance
FROM (
    SELECT q.txn_id, c.txn_id AS neighbour_id, {_DISTANCE} AS distance
    FROM frauds AS q JOIN frauds AS c ON q.txn_id <> c.txn_id
)
QUALIFY neighbour_rank <= 5
"""
