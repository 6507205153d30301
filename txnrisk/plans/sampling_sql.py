"""DuckDB reference query for the class weights. The other sampling jobs are random and have none."""

CLASS_WEIGHTS = """
SELECT txn_id, is_fraud,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_fraud)) AS balanced_weight,
       if(is_fraud = 1, 50, 1)::DOUBLE AS weight_50,
       if(is_fraud = 1, 100, 1)::DOUBLE AS weight_100
FROM card_txns
WHERE is_fraud IN (0, 1)
"""
