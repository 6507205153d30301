"""DuckDB reference queries for the preprocessing jobs."""

from txnrisk.plans.common_sql import (
    COMPLETED_REQUESTS,
    LABELLED,
    PAYMENTS,
    REQUESTS,
    repeat_sql,
)
from txnrisk.schema import FEATURES

FEATURE_ROWS = f"SELECT txn_id, {repeat_sql('{0}', FEATURES)} FROM {PAYMENTS}"

FITTED_STATISTICS = f"""
WITH cells AS (
    SELECT unnest({list(FEATURES)}) AS feature, unnest(range(31))::INT AS feature_no,
           unnest([{repeat_sql("{0}", FEATURES)}]) AS value
    FROM {LABELLED}
), filled AS (
    SELECT *, coalesce(value, fill_value) AS filled, feature IN ('amount', 'time_s') AS scaled
    FROM cells
    JOIN (SELECT feature, median(value) AS fill_value FROM cells GROUP BY feature) USING (feature)
)
SELECT feature, feature_no, count(*) - count(value) AS missing_rows, fill_value,
       if(scaled, favg(filled), 0) AS center,
       if(scaled AND min(filled) < max(filled), stddev_pop(filled), 1) AS spread
FROM filled
GROUP BY feature, feature_no, fill_value, scaled
"""

_RULES = f"""(
    SELECT map(list(feature), list(struct_pack(fill_value, center, spread))) AS rule
    FROM ({FITTED_STATISTICS})
)"""
_FILLED = "coalesce({0}, rule['{0}'].fill_value)"
_PREPARED = f"({_FILLED} - rule['{{0}}'].center) / rule['{{0}}'].spread"

MEDIAN_IMPUTE = f"""
SELECT txn_id, {repeat_sql(_FILLED + " AS {0}", FEATURES)},
       {repeat_sql("(t.{0} IS NULL)::INT", FEATURES, " + ")} AS filled_cells
FROM {PAYMENTS} AS t, {_RULES}
"""

STANDARD_SCALE = f"""
SELECT txn_id, amount, time_s,
       {_PREPARED.format("amount")} AS amount_scaled, {_PREPARED.format("time_s")} AS time_scaled
FROM {PAYMENTS}, {_RULES}
"""

PREPARED_PAYMENTS = f"""
SELECT txn_id, is_fraud, {repeat_sql(_PREPARED + " AS {0}", FEATURES)} FROM {LABELLED}, {_RULES}
"""

PREPARED_REQUESTS = f"""
SELECT request_id, {repeat_sql(_PREPARED + " AS {0}", FEATURES)} FROM {REQUESTS}, {_RULES}
"""

COMPLETE_REQUESTS = f"SELECT * FROM {COMPLETED_REQUESTS}"
