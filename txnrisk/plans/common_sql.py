"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules are reference implementations of the jobs, written for clarity over performance.
They are independent of the operators, so the tests can validate job output against them.
"""

from collections.abc import Iterable

from txnrisk.schema import COMPONENTS, FEATURES, PAYMENT_COLUMNS


def repeat_sql(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` for each column, substituting its name for ``{0}``, and join the results."""
    return separator.join(template.format(column) for column in columns)


def cleaned_sql(table: str) -> str:
    """Build a subquery that nulls NaN and infinite payment values and adds ``hour_of_day``."""
    return f"""(
        SELECT *, (floor(time_s / 3600) % 24 + 24) % 24 AS hour_of_day
        FROM (
            SELECT * REPLACE ({repeat_sql("if(isfinite({0}), {0}, NULL) AS {0}", PAYMENT_COLUMNS)})
            FROM {table}
        )
    )"""


def forest_features_sql(table: str) -> str:
    """Build a subquery that adds ``x``, the stored forest's imputed and scaled feature vector."""
    return f"""(
        SELECT t.*, list_transform(
            [{repeat_sql("t.{0}", FEATURES)}],
            lambda value, i: (coalesce(value, fills[i]) - centers[i]) / spreads[i]
        ) AS x
        FROM {cleaned_sql(table)} AS t, (
            SELECT list(fill_value ORDER BY feature_no) AS fills,
                   list(center ORDER BY feature_no) AS centers,
                   list(spread ORDER BY feature_no) AS spreads
            FROM forest_features
        )
    )"""


def forest_scores_sql(table: str, key: str) -> str:
    """Build a subquery for each row's ``key`` and the stored forest's ``fraud_probability``."""
    return f"""(
        WITH RECURSIVE records AS MATERIALIZED (
            SELECT {key}, x FROM {forest_features_sql(table)}
        ), splits AS MATERIALIZED (
            SELECT * FROM forest_nodes JOIN forest_features USING (feature)
        ), walk AS (
            SELECT {key}, unnest((SELECT list(DISTINCT tree_id) FROM forest_nodes)) AS tree_id,
                   0::BIGINT AS node_no
            FROM {table}
            UNION ALL
            SELECT {key}, tree_id, if(x[feature_no + 1] <= cut, left_no, right_no)
            FROM walk JOIN splits USING (tree_id, node_no) JOIN records USING ({key})
        )
        SELECT {key}, avg(fraud_weight / (legit_weight + fraud_weight)) AS fraud_probability
        FROM walk JOIN forest_nodes USING (tree_id, node_no)
        WHERE left_no = -1
        GROUP BY {key}
    )"""


def confusion_counts_sql(prediction_expr: str) -> str:
    """Build the TP, FP, FN and TN aggregates for the boolean ``prediction_expr``."""
    return f"""
        count(*) FILTER (is_fraud = 1 AND {prediction_expr}) AS tp,
        count(*) FILTER (is_fraud = 0 AND {prediction_expr}) AS fp,
        count(*) FILTER (is_fraud = 1 AND NOT {prediction_expr}) AS fn,
        count(*) FILTER (is_fraud = 0 AND NOT {prediction_expr}) AS tn"""


def threshold_curve_sql(table: str, key: str) -> str:
    """Build a subquery for counts, precision, recall and F1 at each distinct score per group."""
    return f"""(
        SELECT *, tp / (tp + fp) AS precision, coalesce(tp / nullif(fraud, 0), 0) AS recall,
               2 * precision * recall / (precision + recall + 1e-9) AS f1
        FROM (
            SELECT DISTINCT {key}, score AS threshold,
                   sum(is_fraud) OVER above::BIGINT AS tp,
                   sum(1 - is_fraud) OVER above::BIGINT AS fp,
                   sum(is_fraud) OVER (PARTITION BY {key})::BIGINT AS fraud,
                   sum(1 - is_fraud) OVER (PARTITION BY {key})::BIGINT AS legit
            FROM {table}
            WINDOW above AS (PARTITION BY {key} ORDER BY score DESC)
        )
    )"""


def best_f1_point_sql(table: str, key: str) -> str:
    """Build a subquery for the point with the highest F1 on each group's threshold curve."""
    return f"""(
        SELECT * FROM {threshold_curve_sql(table, key)}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY f1 DESC, threshold) = 1
    )"""


def evaluation_metrics_sql(
    table: str, key: str, prediction_expr: str = "score >= 0.5"
) -> str:
    """Build a subquery for each group's confusion counts, metrics and rank-sum ROC AUC."""
    return f"""(
        SELECT {key}, {confusion_counts_sql(prediction_expr)}, {METRICS},
               (sum(mid_rank * is_fraud) - (tp + fn) * (tp + fn + 1) / 2)
                   / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
        FROM (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
            FROM {table}
            WINDOW rising AS (PARTITION BY {key} ORDER BY score)
        )
        GROUP BY {key}
    )"""


METRICS = """
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    100 * (tp + fp) / (tp + fp + fn + tn) AS flagged_pct,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

PAYMENTS = cleaned_sql("card_txns")

LABELLED = f"(SELECT * FROM {PAYMENTS} WHERE is_fraud IN (0, 1))"

REQUESTS = cleaned_sql("(SELECT DISTINCT * FROM score_requests)")

COMPLETED_REQUESTS = f"""(
    SELECT *, amount >= 0 AND time_s >= 0 AND threshold BETWEEN 0.1 AND 0.9 AS accepted
    FROM (
        SELECT request_id, if(isfinite(r.threshold), r.threshold, 0.5) AS threshold,
               coalesce(r.time_s, 50000) AS time_s,
               {repeat_sql("coalesce(r.{0}, 0) AS {0}", COMPONENTS)},
               coalesce(r.amount, 100) AS amount,
               {repeat_sql("if(isfinite(r.{0}), 0, 1)", ("threshold", *PAYMENT_COLUMNS), " + ")}
                   AS defaults_used
        FROM {REQUESTS} AS r
    )
)"""

ACCEPTED_REQUESTS = f"(SELECT * FROM {COMPLETED_REQUESTS} WHERE accepted)"

REQUEST_VERDICTS = f"""(
    SELECT request_id, threshold, fraud_probability,
           (fraud_probability >= threshold)::INT AS prediction,
           CASE prediction WHEN 1 THEN 'Fraud' WHEN 0 THEN 'Legit' ELSE 'Rejected' END AS verdict
    FROM {COMPLETED_REQUESTS}
    LEFT JOIN {forest_scores_sql(ACCEPTED_REQUESTS, "request_id")} USING (request_id)
)"""

ATTEMPTS = """(
    SELECT score_id, model_name, txn_id, scored_at,
           if(isfinite(proba[2]), proba[2], NULL) AS score,
           if(isfinite(margin), margin, NULL) AS margin
    FROM score_log
)"""

LABELLED_ATTEMPTS = f"(SELECT * FROM {ATTEMPTS} JOIN {LABELLED} USING (txn_id))"

LABELLED_SCORES = f"(SELECT * FROM {LABELLED_ATTEMPTS} WHERE score IS NOT NULL)"
