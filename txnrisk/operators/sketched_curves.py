"""Approximate ranking metrics from quantile sketches, for datasets too large to sort by score.

The shuffle carries one fixed-size sketch per task and group instead of one row per distinct score.
The error bounds are rank-based, so they hold regardless of skew or ties in the scores.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.frames import materialize
from txnrisk.functions.metrics import class_counts, safe_divide
from txnrisk.operators.curves import roc_auc_agg
from txnrisk.operators.joins import lookup_join
from txnrisk.operators.ordering import top_n_per_group
from txnrisk.schema import FRAUD, LABEL, LEGIT

# A sketch's relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 10_000

# Bounds the error at 0.0003 for each class's CDF and at 0.0006 for the AUC.
_AUC_QUANTILES = 2_500

# Adjacent candidates are at most 0.12% of the fraud rows apart, reducing F1 by at most 0.0024.
_SEARCH_STEPS = 10
_CANDIDATES = 2**_SEARCH_STEPS


def estimate_roc_auc(scored_df: DataFrame, key: str) -> DataFrame:
    """Compute each group's exact class counts and its ROC AUC to within 0.001, in one pass.

    Each class is approximated by evenly spaced quantiles, and their AUC is computed exactly.
    """
    probabilities = [(i + 0.5) / _AUC_QUANTILES for i in range(_AUC_QUANTILES)]
    class_quantiles = (
        scored_df.groupBy(key, LABEL)
        .agg(
            F.count("*").alias("rows"),
            _quantiles(F.col("score"), probabilities).alias("scores"),
        )
        .select(key, LABEL, "rows", F.explode("scores").alias("score"))
    )
    label_by_count_col = {"fraud_rows": FRAUD, "legit_rows": LEGIT}
    score_counts = class_quantiles.groupBy(key, "score").agg(
        *class_counts(),
        *[
            F.max(F.when(F.col(LABEL) == label, F.col("rows")).otherwise(0)).alias(name)
            for name, label in label_by_count_col.items()
        ],
    )
    cumulative_window = Window.partitionBy(key).orderBy(F.desc("score"))
    return (
        score_counts.withColumn("fraud_so_far", F.sum("fraud").over(cumulative_window))
        .groupBy(key)
        .agg(
            F.max("fraud_rows").alias("fraud"),
            F.max("legit_rows").alias("legit"),
            roc_auc_agg(),
        )
    )


def estimate_best_threshold(scored_df: DataFrame, key: str) -> DataFrame:
    """Return a threshold per group whose F1 is within 0.005 of the optimum, with its exact counts.

    The optimal threshold is always a fraud row's score, so the first pass takes fraud score
    quantiles as candidates. The second counts each row under the highest candidate it meets.
    """
    scored_df = materialize(scored_df.select(key, LABEL, "score"))
    probabilities = [i / (_CANDIDATES - 2) for i in range(_CANDIDATES - 1)]
    fraud_quantiles = _quantiles(
        F.when(F.col(LABEL) == FRAUD, F.col("score")), probabilities
    )
    thresholds = F.array_union(
        F.array(F.min("score")), F.coalesce(fraud_quantiles, F.array())
    )
    candidates = materialize(scored_df.groupBy(key).agg(thresholds.alias("candidates")))

    # Binary search, one step per projection. Each group's candidates take up 8 kB.
    search_df = lookup_join(scored_df, candidates, key, broadcast_rows=5_000)
    search_df = search_df.withColumn("place", F.lit(0))
    for step in (2**bit for bit in reversed(range(_SEARCH_STEPS))):
        next_index = F.expr(
            f"IF(get(candidates, place + {step}) <= score, place + {step}, place)"
        )
        search_df = search_df.withColumn("place", next_index)
    counts = search_df.groupBy(key, F.expr("candidates[place] AS threshold")).agg(
        *class_counts()
    )

    group_window = Window.partitionBy(key)
    cumulative_window = group_window.orderBy(F.desc("threshold"))
    curve = counts.select(
        key,
        F.sum("fraud").over(group_window).alias("fraud"),
        F.sum("legit").over(group_window).alias("legit"),
        "threshold",
        F.sum("fraud").over(cumulative_window).alias("tp"),
        F.sum("legit").over(cumulative_window).alias("fp"),
    ).withColumn("f1", safe_divide(F.expr("2 * tp"), F.expr("tp + fp + fraud")))
    return top_n_per_group(curve, [key], [F.desc("f1"), "threshold"], 1, "place").drop(
        "place"
    )


def _quantiles(values: Column, probabilities: list[float]) -> Column:
    probability_array = F.expr(f"array({', '.join(f'{p!r}D' for p in probabilities)})")
    return F.percentile_approx(values, probability_array, _ACCURACY)
