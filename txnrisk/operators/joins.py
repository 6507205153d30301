"""A many-to-one join that handles skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import shuffle_parallelism

# Assumes rows with a few numeric columns; callers with wider rows pass a lower limit.
BROADCAST_ROWS = 1_000_000

# The minimum support accepted by Spark's frequent-items sketch.
_MIN_KEY_SHARE = 1e-4
# Any key that could overload a task has thousands of rows, so it will appear in this sample.
_SAMPLED_SHARE = 0.01


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
    keys_df: DataFrame | None = None,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df`` on ``key``, using an inner or left join.

    A lookup with at most ``broadcast_rows`` rows is broadcast, unless the session has disabled
    broadcast joins. Pass a known upper bound on its size as ``lookup_rows`` to avoid scanning it.

    Otherwise both sides are shuffled, and keys with more fact rows than an average task are salted:
    their fact rows are spread across tasks and their lookup rows are replicated to each one. Hot
    keys are detected from a sample of ``fact_df``, or of ``keys_df`` if given, which should have
    the same keys and be cheaper to scan.
    """
    can_broadcast = (
        fact_df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    if can_broadcast and _has_at_most(broadcast_rows, lookup_df, lookup_rows):
        return fact_df.join(F.broadcast(lookup_df), key, how)

    n_tasks = shuffle_parallelism(fact_df.sparkSession)
    sample_df = (
        (fact_df if keys_df is None else keys_df).select(key).sample(_SAMPLED_SHARE, 0)
    )
    hot_keys = sample_df.stat.freqItems(
        [key], max(0.5 / n_tasks, _MIN_KEY_SHARE)
    ).first()[0]
    is_hot = F.col(key).isNull() | F.col(key).isin(
        [k for k in hot_keys if k is not None]
    )
    n_salts = F.when(is_hot, n_tasks).otherwise(1)
    # Salting by partition id spreads even identical rows and is deterministic across task retries.
    salted_fact_df = fact_df.withColumn("_salt", F.spark_partition_id() % n_salts)
    salted_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_fact_df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")


def _has_at_most(max_rows: int, df: DataFrame, upper_bound: int | None) -> bool:
    if upper_bound is not None:
        return upper_bound <= max_rows
    # Unlike count(), fetching the first row past the limit scans only the partitions it needs.
    return not df.select().offset(max_rows).head(1)
