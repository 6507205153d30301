"""Streaming jobs that incrementally update data profiles and model results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.frames import materialize
from txnrisk.functions.features import SECONDS_PER_DAY
from txnrisk.functions.metrics import (
    CONFUSION_COLUMNS,
    class_metrics,
    confusion_counts,
    percentage,
)
from txnrisk.functions.verdicts import predict_by_threshold
from txnrisk.operators import profiling, score_log
from txnrisk.schema import HOUR, ID
from txnrisk.sources.keyed_table import KeyedTable
from txnrisk.sources.storage import resolve_run_folder
from txnrisk.sources.tables import read_table
from txnrisk.streaming.runner import (
    add_to_totals,
    for_each_batch,
    read_stream,
    results_path,
    upsert_results,
)


def stream_fraud_by_hour(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the class counts and fraud rate for each hour of the day as payments arrive."""
    hourly_stats = profiling.fraud_by_hour(
        read_stream(spark, data_dir, "card_txns")
    ).withColumn(
        "fraud_pct", percentage(F.col("fraud"), F.col("fraud") + F.col("legit"))
    )
    output_dir = resolve_run_folder(spark, "stream_fraud_by_hour", output_dir)
    return upsert_results(hourly_stats, (HOUR,), output_dir, every)


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update confusion counts and metrics per model and UTC date as scores are logged."""
    output_dir = resolve_run_folder(spark, "stream_model_metrics", output_dir)
    payments = read_table(spark, data_dir, "card_txns")
    daily_metrics = KeyedTable(
        spark,
        results_path(output_dir),
        "model_name string, score_date date, tp bigint, fp bigint, fn bigint, tn bigint, "
        "precision double, recall double, f1 double, batch_id bigint",
        keys=("model_name", "score_date"),
        precedence=("batch_id",),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        utc_day = F.floor(F.unix_seconds("scored_at") / SECONDS_PER_DAY).cast("int")
        batch_df = materialize(batch_df)
        counts = (
            score_log.with_labels(
                batch_df, materialize(score_log.get_batch_labels(batch_df, payments))
            )
            .withColumn("prediction", predict_by_threshold("score"))
            .groupBy("model_name", F.date_from_unix_date(utc_day).alias("score_date"))
            .agg(*confusion_counts())
        )
        totals = add_to_totals(
            daily_metrics, counts, batch_id, dict.fromkeys(CONFUSION_COLUMNS, F.sum)
        )
        daily_metrics.upsert(totals.withColumns(class_metrics("tp", "fp", "fn")))

    attempts = score_log.parse_attempts(read_stream(spark, data_dir, "score_log"))
    for_each_batch(attempts.where("score IS NOT NULL"), output_dir, upsert_batch, every)
    return daily_metrics.read().drop("batch_id")


def latest_scores_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert successful scoring attempts, keeping the latest result per model and payment.

    Rows are ordered by ``scored_at`` and ``score_id`` rather than by arrival, so the stream is
    stateless and a late-arriving result never overwrites a newer one.
    """
    output_dir = resolve_run_folder(spark, "latest_scores_upsert", output_dir)
    latest_scores = KeyedTable(
        spark,
        results_path(output_dir),
        "model_name string, txn_id bigint, score_id bigint, scored_at timestamp, "
        "score double, margin double",
        keys=("model_name", ID),
        precedence=("scored_at", "score_id"),
    )
    attempts = score_log.parse_attempts(read_stream(spark, data_dir, "score_log"))
    successful = attempts.where("score IS NOT NULL OR margin IS NOT NULL")
    for_each_batch(
        successful,
        output_dir,
        lambda batch_df, _: latest_scores.upsert(batch_df),
        every,
    )
    return latest_scores.read()
