"""Streaming jobs that score requests and uploads as they arrive.

Each micro-batch is scored as a static DataFrame, so any model type or forest size is supported.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.frames import create_local_df, materialize
from txnrisk.functions.features import SECONDS_PER_HOUR
from txnrisk.functions.metrics import percentage
from txnrisk.models.bundle import ModelBundle
from txnrisk.operators import requests, uploads
from txnrisk.plans.training import build_bundle, read_splits, train_forest
from txnrisk.sources.keyed_table import KeyedTable
from txnrisk.sources.storage import current_version, resolve_run_folder
from txnrisk.sources.tables import read_table
from txnrisk.streaming.runner import (
    BatchLog,
    add_to_totals,
    for_each_batch,
    read_stream,
    results_path,
)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Fill in missing fields, validate and score incoming requests, writing one verdict each."""
    bundle = ModelBundle.load(spark, model_dir or data_dir)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return requests.with_verdicts(batch_df, bundle).select(
            "request_id", "threshold", "fraud_probability", "prediction", "verdict"
        )

    output_dir = resolve_run_folder(spark, "stream_score_requests", output_dir)
    return _append_verdicts(spark, data_dir, score_batch, output_dir, every)


def stream_flag_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count scored, flagged and rejected requests by the UTC hour they were sent."""
    output_dir = resolve_run_folder(spark, "stream_flag_rate", output_dir)
    sent_us = F.unix_micros(F.coalesce("sent_at", "received_at"))
    hour_start = F.timestamp_micros(
        sent_us - F.pmod(sent_us, F.lit(SECONDS_PER_HOUR * 10**6))
    )
    bundle = ModelBundle.load(spark, model_dir or data_dir)
    agg_exprs = {
        "scored_rows": F.count("prediction"),
        "flagged": F.count_if(F.col("prediction") == 1),
        "rejected": F.count_if(F.col("verdict") == requests.REJECTED),
    }
    hourly_table = KeyedTable(
        spark,
        results_path(output_dir),
        "hour_start timestamp, scored_rows bigint, flagged bigint, rejected bigint, "
        "flagged_pct double, batch_id bigint",
        keys=("hour_start",),
        precedence=("batch_id",),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_hour = requests.with_verdicts(batch_df, bundle).groupBy(
            hour_start.alias("hour_start")
        )
        counts = by_hour.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        totals = add_to_totals(
            hourly_table, counts, batch_id, dict.fromkeys(agg_exprs, F.sum)
        )
        flagged_pct = percentage(F.col("flagged"), F.col("scored_rows"))
        hourly_table.upsert(totals.withColumn("flagged_pct", flagged_pct))

    for_each_batch(
        _read_request_stream(spark, data_dir), output_dir, upsert_batch, every
    )
    return hourly_table.read().drop("batch_id")


def stream_upload_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each upload's status and flag rate; a late malformed line invalidates its counts."""
    output_dir = resolve_run_folder(spark, "stream_upload_summary", output_dir)
    bundle = ModelBundle.load(spark, model_dir or data_dir)
    metadata = uploads.describe_uploads(read_table(spark, data_dir, "uploads"))
    agg_fns = {"data_lines": F.sum, "first_bad_line": F.min, "flagged_lines": F.sum}
    summaries = KeyedTable(
        spark,
        results_path(output_dir),
        "upload_id bigint, status string, scored_rows bigint, flagged bigint, flagged_pct double, "
        "data_lines bigint, first_bad_line bigint, flagged_lines bigint, batch_id bigint",
        keys=("upload_id",),
        precedence=("batch_id",),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = uploads.score_lines(
            uploads.parse_lines(materialize(batch_df), metadata), bundle
        )
        totals = add_to_totals(
            summaries, uploads.count_lines_by_upload(scored), batch_id, agg_fns
        )
        updates = uploads.with_status(metadata, totals).where("batch_id IS NOT NULL")
        summaries.upsert(
            updates.select(
                "upload_id", "status", *uploads.summary_columns(), *agg_fns, "batch_id"
            )
        )

    line_stream = uploads.get_data_lines(read_stream(spark, data_dir, "upload_lines"))
    for_each_batch(line_stream, output_dir, upsert_batch, every)
    return summaries.read().drop(*agg_fns, "batch_id")


def stream_with_bundle(
    spark: SparkSession,
    data_dir: str,
    bundle_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Score and classify accepted requests as they arrive, using only a saved model bundle."""
    bundle = ModelBundle.load(spark, bundle_dir)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return bundle.decide(requests.accepted(batch_df)).select(
            "request_id",
            "score",
            F.lit(bundle.threshold).alias("threshold"),
            "prediction",
        )

    return _append_verdicts(spark, data_dir, score_batch, output_dir, every)


def stream_score_new_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a bundle, score the request stream with it, and join its batch scores for comparison.

    A resumed run reuses the first run's bundle so that all verdicts come from the same model.
    """
    output_dir = resolve_run_folder(spark, "stream_score_new_bundle", output_dir)
    bundle_dir = f"{output_dir}/bundle"
    if current_version(spark, bundle_dir) is None:
        splits = read_splits(spark, data_dir)
        build_bundle(train_forest(splits), splits).save(spark, bundle_dir)
    stream_scores = stream_with_bundle(spark, data_dir, bundle_dir, output_dir)

    static_df = requests.accepted(
        requests.once_each(read_table(spark, data_dir, "score_requests"))
    )
    batch_scores = ModelBundle.load(spark, bundle_dir).score(static_df)
    return stream_scores.join(
        batch_scores.select("request_id", F.col("score").alias("batch_score")),
        "request_id",
        "left",
    ).select("request_id", "score", "batch_score", "threshold", "prediction")


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.once_each(read_stream(spark, data_dir, "score_requests"))


def _append_verdicts(
    spark: SparkSession,
    data_dir: str,
    score_batch: Callable[[DataFrame], DataFrame],
    output_dir: str,
    every: str | None,
) -> DataFrame:
    request_stream = _read_request_stream(spark, data_dir)
    batch_log = BatchLog(spark, output_dir)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consume the whole batch even on replay, or the deduplication state would miss its IDs.
        batch_log.append(batch_id, verdicts=score_batch(materialize(batch_df)))

    for_each_batch(request_stream, output_dir, append_batch, every)
    output_schema = score_batch(
        create_local_df(spark, [], request_stream.schema.toDDL())
    ).schema
    return batch_log.read("verdicts", output_schema.toDDL())
