"""Check that streaming results are independent of arrival order, micro-batching and restarts."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import tables
from tests.support.comparing import assert_matches_sql, run_sql
from tests.support.frames import get_query_plan
from txnrisk.frames import materialize
from txnrisk.models.bundle import ModelBundle
from txnrisk.operators.score_log import get_batch_labels
from txnrisk.plans.preparation_sql import COMPLETE_REQUESTS
from txnrisk.sources.storage import current_version
from txnrisk.sources.tables import read_table
from txnrisk.streaming import monitoring, monitoring_sql, serving, serving_sql
from txnrisk.streaming.folder_watch import FolderScorer
from txnrisk.streaming.runner import BatchLog, catch_up

UPSERTING_STREAMS = [
    (serving.stream_flag_rate, "score_requests", serving_sql.HOURLY_FLAG_RATE),
    (serving.stream_upload_summary, "upload_lines", serving_sql.STARTED_UPLOAD_SUMMARY),
    (monitoring.stream_fraud_by_hour, "card_txns", monitoring_sql.HOURLY_FRAUD_SHARE),
    (monitoring.stream_model_metrics, "score_log", monitoring_sql.DAILY_MODEL_METRICS),
    (monitoring.latest_scores_upsert, "score_log", monitoring_sql.LATEST_SCORES),
]


def simulate_file_arrivals(source_dir, data_dir, stream_table_name: str):
    """Copy the static tables, then write the streaming table's shuffled rows as three files.

    Yields after each file. Each file has an older modification time than the previous one.
    """
    static_tables = {"card_txns", "uploads", *tables.MODEL_TABLES} - {stream_table_name}
    tables.write(
        data_dir, **{name: tables.read(source_dir, name) for name in static_tables}
    )
    stream_table = tables.read(source_dir, stream_table_name)
    (data_dir / f"{stream_table_name}.parquet").mkdir()
    shuffled_indices = np.random.default_rng(0).permutation(stream_table.num_rows)
    for file_index, row_indices in enumerate(np.array_split(shuffled_indices, 3)):
        path = data_dir / f"{file_index}.part"
        pq.write_table(stream_table.take(row_indices), path)
        mtime = time.time() - file_index * 365 * 86400
        os.utime(path, (mtime, mtime))
        path.rename(data_dir / f"{stream_table_name}.parquet" / f"{file_index}.parquet")
        yield file_index


def test_requests_are_scored_exactly_once_across_restarts(spark, hostile_dir, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    for _ in simulate_file_arrivals(hostile_dir, data_dir, "score_requests"):
        serving.stream_score_requests(spark, str(data_dir), output_dir)
    verdicts_df = serving.stream_score_requests(spark, str(data_dir), output_dir)
    assert_matches_sql(verdicts_df, serving_sql.SCORED_REQUESTS, data_dir)


def test_new_bundle_streaming_scores_match_batch_scores(spark, hostile_dir, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    for _ in simulate_file_arrivals(hostile_dir, data_dir, "score_requests"):
        result_df = serving.stream_score_new_bundle(spark, str(data_dir), output_dir)
    scored_pdf = result_df.toPandas()
    accepted_pdf = run_sql(COMPLETE_REQUESTS, data_dir).to_pandas().query("accepted")
    assert sorted(scored_pdf.request_id) == sorted(accepted_pdf.request_id)
    assert (
        scored_pdf.score.equals(scored_pdf.batch_score)
        and scored_pdf.threshold.nunique() == 1
    )
    assert (scored_pdf.prediction == (scored_pdf.score >= scored_pdf.threshold)).all()
    assert current_version(spark, f"{output_dir}/bundle").endswith("000001")


def test_batch_label_lookup_does_not_shuffle_payments(spark, medium_dir):
    payments_df, score_log_df = (
        read_table(spark, medium_dir, name) for name in ("card_txns", "score_log")
    )
    for batch_index in range(3):
        batch_df = materialize(score_log_df.where(f"score_id % 3 = {batch_index}"))
        labels_df = get_batch_labels(batch_df, payments_df)
        assert re.search(
            r"BroadcastHashJoin.*\n.*Filter.*\n.*Scan parquet",
            get_query_plan(labels_df),
        )
        assert "GreaterThanOrEqual(txn_id" in get_query_plan(labels_df)
        assert (
            labels_df.count()
            == payments_df.join(batch_df, "txn_id", "left_semi").count()
        )


def test_stream_scoring_supports_sharded_forest(spark, hostile_dir, monkeypatch):
    bundle = ModelBundle.load(spark, hostile_dir)
    sharded_bundle = replace(bundle, model=replace(bundle.model, shard_nodes=3_000))
    monkeypatch.setattr(ModelBundle, "load", lambda *_: sharded_bundle)
    verdicts_df = serving.stream_score_requests(spark, hostile_dir)
    assert_matches_sql(verdicts_df, serving_sql.SCORED_REQUESTS, hostile_dir)


def test_stream_with_trigger_interval_runs_until_stopped(spark, hostile_dir, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    arrivals = simulate_file_arrivals(hostile_dir, data_dir, "score_requests")
    next(arrivals)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            serving.stream_score_requests,
            spark,
            str(data_dir),
            output_dir,
            every="1 second",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for _ in arrivals:
                catch_up(query)
        finally:
            query.stop()
    assert_matches_sql(future.result(), serving_sql.SCORED_REQUESTS, data_dir)


def test_watched_folder_is_scored_exactly_once_after_crash(
    spark, small_dir, tmp_path, monkeypatch
):
    input_dir = tmp_path / "incoming"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()

    def write_input_file(name, *lines):
        # These files contain synthetic test data.
        (tmp_path / name).write_text(
            "\r".join([",".join(tables.HEADER), *lines]) if lines else ""
        )
        (tmp_path / name).rename(input_dir / name)

    def append_and_crash(log, batch_id, **dfs):
        original_append(log, batch_id, **dfs)
        raise InterruptedError

    original_append = BatchLog.append
    with FolderScorer(spark, str(input_dir), output_dir, small_dir) as scorer:
        write_input_file("a.csv", "1,2", "", "1,2")
        scorer.catch_up()
        assert scorer.verdicts().count() == 2
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchLog, "append", append_and_crash)
            write_input_file("b.csv", "3")
            scorer.catch_up()
    write_input_file("c.csv", "1", "broken")
    write_input_file("d.csv")
    with FolderScorer(spark, str(input_dir), output_dir, small_dir) as scorer:
        scorer.catch_up()
    scored_lines = sorted(
        (row.file_name[-5], row.line_no) for row in scorer.verdicts().collect()
    )
    assert scored_lines == [("a", 1), ("a", 3), ("b", 1)]
    statuses = [row.status for row in sorted(scorer.report().collect())]
    assert statuses == ["ok", "ok", "bad_line", "empty"]
