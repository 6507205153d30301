"""A long-running streaming job that scores CSV files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.models.bundle import ModelBundle
from txnrisk.operators import uploads
from txnrisk.sources import csv_files
from txnrisk.sources.tables import require_path
from txnrisk.streaming.runner import (
    BatchLog,
    catch_up,
    file_stream_reader,
    start_foreach_batch,
)

_VERDICT_SCHEMA = "file_name string, line_no bigint, fraud_probability double, prediction int, verdict string"
_REPORT_SCHEMA = (
    "file_name string, upload_id bigint, status string, data_lines bigint, first_bad_line bigint, "
    "scored_rows bigint, flagged bigint, flagged_pct double"
)


class FolderScorer:
    """Loads a bundle once, then scores each file that appears in ``folder`` until it is stopped.

    Files must appear atomically, so write them under a dot-prefixed name and then rename them. An
    invalid file is rejected entirely without affecting the others. A new scorer with the same
    ``output_dir`` resumes from the checkpoint. Exiting a ``with`` block stops the scorer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output_dir: str,
        model_dir: str,
        every: str = "1 second",
    ) -> None:
        self._spark = spark
        self._folder = require_path(spark, folder)
        self._bundle = ModelBundle.load(spark, model_dir)
        self._log = BatchLog(spark, output_dir)
        lines = csv_files.located_lines(file_stream_reader(spark).text(folder))
        self.query = start_foreach_batch(lines, output_dir, self._score_batch, every)

    def __enter__(self) -> FolderScorer:
        return self

    def __exit__(self, *_) -> None:
        self.query.stop()

    def catch_up(self) -> None:
        """Block until all available files are processed and their results are readable."""
        catch_up(self.query)

    def verdicts(self) -> DataFrame:
        """Return one prediction per data line of each file accepted so far."""
        return self._log.read("verdicts", _VERDICT_SCHEMA)

    def report(self) -> DataFrame:
        """Return one row per file received so far, with its counts or rejection reason."""
        # Zero-byte files never appear in the stream, so list them separately.
        empty_files = csv_files.list_empty_files(self._spark, self._folder).select(
            "file_name",
            F.col("file_id").alias("upload_id"),
            F.lit("empty").alias("status"),
            *[
                F.lit(0).alias(name)
                for name in ("data_lines", "scored_rows", "flagged")
            ],
        )
        return self._log.read("report", _REPORT_SCHEMA).unionByName(
            empty_files, allowMissingColumns=True
        )

    def _score_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lines, files = csv_files.number_lines(batch_df)
        file_metadata, parsed_lines = uploads.parse_files(
            files, lines, self._bundle.threshold
        )
        scored, statuses = uploads.score_and_validate(
            file_metadata, parsed_lines, self._bundle
        )
        predictions = uploads.accepted_lines(scored, statuses, "file_name")
        self._log.append(
            batch_id,
            verdicts=predictions.select(
                "file_name", "line_no", *uploads.RESULT_COLUMNS
            ),
            report=uploads.report(statuses),
        )


def watch_folder(
    spark: SparkSession, folder: str, output_dir: str, model_dir: str
) -> DataFrame:
    """Score the CSV files that land in a folder until stopped, then return the per-file report."""
    with FolderScorer(spark, folder, output_dir, model_dir) as scorer:
        scorer.query.awaitTermination()
    return scorer.report()
