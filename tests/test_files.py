"""Tests for file I/O in the CSV jobs. All file contents are synthetic."""

import csv
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import tables
from txnrisk.plans import evaluation, scoring
from txnrisk.sources.storage import current_version

RESULT_COLUMNS = ["Fraud_Probability", "Prediction", "Label"]


def test_export_writes_header_per_file_and_overwrites_previous_output(
    spark, small_dir, tmp_path
):
    output_dir = str(tmp_path / "export")
    scoring.scored_csv_export(spark, small_dir, output_dir)
    paths = list(Path(current_version(spark, output_dir)).glob("*.csv"))
    expected_header = ",".join(
        ["txn_id", "merchant_id", *tables.HEADER, *RESULT_COLUMNS]
    )
    assert {path.read_text().splitlines()[0] for path in paths} == {expected_header}

    scoring.scored_csv_export(spark, small_dir, output_dir)
    exported_df = spark.read.csv(output_dir, header=True, recursiveFileLookup=True)
    assert exported_df.count() == exported_df.select("txn_id").distinct().count() == 500

    empty_data_dir = tables.write(
        tmp_path / "data", card_txns=tables.generate_payments([])
    )
    assert (
        scoring.scored_csv_export(
            spark, empty_data_dir, output_dir, model_dir=small_dir
        ).count()
        == 0
    )


def test_report_is_single_file_overwritten_on_rerun(
    spark, small_dir, hostile_dir, tmp_path
):
    evaluation.evaluate_at_threshold(spark, small_dir, str(tmp_path))
    report_df = evaluation.evaluate_at_threshold(spark, hostile_dir, str(tmp_path))
    written_pdf = pd.read_csv(tmp_path / "model_comparison.csv").fillna(
        {"model_name": ""}
    )
    pd.testing.assert_frame_equal(
        written_pdf, report_df.orderBy("model_name").toPandas()
    )
