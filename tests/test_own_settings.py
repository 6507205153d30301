"""Tests for custom training settings: features, sampling ratios, seed and classifier."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import brute_force, tables
from txnrisk.errors import ColumnTypeError, MissingColumnsError
from txnrisk.models.bundle import ModelBundle
from txnrisk.operators.splits import Splits
from txnrisk.plans import training
from txnrisk.plans.own_columns import train_and_score
from txnrisk.schema import FEATURES
from txnrisk.settings import TrainingSettings
from txnrisk.sources.tables import read_table

LABELS = [0] * 940 + [1] * 60


@pytest.fixture(scope="module")
def payments(spark):
    return spark.createDataFrame(tables.generate_payments(LABELS))


@pytest.fixture(scope="module")
def splits(payments):
    return Splits.prepare(payments).stored()


def test_custom_feature_is_used_in_training_saved_and_resolved_by_name(
    spark, payments, tmp_path
):
    input_df = payments.withColumn(
        "owner's risk", F.expr("int(10 * is_fraud + txn_id % 7)")
    )
    settings = TrainingSettings.for_columns_of(
        input_df, test_share=0.3, fraud_ratio=0.5, top_features=4
    )
    scored_pdf = train_and_score(input_df, str(tmp_path), settings).toPandas()
    assert dict(scored_pdf.split_name.value_counts()) == {
        "train": 560,
        "test": 300,
        "validation": 140,
    }
    assert set(scored_pdf.fit_frauds) == {
        len(scored_pdf.query("split_name == 'train' and is_fraud == 0")) // 2
    }
    top_features = pd.read_csv(tmp_path / "feature_importances.csv").feature
    assert len(top_features) == 4 and "owner's risk" in top_features[:2].tolist()

    bundle = ModelBundle.load(spark, str(tmp_path / "bundle"))
    assert set(bundle.preparation.features) == {*FEATURES, "owner's risk"}
    reordered_df = input_df.select(*input_df.columns[::-1]).withColumn(
        "note", F.lit("ignored")
    )
    rescored_rows = bundle.score(reordered_df).select("txn_id", "score").collect()
    assert dict(rescored_rows) == dict(zip(scored_pdf.txn_id, scored_pdf.score))
    with pytest.raises(MissingColumnsError, match="owner's risk"):
        bundle.score(payments)
    with pytest.raises(ColumnTypeError, match="note"):
        train_and_score(reordered_df, str(tmp_path))


def test_max_fit_rows_preserves_fraud_rate_and_only_limits_training_set(splits):
    capped_splits = replace(splits, settings=TrainingSettings(max_fit_rows=333))
    assert dict(capped_splits.training.groupBy("is_fraud").count().collect()) == {
        0: 313,
        1: 20,
    }
    assert (splits.training.count(), capped_splits.rows.count()) == (640, 1000)


def test_saved_forest_uses_custom_seed(spark, small_dir, monkeypatch):
    seeds, original_fit = [], training.fit_forest

    def spy_fit(df, shape, seed, features):
        seeds.append(seed)
        return original_fit(df, replace(shape, n_trees=2), seed, features)

    monkeypatch.setattr(training, "fit_forest", spy_fit)
    training.bundle_save_and_reload(spark, small_dir, seed=7)
    assert seeds == [7]


def test_margin_model_score_is_independent_of_batch(spark, medium_dir, tmp_path):
    pdf = training.serve_margin_model(spark, medium_dir, str(tmp_path)).toPandas()
    validation_pdf = pdf[pdf.split_name == "validation"]
    low = validation_pdf.margin.min()
    high = validation_pdf.margin.max()
    assert (set(pdf.margin_low), set(pdf.margin_high)) == ({low}, {high})
    np.testing.assert_allclose(
        pdf.score, ((pdf.margin - low) / (high - low + 1e-9)).clip(0, 1)
    )
    expected_batch_scores = (pdf.margin - pdf.margin.min()) / (
        np.ptp(pdf.margin) + 1e-9
    )
    np.testing.assert_allclose(pdf.batch_score, expected_batch_scores)
    best_threshold = brute_force.best_threshold(
        validation_pdf.is_fraud, validation_pdf.score
    )
    assert set(pdf.threshold) == {best_threshold}
    assert (pdf.batch_prediction == (pdf.batch_score >= pdf.threshold)).all()

    payments_df = read_table(spark, medium_dir, "card_txns")
    single_row_df = ModelBundle.load(spark, str(tmp_path)).decide(
        payments_df.where(f"txn_id = {pdf.txn_id[0]}")
    )
    assert len(pdf) == payments_df.count()
    assert single_row_df["score", "prediction"].collect() == [
        (pdf.score[0], pdf.prediction[0])
    ]
