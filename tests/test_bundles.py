"""Tests for saving, overwriting and loading model bundles, including missing-model errors."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import tables
from txnrisk.errors import MissingColumnsError, ModelNotFoundError
from txnrisk.models.bundle import ModelBundle
from txnrisk.plans import scoring
from txnrisk.sources import storage
from txnrisk.sources.tables import publish_tables, read_table
from txnrisk.streaming import serving


@pytest.fixture(scope="module")
def bundle(spark, small_dir):
    return ModelBundle.load(spark, small_dir)


def test_save_replaces_previous_bundle_atomically(spark, bundle, tmp_path):
    model_dir = str(tmp_path)
    replace(bundle, threshold=0.2).save(spark, model_dir)
    replace(bundle, threshold=0.3).save(spark, model_dir)
    with pytest.raises(InterruptedError), storage.new_version(
        spark, model_dir
    ) as uncommitted_dir:
        bundle.model.nodes.write.parquet(f"{uncommitted_dir}/forest_nodes.parquet")
        raise InterruptedError
    loaded = ModelBundle.load(spark, model_dir)
    assert (loaded.threshold, loaded.preparation) == (0.3, bundle.preparation)

    replace(loaded, threshold=0.4).save(spark, model_dir)
    assert ModelBundle.load(spark, model_dir).threshold == 0.4


def test_load_raises_on_missing_or_incomplete_bundle(spark, bundle, tmp_path):
    with pytest.raises(ModelNotFoundError, match="absent"):
        ModelBundle.load(spark, str(tmp_path / "absent"))
    publish_tables(str(tmp_path), forest_nodes=bundle.model.nodes)
    with pytest.raises(ModelNotFoundError, match="incomplete"):
        ModelBundle.load(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [
        scoring.predict_fraud,
        scoring.stored_forest_backtest,
        serving.stream_score_requests,
    ],
)
def test_scoring_raises_on_missing_model(spark, tmp_path, job):
    with pytest.raises(ModelNotFoundError, match="absent"):
        job(spark, tables.write(tmp_path, card_txns=tables.generate_payments([0, 1])))


def test_payment_columns_are_resolved_by_name(spark, small_dir, bundle):
    payments_df = read_table(spark, small_dir, "card_txns")
    reordered_df = payments_df.selectExpr(
        *payments_df.columns[::-1], "'text' AS hour_of_day"
    ).drop("is_fraud")
    scores = [
        bundle.score(df).select("txn_id", "score").collect()
        for df in (payments_df, reordered_df)
    ]
    assert scores[0] == scores[1]
    with pytest.raises(MissingColumnsError, match="v7"):
        bundle.score(payments_df.drop("v7"))
