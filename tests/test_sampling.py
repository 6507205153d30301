"""Tests for sampling: exact sizes, randomness, and independence from order and partitioning."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators import sampling
from txnrisk.operators.lottery import sample_rows, number_rows
from txnrisk.plans import sampling as jobs

CLASS_SIZES = [(0, 0), (1, 0), (0, 3), (12, 3), (5, 5), (483, 15), (38_801, 1_200)]


def create_labels_df(spark, n_legit: int, n_frauds: int):
    df = spark.range(n_legit + n_frauds)
    return df.selectExpr("id * 5 AS txn_id", f"int(id < {n_frauds}) AS is_fraud")


def expected_fraud_count(sample_size: int, n_frauds: int, n_rows: int) -> int:
    return math.floor(Fraction(sample_size * n_frauds, n_rows or 1) + Fraction(1, 2))


@pytest.mark.parametrize("legit, frauds", CLASS_SIZES)
def test_split_sizes_are_exact(spark, legit, frauds):
    pdf = sampling.with_split(create_labels_df(spark, legit, frauds)).toPandas()
    n_rows = legit + frauds
    assert len(pdf) == n_rows
    for name in ("test", "validation"):
        split_pdf = pdf[pdf.split_name == name]
        assert len(split_pdf) == math.ceil(Fraction(n_rows, 5))
        assert split_pdf.is_fraud.sum() == expected_fraud_count(
            len(split_pdf), frauds, n_rows
        )
        n_rows = n_rows - len(split_pdf)
        frauds = frauds - int(split_pdf.is_fraud.sum())
    assert (pdf.split_name == "train").sum() == n_rows


@pytest.mark.parametrize("legit, frauds", CLASS_SIZES)
def test_subsample_and_fold_sizes_are_exact(spark, legit, frauds):
    df = create_labels_df(spark, legit, frauds)
    expected_size = round((legit + frauds) / 2)
    assert sampling.with_subsample(df).where("sampled").count() == expected_size
    stratified_pdf = (
        sampling.with_subsample(df, stratify=True).where("sampled").toPandas()
    )
    assert len(stratified_pdf) == expected_size
    assert stratified_pdf.is_fraud.sum() == expected_fraud_count(
        expected_size, frauds, legit + frauds
    )

    for _, group in sampling.with_folds(df).toPandas().groupby("is_fraud"):
        fold_sizes = np.bincount(group.fold_no, minlength=3)
        assert len(fold_sizes) == 3 and np.ptp(fold_sizes) <= 1


def test_subsample_fraction_of_one_keeps_all_rows(spark):
    assert (
        sampling.with_subsample(create_labels_df(spark, 7, 2), 1.0)
        .where("sampled")
        .count()
        == 9
    )


def test_samples_are_uncorrelated_with_ids_and_each_other(spark):
    df = create_labels_df(spark, 20_000, 0)
    df = sampling.with_folds(sampling.with_subsample(sampling.with_split(df)))
    assignments_df = df.selectExpr(
        "txn_id", "int(split_name = 'test')", "int(sampled)", "fold_no"
    )
    correlations = assignments_df.toPandas().corr().to_numpy()
    assert np.abs(correlations - np.eye(4)).max() < 0.03


@pytest.mark.parametrize(
    "select",
    [
        sampling.with_split,
        sampling.with_subsample,
        sampling.with_folds,
        sampling.balanced_bags,
    ],
)
def test_sampling_depends_on_seed_but_not_order_or_partitioning(
    spark, configured, select
):
    df = create_labels_df(spark, 400, 20)
    baseline = sorted(select(df).collect())
    configured({"spark.sql.shuffle.partitions": "37"})
    assert (
        sorted(select(df.orderBy(F.desc("txn_id")).repartition(3)).collect())
        == baseline
    )
    assert sorted(select(df, seed=7).collect()) != baseline


def test_split_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="unique"):
        sampling.with_split(
            create_labels_df(spark, 10, 0).withColumn("txn_id", F.lit(1))
        )


def test_bags_sample_uniformly_with_replacement_from_each_class(spark):
    bags_pdf = sampling.balanced_bags(create_labels_df(spark, 1_000, 200)).toPandas()
    assert (
        len(bags_pdf.drop_duplicates(["bag_no", "is_fraud", "draw_no"]))
        == len(bags_pdf)
        == 40_000
    )
    assert (bags_pdf.bag_no.max(), bags_pdf.draw_no.max()) == (99, 199)
    assert (bags_pdf.is_fraud == (bags_pdf.txn_id < 5 * 200)).all()
    distinct_fraction = (
        bags_pdf[bags_pdf.is_fraud == 1].groupby("bag_no").txn_id.nunique().mean() / 200
    )
    assert distinct_fraction == pytest.approx(1 - 1 / math.e, abs=0.01)
    draw_counts = bags_pdf[bags_pdf.is_fraud == 0].txn_id.value_counts()
    assert len(draw_counts) == 1_000 and draw_counts.var() == pytest.approx(
        draw_counts.mean(), rel=0.2
    )


def test_bags_are_empty_for_single_class_input(spark):
    assert sampling.balanced_bags(create_labels_df(spark, 10, 0)).count() == 0


def test_rows_are_numbered_without_gaps(spark):
    numbered_pdf = number_rows(
        create_labels_df(spark, 3_000, 7), "is_fraud", "no"
    ).toPandas()
    for _, group in numbered_pdf.groupby("is_fraud"):
        assert sorted(group.no) == list(range(len(group)))


@pytest.mark.parametrize("rows, drawn", [(0, 0), (30, 30), (50_000, 100)])
def test_sample_has_requested_size_capped_at_row_count(spark, rows, drawn):
    assert (
        sample_rows(create_labels_df(spark, rows, 0), 100, 1, "test").distinct().count()
        == drawn
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.stratified_split,
        jobs.uniform_subsample,
        jobs.stratified_subsample,
        jobs.stratified_folds,
    ],
)
def test_jobs_return_exactly_the_labelled_payments(spark, hostile_dir, job):
    expected = (
        jobs.class_weights(spark, hostile_dir).select("txn_id", "is_fraud").collect()
    )
    actual = job(spark, hostile_dir).select("txn_id", "is_fraud").collect()
    assert sorted(actual) == sorted(expected)


def test_bootstrap_job_samples_only_labelled_payments(spark, hostile_dir):
    labelled_rows = set(
        jobs.class_weights(spark, hostile_dir).select("txn_id", "is_fraud").collect()
    )
    sampled_rows = (
        jobs.balanced_bootstrap(spark, hostile_dir)
        .select("txn_id", "is_fraud")
        .collect()
    )
    assert set(sampled_rows) <= labelled_rows
    assert len(sampled_rows) == 200 * sum(label for _, label in labelled_rows)
