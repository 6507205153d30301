import random

import numpy as np
import pytest

from tests.llm.corpus import (
    as_multiset,
    edge_case_rows,
    generate_text,
    read_table_rows,
    create_documents_df,
)
from txnrisk.frames import create_local_df
from txnrisk.llm import queries
from txnrisk.llm.ordinal import SparseRows, fit_ordinal
from txnrisk.llm.toxicity import fit_toxicity, score_toxicity
from txnrisk.sources.tables import read_table

LABELS_SCHEMA = "doc_id long, toxic double"


def generate_graded_text(seed, grade):
    # The toxic terms are synthetic. Each severity grade adds one more distinct term.
    words = (
        generate_text(seed, 100).split()
        + ["grumbix", "snarlok", "vexxator"][:grade] * 2
    )
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((20_000, 4)) * (rng.random((20_000, 4)) < 0.5)
    weights = np.array([3.0, -2.0, 0.0, 1.0])
    thresholds = np.array([-0.5, 1.0, 2.5])
    levels = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(*np.nonzero(dense), dense[dense != 0], dense.shape)
    grades = np.array([0, 1, 2, 5])[levels]
    model = fit_ordinal(features, grades, penalty=0.1)
    np.testing.assert_allclose(model.weights, weights, atol=0.15)
    np.testing.assert_allclose(model.thresholds, thresholds, atol=0.1)
    expected_grades = model.expected_grade(model.exceedance(features))
    assert expected_grades.mean() == pytest.approx(grades.mean(), abs=0.01)


def test_predicts_four_severity_grades_for_unseen_documents(spark):
    documents_df = create_documents_df(
        spark, [(n, generate_graded_text(n, n % 4)) for n in range(400)]
    )
    model = fit_toxicity(
        documents_df,
        create_local_df(spark, [(n, n % 4) for n in range(300)], LABELS_SCHEMA),
    )
    assert (np.diff(model.regression.thresholds) > 0).tolist() == [True, True]
    holdout_rows = score_toxicity(documents_df.where("doc_id >= 300"), model).collect()
    assert all(
        abs(row.expected_severity - row.doc_id % 4) < 0.25 for row in holdout_rows
    )


def test_high_recall_and_low_false_positive_rate_on_holdout(spark, large_dir):
    documents_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(documents_df, labels_df.where("doc_id % 4 != 0"))
    scores = dict(
        score_toxicity(documents_df, model)
        .select("doc_id", "toxic_probability")
        .collect()
    )
    holdout_rows = labels_df.where("doc_id % 4 = 0").select("doc_id", "toxic").collect()
    assert (
        np.mean([scores[doc_id] > 0.5 for doc_id, toxic in holdout_rows if toxic]) > 0.9
    )
    assert (
        np.mean([scores[doc_id] > 0.5 for doc_id, toxic in holdout_rows if not toxic])
        < 0.01
    )


def test_query_scores_every_document(spark, small_dir):
    rows = queries.toxicity_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        dict(read_table_rows(small_dir))
    )
    assert 0 < sum(row.toxic for row in rows) < len(rows) / 4


@pytest.mark.parametrize(
    ("labels", "lowest", "highest"),
    [
        ([], 0, 0),
        ([(8, 2), (999, 7)], 2, 2),
        (
            [
                (5, 0),
                (8, None),
                (9, np.nan),
                (None, 9),
                (10, 0),
                (10, 1),
                (11, 1),
                (12, 0),
            ],
            0,
            1,
        ),
    ],
)
def test_handles_edge_case_rows_and_labels(
    spark, odd_documents, labels, lowest, highest
):
    model = fit_toxicity(odd_documents, create_local_df(spark, labels, LABELS_SCHEMA))
    rows = score_toxicity(odd_documents, model).collect()
    assert as_multiset(row.doc_id for row in rows) == as_multiset(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert all(lowest <= row.expected_severity <= highest for row in rows)


def test_empty_table_returns_no_scores(spark, no_documents):
    model = fit_toxicity(no_documents, create_local_df(spark, [(1, 1)], LABELS_SCHEMA))
    assert score_toxicity(no_documents, model).collect() == []
