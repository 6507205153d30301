import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    as_multiset,
    edge_case_rows,
    generate_text,
    read_table_rows,
    create_documents_df,
)
from txnrisk.frames import create_local_df
from txnrisk.llm import queries
from txnrisk.llm.quality import (
    BASE_COUNTS,
    QualitySettings,
    assess_quality,
    binomial_cdf,
    certify_cutoffs,
    drop_low_quality,
    compute_quality_metrics,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_query_matches_reference_counts_and_keeps_high_quality_documents(
    spark, medium_dir
):
    rows = queries.quality_rules(spark, medium_dir).collect()
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text in read_table_rows(medium_dir)
    ]
    assert as_multiset(row[:-1] for row in rows) == as_multiset(expected)
    assert not any(row.kept and row.base_failed for row in rows)
    labels = dict(read_table_rows(medium_dir, "labels", ("doc_id", "quality")))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


def test_edge_case_documents_and_labels(spark):
    rows = [
        *edge_case_rows(),
        (20, "a a a"),
        (21, "a a a a"),
        (22, "x y z\nx y z\r\n \n \nx y z\u2028"),
    ]
    documents_df = create_documents_df(spark, rows)
    labels_df = create_local_df(
        spark,
        [(None, 1), (10, 1), (10, 0), (11, None), (12, 1), (12, 1)],
        LABELS_SCHEMA,
    )
    assessments_df = assess_quality(documents_df, labels_df).select(
        "doc_id", *BASE_COUNTS, "base_failed"
    )
    assert as_multiset(assessments_df) == as_multiset(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    filtered_df = drop_low_quality(documents_df, labels_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert as_multiset(filtered_df.select("doc_id", "text")) == as_multiset(
        r for r in rows if not reference_counts(r[1])[-1]
    )


def test_cutoffs_are_certified_on_each_stratum_holdout(spark):
    # Each spec is (language, document count, symbols per document, label).
    specs = [("plain", 900, 0, 1), ("plain", 900, 40, 0)]
    specs += [("code", 200, 50, 1), ("code", 50, 900, 0)]
    specs += [
        (None, 200, 0, 1),
        (None, 10, 40, 0),
        ("rare", 20, 0, 1),
        ("rare", 10, 40, 0),
    ]
    cases = [(lang, n, label) for lang, count, n, label in specs for _ in range(count)]
    rows = [
        (i, f"{generate_text(i, 60)} {'#' * n}", lang)
        for i, (lang, n, _) in enumerate(cases)
    ]
    documents_df = create_documents_df(
        spark, rows, "doc_id long, text string, lang string"
    )
    labels_df = create_local_df(
        spark, [(i, case[2]) for i, case in enumerate(cases)], LABELS_SCHEMA
    )

    assessments = assess_quality(documents_df, labels_df).collect()
    rejected = Counter(cases[row.doc_id][::2] for row in assessments if not row.kept)
    assert rejected.pop(("code", 1), 0) <= 0.05 * 200
    assert rejected == {("plain", 0): 900, ("code", 0): 50, (None, 0): 10}
    assert {tuple(row.failed_rules) for row in assessments} == {(), ("symbols",)}
    cutoffs = certify_cutoffs(
        compute_quality_metrics(documents_df), labels_df, QualitySettings()
    ).collect()
    assert len(cutoffs) == 3 and all(row.p_value <= 0.05 / 4 for row in cutoffs)
    assert ["code" in row.stratum for row in cutoffs] == [
        row.slack > 1 for row in cutoffs
    ]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 100), (7, 7), (4096, 90_000), (4500, 90_000)]
    df = create_local_df(spark, cases, "k long, n long")
    for k, n, cdf in df.select(
        "*", binomial_cdf(F.col("k"), F.col("n"), 0.05)
    ).collect():
        term = total = 19**n
        for i in range(k):
            term = term * (n - i) // ((i + 1) * 19)
            total += term
        assert math.isclose(cdf, Fraction(total, 20**n), rel_tol=1e-8)


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_empty_input(spark, no_documents, labels):
    assert (
        assess_quality(
            no_documents, create_local_df(spark, labels, LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_metrics_plan_has_no_python_udfs(spark, small_dir, capsys):
    compute_quality_metrics(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
