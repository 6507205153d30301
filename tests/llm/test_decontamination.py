import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    as_multiset,
    edge_case_rows,
    generate_text,
    read_table_rows,
    create_documents_df,
    replace_words,
)
from txnrisk.frames import create_local_df
from txnrisk.llm import queries
from txnrisk.llm.decontamination import (
    OverlapRule,
    benchmark_overlaps,
    remove_overlaps,
    drop_contaminated,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_overlaps(rows, items, window=13, min_matches=11):
    """Find overlaps by brute force, comparing every document window with every benchmark window."""

    def hash_and_pad(text, pad_value):
        word_hashes = [
            hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())
        ]
        return np.array([pad_value] * window + word_hashes + [pad_value] * window)

    items = [(item_id, hash_and_pad(text, 1)) for item_id, text in items]
    for doc_id, text in rows:
        doc_hashes = hash_and_pad(text, 0)
        positions = set()
        matched_ids = set()
        for item_id, item_hashes in items:
            matches = doc_hashes[:, None] == item_hashes
            height, width = len(doc_hashes) - window + 1, len(item_hashes) - window + 1
            match_counts = sum(
                matches[i : i + height, i : i + width].view("i1") for i in range(window)
            )
            for row, column in np.argwhere(match_counts >= min_matches):
                positions |= {
                    row + i for i in range(window) if matches[row + i, column + i]
                }
                matched_ids.add(item_id)
        yield doc_id, bool(matched_ids), len(positions), min(
            matched_ids - {None}, default=None
        )


def test_query_matches_brute_force_reference(spark, small_dir):
    items = read_table_rows(small_dir, "benchmark", ("item_id", "text"))
    expected = list(reference_overlaps(read_table_rows(small_dir), items))
    assert any(row[1] for row in expected)
    assert as_multiset(
        queries.benchmark_decontamination(spark, small_dir)
    ) == as_multiset(expected)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_detects_overlaps_with_at_most_two_substitutions(spark, configured, threshold):
    configured({"spark.sql.autoBroadcastJoinThreshold": threshold})
    item = generate_text("item", 13)
    substitutions = [
        positions
        for count in (0, 1, 2, 3)
        for positions in combinations(range(13), count)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, n % 4)} {replace_words(item, positions).title().replace(' ', ', ')}",
        )
        for n, positions in enumerate(substitutions)
    ]
    benchmark_df = create_local_df(spark, [(7, item), (8, item)], BENCHMARK_SCHEMA)
    overlaps_df = benchmark_overlaps(create_documents_df(spark, rows), benchmark_df)
    assert as_multiset(overlaps_df) == as_multiset(
        (n, True, 13 - len(positions), 7) if len(positions) < 3 else (n, False, 0, None)
        for n, positions in enumerate(substitutions)
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_short_items_match_in_full_with_fewer_substitutions(
    spark, configured, threshold
):
    configured({"spark.sql.autoBroadcastJoinThreshold": threshold})
    min_matches = {4: 4, 5: 5, 6: 6, 7: 6, 8: 7, 9: 8, 10: 9, 11: 10, 12: 11, 13: 11}
    items = [
        (size, " ".join(f"item{size}word{i}" for i in range(size)))
        for size in min_matches
    ]
    rows, expected = [], []
    for size, item in items:
        for positions in (
            positions
            for count in range(4)
            for positions in combinations(range(size), count)
        ):
            n, n_matches = len(rows), size - len(positions)
            edited = replace_words(item, positions)
            rows.append(
                (n, f"{generate_text(n, n % 9)} {edited} {generate_text(n, n % 2)}")
            )
            is_contaminated = n_matches >= min_matches[size]
            expected.append(
                (n, True, n_matches, size) if is_contaminated else (n, False, 0, None)
            )
    overlaps_df = benchmark_overlaps(
        create_documents_df(spark, rows),
        create_local_df(spark, items, BENCHMARK_SCHEMA),
    )
    assert as_multiset(overlaps_df) == as_multiset(expected)


def test_removes_documents_and_passages_matching_short_items(spark):
    item = generate_text("item", 8)
    prefix = f"{generate_text(1, 20)}: "
    words = item.split()
    rows = [(1, prefix + item), (2, " ".join(words[1:])), (3, " ".join(words[:6]))]
    documents_df = create_documents_df(spark, rows)
    benchmark_df = create_local_df(spark, [(7, item)], BENCHMARK_SCHEMA)
    assert [
        row.doc_id for row in drop_contaminated(documents_df, benchmark_df).collect()
    ] == [3]
    stripped_rows = sorted(remove_overlaps(documents_df, benchmark_df).collect())
    assert [row.kept for row in stripped_rows] == [prefix, "", rows[2][1]]


@pytest.mark.parametrize(
    ("options", "found"), [({}, {4}), ({"min_item_words": 1}, {1, 2, 3, 4})]
)
def test_ignores_items_shorter_than_min_item_words(spark, options, found):
    texts = [(size, generate_text(size, size)) for size in (1, 2, 3, 4)]
    documents_df = create_documents_df(spark, texts)
    benchmark_df = create_local_df(spark, texts, BENCHMARK_SCHEMA)
    overlaps = benchmark_overlaps(
        documents_df, benchmark_df, OverlapRule(**options)
    ).collect()
    assert {row.doc_id for row in overlaps if row.contaminated} == found


def test_edge_case_documents_and_benchmark_items(spark, odd_documents):
    passage = " ".join(generate_text("shared", 120).split()[50:75])
    items = [
        (1, None),
        (2, ""),
        (3, "Word"),
        (4, passage),
        (4, passage),
        (None, "again and " * 9),
    ]
    benchmark_df = create_local_df(spark, items, BENCHMARK_SCHEMA)
    expected = list(reference_overlaps(edge_case_rows(), items))
    assert as_multiset(benchmark_overlaps(odd_documents, benchmark_df)) == as_multiset(
        expected
    )
    decontaminated_df = drop_contaminated(odd_documents, benchmark_df)
    assert decontaminated_df.dtypes == odd_documents.dtypes
    clean_rows = [
        row for row, overlap in zip(edge_case_rows(), expected) if not overlap[1]
    ]
    assert as_multiset(decontaminated_df.select("doc_id", "text")) == as_multiset(
        clean_rows
    )
    stripped_rows = remove_overlaps(odd_documents, benchmark_df).collect()
    assert len(stripped_rows) == len(expected)
    assert as_multiset(
        (row.doc_id, row.kept) for row in stripped_rows if not row.passages
    ) == as_multiset(clean_rows)


def test_removed_passages_include_substituted_words(spark):
    item = generate_text("item", 30)
    edited = replace_words(item, [14, 15]).upper()
    prefix = f"\U0001f600 {generate_text(1, 20)} ("
    separator = f") {generate_text(2, 20)}: "
    text = prefix + edited + separator + item
    documents_df = create_documents_df(spark, [(1, text), (2, item), (3, prefix)])
    rows = sorted(
        remove_overlaps(
            documents_df, create_local_df(spark, [(7, item)], BENCHMARK_SCHEMA)
        ).collect()
    )
    assert [text[start:end] for start, end in rows[0].passages] == [edited, item]
    assert [row.kept for row in rows] == [prefix + separator, "", prefix]


def test_empty_inputs(spark, odd_documents, no_documents):
    benchmark_df = create_local_df(spark, [(1, generate_text(1, 20))], BENCHMARK_SCHEMA)
    assert benchmark_overlaps(no_documents, benchmark_df).isEmpty()
    assert remove_overlaps(no_documents, benchmark_df).isEmpty()
    assert drop_contaminated(odd_documents, benchmark_df.limit(0)).count() == len(
        edge_case_rows()
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("111111",))
