import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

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
from txnrisk.llm.components import component_roots, spanning_edges
from txnrisk.llm.simhash import (
    SimHashSettings,
    block_masks,
    candidate_tiles,
    drop_near_duplicates,
    fingerprint_roots,
    near_duplicate_groups,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(rows, max_distance=4):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    component_ids = {
        index: min({rows[member][0] for member in members} - {None}, default=None)
        for index, members in reference_components(range(len(rows)), edges).items()
    }
    return [
        (doc_id, fingerprints[index], component_ids[index])
        for index, (doc_id, _) in enumerate(rows)
    ]


def collect_unsigned_groups(groups_df):
    return as_multiset(
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in groups_df.collect()
    )


def test_query_matches_brute_force_reference(spark, medium_dir):
    expected = [
        (i, f"{fingerprint:016x}", c)
        for i, fingerprint, c in reference_groups(read_table_rows(medium_dir))
    ]
    assert as_multiset(queries.simhash_near_dedup(spark, medium_dir)) == as_multiset(
        expected
    )


def test_edge_case_rows(odd_documents):
    assert collect_unsigned_groups(near_duplicate_groups(odd_documents)) == as_multiset(
        reference_groups(edge_case_rows())
    )


def test_large_near_duplicate_cluster_matches_reference_without_broadcast(
    spark, configured
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original = generate_text("crowd", 150)
    rows = [(n, replace_words(original, [n % 150, n * n % 149])) for n in range(300)]
    rows += [(n, original) for n in range(300, 450)]
    expected = reference_groups(rows)
    assert 1 < len({group for *_, group in expected}) < 280
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), SimHashSettings(tile_size=8)
    )
    assert collect_unsigned_groups(groups_df) == as_multiset(expected)


def generate_similar_fingerprints(seed, count, noise):
    """Generate near-duplicate fingerprints by adding Gaussian noise to shared SimHash bit weights."""
    rng = np.random.default_rng(seed)
    bit_weights = rng.normal(size=64) + noise * rng.normal(size=(count, 64))
    return np.unique(np.packbits(bit_weights > 0, axis=1).view(np.int64))


def create_fingerprints_df(spark, fingerprints):
    return create_local_df(spark, zip(fingerprints.tolist()), "fingerprint long")


def test_preserves_connectivity_in_dense_and_sparse_clusters(spark):
    fingerprints = np.concatenate(
        [
            generate_similar_fingerprints(1, 1_000, 0.15),
            generate_similar_fingerprints(2, 3_000, 0.3),
            generate_similar_fingerprints(3, 2_000, 0.5),
        ]
    )
    close_pairs = np.argwhere(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64)) <= 4
    )
    components = reference_components(
        fingerprints.tolist(), fingerprints[close_pairs].tolist()
    )
    expected = [
        (node, root)
        for node, members in components.items()
        if node != (root := min(members))
    ]
    fingerprints_df = create_fingerprints_df(spark, fingerprints)
    settings = SimHashSettings(tile_size=16)
    assert 0 < candidate_tiles(fingerprints_df, settings)[0].count() < len(expected)
    assert as_multiset(fingerprint_roots(fingerprints_df, settings)) == as_multiset(
        expected
    )


def test_avoids_all_pairs_comparison_for_connected_near_duplicates(spark):
    fingerprints = generate_similar_fingerprints(4, 50_000, 0.2)
    bucket_sizes = [
        np.unique_counts(fingerprints & mask).counts
        for mask in block_masks(len(fingerprints), 4)
    ]
    total_pairs = (np.concatenate(bucket_sizes) ** 2).sum() / 2
    _, tiles_df = candidate_tiles(
        create_fingerprints_df(spark, fingerprints), SimHashSettings(tile_size=64)
    )
    assert (
        tiles_df.selectExpr("sum(size(ours) * size(theirs))").first()[0]
        < total_pairs / 20
    )


def test_keeps_exactly_one_row_per_group(spark):
    first = generate_text(1, 200)
    second = generate_text(2, 200)
    expected = [(4, first), (4, second), (None, "x"), (7, None)]
    documents_df = create_documents_df(
        spark, [(None, first), (9, first), (8, ""), *expected, *expected]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert as_multiset(deduplicated_df.select("doc_id", "text")) == as_multiset(
        expected
    )


def test_empty_input(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**9, 10**11])
def test_blocking_has_no_false_negatives_at_any_corpus_size(n_fingerprints):
    masks = np.array(block_masks(n_fingerprints, 4)).view(np.uint64)
    bit_flips = (
        np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    ).sum(axis=1)
    assert np.logical_or.reduce([bit_flips & mask == 0 for mask in masks]).all()
    assert n_fingerprints / 2.0 ** np.bitwise_count(masks).min() <= 32


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_spanning_edges_point_to_minimum_node_in_component(edges):
    components = reference_components(range(-20, 21), edges)
    forest_edges = spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(*forest_edges)) == {
        n: min(members) for n, members in components.items() if n != min(members)
    }


def test_finds_connected_components_in_long_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(1000, 1200), 200)
    edges = [*zip(range(200), range(1, 201)), *zip(shuffled, shuffled[1:])]
    edges += [(5000, leaf) for leaf in range(4000, 4100)]
    edges_df = create_local_df(
        spark, [sorted(edge)[::-1] for edge in edges], "node long, parent long"
    )
    components = reference_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert as_multiset(component_roots(edges_df)) == as_multiset(expected)
