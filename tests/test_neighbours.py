"""Tests for nearest-neighbour search against a brute-force reference, and for k-NN scoring."""

from pathlib import Path

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.frames import get_query_plan, create_prepared_df
from txnrisk.functions import distances as kernels
from txnrisk.models.neighbour_vote import KnnClassifier
from txnrisk.operators import neighbours
from txnrisk.operators.neighbours import (
    SearchSizes,
    nearest_neighbours,
    nearest_neighbours_excluding_self,
)
from txnrisk.sources.storage import get_shared_folder


def as_matrices(neighbours_df, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return neighbour ID and distance matrices, with one row per query and one column per rank."""
    pdf = neighbours_df.toPandas().sort_values(
        neighbours_df.columns[:1] + ["neighbour_rank"]
    )
    return pdf.neighbour_id.to_numpy().reshape(-1, k), pdf.distance.to_numpy().reshape(
        -1, k
    )


def generate_point_clouds() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    blobs = rng.normal(size=(9_000, 4)) + 6 * rng.integers(3, size=(9_000, 4))
    return {
        "a third are copies": np.where(rng.random((9_000, 1)) < 1 / 3, blobs[0], blobs),
        "ties on a lattice": rng.integers(10, size=(9_000, 4)).astype(float),
        "far from the origin": 1e7 + blobs / 100,
        "wild outliers": rng.standard_cauchy(size=(9_000, 4)) ** 3,
    }


@pytest.mark.parametrize("name", generate_point_clouds())
def test_exact_search_matches_brute_force_with_sharded_cells(spark, name):
    points = generate_point_clouds()[name]
    queries, corpus = points[:1_500], points[1_500:]
    sizes = SearchSizes(region_rows=1_500, cell_rows=40, block_rows=300)
    neighbours_df = nearest_neighbours(
        create_prepared_df(spark, queries),
        create_prepared_df(spark, corpus),
        "txn_id",
        sizes=sizes,
    )
    assert "Cartesian" not in get_query_plan(
        neighbours_df
    ) and "NestedLoop" not in get_query_plan(neighbours_df)
    ids, distances = as_matrices(neighbours_df, 5)
    all_distances = brute_force.pairwise_distances(queries, corpus)
    expected = all_distances.argsort(axis=1, kind="stable")[:, :5]
    np.testing.assert_array_equal(ids, expected)
    np.testing.assert_array_equal(
        distances, np.take_along_axis(all_distances, expected, 1)
    )


@pytest.mark.parametrize("width", [3, 31])
def test_approximate_search_recall_in_low_and_high_dimensions(spark, width):
    points = np.random.default_rng(2).normal(size=(13_000, width))
    queries, corpus = points[:1_000], points[1_000:]
    neighbours_df = nearest_neighbours(
        create_prepared_df(spark, queries),
        create_prepared_df(spark, corpus),
        "txn_id",
        recall=0.95,
    )
    ids, distances = as_matrices(neighbours_df, 5)
    all_distances = brute_force.pairwise_distances(queries, corpus)
    np.testing.assert_array_equal(distances, np.take_along_axis(all_distances, ids, 1))
    assert (distances <= np.sort(all_distances, axis=1)[:, [4]]).mean() > 0.92


@pytest.mark.parametrize("recall", [None, 0.9])
def test_corpus_smaller_than_k_returns_all_rows(spark, recall):
    corpus_df = create_prepared_df(spark, [[-1], [1], [2]], ids=[2, 1, 3])
    neighbours_df = nearest_neighbours(
        create_prepared_df(spark, [[0]]), corpus_df, "txn_id", recall=recall
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 2.0),
    ]
    assert (
        nearest_neighbours(
            corpus_df.limit(0), corpus_df, "txn_id", recall=recall
        ).count()
        == 0
    )
    assert (
        nearest_neighbours(
            corpus_df, corpus_df.limit(0), "txn_id", recall=recall
        ).count()
        == 0
    )


def test_duplicate_points_match_each_other_but_not_themselves(spark):
    ids, distances = as_matrices(
        nearest_neighbours_excluding_self(
            create_prepared_df(spark, [[1, 2]] * 20), k=2
        ),
        2,
    )
    assert ids.tolist() == [[1, 2], [0, 2]] + [[0, 1]] * 18
    assert not distances.any()


def test_knn_score_equals_neighbour_fraud_rate(spark):
    corpus_df = create_prepared_df(
        spark, [[0], [1], [2], [3], [4], [50]], labels=[1, 1, 0, 0, 0, 1]
    )
    scored_df = KnnClassifier(corpus_df).score(
        create_prepared_df(spark, [[0], [0], [99]]).select("features")
    )
    assert sorted(scored_df.collect()) == [([0.0], 0.4), ([0.0], 0.4), ([99.0], 0.4)]


def test_region_size_scales_with_corpus_up_to_limit():
    small, large, huge = map(SearchSizes.for_exact_search, (500_000, 5_000_000, 10**12))
    assert large.region_rows == 10 * small.region_rows
    assert huge.region_rows < huge.block_rows < 400_000


@pytest.mark.parametrize("name", generate_point_clouds())
def test_chunked_search_of_large_block_is_exact(name, monkeypatch):
    monkeypatch.setattr(kernels, "_BORDERS_AT_ONCE", 128 * 150)
    queries, corpus = np.split(generate_point_clouds()[name], [400])
    query_indices, neighbour_indices, _ = kernels.search_cells(
        queries, np.full(400, np.inf), corpus, 5, 200, 1.0
    )
    expected = brute_force.pairwise_distances(queries, corpus).argsort(
        axis=1, kind="stable"
    )[:, :5]
    np.testing.assert_array_equal(query_indices, np.arange(400).repeat(5))
    np.testing.assert_array_equal(neighbour_indices, expected.ravel())


def test_shuffle_files_are_deleted_after_each_region_batch(spark, monkeypatch):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    leaked_files = []
    original_write = neighbours.write_and_release

    def list_shuffle_files() -> set[str]:
        return {
            name
            for name in disk_manager.getAllFiles().mkString(",").split(",")
            if "shuffle_" in name
        }

    def spy_write(matches_df, path):
        assert "Cartesian" not in get_query_plan(
            matches_df
        ) and "NestedLoop" not in get_query_plan(matches_df)
        existing_files = list_shuffle_files()
        original_write(matches_df, path)
        leaked_files.append(list_shuffle_files() - existing_files)

    monkeypatch.setattr(neighbours, "write_and_release", spy_write)
    queries, corpus = np.split(np.random.default_rng(3).normal(size=(1_000, 6)), [100])
    sizes = SearchSizes(region_rows=150, wave_rows=300)
    neighbours_df = nearest_neighbours(
        create_prepared_df(spark, queries),
        create_prepared_df(spark, corpus),
        "txn_id",
        sizes=sizes,
    )
    expected = brute_force.pairwise_distances(queries, corpus).argsort(axis=1)[:, :5]
    np.testing.assert_array_equal(as_matrices(neighbours_df, 5)[0], expected)
    assert leaked_files == [set()] * 3


def test_query_replication_is_bounded_per_batch_for_small_corpus(spark, monkeypatch):
    replicas_per_batch = []
    original_match = neighbours._PartitionedCorpus._match

    def spy_match(partitioned_corpus, df, query_counts, search_radius):
        replicas_per_batch.append(sum(query_counts.values()))
        matches_df = original_match(partitioned_corpus, df, query_counts, search_radius)
        assert get_query_plan(matches_df).count("shufflepartitionidpassthrough") == 2
        return matches_df

    monkeypatch.setattr(neighbours._PartitionedCorpus, "_match", spy_match)
    queries, corpus = np.split(
        np.random.default_rng(4).normal(size=(1_600, 12)), [1_000]
    )
    sizes = SearchSizes(region_rows=100, wave_copies=2_500)
    neighbours_df = nearest_neighbours(
        create_prepared_df(spark, queries),
        create_prepared_df(spark, corpus),
        "txn_id",
        sizes=sizes,
    )
    expected = brute_force.pairwise_distances(queries, corpus).argsort(axis=1)[:, :5]
    np.testing.assert_array_equal(as_matrices(neighbours_df, 5)[0], expected)
    assert sum(replicas_per_batch) > 5_000 and max(replicas_per_batch) <= 2_500


def test_search_keeps_results_and_deletes_shuffle_and_feature_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))

    def list_files() -> set[Path]:
        block_files = disk_manager.getAllFiles().mkString(",").split(",")
        return {
            *shared_dir.rglob("part-*"),
            *[Path(name) for name in block_files if "shuffle_" in name],
        }

    queries, corpus = np.split(
        np.random.default_rng(5).normal(size=(1_200, 200)), [200]
    )
    existing_files = list_files()
    sizes = SearchSizes(region_rows=300)
    neighbours_df = nearest_neighbours(
        create_prepared_df(spark, queries),
        create_prepared_df(spark, corpus),
        "txn_id",
        sizes=sizes,
    )
    remaining_bytes = sum(
        file.stat().st_size for file in list_files() - existing_files if file.exists()
    )
    assert remaining_bytes < corpus.nbytes / 2
    expected = brute_force.pairwise_distances(queries, corpus).argsort(axis=1)[:, :5]
    np.testing.assert_array_equal(as_matrices(neighbours_df, 5)[0], expected)


def test_prefiltering_on_high_variance_features_keeps_all_neighbours():
    points = np.random.default_rng(6).normal(size=(4_200, 8)) * [1, 3, 1, 3, 3, 1, 3, 3]
    queries, corpus = np.split(points.round(), [200])
    assert sorted(kernels._screening_features(corpus)[0]) == [1, 3, 4, 6, 7]
    neighbour_indices = kernels.search_cells(
        queries, np.full(200, np.inf), corpus, 5, 50, 1.0
    )[1]
    expected = brute_force.pairwise_distances(queries, corpus).argsort(
        axis=1, kind="stable"
    )[:, :5]
    np.testing.assert_array_equal(neighbour_indices, expected.ravel())
