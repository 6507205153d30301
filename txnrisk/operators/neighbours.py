"""Nearest-neighbour joins by Euclidean distance over the ``features`` array.

The corpus is partitioned by k-means centroid at two levels of bounded size: regions, which Spark
distributes across tasks, and cells within each task. Queries are matched to regions with a grouped
equi-join, and each task emits only the top matches per query. The search uses two such joins:

1. Each query searches its home region. The distance to its k-th neighbour there sets its radius.
2. It searches the other regions whose boundaries lie within that radius.

The same rule prunes cells within a region. A pruned region or cell cannot contain a nearer row, so
the result is exact. An approximate search covers only a fraction of the radius. That fraction is
calibrated on a pilot sample of the queries, so recall does not rely on assumptions about the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from txnrisk.frames import (
    create_local_df,
    materialize_and_release,
    materialized,
    write_and_release,
)
from txnrisk.functions import distances
from txnrisk.functions.arrays import map_features, to_matrix, true_indices
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.operators.lottery import sample_rows
from txnrisk.operators.ordering import top_n_per_group
from txnrisk.schema import ID
from txnrisk.session import shuffle_parallelism
from txnrisk.sources.storage import resolve_run_folder

NEIGHBOURS = 5

# Limits the size of the centroid broadcast and the collected counts. Past this limit, regions grow
# and are split into blocks like any other oversized region.
_MAX_REGIONS = 32_768

_EXACT_REGIONS = 32
_LARGEST_REGION = 262_144
_LARGEST_CELL = 1_024

_SAMPLE_ROWS_PER_REGION = 50
_PILOT_QUERIES = 500

_MATCH_SCHEMA = "query_id bigint, neighbour_id bigint, distance double"


@dataclass(frozen=True)
class SearchSizes:
    """Partition sizes for a search. They never affect the result of an exact search."""

    region_rows: int = 8_192
    cell_rows: int = 256
    block_rows: int = 50_000
    """Approximate limit on the corpus rows a task holds, and separately on its queries."""
    wave_rows: int = 8_000_000
    """Approximate corpus rows per wave, a batch of regions whose queries are shuffled together."""
    wave_copies: int = 8_000_000
    """Maximum replicated query and corpus rows per wave, unless a single region needs more."""

    @classmethod
    def for_exact_search(cls, corpus_rows: int) -> SearchSizes:
        """Use few regions, as large as a task can hold, since queries are replicated to most."""
        region_rows = min(
            max(corpus_rows // _EXACT_REGIONS, cls.region_rows), _LARGEST_REGION
        )
        cell_rows = min(max(region_rows // 64, cls.cell_rows), _LARGEST_CELL)
        return cls(region_rows, cell_rows, max(3 * region_rows // 2, cls.block_rows))


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    key: str,
    k: int = NEIGHBOURS,
    recall: float | None = None,
    sizes: SearchSizes | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest rows as ``key, neighbour_rank, neighbour_id, distance``.

    The bigint ``key`` identifies a query and ``txn_id`` a corpus row; ties go to the lower id.
    If ``recall`` is set, about that fraction of the true neighbours is found. Distances are exact.
    """
    row_count = corpus.count()
    sizes = sizes or (
        SearchSizes.for_exact_search(row_count) if recall is None else SearchSizes()
    )
    with _PartitionedCorpus.divided(corpus, row_count, k, sizes) as index:
        matches = index.search(
            queries.selectExpr(f"{key} AS query_id", "features"), recall
        )
    return matches.selectExpr(
        f"query_id AS {key}", "neighbour_rank", "neighbour_id", "distance"
    )


def nearest_neighbours_excluding_self(
    rows: DataFrame, k: int = NEIGHBOURS, recall: float | None = None
) -> DataFrame:
    """Return each row's ``k`` nearest other rows. Duplicates with other ids match at distance 0."""
    # Every row matches itself, which must not count towards the recall.
    adjusted_recall = None if recall is None else (k * recall + 1) / (k + 1)
    matches = nearest_neighbours(rows, rows, ID, k + 1, adjusted_recall)
    non_self_matches = matches.where(F.col("neighbour_id") != F.col(ID))
    return top_n_per_group(
        non_self_matches, [ID], ["neighbour_rank"], k, "neighbour_rank"
    )


@dataclass(frozen=True)
class _PartitionedCorpus:
    """A corpus as ``neighbour_id, features, region``, with each region's centroid and row count."""

    members: DataFrame
    centres: Broadcast
    counts: dict[int, int]
    k: int
    sizes: SearchSizes

    @classmethod
    @contextmanager
    def divided(
        cls, corpus: DataFrame, row_count: int, k: int, sizes: SearchSizes
    ) -> Iterator[_PartitionedCorpus]:
        """Yield the corpus with regions assigned, materialized until the context exits."""
        df = corpus.selectExpr(f"{ID} AS neighbour_id", "features")
        num_regions = min(math.ceil(row_count / sizes.region_rows), _MAX_REGIONS)
        centroids = corpus.sparkSession.sparkContext.broadcast(
            _fit_centroids(df, num_regions)
        )
        # Only the k lowest ids among duplicate vectors can be selected, so drop the rest to avoid
        # skewed cells. A 128-bit hash sorts much faster than the feature array.
        hash_keys = [F.xxhash64("features"), F.xxhash64(F.lit(1), "features")]
        capped_df = top_n_per_group(df, hash_keys, ["neighbour_id"], k, "copy").drop(
            "copy"
        )
        with materialized(
            capped_df.withColumn("region", _nearest_region(centroids))
        ) as members:
            yield cls(members, centroids, _count_by_region(members), k, sizes)

    def search(self, queries: DataFrame, recall: float | None) -> DataFrame:
        """Return the ranked neighbours of each ``query_id, features`` row."""
        with materialized(
            queries.withColumn("region", _nearest_region(self.centres))
        ) as assigned:
            reach = 1.0 if recall is None else self._reach_for(assigned, recall)
            unbounded = assigned.withColumn("radius", F.lit(math.inf))
            matches = self._match(unbounded, _count_by_region(assigned), reach)
            home_matches = materialize_and_release(self._best(matches))
            if len(self.centres.value) == 1:
                return home_matches

            kth_neighbours = home_matches.where(F.col("neighbour_rank") == self.k)
            radii = kth_neighbours.selectExpr("query_id", "distance AS radius")
            bounded = assigned.join(radii, "query_id", "left").fillna(
                math.inf, "radius"
            )
            other_regions = _candidate_regions(self.centres, reach)
            with materialized(bounded.withColumn("region", other_regions)) as routed:
                probes = routed.withColumn("region", F.explode("region"))
                other_matches = self._match_in_waves(probes, reach)
        return self._best(
            home_matches.drop("neighbour_rank").unionByName(other_matches)
        )

    def _match_in_waves(self, probes: DataFrame, reach: float) -> DataFrame:
        """Search one wave of regions at a time, releasing replicated queries between waves."""
        spark = probes.sparkSession
        folder = resolve_run_folder(spark, "neighbours")
        for wave_index, wave in enumerate(self._waves(_count_by_region(probes))):
            write_and_release(
                self._match(probes, wave, reach), f"{folder}/{wave_index}"
            )
        return spark.read.schema(_MATCH_SCHEMA).parquet(f"{folder}/*")

    def _waves(self, probe_counts: dict[int, int]) -> list[dict[int, int]]:
        """Bin-pack the per-region probe counts into waves balanced by replicated row count."""
        shuffle_rows = {
            region: shards * probe_counts[region] + lanes * self.counts[region]
            for region, shards, lanes in self._blocks(probe_counts)
        }
        max_load = self.sizes.wave_copies
        min_waves = max(
            sum(self.counts.values()) / self.sizes.wave_rows,
            sum(shuffle_rows.values()) / max_load,
        )
        waves = [{} for _ in range(math.ceil(min_waves))]
        loads = [0] * math.ceil(min_waves)
        for region in sorted(shuffle_rows, key=shuffle_rows.get, reverse=True):
            if min(loads) and min(loads) + shuffle_rows[region] > max_load:
                waves.append({})
                loads.append(0)
            least_loaded = loads.index(min(loads))
            waves[least_loaded][region] = probe_counts[region]
            loads[least_loaded] += shuffle_rows[region]
        return [wave for wave in waves if wave] or [{}]

    def _match(
        self, probes: DataFrame, probe_counts: dict[int, int], reach: float
    ) -> DataFrame:
        """Find the nearest corpus rows within ``radius`` for each probe (query-region pair).

        ``probe_counts`` maps each region to search to its number of probes.
        """
        k = self.k
        cell_rows = self.sizes.cell_rows
        group_by_block = self._blocking(probe_counts)

        def match_block(queries: pa.Table, members: pa.Table) -> pa.Table:
            members = members.sort_by("neighbour_id")
            matches = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            if queries.num_rows and members.num_rows:
                points = to_matrix(queries["point"])
                corpus_points = to_matrix(members["features"])
                radii = queries["radius"].to_numpy()
                matches = distances.search_cells(
                    points, radii, corpus_points, k, cell_rows, reach
                )
            return _build_match_table(queries, members, *matches)

        return (
            group_by_block(
                probes.withColumnRenamed("features", "point"),
                "query_id",
                "lane",
                "shard",
            )
            .cogroup(group_by_block(self.members, "neighbour_id", "shard", "lane"))
            .applyInArrow(match_block, _MATCH_SCHEMA)
        )

    def _blocking(self, probe_counts: dict[int, int]) -> Callable[..., GroupedData]:
        """Return a function that groups corpus rows or probes into blocks.

        Skewed regions are salted on both sides: corpus rows into shards and probes into lanes.
        Each shard is paired with every lane of its region, so task size stays bounded under skew.
        """
        blocks, num_tasks = [], 0
        for region, shards, lanes in self._blocks(probe_counts):
            blocks.append((region, shards, lanes, num_tasks))
            num_tasks += shards * lanes
        spark = self.members.sparkSession
        schema = "region int, shards int, lanes int, first int"
        layout = F.broadcast(create_local_df(spark, blocks, schema))
        # Blocks are assigned to tasks round-robin; only small blocks have to share a task.
        row_count = sum(self.counts[region] * lanes for region, _, lanes, _ in blocks)
        num_tasks = max(
            min(
                num_tasks,
                max(
                    2 * shuffle_parallelism(spark),
                    4 * row_count // self.sizes.block_rows,
                ),
            ),
            1,
        )

        def group_by_block(
            df: DataFrame, key: str, salt_col: str, replica_col: str
        ) -> GroupedData:
            salted_df = df.join(layout, "region").selectExpr(
                *df.columns,
                *("first", "lanes"),
                f"int(pmod(xxhash64({key}), {salt_col}s)) AS {salt_col}",
                f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
            )
            blocks_df = salted_df.selectExpr(
                *df.columns, "first + shard * lanes + lane AS block"
            )
            return blocks_df.repartitionById(num_tasks, "block").groupBy("block")

        return group_by_block

    def _blocks(self, probe_counts: dict[int, int]) -> list[tuple[int, int, int]]:
        """Return ``(region, shards, lanes)`` for each probed region, by descending block cost."""
        max_rows, block_costs = self.sizes.block_rows, {}
        for region in self.counts.keys() & probe_counts.keys():
            member_count = self.counts[region]
            probe_count = probe_counts[region]
            shards = math.ceil(member_count / max_rows)
            lanes = math.ceil(probe_count / max_rows)
            block_costs[region, shards, lanes] = (
                member_count / shards * probe_count / lanes
            )
        return sorted(block_costs, key=block_costs.get, reverse=True)

    def _reach_for(self, queries: DataFrame, recall: float) -> float:
        """Estimate from pilot queries the fraction of the final radius that achieves ``recall``.

        Finding their true neighbours takes one pass over the corpus. A radius only shrinks
        towards its final value, so a search probes at least the cells this estimate assumes.
        """
        pilots = sample_rows(
            queries, _PILOT_QUERIES, DEFAULT_SEED, "pilots", "query_id"
        ).toArrow()
        if not pilots.num_rows or not self.counts:
            return 1.0
        points = to_matrix(pilots["features"])
        k = self.k
        cell_rows = self.sizes.cell_rows

        def match_pilots(members: pa.Table) -> pa.Table:
            members = members.sort_by("neighbour_id")
            corpus_points = to_matrix(members["features"])
            radii = np.full(len(points), np.inf)
            pilot_idx, member_idx, distance = distances.closest_pairs(
                points, radii, corpus_points, k
            )
            centroids, cells = distances.build_cells(corpus_points, cell_rows)
            home_cells = distances.squared_distances(points, centroids).argmin(axis=1)
            border_dists = distances.border_distances(points, centroids, home_cells)[
                pilot_idx, cells[member_idx]
            ]
            pairs = _build_match_table(pilots, members, pilot_idx, member_idx, distance)
            pairs = pairs.append_column("region", members["region"].take(member_idx))
            return pairs.append_column("border", [border_dists])

        group_by_block = self._blocking(dict.fromkeys(self.counts, 1))
        matches = group_by_block(
            self.members, "neighbour_id", "shard", "lane"
        ).applyInArrow(
            match_pilots,
            "query_id bigint, neighbour_id bigint, distance double, region int, border double",
        )
        radius = F.max("distance").over(Window.partitionBy("query_id"))
        ground_truth = self._best(matches).withColumn("radius", radius).toArrow()
        border_dists, radii = (
            ground_truth["border"].to_numpy(),
            ground_truth["radius"].to_numpy(),
        )
        if len(self.centres.value) > 1:
            pilot_idx = pc.index_in(
                ground_truth["query_id"], pilots["query_id"]
            ).to_numpy()
            home_regions = pilots["region"].to_numpy()
            region_dists = distances.border_distances(
                points, self.centres.value, home_regions
            )
            border_dists = np.maximum(
                border_dists, region_dists[pilot_idx, ground_truth["region"].to_numpy()]
            )
        required_reach = np.divide(
            border_dists, radii, out=np.zeros(len(radii)), where=border_dists > 0
        )
        return float(np.quantile(required_reach, recall, method="higher")) * (1 + 1e-9)

    def _best(self, matches: DataFrame) -> DataFrame:
        order_by = ["distance", "neighbour_id"]
        return top_n_per_group(
            matches, ["query_id"], order_by, self.k, "neighbour_rank"
        )


def _count_by_region(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy("region").count().collect())


def _build_match_table(
    queries: pa.Table,
    members: pa.Table,
    query_idx: np.ndarray,
    member_idx: np.ndarray,
    distance: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "query_id": queries["query_id"].take(query_idx),
            "neighbour_id": members["neighbour_id"].take(member_idx),
            "distance": distance,
        }
    )


def _fit_centroids(rows: DataFrame, num_regions: int) -> np.ndarray:
    """Fit k-means centroids on a sample. They only drive partitioning, so a rough fit is enough."""
    if num_regions <= 1:
        return np.zeros((1, 0))
    sample = (
        sample_rows(
            rows,
            _SAMPLE_ROWS_PER_REGION * num_regions,
            DEFAULT_SEED,
            "centres",
            "neighbour_id",
        )
        .repartition(math.ceil(num_regions / 100), "neighbour_id")
        .sortWithinPartitions("neighbour_id")
        .select(array_to_vector(F.col("features")).alias("features"))
    )
    kmeans = KMeans(k=num_regions, initMode="random", maxIter=4, seed=DEFAULT_SEED)
    return np.unique(
        kmeans.fit(materialize_and_release(sample)).clusterCenters(), axis=0
    )


def _nearest_region(centroids: Broadcast) -> Column:
    """Return the index of each row's nearest centroid."""

    def find_nearest(points: np.ndarray) -> pa.Array:
        squared_dists = distances.squared_distances(points, centroids.value)
        return pa.array(squared_dists.argmin(axis=1), pa.int32())

    return (
        _apply_centroid_kernel(centroids, find_nearest, "int")
        if len(centroids.value) > 1
        else F.lit(0)
    )


def _candidate_regions(centroids: Broadcast, reach: float) -> Column:
    """Return the regions within a query's ``radius`` scaled by ``reach``, excluding its own."""

    def find_regions(
        points: np.ndarray, home_regions: np.ndarray, radii: np.ndarray
    ) -> pa.Array:
        limits = distances.scale_radii(radii, reach)
        mask = (
            distances.border_distances(points, centroids.value, home_regions)
            <= limits[:, None]
        )
        mask[np.arange(len(points)), home_regions] = False
        return true_indices(mask)

    return _apply_centroid_kernel(
        centroids, find_regions, "array<int>", "region", "radius"
    )


def _apply_centroid_kernel(
    centroids: Broadcast,
    kernel: Callable[..., pa.Array],
    result_type: str,
    *extra_cols: str,
) -> Column:
    """Apply a kernel in batches to bound the size of the row-to-centroid distance matrix."""
    batch_size = max(2**20 // len(centroids.value), 1)

    def apply_in_batches(*arrays: np.ndarray) -> pa.Array:
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(arrays[0]), batch_size)
        )
        return pa.concat_arrays(
            [kernel(*[array[batch] for array in arrays]) for batch in batches]
        )

    return map_features(apply_in_batches, result_type, *extra_cols)
