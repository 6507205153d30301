"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If 64 bits are split into ``b`` blocks, two fingerprints within Hamming distance ``d`` agree on at
least ``b - d`` whole blocks. Joining on every such combination of blocks therefore finds every
matching pair, and a distance check removes false positives (Manku, Jain and Das Sarma, 2007).

Near duplicates of one text create hot buckets. Most are connected first by a sorted-neighbourhood
pass, so the members of a bucket's largest component need no pairwise comparison with each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import materialize, spread
from txnrisk.llm.components import component_roots, spanning_edges
from txnrisk.llm.documents import (
    Batches,
    document_id,
    to_keyed_rows,
    map_batches,
    row_key,
    clean_text,
)
from txnrisk.llm.ragged import flatten_lists, chunk_by_size, concat_ranges
from txnrisk.operators.joins import lookup_join
from txnrisk.session import shuffle_parallelism

_BITS = 64
_HASHES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 19
# Longer keys need many more block combinations, so a few collisions per key are tolerated.
_EXPECTED_BUCKET_SIZE = 16
_SORTED_NEIGHBOURS = 256
_EDGES_SCHEMA = "node long, parent long"

_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate matching parameters. ``tile_size`` affects only how work is partitioned."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    tile_size: int = 512

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tile_size < 1
            or not 0 <= self.max_distance < _BITS // 2
        ):
            raise ValueError(f"Settings out of range: {self}")


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's ``fingerprint`` (a signed 64-bit integer) and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. The
    component id is the minimum ``doc_id`` in the connected component, or null if all are null.
    Words are split on ASCII whitespace and only A to Z are lowercased. A text shorter than a
    shingle counts as one shingle. A text with no words has fingerprint 0 and is matched as usual.
    """
    members = _assign_groups(documents, settings)
    component_ids = materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return lookup_join(members, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the lowest id, with all columns.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    canonical_keys = (
        _assign_groups(documents, settings)
        .groupBy("root")
        .agg(F.min(sort_key).key.alias("key"))
    )
    canonical_rows = to_keyed_rows(documents, row_key()).join(
        canonical_keys.hint("merge"), "key", "left_semi"
    )
    return canonical_rows.dropDuplicates(["key"]).select("row.*")


def fingerprint_roots(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Map each ``fingerprint`` (``node``) to the minimum in its connected component (``root``).

    Fingerprints that are their own root are omitted.
    """
    known_roots, tiles = candidate_tiles(df, settings)
    edges = tiles.mapInArrow(partial(_tile_edges, settings.max_distance), _EDGES_SCHEMA)
    return component_roots(edges.union(known_roots))


def candidate_tiles(
    df: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the roots already found in hot buckets, and tiles covering all remaining edges.

    A tile is two lists of fingerprints, ``ours`` and ``theirs``, to be compared pairwise.
    """
    # Each fingerprint explodes into many rows, so Spark must not coalesce them into a few tasks.
    n_partitions = shuffle_parallelism(df.sparkSession)
    fingerprints = (
        df.select("fingerprint")
        .distinct()
        .repartition(n_partitions, F.xxhash64("fingerprint"))
    )
    fingerprints = materialize(fingerprints)
    masks = block_masks(fingerprints.count(), settings.max_distance)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucket = F.explode(F.array(*bucket_keys))

    entries = fingerprints.withColumn("bucket", bucket)
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("n_members"))
    hot_buckets = materialize(
        bucket_sizes.where(F.col("n_members") > settings.tile_size)
    )
    known_roots = _connect_neighbours(
        lookup_join(entries, hot_buckets, "bucket"), settings.max_distance
    )
    rooted_entries = _with_roots(fingerprints, known_roots).withColumn("bucket", bucket)
    return known_roots, _build_tiles(
        rooted_entries,
        _plan_bucket_splits(rooted_entries, hot_buckets, settings.tile_size),
    )


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any pair within ``max_distance`` agrees on at least one.

    Larger inputs use more blocks and therefore longer keys, which keeps random collisions rare.
    """
    n_blocks = max_distance + 1
    while n_fingerprints > _EXPECTED_BUCKET_SIZE * 2 ** (
        _BITS * (1 - max_distance / n_blocks)
    ):
        n_blocks += 1
    bits = [*(1 << position for position in range(_BITS - 1)), -(1 << (_BITS - 1))]
    blocks = [sum(bits[start::n_blocks]) for start in range(n_blocks)]
    return [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]


def _assign_groups(documents: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's id, key and fingerprint, and the ``root`` fingerprint of its group."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, settings) for text in texts.to_pylist()], pa.int64()
        )

    fingerprint = map_batches(
        lambda: compute_fingerprints, "long", clean_text().cast("binary")
    )
    df = spread(documents.select(document_id(), "text"))
    df = materialize(df.select("doc_id", row_key(), fingerprint.alias("fingerprint")))
    return _with_roots(df, fingerprint_roots(df, settings))


def _fingerprint(text: bytes, settings: SimHashSettings) -> int:
    words = text.lower().split()
    shingle_size = min(settings.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)), ">u8"
    )
    bit_counts = np.zeros(_BITS, np.uint32)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.toDF("fingerprint", "root"), "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _connect_neighbours(hot_entries: DataFrame, max_distance: int) -> DataFrame:
    """Find initial components by comparing each entry with a fixed number of sorted neighbours.

    The sort key is bit-rotated per bucket, so a fingerprint has different neighbours in each.
    """
    shift = "int(bucket & 63)"
    rotated = F.expr(
        f"shiftleft(fingerprint, {shift}) | shiftrightunsigned(fingerprint, -{shift})"
    )
    ordered = hot_entries.repartitionByRange(
        shuffle_parallelism(hot_entries.sparkSession), "bucket", rotated
    )
    ordered = ordered.sortWithinPartitions("bucket", rotated).select("fingerprint")
    return component_roots(
        ordered.mapInArrow(partial(_neighbour_edges, max_distance), _EDGES_SCHEMA)
    )


def _plan_bucket_splits(
    entries: DataFrame, hot_buckets: DataFrame, tile_size: int
) -> DataFrame:
    """Plan how to split each hot bucket into ``n_parts`` of about ``tile_size`` fingerprints.

    ``main_root`` identifies its largest component. Other members fill the first ``n_open`` parts.
    """
    n_open = F.ceil((F.col("n_members") - F.col("main.count")) / tile_size)
    return materialize(
        lookup_join(entries, hot_buckets, "bucket")
        .groupBy("bucket", "n_members", "root")
        .count()
        .groupBy("bucket", "n_members")
        .agg(F.max(F.struct("count", "root")).alias("main"))
        .select(
            "bucket",
            F.col("main.root").alias("main_root"),
            n_open.alias("n_open"),
            (n_open + F.ceil(F.col("main.count") / tile_size)).alias("n_parts"),
        )
    )


def _build_tiles(entries: DataFrame, split_plans: DataFrame) -> DataFrame:
    """Pair a bucket's first ``n_open`` parts with themselves and later parts, one key per pair."""
    n_open = F.col("n_open")
    salt = F.xxhash64("fingerprint")
    main_part = n_open + F.pmod(salt, F.col("n_parts") - n_open)
    part = F.when(F.col("root") == F.col("main_root"), main_part).otherwise(
        F.pmod(salt, n_open)
    )
    parts = (
        lookup_join(entries, split_plans, "bucket", "left")
        .fillna({"n_open": 1, "n_parts": 1})
        .where(n_open > 0)
        .groupBy("bucket", "n_open", "n_parts", part.alias("part"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where((F.size("members") > 1) | (F.col("n_parts") > 1))
    )
    right_part = F.explode(
        F.when(F.col("part") < n_open, F.sequence("part", F.col("n_parts") - 1))
    )
    left_part = F.explode(F.sequence(F.lit(0), F.least("part", n_open - 1)))
    left = parts.select("bucket", "part", right_part, "members").toDF(
        "bucket", "i", "j", "ours"
    )
    right = parts.select("bucket", left_part, "part", "members").toDF(
        "bucket", "i", "j", "theirs"
    )
    return left.join(right.hint("merge"), ["bucket", "i", "j"]).select("ours", "theirs")


def _neighbour_edges(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        values, lags = batch["fingerprint"].to_numpy(), range(1, _SORTED_NEIGHBOURS + 1)
        yield _verify_candidates(
            ((values[:-lag], values[lag:]) for lag in lags), max_distance
        )


def _tile_edges(max_distance: int, batches: Batches) -> Batches:
    for tiles in batches:
        yield _verify_candidates(_tile_pairs(tiles), max_distance)


def _tile_pairs(tiles: pa.RecordBatch) -> _Pairs:
    left_offsets, left = flatten_lists(tiles["ours"])
    right_offsets, right = flatten_lists(tiles["theirs"])
    right_starts = np.repeat(right_offsets[:-1], np.diff(left_offsets))
    n_pairs = np.repeat(np.diff(right_offsets), np.diff(left_offsets))
    for chunk in chunk_by_size(n_pairs, _PAIRS_PER_BATCH):
        right_idx = concat_ranges(right_starts[chunk], n_pairs[chunk])
        yield np.repeat(left[chunk], n_pairs[chunk]), right[right_idx]


def _verify_candidates(candidates: _Pairs, max_distance: int) -> pa.RecordBatch:
    """Filter candidate pairs by Hamming distance and reduce the matches to a spanning forest."""
    edges = []
    for left, right in candidates:
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        edges.append((left[is_match], right[is_match]))
        if sum(len(sources) for sources, _ in edges[1:]) > _PAIRS_PER_BATCH:
            edges = [spanning_edges(*np.hstack(edges))]
    return pa.record_batch(list(spanning_edges(*np.hstack(edges))), ["node", "parent"])
