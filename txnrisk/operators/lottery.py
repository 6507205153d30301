"""Exact-size random splits and samples, determined only by row ids and a seed.

Each row gets a random key derived from its unique bigint id. Splitting rows into given sizes then
reduces to finding the key cutoffs between splits. Cutoffs are found from bucket counts, so the
rows themselves are never shuffled or sorted.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.draws import random_int64, random_fraction
from txnrisk.schema import ID
from txnrisk.session import shuffle_parallelism

# Leading bits of the random key resolved by the first counting pass and by each later pass.
_INITIAL_BUCKET_BITS = 8
_REFINEMENT_BITS = 16

PartSizes = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]


@dataclass
class _CutoffSearch:
    """State of the search for the key cutoff with a target number of a stratum's rows below it."""

    stratum: int
    wanted: int
    number: int = -(2**63)

    def advance(self, bucket_counts: Mapping[int, int], shift: int) -> None:
        """Advance the cutoff past each bucket that fits entirely within the remaining count."""
        for bucket, count in sorted(bucket_counts.items()):
            if self.wanted == 0 or bucket << shift < self.number:
                continue
            if count > self.wanted:
                self.number = bucket << shift
                return
            self.wanted -= count
            self.number = (bucket + 1) << shift


def deal(
    df: DataFrame, stratum: Column, get_split_sizes: PartSizes, seed: int, purpose: str
) -> Column:
    """Return a column with each row's zero-based index in a stratified random split.

    ``get_split_sizes`` takes the row counts of a small number of strata and returns, for each, the
    sizes of all splits but the last. Each pass collects at most 65,536 counts per cutoff, and three
    or four passes over the id and stratum columns are enough for a trillion rows.
    """
    random_key = random_int64(seed, purpose, ID)
    keys_df = df.select(stratum.alias("stratum"), random_key.alias("number"))
    shift = 64 - _INITIAL_BUCKET_BITS
    counts = _count_buckets(keys_df, shift)
    totals = {name: sum(buckets.values()) for name, buckets in counts.items()}
    sizes = get_split_sizes(totals) if totals else {}
    cutoffs = [
        _CutoffSearch(name, rank) for name in totals for rank in accumulate(sizes[name])
    ]

    while True:
        for cutoff in cutoffs:
            cutoff.advance(counts[cutoff.stratum], shift)
        unresolved_filters = [
            (F.col("stratum") == cutoff.stratum)
            & (F.shiftright("number", shift) == cutoff.number >> shift)
            for cutoff in cutoffs
            if cutoff.wanted
        ]
        if not unresolved_filters:
            break
        if shift == 0:
            raise ValueError(f"Rows can be dealt exactly only if {ID} is unique")
        shift = max(shift - _REFINEMENT_BITS, 0)
        counts = _count_buckets(keys_df.where(reduce(or_, unresolved_filters)), shift)

    cutoff_flags = [
        ((stratum == cutoff.stratum) & (random_key >= cutoff.number)).cast("int")
        for cutoff in cutoffs
        if cutoff.number < 2**63
    ]
    return sum(cutoff_flags, F.lit(0))


def sample_rows(
    df: DataFrame, size: int, seed: int, purpose: str, key: str = ID
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Only rows with a low random key are sorted. The filter oversamples enough that the probability
    of getting fewer than ``size`` candidates is below one in 10**40.
    """
    random_key = random_fraction(seed, purpose, key)
    candidates_df = df.where(random_key < (2 * size + 200) / max(df.count(), 1))
    return candidates_df.orderBy(random_key, key).limit(size)


def number_rows(df: DataFrame, stratum: str, output_col: str) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row index within each of a few strata.

    Rows are ordered by hashed id. Each hash range is numbered independently, then offset by the
    row count of the preceding ranges. There are at most 65,536 ranges per stratum.
    """
    range_bits = min((4 * shuffle_parallelism(df.sparkSession)).bit_length(), 16)
    id_hash = F.xxhash64(ID)
    bucketed_df = df.withColumn("_range_no", F.shiftright(id_hash, 64 - range_bits))
    running_count = F.sum("count").over(
        Window.partitionBy(stratum).orderBy("_range_no")
    )
    offsets_df = (
        bucketed_df.groupBy(stratum, "_range_no")
        .count()
        .select(stratum, "_range_no", (running_count - F.col("count")).alias("_offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("_range_no", stratum).orderBy(id_hash)
    )
    return bucketed_df.join(F.broadcast(offsets_df), [stratum, "_range_no"]).select(
        *df.columns, (F.col("_offset") + row_number - 1).alias(output_col)
    )


def _count_buckets(keys_df: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    counts = defaultdict(dict)
    counts_df = keys_df.groupBy("stratum", F.shiftright("number", shift)).count()
    for stratum, bucket, count in counts_df.collect():
        counts[stratum][bucket] = count
    return counts
