"""Benchmark decontamination using n-gram matching that tolerates word substitutions.

A *spaced seed* hashes the words at a mask's 1 positions and skips its 0 positions, so substitutions
there do not affect it (Burkhardt and Kärkkäinen, "Better Filtering with Gapped q-Grams",
2003). Documents are joined to benchmark items on seed, and each hit is verified by comparing the
surrounding words. Words are compared by 64-bit hash, ignoring case and punctuation.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import materialize, spread
from txnrisk.functions.arrays import to_list_array
from txnrisk.llm.documents import (
    Batches,
    document_id,
    map_batches,
    map_tasks,
    row_key,
    clean_text,
    anti_join_by_key,
)
from txnrisk.llm.ragged import merge_spans
from txnrisk.llm.words import Words, hash_terms
from txnrisk.operators.joins import lookup_join

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HITS_PER_BATCH = 1 << 15
_MAX_BROADCAST_SEEDS = 100_000
# The seed filter uses 1,024 bits per benchmark seed, up to 32 MiB. Overfilling only adds false positives.
_SCREEN_BITS_PER_SEED = 1024
_MOST_SCREEN_ADDRESS_BITS = 28
# Documents and benchmark items use different padding, so out-of-bounds positions never match.
_DOCUMENT_FILLER, _BENCHMARK_FILLER = 0, 1
_PASSAGES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_SCHEMA = "passages array<struct<start: long, end: long>>, rest string"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    The masks must produce a seed hit for every such overlap, or ``ValueError`` is raised.

    An item shorter than the window is matched in full, with the allowed substitutions scaled to its
    length and rounded down. It needs at least ``min_item_words`` words, since shorter sequences
    occur in unrelated texts by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1011111", "1110001101")
    min_item_words: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "A window has at most 32 words, and more than its substitutions"
            )
        if any(mask.strip("01") or mask != mask.strip("0") for mask in self.masks):
            raise ValueError(
                "A mask consists of zeros and ones, with a one at each end"
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            substitution_bits = sum(1 << pos for pos in positions)
            if all(mask_bits & substitution_bits for mask_bits in shifted_masks):
                raise ValueError(f"The masks miss some overlaps of {self.window} words")

    @property
    def words_before(self) -> int:
        """Maximum number of words that can precede a seed within its window."""
        return max(
            size - len(mask) for size in self.sizes for mask in self.masks_for(size)
        )

    @property
    def sizes(self) -> range:
        """Supported overlap lengths, from the shortest eligible item to the full window."""
        min_size = min(self.min_item_words, self.window - self.substitutions)
        return range(max(min_size, 1), self.window + 1)

    def substitutions_for(self, size: int) -> int:
        """Return the number of substitutions allowed in an overlap of ``size`` words."""
        return size * self.substitutions // self.window

    def masks_for(self, size: int) -> set[str]:
        """Return masks that guarantee a seed hit for every overlap of ``size`` words."""
        if size == self.window:
            return set(self.masks)
        # Pigeonhole principle: k substitutions leave at least two of k + 2 blocks intact.
        n_blocks = self.substitutions_for(size) + 2
        blocks = [pos * n_blocks // size for pos in range(size)]
        return {
            "".join("1" if block in intact_blocks else "0" for block in blocks).strip(
                "0"
            )
            for intact_blocks in combinations(range(n_blocks), 2)
        }


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Flag documents that overlap the ``text`` of any item in ``benchmark``.

    Returns ``doc_id``, ``contaminated``, ``n_overlap_words`` (the number of document words matched
    in any overlap) and the smallest overlapping ``item_id``, or null. A position past the end of
    either text counts as a substitution. Items shorter than the window are matched in full, down to
    the rule's minimum length, and null texts never match. The output has one row per input row.
    Duplicate items count once, and other columns are ignored.
    """
    overlaps = materialize(_aggregate_overlaps(documents, benchmark, rule))
    return lookup_join(
        documents.select(document_id(), row_key()), overlaps, "key", "left"
    ).select(
        "doc_id",
        F.col("n_overlap_words").isNotNull().alias("contaminated"),
        F.zeroifnull("n_overlap_words").alias("n_overlap_words"),
        "item_id",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return anti_join_by_key(
        documents, row_key(), _aggregate_overlaps(documents, benchmark, rule)
    )


def remove_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Remove benchmark passages from texts, for when dropping whole documents loses too much data.

    Returns ``doc_id``, the removed ``passages`` as code point offsets (end exclusive) and the
    ``kept`` text. A passage spans its first to last matching word, including substituted words.
    Passages are detected in the input only; the remaining text is not rechecked. Texts with no
    overlap are unchanged, and null texts stay null. The output has one row per input row, and other
    columns are ignored.
    """
    matching_words = _find_matching_words(documents, benchmark, rule)
    matches = materialize(
        matching_words.groupBy("key").agg(F.collect_set("word_no").alias("word_nos"))
    )
    # Limit the broadcast by data size, expressed in 32-byte rows, rather than by document count.
    equivalent_rows = matches.agg(F.sum(F.size("word_nos") / 4 + 2)).first()[0] or 0
    texts = spread(documents.select(document_id(), row_key(), "text"))
    joined = lookup_join(
        texts, matches, "key", "left", lookup_rows=int(equivalent_rows)
    )
    text = F.when(F.col("word_nos").isNotNull(), clean_text()).alias("text")
    removal = map_batches(
        lambda: partial(_remove_passages_batch, rule),
        _REMOVAL_SCHEMA,
        F.struct(text, "word_nos"),
    )
    return joined.withColumn("cut", removal).select(
        "doc_id", "cut.passages", F.coalesce("cut.rest", "text").alias("kept")
    )


def _remove_passages_batch(rule: OverlapRule, rows: pa.StructArray) -> pa.StructArray:
    results = [
        _remove_passages(rule, **row) if row["word_nos"] else ([], None)
        for row in rows.to_pylist()
    ]
    return pa.array(
        results, pa.struct({"passages": _PASSAGES_TYPE, "rest": pa.string()})
    )


def _remove_passages(
    rule: OverlapRule, text: str, word_nos: list[int]
) -> tuple[list[tuple[int, int]], str]:
    words = Words.of([text])
    merge_distance = rule.substitutions + 1
    span_starts, span_ends = merge_spans(
        np.array(word_nos), np.array(word_nos) + merge_distance
    )
    starts = words.starts[span_starts].tolist()
    ends = (words.starts + words.lengths)[span_ends - merge_distance].tolist()
    gaps = map(slice, [0, *ends], [*starts, len(text)])
    return list(zip(starts, ends)), "".join(text[gap] for gap in gaps)


def _aggregate_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Aggregate matching words into one row per contaminated document ``key``."""
    n_words = F.count_distinct("word_no").alias("n_overlap_words")
    matching_words = _find_matching_words(documents, benchmark, rule)
    return matching_words.groupBy("key").agg(n_words, F.min("item_id").alias("item_id"))


def _find_matching_words(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return ``key``, ``word_no`` and ``item_id`` for each word in an overlap, once per seed hit."""
    seed_schema = "seed long, position long, context array<long>"
    items = benchmark.select(
        F.col("item_id").cast("long").alias("key"), clean_text().alias("text")
    )
    generate_item_seeds = partial(
        _generate_seeds, rule, list(rule.sizes), _BENCHMARK_FILLER, None
    )
    # A seed's context covers a short item entirely, and at least one full window of a longer item.
    n_words = F.size(F.array_remove("item_context", _BENCHMARK_FILLER))
    # Deduplicate passages shared by several items so they join to each document only once.
    item_seeds = materialize(
        map_tasks(items, generate_item_seeds, f"key long, {seed_schema}")
        .groupBy("seed", F.col("context").alias("item_context"))
        .agg(F.min("key").alias("item_id"))
        .withColumn("size", F.least(n_words, F.lit(rule.window)))
    )
    seed_counts_by_size = dict(item_seeds.groupBy("size").count().collect())
    sizes = list(seed_counts_by_size)
    n_seeds = sum(seed_counts_by_size.values())
    seed_filter = documents.sparkSession.sparkContext.broadcast(
        _build_seed_filter(item_seeds, n_seeds)
    )
    texts = spread(documents.select(row_key(), clean_text().alias("text")))
    hits = map_tasks(
        texts,
        lambda batches: _generate_seeds(
            rule, sizes, _DOCUMENT_FILLER, seed_filter.value, batches
        ),
        f"key string, {seed_schema}",
    )
    joined = lookup_join(
        materialize(hits),
        item_seeds,
        "seed",
        broadcast_rows=_MAX_BROADCAST_SEEDS,
        lookup_rows=n_seeds,
    )
    width = rule.words_before + rule.window
    match_exprs = [
        f"if(context[{i}] = item_context[{i}], {1 << i}L, 0L)" for i in range(width)
    ]
    min_matches = F.lit(
        [size - rule.substitutions_for(size) for size in range(rule.window + 1)]
    )
    return (
        joined.withColumn("agreeing", F.expr(" | ".join(match_exprs)))
        .withColumn("needed", F.get(min_matches, "size"))
        .groupBy("key", "position")
        .agg(
            F.bit_or(_overlap_mask(rule)).alias("places"),
            F.min(F.when(_overlap_mask(rule) != 0, F.col("item_id"))).alias("item_id"),
        )
        .where("places != 0")
        .withColumn("place", F.explode(F.lit(list(range(width)))))
        .where(F.bit_get("places", "place") == 1)
        .selectExpr(
            "key", f"position + place - {rule.words_before} AS word_no", "item_id"
        )
    )


def _overlap_mask(rule: OverlapRule) -> Column:
    """Return the bits of ``agreeing`` that fall in a window with at least ``needed`` bits set."""
    windows = [
        f"agreeing & {(2**rule.window - 1) << i}L" for i in range(rule.words_before + 1)
    ]
    return F.expr(
        " | ".join(f"if(bit_count({bits}) >= needed, {bits}, 0L)" for bits in windows)
    )


def _build_seed_filter(item_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a size-capped bitmap that filters out nearly all corpus seeds before the join."""
    target_bits = (n_seeds + 1) * _SCREEN_BITS_PER_SEED
    address_bits = min(target_bits.bit_length(), _MOST_SCREEN_ADDRESS_BITS)
    cells = (
        item_seeds.select(
            F.shiftrightunsigned("seed", 64 - address_bits).alias("address")
        )
        .groupBy(F.shiftright("address", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(address & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (address_bits - 6), np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _might_contain(screen: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    address_bits = (64 * len(screen) - 1).bit_length()
    addresses = (seeds >> np.uint64(64 - address_bits)).view(np.int64)
    return (screen[addresses >> 6] >> (addresses & 63) & 1).astype(bool)


def _generate_seeds(
    rule: OverlapRule,
    sizes: list[int],
    filler: int,
    screen: np.ndarray | None,
    batches: Batches,
) -> Batches:
    """Yield seeds for the given overlap ``sizes``, each with its word position and context.

    For documents, emit every seed that passes the ``screen`` bitmap filter. For benchmark items
    (``screen`` is None), emit only the seeds for each item's own overlap size.
    """
    sizes_by_mask: dict[str, list[int]] = {}
    for size in sizes:
        for mask in rule.masks_for(size):
            sizes_by_mask.setdefault(mask, []).append(size)
    context_offsets = np.arange(-rule.words_before, rule.window)
    for batch in batches:
        words = Words.of(batch["text"].to_pylist())
        hashes = hash_terms(words.vocabulary)[words.codes]
        text_ids = words.text_numbers()
        overlap_sizes = np.minimum(np.diff(words.offsets), rule.window)
        for mask, mask_sizes in sorted(sizes_by_mask.items()):
            n_seeds = max(len(hashes) - len(mask) + 1, 0)
            seeds = np.full(n_seeds, int(mask, 2), np.uint64)
            for shift in (pos for pos, digit in enumerate(mask) if digit == "1"):
                seeds = (seeds ^ hashes[shift : shift + n_seeds]) * _HASH_MULTIPLIER
            is_hit = text_ids[:n_seeds] == text_ids[len(mask) - 1 :]
            if screen is None:
                is_hit &= np.isin(overlap_sizes, mask_sizes)[text_ids[:n_seeds]]
            else:
                is_hit &= _might_contain(screen, seeds)
            hits = np.flatnonzero(is_hit)

            for chunk in np.split(
                hits, range(_HITS_PER_BATCH, len(hits), _HITS_PER_BATCH)
            ):
                starts = words.offsets[text_ids[chunk]]
                ends = words.offsets[text_ids[chunk] + 1]
                positions = chunk[:, None] + context_offsets
                in_bounds = (positions >= starts[:, None]) & (positions < ends[:, None])
                context = np.where(
                    in_bounds, hashes.take(positions, mode="clip"), filler
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(text_ids[chunk]),
                        "seed": seeds[chunk].view(np.int64),
                        "position": chunk - starts,
                        "context": to_list_array(context.view(np.int64)),
                    }
                )
