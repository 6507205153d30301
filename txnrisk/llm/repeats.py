"""Exact substring deduplication across documents, using sharded suffix indexes.

A large corpus does not fit in a single index, so it is split into fragments such that identical
byte windows always have the same anchor, and the fragments are partitioned by anchor:

1. Documents are hash-partitioned into *blocks*. Each block reports its anchors to their *shards*.
2. Each shard responds with the anchors that occur more than once. The rest cannot be duplicates.
3. Each block deduplicates those anchors' fragments locally and sends them to their shards.
4. Each shard builds Burrows-Wheeler transforms of its fragments, finds identical windows by
   interval expansion, and returns the spans that also occur in an earlier document.
5. Each block removes those spans from its documents.

Hashes are used only for routing; matching compares the actual bytes. To limit skew, even a passage
in a third of all documents is sent to its shard only once per block, and the windows of a hot
(``is_crowded``) anchor are routed individually.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from txnrisk.llm import burrows_wheeler, ragged
from txnrisk.llm.documents import document_id
from txnrisk.llm.fragments import Fragments, extract_fragments, split_into_windows

_MIN_BLOCK_BYTES = 256 << 10
_INDEX_BYTES = 64 << 10
# Unit in which blocks report the text size per anchor, chosen so that most weights are 1.
_WEIGHT_BYTES = 128

# Records are shuffled as messages (``parcels``): one row of arrays per sender and receiver pair.
_ADDRESS_SCHEMA = "receiver int, sender int"
_REPORTS_SCHEMA = f"{_ADDRESS_SCHEMA}, anchor array<int>, weight array<int>"
_RESPONSES_SCHEMA = f"{_ADDRESS_SCHEMA}, anchor array<int>, is_crowded array<boolean>"
_FRAGMENTS_SCHEMA = (
    f"{_ADDRESS_SCHEMA}, anchor array<int>, doc_id array<long>, start array<int>, length array<int>,"
    " packed_contents binary"
)
_SPANS_SCHEMA = f"{_ADDRESS_SCHEMA}, start array<int>, length array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def deduplicate_substrings(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = 8 << 20,
    crowded_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur under a lower ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as end-exclusive UTF-8 byte
    offsets, and the ``kept`` bytes, which may split a character. Matches are found in the original
    input and never cross document boundaries. Duplicates within a document, or between rows with
    the same id, are retained. Rows with a null id are excluded from matching. Null text is treated
    as empty. Each input row produces one output row, and other columns are ignored.

    ``block_bytes`` is the text size per task, and ``crowded_bytes`` is the size above which an
    anchor is considered hot and split. Neither affects the result. Increase ``block_bytes`` for
    larger corpora, provided Python workers have about twenty times that much memory.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("content")
    texts = documents.select(document_id(), content)
    n_bytes = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(n_bytes / block_bytes), min(n_bytes // _MIN_BLOCK_BYTES, n_cores), 1
    )
    search = _DuplicateSearch(min_length, n_partitions, crowded_bytes)

    def group_by_receiver(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, "receiver").groupBy("receiver")

    block_id = F.pmod(F.xxhash64("doc_id", "content"), F.lit(n_partitions)).cast("int")
    blocks = group_by_receiver(texts.withColumn("receiver", block_id))
    reports = blocks.applyInArrow(
        lambda key, block: search.report_anchors(key, block), _REPORTS_SCHEMA
    )
    responses = group_by_receiver(reports).applyInArrow(
        lambda key, parcels: search.find_shared_anchors(key, parcels), _RESPONSES_SCHEMA
    )
    fragments = blocks.cogroup(group_by_receiver(responses)).applyInArrow(
        lambda key, block, parcels: search.send_fragments(key, block, parcels),
        _FRAGMENTS_SCHEMA,
    )
    spans = group_by_receiver(fragments).applyInArrow(
        lambda key, parcels: search.find_repeats(key, parcels), _SPANS_SCHEMA
    )
    return blocks.cogroup(group_by_receiver(spans)).applyInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


class _TextBlock:
    """A block's texts concatenated into one buffer, in an order that is deterministic across tasks.

    A padding byte follows each text, so spans from different texts are never adjacent.
    """

    def __init__(self, texts: pa.Table) -> None:
        texts = texts.sort_by([("doc_id", "ascending"), ("content", "ascending")])
        offsets, data = ragged.flatten_bytes(texts["content"].combine_chunks())
        self.doc_ids = texts["doc_id"].combine_chunks()
        self.data = np.insert(data, offsets[1:], 0)
        self.starts = offsets[:-1] + np.arange(len(texts))
        self.ends = self.starts + np.diff(offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def doc_id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(0).to_numpy()[self.text_at(positions)]

    def fragments(self, window_size: int) -> Fragments:
        has_id = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        return extract_fragments(
            self.data, self.starts[has_id], self.ends[has_id], window_size
        )

    def contents(self, fragments: Fragments) -> pa.BinaryArray:
        data = self.data.tobytes()
        spans = zip(fragments.starts.tolist(), fragments.lengths.tolist())
        return pa.array(
            [data[start : start + length] for start, length in spans], pa.binary()
        )


@dataclass(frozen=True)
class _DuplicateSearch:
    """The stages of the duplicate search, run over ``width`` blocks and ``width`` shards."""

    window: int
    width: int
    crowded_bytes: int

    def report_anchors(self, key: tuple, texts: pa.Table) -> pa.Table:
        fragments = _TextBlock(texts).fragments(self.window)
        weights = -(-fragments.lengths // _WEIGHT_BYTES)
        routing_keys = np.repeat(self._routes(fragments), weights)
        routing_keys, weights = np.unique(routing_keys, return_counts=True)
        return _pack_messages(
            routing_keys >> 32, key, anchor=_int32(routing_keys), weight=_int32(weights)
        )

    def find_shared_anchors(self, key: tuple, parcels: pa.Table) -> pa.Table:
        block_ids, anchors, weights = (
            column.to_numpy() for column in _unpack_messages(parcels).columns
        )
        _, anchor_codes = np.unique(anchors, return_inverse=True)
        totals = np.bincount(anchor_codes, weights)[anchor_codes]
        shared_idx = np.flatnonzero(totals > 1)
        is_hot = totals[shared_idx] * _WEIGHT_BYTES > self.crowded_bytes
        return _pack_messages(
            block_ids[shared_idx], key, anchor=anchors[shared_idx], is_crowded=is_hot
        )

    def send_fragments(
        self, key: tuple, texts: pa.Table, responses: pa.Table
    ) -> pa.Table:
        block = _TextBlock(texts)
        fragments = block.fragments(self.window)
        shard_ids, anchors, is_hot = (
            column.to_numpy() for column in _unpack_messages(responses).columns
        )
        shared_keys = (shard_ids.astype(np.int64) << 32) | anchors.view(np.uint32)

        originals, duplicates = _split_first_occurrences(
            block, fragments.take(self._among(fragments, shared_keys))
        )
        has_hot_anchor = self._among(originals, shared_keys[is_hot])
        outgoing_chunks = [originals.take(~has_hot_anchor)]
        duplicate_chunks = [duplicates]
        for windows in self._split_up(block, originals.take(has_hot_anchor)):
            originals, duplicates = _split_first_occurrences(block, windows)
            outgoing_chunks.append(originals)
            duplicate_chunks.append(duplicates)

        outgoing, duplicates = (
            Fragments(*map(np.concatenate, zip(*chunks)))
            for chunks in (outgoing_chunks, duplicate_chunks)
        )
        # Later copies of a fragment are duplicates regardless of what the index finds. They pass
        # through a single shard as spans with no id or content.
        starts, ends = ragged.merge_spans(
            duplicates.starts, duplicates.starts + duplicates.lengths
        )
        routing_keys = np.concatenate(
            [self._routes(outgoing), np.full(len(starts), key[0].as_py() << 32)]
        )
        doc_ids = [
            pa.array(block.doc_id_at(outgoing.starts)),
            pa.nulls(len(starts), pa.int64()),
        ]
        parcels = _pack_messages(
            routing_keys >> 32,
            key,
            anchor=_int32(routing_keys),
            doc_id=pa.concat_arrays(doc_ids),
            start=_int32(np.concatenate([outgoing.starts, starts])),
            length=_int32(np.concatenate([outgoing.lengths, ends - starts])),
            content=pa.concat_arrays(
                [block.contents(outgoing), pa.repeat(b"", len(starts))]
            ),
        )
        compress = zstandard.ZstdCompressor().compress
        compressed = [
            compress(ragged.flatten_bytes(contents.values)[1])
            for contents in parcels["content"]
        ]
        parcels = parcels.append_column(
            "packed_contents", pa.array(compressed, pa.binary())
        )
        return parcels.drop_columns("content")

    def find_repeats(self, key: tuple, parcels: pa.Table) -> pa.Table:
        records = _unpack_messages(parcels.drop_columns("packed_contents"))
        spans = [
            records.select(["sender", "start", "length"]).filter(
                records["doc_id"].is_null()
            )
        ]
        fragments = records.drop_null()
        decompress = zstandard.ZstdDecompressor().decompress
        data = b"".join(map(decompress, parcels["packed_contents"].to_pylist()))
        contents = ragged.to_binary_array(
            ragged.lengths_to_offsets(fragments["length"]), data
        )
        fragments = fragments.append_column("content", contents).sort_by("anchor")
        bounds = np.flatnonzero(
            np.append(ragged.run_start_mask(fragments["anchor"].to_numpy()), True)
        )
        anchor_bytes = np.diff(ragged.lengths_to_offsets(fragments["length"])[bounds])
        for chunk in ragged.chunk_by_size(anchor_bytes, _INDEX_BYTES):
            spans.append(
                self._repeated_spans(
                    fragments[bounds[chunk.start] : bounds[chunk.stop]]
                )
            )
        duplicate_spans = pa.concat_tables(spans)
        block_ids, starts, lengths = (
            column.to_numpy() for column in duplicate_spans.columns
        )
        return _pack_messages(block_ids, key, start=starts, length=lengths)

    def _repeated_spans(self, fragments: pa.Table) -> pa.Table:
        """Index all fragments of a set of anchors and return spans also found under a lower id."""
        encoded = fragments["content"].combine_chunks().dictionary_encode()
        offsets, data = ragged.flatten_bytes(encoded.dictionary)
        symbols = np.insert(
            data.astype(np.uint16) + burrows_wheeler.FIRST_BYTE,
            offsets[1:],
            burrows_wheeler.SEPARATOR,
        )
        symbols[-1] = burrows_wheeler.END
        classes = burrows_wheeler.prefix_classes(symbols, self.window)

        codes = encoded.indices.to_numpy()
        n_windows = fragments["length"].to_numpy() - self.window + 1
        window_classes = classes[
            ragged.concat_ranges(offsets[codes] + codes, n_windows)
        ]
        window_doc_ids = np.repeat(fragments["doc_id"].to_numpy(), n_windows)
        min_doc_ids = np.full(len(symbols), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_classes, window_doc_ids)

        global_starts = (
            fragments["sender"].to_numpy().astype(np.int64) << 32
        ) + fragments["start"]
        duplicate_starts = ragged.concat_ranges(global_starts, n_windows)[
            min_doc_ids[window_classes] < window_doc_ids
        ]
        starts, ends = ragged.merge_spans(
            duplicate_starts, duplicate_starts + self.window
        )
        columns = {"sender": starts >> 32, "start": starts, "length": ends - starts}
        return pa.table({name: _int32(values) for name, values in columns.items()})

    def _split_up(
        self, block: _TextBlock, hot_fragments: Fragments
    ) -> Iterator[Fragments]:
        for chunk in ragged.chunk_by_size(hot_fragments.lengths, _MIN_BLOCK_BYTES):
            yield split_into_windows(block.data, hot_fragments.take(chunk), self.window)

    def _routes(self, fragments: Fragments) -> np.ndarray:
        """Return routing keys: the shard id in the upper 32 bits, the anchor hash in the lower."""
        shard_ids = (fragments.anchors >> 32) * np.uint64(self.width) >> 32
        return ((shard_ids << 32) | (fragments.anchors & 0xFFFFFFFF)).view(np.int64)

    def _among(self, fragments: Fragments, routing_keys: np.ndarray) -> np.ndarray:
        return pc.is_in(self._routes(fragments), pa.array(routing_keys)).to_numpy(
            zero_copy_only=False
        )


def _split_first_occurrences(
    block: _TextBlock, fragments: Fragments
) -> tuple[Fragments, Fragments]:
    """Split fragments, given in text order, into first-document occurrences and later copies."""
    codes = block.contents(fragments).dictionary_encode().indices.to_numpy()
    doc_ids = block.doc_id_at(fragments.starts)
    is_first = doc_ids == doc_ids[np.unique(codes, return_index=True)[1]][codes]
    return fragments.take(is_first), fragments.take(~is_first)


def _remove_spans(texts: pa.Table, parcels: pa.Table) -> pa.Table:
    block = _TextBlock(texts)
    _, starts, lengths = (
        column.to_numpy() for column in _unpack_messages(parcels).columns
    )
    starts, ends = ragged.merge_spans(starts, starts + lengths)
    keep_mask = np.ones(len(block.data), bool)
    keep_mask[block.ends] = False
    for start, end in zip(starts.tolist(), ends.tolist()):
        keep_mask[start:end] = False

    doc_starts = block.starts[block.text_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    span_offsets = np.append(np.searchsorted(starts, block.starts), len(starts))
    n_bytes = block.ends - block.starts
    kept_offsets = (
        ragged.lengths_to_offsets(n_bytes)
        - ragged.lengths_to_offsets(ends - starts)[span_offsets]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": n_bytes,
            "removed": ragged.to_list_array(span_offsets, spans),
            "kept": ragged.to_binary_array(kept_offsets, block.data[keep_mask]),
        }
    )


def _pack_messages(receivers: np.ndarray, sender_key: tuple, **columns) -> pa.Table:
    order = np.argsort(receivers, kind="stable")
    unique_receivers, counts = np.unique(receivers, return_counts=True)
    offsets = ragged.lengths_to_offsets(counts)
    list_columns = {
        name: ragged.to_list_array(offsets, pa.array(values).take(order))
        for name, values in columns.items()
    }
    senders = pa.repeat(sender_key[0], len(unique_receivers))
    return pa.table(
        {"receiver": _int32(unique_receivers), "sender": senders, **list_columns}
    )


def _unpack_messages(parcels: pa.Table) -> pa.Table:
    """Flatten messages into one row per record, with ``sender`` as the first column."""
    list_columns = parcels.drop_columns(["receiver", "sender"])
    senders = parcels["sender"].take(pc.list_parent_indices(list_columns[0]))
    flat_columns = {
        name: pc.list_flatten(list_columns[name]) for name in list_columns.column_names
    }
    return pa.table({"sender": senders, **flat_columns})


def _int32(values: np.ndarray) -> np.ndarray:
    """Truncate values to their lower 32 bits."""
    return values.astype(np.int32)
