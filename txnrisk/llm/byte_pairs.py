"""Byte-level BPE encoding and decoding, with long texts pre-tokenised in parallel chunks."""

import base64
import sys
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.frames import spread
from txnrisk.llm import ragged
from txnrisk.llm.documents import (
    Kernel,
    document_id,
    flat_map_batches,
    map_batches,
    clean_text,
)
from txnrisk.llm.pieces import ID_LIST_TYPE, PieceEncoder
from txnrisk.llm.pretokens import PreTokeniser
from txnrisk.session import shuffle_parallelism

# The GPT-2 family's split pattern: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNKS_SCHEMA = pa.schema(
    {"key": pa.string(), "start": pa.int32(), "chunk": pa.string()}
)


@dataclass(frozen=True)
class Vocabulary:
    """Maps token bytes to ranks, which serve as both token ids and merge priorities."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a rank file with a base64-encoded token and its rank on each line.

        Only the submitting process needs access to the file.
        """
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, without special tokens.

    Texts longer than ``chunk_chars`` are split into overlapping chunks, pre-tokenised across the
    cluster, and stitched together at the chunk boundaries before encoding. Shorter texts are
    processed as a single chunk and are not shuffled. Chunk and overlap sizes do not affect the ids.

    Null or empty text produces no ids. Each input row produces one output row regardless of its
    id, and other columns are ignored.

    ``round_trip`` adds a ``decoded`` column, avoiding the second Python worker per task that a
    separate ``decode_ids`` call would need.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "Chunks need a positive size and an overlap that is not negative"
        )
    splitter = PreTokeniser(
        vocabulary.pattern, _tiktoken_unsupported_chars(), chunk_chars, overlap_chars
    )
    texts = documents.select(document_id(), clean_text().alias("text"))
    is_long = F.length("text") > chunk_chars
    scanned = spread(texts.where(~is_long)).unionByName(
        _with_chunk_scans(texts.where(is_long), splitter), allowMissingColumns=True
    )
    ranks = documents.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    tokens = _broadcast_tokens(vocabulary) if round_trip else None
    result = map_batches(
        lambda: _make_encoder(ranks.value, splitter, tokens and tokens.value),
        "ids array<int>, decoded binary" if round_trip else "ids array<int>",
        F.struct("text", "scans"),
    )
    return scanned.withColumn("result", result).select("doc_id", "result.*")


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to raw bytes, which are not necessarily valid UTF-8.

    A null array decodes to empty bytes. A null or out-of-vocabulary id raises an error.
    """
    tokens = _broadcast_tokens(vocabulary)
    return map_batches(
        lambda: partial(_concat_token_bytes, tokens.value), "binary", ids
    )


def _broadcast_tokens(vocabulary: Vocabulary) -> Broadcast:
    """Broadcast a lookup array of token bytes indexed by rank, with null for unused ranks."""
    by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
    return SparkSession.active().sparkContext.broadcast(tokens)


def _with_chunk_scans(texts: DataFrame, splitter: PreTokeniser) -> DataFrame:
    """Add a ``scans`` column with each chunk's start offset and pre-token lengths."""

    def split_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [
            {"key": row["key"], "start": start, "chunk": chunk}
            for row in batch.to_pylist()
            for start, chunk in splitter.chunks(row["text"])
        ]
        return pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)

    def scan_chunks(chunks: pa.Array) -> pa.Array:
        return pa.array(
            map(splitter.scan_chunk, chunks.to_pylist()), pa.list_(pa.int32())
        )

    # Include the document id in the key so that duplicate texts do not skew a single task.
    keyed = texts.withColumn("key", F.concat_ws(":", "doc_id", F.sha2("text", 256)))
    chunks = flat_map_batches(
        keyed.drop("doc_id"), split_texts, "key string, start int, chunk string"
    )
    scans = (
        chunks.repartition(shuffle_parallelism(texts.sparkSession), "key", "start")
        .withColumn(
            "lengths", map_batches(lambda: scan_chunks, "array<int>", F.col("chunk"))
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "lengths"))).alias("scans"))
    )
    return keyed.join(scans.hint("merge"), "key").drop("key")


def _make_encoder(
    ranks: dict[bytes, int], splitter: PreTokeniser, tokens: pa.Array | None
) -> Kernel:
    bpe = _tiktoken_encoding("(?s).+", ranks)
    encoder = PieceEncoder(
        lambda pieces: pa.array(
            map(bpe.encode_ordinary, pieces.to_pylist()), ID_LIST_TYPE
        )
    )

    def encode_batch(rows: pa.StructArray) -> pa.Array:
        lengths = [
            splitter.stitch(text, _unpack_scans(scans))
            for text, scans in zip(rows.field("text").to_pylist(), rows.field("scans"))
        ]
        _, data = ragged.flatten_bytes(rows.field("text"))
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        offsets = char_offsets[ragged.lengths_to_offsets(np.concatenate(lengths))]
        ids = encoder.encode(
            ragged.to_binary_array(offsets, data),
            ragged.lengths_to_offsets([*map(len, lengths)]),
        )
        if tokens is None:
            return pa.StructArray.from_arrays([ids], ["ids"])
        return pa.StructArray.from_arrays(
            [ids, _concat_token_bytes(tokens, ids)], ["ids", "decoded"]
        )

    return encode_batch


def _unpack_scans(scans: pa.ListScalar) -> list[tuple[int, np.ndarray]]:
    return [
        (scan["start"].as_py(), scan["lengths"].values.to_numpy())
        for scan in scans.values or []
    ]


def _concat_token_bytes(tokens: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    token_bytes = tokens.take(ids.flatten())
    if token_bytes.null_count:
        raise ValueError("An id is null or not in the vocabulary")
    token_offsets, data = ragged.flatten_bytes(token_bytes)
    return ragged.to_binary_array(token_offsets[ragged.flatten_lists(ids)[0]], data)


def _tiktoken_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _tiktoken_unsupported_chars() -> str:
    """Build a character class of the letters and numbers too new for tiktoken's Unicode tables."""
    alphanumeric = r"[\p{L}\p{N}]"
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    chars = "".join(regex.findall(alphanumeric, str(code_points.data, "utf-32-le")))
    probe = _tiktoken_encoding(
        alphanumeric, {bytes([byte]): byte for byte in range(256)}
    )
    is_unknown = np.zeros(sys.maxunicode + 1, bool)
    is_unknown[
        [*map(ord, set(chars) - set(probe.decode(probe.encode_ordinary(chars))))]
    ] = True
    spans = (
        f"{chr(start)}-{chr(end - 1)}"
        for start, end in zip(*ragged.true_runs(is_unknown))
    )
    return f"[\ufffd{''.join(spans)}]"
