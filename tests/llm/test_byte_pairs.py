import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import (
    as_multiset,
    edge_case_rows,
    read_table_rows,
    create_documents_df,
)
from txnrisk.frames import create_local_df
from txnrisk.llm import pieces, queries
from txnrisk.llm.byte_pairs import SPLIT_PATTERN, Vocabulary, decode_ids, encode
from txnrisk.llm.pretokens import PreTokeniser


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.load(f"{tokenizer_dir}/{queries.RANK_FILE}")


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_matches_tiktoken(spark, medium_dir, library_ids):
    encoded = [
        (doc_id, text, library_ids(text))
        for doc_id, text in read_table_rows(medium_dir)
    ]
    expected = [
        (i, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(t))
        for i, t, ids in encoded
    ]
    assert as_multiset(queries.byte_bpe_round_trip(spark, medium_dir)) == as_multiset(
        expected
    )


@pytest.mark.parametrize("sizes", [(), (200, 16)])
def test_edge_case_rows_round_trip(odd_documents, vocabulary, library_ids, sizes):
    encoded_df = encode(odd_documents, vocabulary, *sizes)
    result_df = encoded_df.select("*", decode_ids(F.col("ids"), vocabulary))
    assert as_multiset(result_df) == as_multiset(
        (i, library_ids(t), (t or "").encode()) for i, t in edge_case_rows()
    )


def test_encoding_matches_tiktoken_across_unicode_planes(
    spark, vocabulary, library_ids
):
    code_points = [*range(0x3100), *range(0xE000, 0x110000, 37)]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert encode(
        create_documents_df(spark, [(1, text)]), vocabulary
    ).first().ids == library_ids(text)


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark, vocabulary):
    def decode(*id_lists):
        df = create_local_df(spark, zip(id_lists), "ids array<int>")
        return [
            row[0] for row in df.select(decode_ids(F.col("ids"), vocabulary)).collect()
        ]

    assert decode([vocabulary.ranks[b"\xc3"]], [], None) == [b"\xc3", b"", b""]
    with pytest.raises(PythonException):
        decode([10**6])


def test_empty_input(no_documents, vocabulary):
    assert encode(no_documents, vocabulary).collect() == []


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*" \n'sler1.é", "    ", "'ll", "abcdefghijkl"]), max_size=60
    ),
    st.integers(1, 30),
    st.integers(0, 20),
)
def test_stitched_chunks_match_full_text_scan(parts, chunk_chars, overlap_chars):
    text = "".join(parts)
    pretokeniser = PreTokeniser(SPLIT_PATTERN, "\0", chunk_chars, overlap_chars)
    scans = [
        (start, pretokeniser.scan_chunk(chunk))
        for start, chunk in pretokeniser.chunks(text)
    ]
    assert pretokeniser.stitch(text, scans).tolist() == [
        *map(len, regex.findall(SPLIT_PATTERN, text))
    ]


@pytest.mark.parametrize(
    ("text", "most_chars"),
    [("some plain words, and more. " * 500, 20), ("a" * 100_000, 500_000)],
    ids=["prose", "one word"],
)
def test_stitching_limits_rescanned_characters(monkeypatch, text, most_chars):
    pretokeniser = PreTokeniser(SPLIT_PATTERN, "\0", chunk_chars=999, overlap_chars=64)
    scans = [
        (start, pretokeniser.scan_chunk(chunk))
        for start, chunk in pretokeniser.chunks(text)
    ]
    rescanned, findall = [], regex.findall
    monkeypatch.setattr(
        regex, "findall", lambda p, s, **_: rescanned.append(s) or findall(p, s)
    )
    pretokeniser.stitch(text, scans)
    assert sum(map(len, rescanned)) < most_chars


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(pieces, "_MEMORY_BYTES", 200)
    encoder = pieces.PieceEncoder(
        lambda uncached: pa.array(
            [list(text.encode()) for text in uncached.to_pylist()], pieces.ID_LIST_TYPE
        )
    )
    for step in range(1, 30):
        words = [str(number * step).encode() for number in range(20)]
        assert encoder.encode(pa.array(words), [0, 20]).to_pylist() == [
            list(b"".join(words))
        ]
