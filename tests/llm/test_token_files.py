import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    as_multiset,
    edge_case_rows,
    read_table_rows,
    create_documents_df,
)
from txnrisk.errors import InputNotFoundError
from txnrisk.llm import queries, varbyte
from txnrisk.llm.token_files import read_token_files, write_token_files
from txnrisk.llm.tokenising import make_tokenising_kernel

TRICKY_CHARACTERS = " \n\t\x1c\u00a0\u2003\u0085'sreLZ@[`{1.é東"


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def kernel(tokenizer_file):
    return make_tokenising_kernel(Path(tokenizer_file).read_text())


def test_query_matches_reference_tokenizer(spark, medium_dir, library_ids):
    rows = [
        (doc_id, [*library_ids(text), 2])
        for doc_id, text in sorted(read_table_rows(medium_dir))
    ]
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(rows, offsets)
    ]
    assert as_multiset(queries.token_id_files(spark, medium_dir)) == as_multiset(
        expected
    )


def test_edge_case_rows_are_written_in_order_and_readable_without_spark(
    spark, odd_documents, tokenizer_file, library_ids, tmp_path
):
    output_dir = tmp_path / "my tokens"
    write_token_files(
        odd_documents, str(output_dir), tokenizer_file, 70_000, shard_bytes=50_000
    )
    rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert as_multiset((row.doc_id, row.ids) for row in rows) == as_multiset(
        (doc_id, [*library_ids(text), 70_000]) for doc_id, text in edge_case_rows()
    )
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        row.doc_id for row in rows[3:]
    )
    assert [row.start for row in rows] == [
        *accumulate((len(r.ids) for r in rows[:-1]), initial=0)
    ]

    version_dir = output_dir / "version-000001"
    token_stream = [token for row in rows for token in row.ids]
    counts = Counter(token_stream)
    ids_by_rank = (
        pq.read_table(version_dir / "ranks.parquet")
        .sort_by("rank")["token_id"]
        .to_numpy()
    )
    assert ids_by_rank.tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    shard_files = sorted(version_dir.glob("*.bin"))
    content = b"".join(map(Path.read_bytes, shard_files))
    ranks = []
    for frame in (
        pq.read_table(version_dir / "index.parquet").sort_by("start").to_pylist()
    ):
        ranks += varbyte.decode(
            content[: frame["n_bytes"]], sum(frame["lengths"])
        ).tolist()
        content = content[frame["n_bytes"] :]
    assert (
        len(shard_files) > 1
        and not content
        and ids_by_rank[ranks].tolist() == token_stream
    )


def test_reads_latest_version_and_detects_corruption(spark, tokenizer_file, tmp_path):
    for doc_id in (1, 2):
        write_token_files(
            create_documents_df(spark, [(doc_id, "a b c")]),
            str(tmp_path),
            tokenizer_file,
            2,
        )
    assert [row.doc_id for row in read_token_files(spark, str(tmp_path)).collect()] == [
        2
    ]
    (shard_file,) = tmp_path.glob("version-000002/*.bin")
    shard_file.write_bytes(shard_file.read_bytes()[::-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_missing_token_files_and_empty_input(
    spark, no_documents, tokenizer_file, tmp_path
):
    with pytest.raises(InputNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(no_documents, str(tmp_path), tokenizer_file, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.text(TRICKY_CHARACTERS, max_size=25), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(kernel, library_ids, texts):
    assert kernel(pa.array(texts)).to_pylist() == [library_ids(text) for text in texts]


def test_other_tokenizers_fall_back_to_full_text_encoding(tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, "word_bpe_49k.json").read_text()
    text = "It's  a Test, 123."
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert make_tokenising_kernel(tokenizer_json)(pa.array([text, ""])).to_pylist() == [
        expected,
        [],
    ]


def test_varbyte_binary_layout():
    assert varbyte.encode(np.array([1, 256, 65536, 2**24, 255])) == bytes(
        [0b11100100, 0, 1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255]
    )
    with pytest.raises(ValueError):
        varbyte.decode(bytes([1, 7]), 1)


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_varbyte_round_trips_uint32_values(values):
    assert (
        varbyte.decode(varbyte.encode(np.array(values)), len(values)).tolist() == values
    )
