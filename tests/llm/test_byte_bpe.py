"""Tests for byte-level BPE, using tiktoken on unchunked texts as the reference."""

from __future__ import annotations

import base64
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_column, connect_duckdb, make_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_ids,
    encode_and_decode,
    encode_texts,
)


@pytest.fixture(scope="module")
def rank_file():
    return queries.get_tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ids_of(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def in_tiny_chunks(rank_file):
    return ByteBpe(rank_file, chunk_chars=3)


@settings(deadline=None, max_examples=500)
@given(st.text(" \n\r\t'stlA.1é\u00a0\u0085\u3000\x1cあ🧶", max_size=40))
def test_chunking_does_not_change_token_ids(in_tiny_chunks, ids_of, text):
    ids = in_tiny_chunks.encode(text).tolist()
    assert ids == ids_of(text)
    assert in_tiny_chunks.decode(ids) == text.encode()


@pytest.mark.parametrize("character", ["x", " ", "語"])
def test_long_text_without_safe_split_point_round_trips(in_tiny_chunks, character):
    text = character * 1_100_000 + "."
    assert in_tiny_chunks.decode(in_tiny_chunks.encode(text).tolist()) == text.encode()


def test_edge_case_rows_round_trip(spark, rank_file, ids_of):
    tokenizer = ByteBpe(rank_file)
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "token_ids", "decoded"
    )
    rows = decode_ids(encode_texts(docs.union(docs), tokenizer), tokenizer).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            ids_of(row.text or ""),
            (row.text or "").encode(),
        )
    assert (
        encode_and_decode(docs.union(docs), tokenizer).drop("ids_sha256").collect()
        == rows
    )
    assert encode_texts(docs.limit(0), tokenizer).collect() == []

    # Intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert encode_texts(malformed_df, tokenizer).select("token_ids").first()[
        0
    ] == ids_of("a\ufffdb")


def test_decode_returns_raw_bytes_or_null(spark, rank_file, ids_of):
    id_lists = [ids_of("🧶")[:1], [], None, [1, None], [50256], [-1]]
    df = make_df(spark, "n int, token_ids array<int>", enumerate(id_lists))
    partial_char, *others = collect_column(
        decode_ids(df, ByteBpe(rank_file)), "decoded", "n"
    )
    assert 0 < len(partial_char) < 4 and "🧶".encode().startswith(partial_char)
    assert others == [b"", None, None, None, None]


def test_query_matches_tiktoken(spark, dataset, ids_of):
    expected = []
    for doc_id, text in (
        connect_duckdb(dataset).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        ids = np.array(ids_of(text), "<u4")
        digests = (sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.byte_bpe_round_trip(spark, dataset)) == sorted(
        expected
    )
