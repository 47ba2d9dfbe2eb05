"""Lossless round-trip tests for Re-Pair shards and the token files that store them."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import connect_duckdb, make_df, collect_sorted_rows
from tillhouse.llm import queries, word_encoder
from tillhouse.llm.grammar import compress
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.token_files import TokenFiles

TRICKY_CHARACTERS = " \n\t\x0b'stlA.,1é\u00a0\u0085\u2003\u3000あ¿\x1c<|>🧶"


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return word_encoder.WordEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=6), max_size=8),
    st.integers(1, 9),
    st.data(),
)
def test_grammar_expands_any_span_to_original_ids(phrases, repeats, data):
    ids = np.array(
        [token_id for phrase in phrases for token_id in phrase * repeats] * 2, np.int64
    )
    grammar = compress(ids)
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, end).tolist() == ids[start:end].tolist()


def test_compress_builds_nested_rules_with_expansion_lengths():
    grammar = compress(np.array([7] * 64))
    assert (grammar.left.tolist(), grammar.right.tolist()) == (
        [7, 8, 9, 10],
        [7, 8, 9, 10],
    )
    assert (grammar.lengths.tolist(), grammar.sequence.tolist()) == (
        [2, 4, 8, 16],
        [11] * 4,
    )

    random_ids = np.random.default_rng(0).integers(50_000, size=500)
    assert len(compress(np.tile(random_ids, 40)).sequence) <= 80
    assert len(compress(random_ids).left) == 0


def test_final_pass_creates_rule_for_every_frequent_pair():
    # 200 pairs occur four times each, among enough unique ids that compression stops after one pass.
    ids = np.random.default_rng(0).permutation(2**18)
    pairs = ids[:400].reshape(200, 2).copy()
    ids[400:6400].reshape(600, 10)[:, 4:6] = np.tile(pairs, (3, 1))
    grammar = compress(ids)
    assert set(zip(grammar.left, grammar.right)) == set(map(tuple, pairs))


@settings(deadline=None, max_examples=400)
@given(st.lists(st.text(TRICKY_CHARACTERS, max_size=14), max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == [token_id for text in texts for token_id in ids_of(text)]
    assert lengths.tolist() == [len(ids_of(text)) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(word_encoder, "_REMEMBERED_WORDS", 50)
    for text in (generate_text(seed, 300) for seed in range(3)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_edge_case_rows_round_trip_in_order_and_by_offset(
    spark, tmp_path, tokenizer_file, ids_of
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 60) for seed in range(200))]
    rows = [
        (None, "no id", None),
        *((3 * n - 9, text, "web") for n, text in enumerate(texts)),
    ]
    rows.append(rows[-1])
    token_files = TokenFiles(spark, str(tmp_path))
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows[::-1]), "part"
    )
    token_files.write(docs_df, tokenizer_file, end_id=50256, shard_tokens=1000)

    expected = [[*ids_of(text), 50256] for _, text, _ in rows]
    offsets = accumulate(map(len, expected), initial=0)
    actual = collect_sorted_rows(
        token_files.documents(), "start", "doc_id", "token_ids"
    )
    assert actual == [
        (start, row[0], ids) for start, row, ids in zip(offsets, rows, expected)
    ]

    stream = [token_id for ids in expected for token_id in ids]
    for start, end in [
        (5, 9),
        (30_000, len(stream) - 2500),
        (len(stream) - 3, 10**9),
        (7, 7),
    ]:
        chunks = collect_sorted_rows(token_files.span(start, end))
        assert [token_id for _, ids in chunks for token_id in ids] == stream[start:end]
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert stored_bytes < 1.5 * len(stream)


def test_empty_input_writes_readable_empty_stream(spark, tmp_path, tokenizer_file):
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(documents(spark, []), tokenizer_file)
    assert token_files.documents().collect() == token_files.span(0, 5).collect() == []


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        TokenFiles(spark, str(tmp_path)).write(
            documents(spark, []), queries.get_tokenizer_path("word_bpe_49k.json")
        )


def test_grammar_token_files_query_matches_reference_tokenizer(spark, dataset, ids_of):
    expected, offset = [], 0
    docs = connect_duckdb(dataset).sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    for doc_id, text in docs.fetchall():
        ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(queries.grammar_token_files(spark, dataset)) == expected


def test_write_preserves_shuffle_order_of_mixed_epoch(spark, tmp_path):
    epoch_df = mix_sources(documents(spark, [f"text {n}" for n in range(60)]), epochs=2)
    token_files = TokenFiles(spark, str(tmp_path / "tokens"))
    token_files.write(
        epoch_df,
        queries.get_tokenizer_path("byte_bpe_50k.json"),
        order_by=["shuffle_key"],
    )
    stored_ids = [
        row.doc_id for row in token_files.documents().orderBy("start").collect()
    ]
    assert (
        stored_ids == [row.doc_id for row in epoch_df.collect()] != sorted(stored_ids)
    )
