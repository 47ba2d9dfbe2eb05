"""Byte-level BPE encoding and decoding using tiktoken and a local rank file."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array
from tillhouse.llm.batches import limit_arrow_batch_size, apply_text_udf
from tillhouse.llm.columns import to_valid_utf8, with_results

# The GPT-2 split pattern: contractions, then runs of letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Splitting at the start of a whitespace run is safe: no SPLIT_PATTERN match or lookahead crosses it.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]")


class ByteBpe:
    """Byte-level BPE tokenizer that uses ``SPLIT_PATTERN`` and has no special tokens.

    The rank file is read once and serialized with the job, so executors do not need a copy. Texts
    longer than ``chunk_chars`` are encoded in chunks, giving the same token ids with less memory.
    """

    def __init__(self, rank_file: str, chunk_chars: int = 2**14):
        self.chunk_chars = chunk_chars
        self._rank_lines = Path(rank_file).read_bytes()
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token ids."""
        chunks = [
            np.array(self._encode_chunk(chunk), np.int32)
            for chunk in self._chunks(text)
        ]
        return np.concatenate(chunks)

    def decode(self, ids: list[int]) -> bytes | None:
        """Decode token ids to bytes, which may be invalid UTF-8. Return None for unknown ids."""
        try:
            return self._encoding(SPLIT_PATTERN).decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_SPLIT_PATTERN.search(text, start + self.chunk_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self.chunk_chars:
            return self._encoding(SPLIT_PATTERN).encode_ordinary(chunk)
        # Pre-tokenize here: a long run with no safe split can overflow tiktoken's regex engine.
        encode_piece = self._encoding("(?s).+").encode_ordinary
        return [
            token
            for piece in regex.findall(SPLIT_PATTERN, chunk)
            for token in encode_piece(piece)
        ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            fields = self._rank_lines.split()
            ranks = dict(
                zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
            )
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return self._encodings[pattern]


def encode_texts(
    docs: DataFrame, vocabulary: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Tokenize each full text into a ``token_ids`` column, without a shuffle.

    Null and empty texts produce empty arrays, and strings such as ``<|endoftext|>`` are treated as
    ordinary text. Rows are encoded independently. An existing ``token_ids`` column is replaced;
    all other columns are preserved.
    """
    ids = apply_text_udf(
        partial(_encode_block, vocabulary),
        "array<int>",
        to_valid_utf8(text_col),
        pinned=True,
    )
    return with_results(docs, token_ids=ids)


def decode_ids(
    df: DataFrame, vocabulary: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column of raw bytes, which may end mid-character.

    The result is null if the list is null or contains a null or unknown id. An existing
    ``decoded`` column is replaced; all other columns are preserved.
    """
    limit_arrow_batch_size(df.sparkSession)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        decoded = (
            None if ids is None else vocabulary.decode(ids.tolist())
            for ids in _iter_numpy_arrays(id_lists)
        )
        return pa.array(decoded, pa.binary())

    return with_results(df, decoded=decode(ids_col))


def encode_and_decode(
    docs: DataFrame, vocabulary: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one UDF to audit token ids during encoding.

    Also adds ``ids_sha256``, the hex digest of the ids as little-endian 32-bit integers.
    """
    output_types = {
        "token_ids": "array<int>",
        "ids_sha256": "string",
        "decoded": "binary",
    }

    def round_trip(texts: pa.Array) -> pa.Array:
        id_lists = _encode_block(vocabulary, texts)
        id_arrays = list(_iter_numpy_arrays(id_lists))
        digests = pa.array(
            [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in id_arrays]
        )
        decoded = pa.array(
            [vocabulary.decode(ids.tolist()) for ids in id_arrays], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [id_lists, digests, decoded], list(output_types)
        )

    result = apply_text_udf(
        round_trip,
        ", ".join(map(" ".join, output_types.items())),
        to_valid_utf8(text_col),
    )
    return with_results(docs, **{name: result[name] for name in output_types})


def _encode_block(vocabulary: ByteBpe, texts: pa.Array) -> pa.Array:
    id_arrays = [vocabulary.encode(text) for text in texts.to_pylist()]
    return to_list_array(
        np.concatenate(id_arrays), np.array([len(ids) for ids in id_arrays])
    )


def _iter_numpy_arrays(id_lists: pa.Array) -> Iterator[np.ndarray | None]:
    for ids in id_lists:
        yield (
            ids.values.to_numpy()
            if ids.is_valid and not ids.values.null_count
            else None
        )
