"""Text encoding with the tokenizers library, caching the token IDs of each distinct word."""

from __future__ import annotations

import json
import os
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import flatten_list_array, to_list_array, lengths_to_offsets

_REMEMBERED_WORDS = 2**20
_WORDS_PER_CALL = 16


def check_byte_level(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if encoding word by word could change the tokenizer's output."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        config["model"].get("dropout"),
        config["model"].get("continuing_subword_prefix"),
        config["model"].get("end_of_word_suffix"),
        [token for token in config["added_tokens"] if not token["special"]],
    )
    if not is_byte_level or any(unsupported_options):
        raise ValueError("token files need a plain byte-level BPE tokenizer")


class WordEncoder:
    """A per-task tokenizer with a bounded cache of encoded words.

    A byte-level tokenizer never merges across the end of a run of letters or the start of a word's
    leading space, so splitting texts at those boundaries does not change the token IDs. Special
    tokens are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        words, text_offsets = _pretokenize(texts)
        encoded = words.dictionary_encode()
        ids, lengths = flatten_list_array(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        return ids, np.diff(lengths_to_offsets(lengths)[text_offsets])

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        # Words with a leading space can be batched into one call; a text's first word cannot.
        is_batchable = pc.match_substring_regex(words, r"^ [^\s\v\x{85}\p{Z}]")
        is_batchable = is_batchable.to_numpy(zero_copy_only=False)
        for mask, batch_size in ((is_batchable, _WORDS_PER_CALL), (~is_batchable, 1)):
            cache_misses = np.flatnonzero((cache_indices < 0) & mask)
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._remember(words.take(cache_misses), batch_size)
        return self._ids.take(cache_indices)

    def _remember(self, words: pa.Array, batch_size: int) -> None:
        word_strings = words.to_numpy(zero_copy_only=False)
        ids = []
        for start in range(0, len(words), batch_size):
            batch_text = "".join(word_strings[start : start + batch_size])
            ids += self._tokenizer.encode_batch_fast(
                [batch_text], add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        lengths = np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets)
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, to_list_array(ids, lengths)])


def _build_byte_mask(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


# Bytes that cannot start a whitespace character. Non-ASCII whitespace starts with C2 or E1 to E3.
_IS_WORD_START = ~_build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_IS_LETTER = _build_byte_mask(ascii_letters.encode())


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before a word's leading space, and between a letter and a symbol, digit or whitespace.

    Returns the flattened words and each text's offset into them.
    """
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    candidates = np.flatnonzero(data[:-1] < ord("A"))
    is_leading_space = (data[candidates] == ord(" ")) & _IS_WORD_START[
        data[candidates + 1]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = is_leading_space | _IS_LETTER[data[candidates - 1]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, text_offsets)
