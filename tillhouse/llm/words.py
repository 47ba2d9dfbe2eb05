"""Whitespace tokenization and dictionary encoding for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import (
    mix64,
    factorize,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)


class TokenizedTexts:
    """Texts split into words on ASCII whitespace (tab through carriage return, and space).

    ``codes`` holds each word's index in ``vocabulary``, concatenated in text order. ``owners``
    holds the index of each word's source text, and ``counts`` the word count of each text.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary.cast(pa.string())
        self.codes = encoded.indices.to_numpy()
        self.owners = lengths_to_parent_indices(token_lists.value_lengths().to_numpy())[
            is_word
        ]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def window_counts(self, ngram_size: int) -> np.ndarray:
        """Count n-grams per text. A non-empty text shorter than ``ngram_size`` counts as one."""
        return np.maximum(self.counts - ngram_size + 1, np.minimum(self.counts, 1))

    def window_ids(self, ngram_size: int) -> np.ndarray:
        """Return a batch-local ID per n-gram. IDs are equal if and only if the n-grams are."""
        ids, starts = self._padded(self.codes + 1, ngram_size)
        current_size = 1
        while current_size < ngram_size and len(starts):
            step = min(current_size, ngram_size - current_size)
            ids = factorize(ids[:-step].astype(np.int64) << 32 | ids[step:])[1]
            current_size += step
        return ids[starts]

    def window_hashes(self, ngram_size: int) -> np.ndarray:
        """Return a 64-bit hash per n-gram, stable across batches."""
        word_hashes, starts = self._padded(
            self.vocabulary_hashes()[self.codes], ngram_size
        )
        ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
        for offset, multiplier in enumerate(
            mix64(np.arange(ngram_size)) | np.uint64(1)
        ):
            ngram_hashes += (
                word_hashes[offset : offset + len(ngram_hashes)] * multiplier
            )
        return mix64(ngram_hashes[starts])

    def _padded(
        self, values: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-word values with short texts zero-padded, and the n-gram start offsets."""
        offsets = lengths_to_offsets(
            np.where(self.counts > 0, np.maximum(self.counts, ngram_size), 0)
        )
        padded = np.zeros(offsets[-1], values.dtype)
        padded[concat_ranges(offsets[:-1], self.counts)] = values
        return padded, concat_ranges(offsets[:-1], self.window_counts(ngram_size))
