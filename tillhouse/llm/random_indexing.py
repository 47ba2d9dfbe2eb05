"""Random-indexing word vectors (Kanerva; Sahlgren) and per-document pooling.

Every word has a sparse random index vector. Its word vector is the sum of its neighbours' index
vectors over all its occurrences in the corpus. Words are hashed into a fixed number of slots, so
the table size is independent of the corpus. Word shapes (length and character classes at selected
positions) are embedded the same way, which also gives rare and unseen words a representation.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import mix64, lengths_to_offsets, run_start_mask
from tillhouse.llm.batches import limit_arrow_batch_size, iter_text_blocks
from tillhouse.llm.columns import to_valid_utf8
from tillhouse.llm.words import TokenizedTexts

SHAPE_SLOTS = 2**12
INDEX_NONZEROS = 2

_STRIPES = 256
_TASKS_PER_SUM = 256
_WORDS_AT_ONCE = 2**13

# Byte classes: 0 for lowercase and non-ASCII, 1 for uppercase, 2 for digits, then one per symbol.
_BYTE_CLASSES = np.zeros(256, np.int64)
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = 1
_BYTE_CLASSES[list(string.digits.encode())] = 2
_BYTE_CLASSES[list(string.punctuation.encode())] = 3 + np.arange(
    len(string.punctuation)
)


class WordVectors:
    """An embedding table of unit vectors: shape slots, then word slots. Unseen slots are zero."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @property
    def width(self) -> int:
        """The length of a pooled vector."""
        return 4 * self.table.shape[1] + 1

    def pool(self, words: TokenizedTexts) -> np.ndarray:
        """Return each text's vector mean, standard deviation and adjacent-word similarity."""
        slots = _slots(words, len(self.table))
        dimensions = self.table.shape[1]
        sums, sums_of_squares = np.zeros((2, len(words.counts), 2 * dimensions))
        cosine_sums = np.zeros(len(words.counts))
        for chunk_start in range(0, len(slots), _WORDS_AT_ONCE):
            text_indices = words.owners[chunk_start : chunk_start + _WORDS_AT_ONCE + 1]
            vectors = self.table[slots[chunk_start : chunk_start + len(text_indices)]]
            cosines = np.einsum("ij,ij->i", vectors[1:, 0], vectors[:-1, 0])
            cosine_sums += np.bincount(
                text_indices[1:],
                cosines * (np.diff(text_indices) == 0),
                len(cosine_sums),
            )

            vectors = vectors[:_WORDS_AT_ONCE].reshape(-1, 2 * dimensions)
            text_starts = np.flatnonzero(run_start_mask(text_indices[:_WORDS_AT_ONCE]))
            for text_index, text_vectors in zip(
                text_indices[text_starts], np.split(vectors, text_starts[1:])
            ):
                sums[text_index] += text_vectors.sum(axis=0)
                sums_of_squares[text_index] += np.einsum(
                    "ij,ij->j", text_vectors, text_vectors
                )
        counts = np.maximum(words.counts, 1)[:, None]
        std = np.sqrt(np.maximum(sums_of_squares / counts - (sums / counts) ** 2, 0))
        return np.hstack([sums / counts, std, cosine_sums[:, None] / counts])


def learn_word_vectors(
    docs: DataFrame, slots: int = 2**16, dimensions: int = 32
) -> WordVectors:
    """Learn word vectors by summing each word's contexts in ``text``. Null texts are ignored.

    Each task builds one integer table of partial sums, and the tables are merged stripe by stripe
    in a two-level aggregation. The result is independent of partitioning, and only the final table
    is collected to the driver.
    """
    if slots <= SHAPE_SLOTS or slots % _STRIPES:
        raise ValueError(f"slots must be a multiple of {_STRIPES} above {SHAPE_SLOTS}")
    limit_arrow_batch_size(docs.sparkSession)
    schema = "stripe int, sums binary"
    texts = docs.select(to_valid_utf8().alias("text"))
    stripes = texts.mapInArrow(
        partial(_compute_context_sums, slots, dimensions), schema
    )
    partition_group = (F.spark_partition_id() / _TASKS_PER_SUM).cast("int")
    partial_sums = (
        stripes.withColumn("team", partition_group)
        .groupBy("stripe", "team")
        .applyInArrow(_sum_stripes, schema)
    )

    sums = np.zeros((_STRIPES, slots * dimensions // _STRIPES), np.float32)
    for stripe, stripe_bytes in (
        partial_sums.groupBy("stripe").applyInArrow(_sum_stripes, schema).collect()
    ):
        sums[stripe] = np.frombuffer(stripe_bytes, np.int64)
    unit_vectors = _l2_normalize(sums.reshape(slots, dimensions))
    is_seen = unit_vectors.any(axis=1, keepdims=True)
    # Frequent words bias every context vector, so subtract the mean to keep the distinctive part.
    mean_vector = unit_vectors.sum(axis=0) / max(int(is_seen.sum()), 1)
    return WordVectors(_l2_normalize((unit_vectors - mean_vector) * is_seen))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _slots(words: TokenizedTexts, slots: int) -> np.ndarray:
    """Return the word slot and shape slot of each word in the texts."""
    lengths = pc.binary_length(words.vocabulary).to_numpy()
    offsets = lengths_to_offsets(lengths)
    vocabulary_bytes = np.frombuffer(words.vocabulary.buffers()[2] or b"", np.uint8)
    first_offsets = offsets[:-1]
    last_offsets = offsets[1:] - 1
    shapes = np.minimum(lengths // 3, 7)
    for positions in (
        first_offsets,
        (first_offsets + last_offsets) // 2,
        np.maximum(last_offsets - 1, first_offsets),
        last_offsets,
    ):
        shapes = shapes * 64 + _BYTE_CLASSES[vocabulary_bytes[positions]]
    word_slots = SHAPE_SLOTS + words.vocabulary_hashes() % (slots - SHAPE_SLOTS)
    return np.stack([word_slots, mix64(shapes) % SHAPE_SLOTS], axis=1).astype(np.int64)[
        words.codes
    ]


def _compute_context_sums(
    slots: int, dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Each slot has separate index vectors for left and right context.
    seeds = mix64(np.arange(2 * INDEX_NONZEROS * slots)).reshape(
        2, INDEX_NONZEROS, slots
    )
    axes = (seeds % dimensions).astype(np.int16)
    signs = np.where(seeds >> 63, 1, -1)
    sums = np.zeros(slots * dimensions, np.int64)
    for block in iter_text_blocks(batches):
        words = TokenizedTexts(block["text"])
        token_slots = _slots(words, slots)
        bigram_starts = np.flatnonzero(np.diff(words.owners) == 0)
        left = token_slots[bigram_starts].ravel()
        right = token_slots[bigram_starts + 1].ravel()
        for side, (target_slots, context_slots) in enumerate(
            [(right, left), (left, right)]
        ):
            for axis, sign in zip(axes[side], signs[side]):
                np.add.at(
                    sums,
                    target_slots * dimensions + axis[context_slots],
                    sign[context_slots],
                )
    if sums.any():
        stripes = [stripe.tobytes() for stripe in sums.reshape(_STRIPES, -1)]
        yield pa.record_batch(
            {"stripe": np.arange(_STRIPES, dtype=np.int32), "sums": stripes}
        )


def _sum_stripes(stripes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in stripes:
        total += sum(
            np.frombuffer(stripe_bytes, np.int64)
            for stripe_bytes in batch["sums"].to_pylist()
        )
    yield pa.record_batch({"stripe": batch["stripe"][:1], "sums": [total.tobytes()]})
