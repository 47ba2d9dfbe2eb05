"""A toxicity classifier: a linear softmax over averaged subword embeddings (Joulin et al.).

Each word is represented as a bag of character n-grams, so a misspelling unseen in training still
shares most of its embeddings with the original word. All n-grams are hashed into one bucket table.

A two-class softmax depends only on the difference of its logits. Zero-initialized embeddings of
any dimension therefore grow along a single direction, and only that coordinate is stored.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    factorize,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    split_by_weight,
)
from tillhouse.llm.batches import (
    limit_arrow_batch_size,
    apply_text_udf,
    iter_text_blocks,
)
from tillhouse.llm.columns import to_valid_utf8, with_results
from tillhouse.llm.sample_groups import deduplicate_sample
from tillhouse.llm.training import dot, sample_labelled_texts, lbfgs, sigmoid
from tillhouse.llm.words import TokenizedTexts
from tillhouse.operators.frames import released_staging, stage

TOXICITY_THRESHOLD = 0.7
SUBWORD_LENGTHS = range(3, 7)
BUCKET_BITS = 21

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# G-test critical value for p = 0.001. Weight decay weakens around this value.
_G_TEST_CRITICAL_VALUE = 10.83
_MAX_SPREAD = 1e4
_SOFTMAX_DECAY = 16.0
_DILUTION = 0.5
_STEPS = 60
_TEXT_BYTES_PER_TASK = 8 * 2**20
# Above this size, bags stay on the executors, which aggregate the gradient at every step.
_LOCAL_BAG_BYTES = 256 * 2**20
# Intermediate arrays use many times the memory of their inputs, so they are built in chunks.
_ITEMS_PER_CHUNK = 2**16


class RaggedIndices:
    """Variable-length lists of array indices, stored as flat ``members`` and list ``lengths``."""

    def __init__(self, members: np.ndarray, lengths: np.ndarray):
        self.members, self.lengths = members, lengths
        self.nbytes = members.nbytes + lengths.nbytes
        self._spans = _spans(lengths, weights=lengths)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` at each list's indices."""
        sums = np.zeros(len(self.lengths))
        for list_slice, member_slice in self._spans:
            non_empty = self.lengths[list_slice] > 0
            starts = lengths_to_offsets(self.lengths[list_slice])[:-1][non_empty]
            sums[list_slice][non_empty] = np.add.reduceat(
                values.take(self.members[member_slice]), starts
            )
        return sums

    def pass_down(self, values: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Scatter-add each list's value into ``totals`` at that list's indices, in place."""
        for list_slice, member_slice in self._spans:
            np.add.at(
                totals,
                self.members[member_slice],
                np.repeat(values[list_slice], self.lengths[list_slice]),
            )
        return totals


class SubwordBags:
    """Dictionary-encoded bags of subwords for a block of texts.

    Each text maps to its words, each word to its stems, and each stem to the hash buckets of the
    n-grams starting at one character position. ``sizes`` holds the subword count of each text.
    """

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(pc.utf8_lower(texts))
        stems, stems_per_word = _hash_subwords(words)
        stem_type = pa.binary(4 * len(SUBWORD_LENGTHS))
        buffers = [None, pa.py_buffer(stems)]
        encoded = pa.Array.from_buffers(
            stem_type, len(stems), buffers
        ).dictionary_encode()
        shape = len(encoded.dictionary), len(SUBWORD_LENGTHS)
        unique_stems = np.ndarray(shape, stems.dtype, encoded.dictionary.buffers()[1])
        self.stems = RaggedIndices(
            unique_stems[unique_stems >= 0],
            (unique_stems >= 0).sum(axis=1, dtype=np.int8),
        )
        self.words = RaggedIndices(encoded.indices.to_numpy(), stems_per_word)
        self.texts = RaggedIndices(words.codes, words.counts)
        self.sizes = self.texts.sums(self.words.sums(self.stems.lengths.astype(float)))
        self.nbytes = self.stems.nbytes + self.words.nbytes + self.texts.nbytes

    def averages(self, embeddings: np.ndarray) -> np.ndarray:
        """Return each text's mean embedding, or 0 if it has no words."""
        sums = self.texts.sums(self.words.sums(self.stems.sums(embeddings)))
        return sums / self.sizes.clip(min=1)

    def blame(self, errors: np.ndarray, bucket_grads: np.ndarray) -> None:
        """Backpropagate each text's error evenly to its subwords, adding to ``bucket_grads``."""
        word_grads = np.zeros(len(self.words.lengths))
        stem_grads = np.zeros(len(self.stems.lengths))
        self.texts.pass_down(errors / self.sizes.clip(min=1), word_grads)
        self.stems.pass_down(self.words.pass_down(word_grads, stem_grads), bucket_grads)


@dataclass(frozen=True)
class ToxicityModel:
    """One scalar embedding per bucket, plus the softmax weight and bias (toxic minus non-toxic)."""

    embeddings: np.ndarray
    weight: float
    bias: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``toxicity``, the probability that the full text is toxic, without a shuffle.

        Text that is null or has no words scores 0. Scores depend only on the text, so duplicate
        rows score the same. An existing ``toxicity`` column is replaced; all others are preserved.
        """
        return with_results(
            docs,
            toxicity=apply_text_udf(self._score_block, "double", to_valid_utf8(text)),
        )

    def _score_block(self, texts: pa.Array) -> pa.Array:
        bags = SubwordBags(texts)
        logits = self.weight * bags.averages(self.embeddings) + self.bias
        return pa.array(sigmoid(logits) * (bags.sizes > 0))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000
) -> ToxicityModel:
    """Jointly train the embeddings and softmax on up to ``max_rows`` labelled documents.

    A few words can make a long text toxic, and averaging would lose their signal among embeddings
    fitted to noise. Subwords with a weaker association with toxic texts therefore get stronger
    weight decay, but none are dropped. Near-duplicates with the same label are deduplicated so
    that they don't inflate that association.

    ``labels`` has ``doc_id`` and a 0/1 column; see ``sample_labelled_texts`` for null and duplicate
    handling. If either class has no examples, all texts with at least one word get the same score.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with released_staging():
        sample = deduplicate_sample(
            stage(sample_labelled_texts(docs, labels, label, max_rows))
        )
        n_texts, n_toxic, text_bytes = sample.agg(
            F.count("*"), F.count_if(sample.label == 1), F.sum(F.octet_length("text"))
        ).first()
        if n_toxic in (0, n_texts):
            odds = (n_toxic + 1) / (n_texts - n_toxic + 1)
            return ToxicityModel(np.zeros(2**BUCKET_BITS), 0.0, np.log(odds))
        with _open_loss_function(
            sample.repartition(text_bytes // _TEXT_BYTES_PER_TASK + 1)
        ) as loss_fn:
            buckets, g_statistics = _compute_g_statistics(sample, n_texts, n_toxic)
            # Release the memory Arrow's pool retains after collecting, as NumPy cannot reuse it.
            pa.default_memory_pool().release_unused()
            return _fit(loss_fn, buckets, g_statistics)


def _spans(lengths: np.ndarray, weights: np.ndarray) -> list[tuple[slice, slice]]:
    """Split ragged lists into chunks of bounded weight, as (list slice, member slice) pairs."""
    offsets = lengths_to_offsets(lengths)
    list_slices = split_by_weight(weights, _ITEMS_PER_CHUNK)
    return [
        (list_slice, slice(offsets[list_slice.start], offsets[list_slice.stop]))
        for list_slice in list_slices
    ]


def _hash_subwords(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram bucket matrix for the distinct words, and the number of rows per word.

    Words are padded with boundary markers. Each row holds the buckets of the n-grams starting at
    one position, with -1 where an n-gram would extend past the end of the word.
    """
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    stems = np.empty((lengths.sum(), len(SUBWORD_LENGTHS)), np.int32)
    for word_slice, row_slice in _spans(lengths, weights=lengths):
        stems[row_slice] = _hash_ngrams_by_position(
            words.vocabulary[word_slice].to_numpy(zero_copy_only=False),
            lengths[word_slice],
        )
    return stems, lengths


def _hash_ngrams_by_position(spellings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    padded_text = f" {'  '.join(spellings)} "
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    word_indices = lengths_to_parent_indices(lengths + 2)
    hashes = np.ones(len(code_points), np.uint64)
    buckets = np.full((len(code_points), len(SUBWORD_LENGTHS)), -1, np.int32)
    for length in range(1, SUBWORD_LENGTHS.stop):
        last_chars = code_points[length - 1 :]
        hashes = hashes[: len(last_chars)]
        hashes = (hashes ^ hashes >> 29 ^ last_chars) * _HASH_FACTOR
        if length in SUBWORD_LENGTHS:
            within_word = word_indices[: len(last_chars)] == word_indices[length - 1 :]
            bucket_ids = (hashes >> 64 - BUCKET_BITS).astype(np.int32)
            buckets[: len(last_chars), length - SUBWORD_LENGTHS.start] = np.where(
                within_word, bucket_ids, -1
            )
    return buckets.take(np.flatnonzero(buckets[:, 0] >= 0), axis=0)


def _iter_text_item_pairs(
    words: TokenizedTexts, items: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct (text index, item) pairs, one chunk of texts at a time.

    ``offsets`` gives the start of each distinct word's entries in ``items``.
    """
    starts = offsets[words.codes]
    lengths = np.diff(offsets)[words.codes]
    items_per_text = np.diff(
        lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)]
    )
    for _, word_slice in _spans(words.counts, weights=items_per_text):
        chunk_items = items[concat_ranges(starts[word_slice], lengths[word_slice])]
        pairs = np.sort(
            np.repeat(words.owners[word_slice], lengths[word_slice]) << 32 | chunk_items
        )
        yield np.divmod(pairs[run_start_mask(pairs)], 2**32)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's total and toxic document frequencies, one batch per block."""
    for block in iter_text_blocks(batches):
        words = TokenizedTexts(pc.utf8_lower(block["text"]))
        is_toxic = block["label"].to_numpy() == 1
        stems, stems_per_word = _hash_subwords(words)
        buckets, codes = factorize(stems[stems >= 0])
        offsets = lengths_to_offsets((stems >= 0).sum(axis=1))[
            lengths_to_offsets(stems_per_word)
        ]
        text_counts, toxic_counts = np.zeros((2, len(buckets)), np.int64)
        for text_indices, bucket_codes in _iter_text_item_pairs(words, codes, offsets):
            np.add.at(text_counts, bucket_codes, 1)
            np.add.at(toxic_counts, bucket_codes[is_toxic[text_indices]], 1)
        yield pa.record_batch(
            {"bucket": buckets, "texts": text_counts, "toxic": toxic_counts}
        )


def _compute_g_statistics(
    sample: DataFrame, n_texts: int, n_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's buckets and their G statistics (0 unless skewed toward toxic texts)."""

    def log_likelihood(toxic_count: Column, text_count: Column) -> Column:
        def class_term(count: Column) -> Column:
            return F.when(count > 0, count * F.log(count / text_count)).otherwise(0.0)

        return class_term(toxic_count) + class_term(text_count - toxic_count)

    total_texts = F.lit(n_texts)
    total_toxic = F.lit(n_toxic)
    partial_counts = sample.mapInArrow(
        _count_document_frequencies, "bucket int, texts bigint, toxic bigint"
    )
    toxic_count = F.sum("toxic")
    text_count = F.sum("texts")
    alt_log_likelihood = log_likelihood(toxic_count, text_count) + log_likelihood(
        total_toxic - toxic_count, total_texts - text_count
    )
    exceeds_base_rate = toxic_count * total_texts > total_toxic * text_count
    g_statistic = F.when(
        exceeds_base_rate,
        2 * (alt_log_likelihood - log_likelihood(total_toxic, total_texts)),
    )
    bucket_stats = partial_counts.groupBy("bucket").agg(
        g_statistic.otherwise(0.0).alias("evidence")
    )
    return tuple(
        column.to_numpy() for column in bucket_stats.toArrow().sort_by("bucket").columns
    )


@contextmanager
def _open_loss_function(
    sample: DataFrame,
) -> Iterator[Callable[[ToxicityModel], np.ndarray]]:
    """Yield a function that evaluates ``_compute_loss_and_gradient`` over the whole sample.

    It runs on the driver if the bags are small enough, and on the executors otherwise.
    """
    blocks = (
        sample.rdd.glom()
        .filter(len)
        .map(_build_labelled_bags)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        if blocks.map(lambda block: block[0].nbytes).sum() <= _LOCAL_BAG_BYTES:
            with tempfile.NamedTemporaryFile(prefix="tillhouse-bags-") as spool:
                _write_spool(blocks, spool)
                blocks.unpersist()
                yield lambda model: _compute_loss_and_gradient(
                    _read_spool(spool), model
                )
        else:
            yield partial(_compute_distributed_loss, blocks)
    finally:
        blocks.unpersist()


def _write_spool(blocks: RDD, spool: IO[bytes]) -> None:
    """Serialize the blocks with pickle protocol 5, which avoids copying arrays on write or read."""
    for block in blocks.toLocalIterator():
        pickle.dump(block, spool, protocol=5)


def _read_spool(spool: IO[bytes]) -> Iterator[tuple[SubwordBags, np.ndarray]]:
    """Read blocks back one at a time, so that memory usage does not grow with the sample size."""
    spool.seek(0)
    while spool.peek(1):
        yield pickle.load(spool)


def _build_labelled_bags(rows: list[Row]) -> tuple[SubwordBags, np.ndarray]:
    bags = SubwordBags(pa.array([row.text for row in rows]))
    # Release unused memory, because Spark keeps this worker idle alongside the UDF workers.
    pa.default_memory_pool().release_unused()
    return bags, np.array([row.label for row in rows])


def _compute_loss_and_gradient(
    blocks: Iterable[tuple[SubwordBags, np.ndarray]], model: ToxicityModel
) -> np.ndarray:
    """Return one array of the log loss, bias gradient and each weighted embedding's gradient."""
    loss_and_grads = np.zeros(2 + len(model.embeddings))
    for bags, labels in blocks:
        # Dilute toxic texts as if padded with neutral words, so sparser toxicity is detected too.
        dilution = np.where(labels == 1, _DILUTION, 1.0)
        logits = dilution * model.weight * bags.averages(model.embeddings) + model.bias
        errors = sigmoid(logits) - labels
        loss_and_grads[:2] += (
            np.sum(np.logaddexp(0, logits) - labels * logits),
            errors.sum(),
        )
        bags.blame(dilution * errors, loss_and_grads[2:])
        del bags  # Free the bags before the next block is read.
    return loss_and_grads


def _compute_distributed_loss(blocks: RDD, model: ToxicityModel) -> np.ndarray:
    broadcast_model = blocks.context.broadcast(model)
    try:
        return blocks.mapPartitions(
            lambda partition: [
                _compute_loss_and_gradient(partition, broadcast_model.value)
            ]
        ).treeReduce(np.add)
    finally:
        broadcast_model.destroy()


def _fit(
    loss_fn: Callable[[ToxicityModel], np.ndarray],
    buckets: np.ndarray,
    g_statistics: np.ndarray,
) -> ToxicityModel:
    # Fit embeddings in units of their prior standard deviation (never zero), so decay is uniform.
    prior_stds = (
        _MAX_SPREAD
        * ((g_statistics + 1) / (g_statistics + 1 + _G_TEST_CRITICAL_VALUE)) ** 3
    )

    def build_model(params: np.ndarray) -> ToxicityModel:
        embeddings = np.zeros(2**BUCKET_BITS)
        embeddings[buckets] = prior_stds * params[2:]
        return ToxicityModel(embeddings, weight=params[1], bias=params[0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss_and_grads = loss_fn(build_model(params))
        loss = loss_and_grads[0]
        gradient = np.concatenate(
            [[loss_and_grads[1], 0.0], prior_stds * loss_and_grads[2:][buckets]]
        )
        gradient[1] = dot(gradient[2:], params[2:])
        gradient[2:] *= params[1]
        l2_gradient = np.concatenate([[0.0, _SOFTMAX_DECAY * params[1]], params[2:]])
        gradient += l2_gradient
        return loss + dot(l2_gradient, params) / 2, gradient

    return build_model(
        lbfgs(objective, np.concatenate([[0.0, 1.0], np.zeros(len(buckets))]), _STEPS)
    )
