"""Prune sets with too many unique segments to have a match (those with a zero-cost allocation).

This eliminates most documents, so only the rest need their deletion neighbourhoods indexed. Since
this step processes every segment in the corpus, it packs each into twelve bytes for the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, mix64, factorize, lengths_to_offsets
from tillhouse.llm.batches import apply_text_udf, iter_text_blocks
from tillhouse.llm.jaccard.segments import (
    BAND_TOPS,
    SegmentedTexts,
    Similarity,
    segment_texts,
)

_ENTRIES_PER_BUCKET = 2**20
# A holder id identifies a text in a band. From high to low bits: text hash, band, own-band flag.
_PLACEMENT_BITS = 7
# Sentinels that replace a key and its holders when a task already knows the key is shared.
_KNOWN_SHARED, _SEVERAL_HOLDERS = 0, -1


def compute_set_metadata(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the text ``digest``, ``n_shingles`` and ``bands`` for each ``doc_id``.

    A band's ``spare`` is the number of the set's non-empty segments in that band that can be shared
    with other texts while still ruling out a match.
    """
    schema = "n_shingles bigint, bands array<struct<band: bigint, filled: bigint, spare: bigint>>"
    metadata = apply_text_udf(
        partial(_compute_block_metadata, similarity), schema, F.col("text")
    ).alias("facts")
    return texts.select("doc_id", "digest", metadata).select(
        "doc_id", "digest", "facts.*"
    )


def screen_candidates(
    texts: DataFrame, unique_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``unique_texts`` (one row of set metadata per digest) that may have a match.

    Each ``doc_id`` is returned with the ``bands`` where a match is possible, a ``sparse_band`` if
    it has too few non-empty segments there for the maximum allowed difference, and its ``oddness``:
    the fraction of its non-empty segments that are unique to it.
    """
    set_bands = unique_texts.select("doc_id", "digest", F.posexplode("bands")).select(
        "*", "col.*"
    )
    n_entries = set_bands.agg(F.sum("filled")).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(math.ceil(n_entries / _ENTRIES_PER_BUCKET), shuffle_partitions)

    # Exact duplicates have the same holder id, so they don't mark each other's segments as shared.
    holder_prefix = F.shiftleft(F.xxhash64("digest"), _PLACEMENT_BITS)
    payloads = texts.select(holder_prefix.alias("holder"), "text").mapInArrow(
        partial(_generate_bucket_payloads, similarity, buckets),
        "bucket int, keys binary, holders binary",
    )

    def find_shared(bucket: pa.Table) -> pa.Table:
        return _find_shared_entries(bucket, buckets)

    by_bucket = payloads.repartitionById(buckets, "bucket").groupBy("bucket")
    shared_entries = by_bucket.applyInArrow(find_shared, "bucket int, holders binary")
    shared_counts = shared_entries.groupBy("bucket").applyInArrow(
        _count_shared_entries, "holder bigint, shared bigint"
    )

    holder_id = holder_prefix + 2 * F.col("band") + (F.col("pos") == 0).cast("int")
    with_counts = set_bands.withColumn("holder", holder_id).join(
        shared_counts, "holder", "left"
    )
    return (
        with_counts.fillna({"shared": 0})
        .filter("shared > spare")
        .groupBy("doc_id")
        .agg(
            F.collect_list("band").alias("bands"),
            F.expr("min(if(spare < 0, band, NULL))").alias("sparse_band"),
            F.expr("1 - max(shared / filled)").alias("oddness"),
        )
    )


def _compute_block_metadata(similarity: Similarity, texts: pa.Array) -> pa.Array:
    sets = segment_texts(texts, similarity)
    n_nonempty = _count_nonempty_segments(sets)
    max_match_size = np.minimum(
        sets.size * 100 // similarity.percent, BAND_TOPS[sets.band]
    )
    max_shared = n_nonempty - similarity.max_difference(sets.size + max_match_size) - 1
    bands = pa.StructArray.from_arrays(
        [sets.band, n_nonempty, max_shared], ["band", "filled", "spare"]
    )
    sizes = np.zeros(len(texts), np.int64)
    sizes[sets.text] = sets.size
    bands_per_text = to_list_array(bands, np.bincount(sets.text, minlength=len(texts)))
    return pa.StructArray.from_arrays([sizes, bands_per_text], ["n_shingles", "bands"])


def _generate_bucket_payloads(
    similarity: Similarity, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, holders, seen = [], [], set()
    for block in iter_text_blocks(batches):
        row_holders = block["holder"].to_pylist()
        unseen_rows = {
            holder: row for row, holder in enumerate(row_holders) if holder not in seen
        }
        seen.update(unseen_rows)
        block = block.take(pa.array(unseen_rows.values(), pa.int32()))
        sets = segment_texts(block["text"], similarity)
        holder_ids = (
            block["holder"].to_numpy()[sets.text] + 2 * sets.band + sets.is_own_band
        )
        keys.append(sets.keys[sets.fill > 0])
        holders.append(np.repeat(holder_ids, _count_nonempty_segments(sets)))
        if sum(map(len, keys)) >= _ENTRIES_PER_BUCKET:
            yield _partition_keys(
                np.concatenate(keys), np.concatenate(holders), buckets
            )
            keys, holders = [], []
    if sum(map(len, keys)):
        yield _partition_keys(np.concatenate(keys), np.concatenate(holders), buckets)


def _count_nonempty_segments(sets: SegmentedTexts) -> np.ndarray:
    return np.diff(lengths_to_offsets(sets.fill > 0)[lengths_to_offsets(sets.segments)])


def _partition_keys(
    keys: np.ndarray, holders: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Partition keys into one payload per bucket, deduplicating them before the shuffle.

    A duplicate key is sent to its bucket once, with a sentinel holder. Its actual holders are
    marked as shared and bucketed by their own hash.
    """
    sorted_keys = np.sort(keys)
    duplicate_keys = np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    is_shared = pc.is_in(keys, pa.array(duplicate_keys)).to_numpy(zero_copy_only=False)
    keys[is_shared] = mix64(holders[is_shared]) << 32 | _KNOWN_SHARED
    keys = np.concatenate([keys, duplicate_keys])
    holders = np.concatenate([holders, np.full(len(duplicate_keys), _SEVERAL_HOLDERS)])
    # 32-bit keys are enough within a bucket: a collision can only keep an extra candidate.
    return _pack_by_bucket(keys, buckets, keys=keys.astype(np.uint32), holders=holders)


def _pack_by_bucket(
    hashes: np.ndarray, buckets: int, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack column values into one row per bucket, partitioning on the high bits of ``hashes``."""
    bucket_ids = ((hashes >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    sizes = np.bincount(bucket_ids)
    used_buckets = np.flatnonzero(sizes).astype(np.int32)
    offsets = lengths_to_offsets(sizes)

    def serialize(values: np.ndarray) -> pa.Array:
        return pa.array(
            [values[offsets[i] : offsets[i + 1]].tobytes() for i in used_buckets],
            pa.binary(),
        )

    return pa.record_batch(
        {
            "bucket": used_buckets,
            **{name: serialize(col[order]) for name, col in columns.items()},
        }
    )


def _unpack_payloads(parcels: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(parcels.to_pylist()), dtype)


def _find_shared_entries(parcels: pa.Table, buckets: int) -> pa.Table:
    """Return the holder of each shared entry in a bucket. Duplicate texts can only add entries.

    Two sets that are both outside their own band here don't count as sharing a key, since they are
    compared in their own band instead.
    """
    keys = _unpack_payloads(parcels["keys"], np.uint32)
    holders = _unpack_payloads(parcels["holders"], np.int64)
    unique_keys, codes = factorize(keys)
    sample_holders = np.empty(len(unique_keys), np.int64)
    sample_holders[codes] = holders
    has_multiple_holders, has_own_band = np.zeros((2, len(unique_keys)), bool)
    has_multiple_holders[codes[holders != sample_holders[codes]]] = True
    has_own_band[codes[holders & 1 == 1]] = True
    shared_holders = holders[
        (has_multiple_holders & has_own_band)[codes] | (keys == _KNOWN_SHARED)
    ]
    return pa.table(
        _pack_by_bucket(mix64(shared_holders), buckets, holders=shared_holders)
    )


def _count_shared_entries(parcels: pa.Table) -> pa.Table:
    counts = np.unique(
        _unpack_payloads(parcels["holders"], np.int64), return_counts=True
    )
    return pa.table(list(counts), ["holder", "shared"])
