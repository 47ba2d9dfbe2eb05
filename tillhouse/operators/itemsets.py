"""Exact level-wise frequent itemset mining with bitmap-based support counting.

This is Apriori with count distribution (Agrawal and Shafer, 1996): owners are partitioned into
stripes, every stripe counts the same candidates, and the counts are summed. Task memory depends
only on the stripe, whereas FP-growth builds one tree from all the baskets that share an item.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.frames import materialize, materialize_with_size, union_all
from tillhouse.operators.gram import partition_by_stripe, stripe_count
from tillhouse.operators.lookup import Lookup

CANDIDATES_PER_TASK = 500_000

_BITMAP_WORDS_PER_BATCH = 1_000_000


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, candidates_per_task: int = CANDIDATES_PER_TASK
) -> DataFrame:
    """Return all sets of two or more ``items`` with support count ``owners`` >= ``min_support``."""
    pairs = materialize(baskets.pairs(min_support))
    levels = [pairs.select(F.array("a", "b").alias("items"), "owners")]
    owner_items = baskets.common(min_support).holdings
    num_stripes = stripe_count(owner_items)
    bitmaps = materialize(_build_bitmaps(owner_items, num_stripes))
    while True:
        candidates, size = materialize_with_size(
            _generate_candidates(levels[-1], pairs)
        )
        if size.rows == 0:
            return union_all(levels)
        support = _count_support(
            candidates, bitmaps, num_stripes, math.ceil(size.rows / candidates_per_task)
        )
        levels.append(materialize(support.filter(F.col("owners") >= min_support)))


def _generate_candidates(frequent: DataFrame, pairs: DataFrame) -> DataFrame:
    """Generate next-level itemsets whose prefix, suffix and (first, last) pair are all frequent."""
    items = F.col("items")
    overlap = F.size("items") - 1
    prefixes = frequent.select(
        items[0].alias("a"), F.slice(items, 2, overlap).alias("core")
    )
    suffixes = frequent.select(
        F.slice(items, 1, overlap).alias("core"), items[overlap].alias("b")
    )
    extended = Lookup(suffixes, ["core"]).attach(prefixes, "a", "inner")
    pruned = extended.join(pairs, ["a", "b"], "left_semi")
    return pruned.select(F.concat(F.array("a"), "core", F.array("b")).alias("items"))


def _build_bitmaps(owner_items: DataFrame, num_stripes: int) -> DataFrame:
    """Build a bitmap per ``stripe`` and ``item``, with one bit for each owner in the stripe."""

    def pack_bits(key: tuple, table: pa.Table) -> pa.Table:
        owner_idx = np.unique(table["owner"].to_numpy(), return_inverse=True)[1].astype(
            np.uint64
        )
        items, row_idx = np.unique(table["item"].to_numpy(), return_inverse=True)
        words = np.zeros((len(items), int(owner_idx.max()) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            words, (row_idx, owner_idx // 64), np.uint64(1) << owner_idx % 64
        )
        bits = [row.tobytes() for row in words]
        return pa.table(
            {"stripe": pa.repeat(key[0], len(items)), "item": items, "bits": bits}
        )

    partitioned = partition_by_stripe(owner_items, num_stripes)
    return partitioned.groupBy("stripe").applyInArrow(
        pack_bits, "stripe int, item int, bits binary"
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _count_support(
    candidates: DataFrame, bitmaps: DataFrame, num_stripes: int, num_shards: int
) -> DataFrame:
    """Count support for equal-length candidates, cogrouped by stripe and candidate shard."""

    def count_in_stripe(itemsets: pa.Table, stripe: pa.Table) -> pa.Table:
        if itemsets.num_rows == 0 or stripe.num_rows == 0:
            return pa.table(
                {"items": itemsets["items"][:0], "owners": pa.array([], pa.int64())}
            )
        items = (
            itemsets["items"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(itemsets.num_rows, -1)
        )
        stripe_items = stripe["item"].to_numpy()
        words = np.frombuffer(b"".join(stripe["bits"].to_pylist()), np.uint64)
        # Append an all-zero bitmap for items that do not occur in this stripe.
        words = np.pad(words.reshape(len(stripe_items), -1), ((0, 1), (0, 0)))
        item_to_row = np.full(
            max(items.max(), stripe_items.max()) + 1, len(stripe_items)
        )
        item_to_row[stripe_items] = np.arange(len(stripe_items))

        batches = np.array_split(
            item_to_row[items],
            items.size * words.shape[1] // _BITMAP_WORDS_PER_BATCH + 1,
        )
        intersections = (
            np.bitwise_and.reduce(words[batch], axis=1) for batch in batches
        )
        support = np.concatenate(
            [np.bitwise_count(bits).sum(1, np.int64) for bits in intersections]
        )
        return pa.table({"items": itemsets["items"], "owners": support}).filter(
            support > 0
        )

    shards = candidates.withColumn("shard", F.pmod(F.hash("items"), F.lit(num_shards)))
    shards = shards.withColumn("stripe", _explode_range(num_stripes)).groupBy(
        "stripe", "shard"
    )
    bitmap_groups = bitmaps.withColumn("shard", _explode_range(num_shards)).groupBy(
        "stripe", "shard"
    )
    counts = shards.cogroup(bitmap_groups).applyInArrow(
        count_in_stripe, "items array<int>, owners bigint"
    )
    return counts.groupBy("items").agg(F.sum("owners").alias("owners"))
