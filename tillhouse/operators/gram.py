"""Compute the Gram matrix of a tall sparse matrix by block matrix multiplication.

A self-join would shuffle one row per item pair per owner. This approach shuffles only the entries.
Each task multiplies two column tiles over one stripe (a hash bucket of owners) and returns one
partial sum per item pair, regardless of how many owners share that pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE_SIZE = 1024

# A Python worker holds a whole stripe in memory, plus several sorted copies of its columns.
_ENTRIES_PER_STRIPE = 400_000
_OWNERS_PER_BATCH = 2048


def stripe_count(entries: DataFrame) -> int:
    """Return the number of stripes needed to use every core and fit each stripe in one task."""
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(entries.count() / _ENTRIES_PER_STRIPE))


def partition_by_stripe(entries: DataFrame, num_stripes: int) -> DataFrame:
    """Hash each owner to a ``stripe`` and repartition into one partition per stripe."""
    stripe = F.pmod(F.xxhash64("owner"), F.lit(num_stripes)).cast("int")
    return entries.withColumn("stripe", stripe).repartitionById(num_stripes, "stripe")


def compute_gram_matrix(
    entries: DataFrame, item_count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the non-zero sums of value(a) * value(b) over owners, for items ``a`` <= ``b``.

    ``entries`` has one ``value`` per ``owner`` and ``item``, with zero-based item indices. Values
    are multiplied in their input precision; floats are exact when used for counting.
    """

    def multiply_tiles(key: tuple, table: pa.Table) -> pa.Table:
        owner_idx = np.unique(table["owner"].to_numpy(), return_inverse=True)[1]
        items, col_idx = np.unique(table["item"].to_numpy(), return_inverse=True)
        values = table["value"].to_numpy()
        left, right = (
            items[items // tile_size == tile_id.as_py()] for tile_id in key[1:]
        )

        sums = np.zeros((len(left), len(right)))
        owner_order = np.argsort(owner_idx)
        batch_starts = (
            np.flatnonzero(np.diff(owner_idx[owner_order] // _OWNERS_PER_BATCH)) + 1
        )
        for batch in np.split(owner_order, batch_starts):
            row_idx = owner_idx[batch] % _OWNERS_PER_BATCH
            dense = np.zeros((row_idx.max() + 1, len(items)), values.dtype)
            dense[row_idx, col_idx[batch]] = values[batch]
            sums += dense[:, : len(left)].T @ dense[:, -len(right) :]
        a, b = np.nonzero((sums != 0) & (left[:, None] <= right))
        return pa.table({"a": left[a], "b": right[b], "value": sums[a, b]})

    item_tile = F.floor(F.col("item") / tile_size)
    partner_tiles = F.array(item_tile)
    if item_count > tile_size:
        partner_tiles = F.collect_set(item_tile).over(Window.partitionBy("owner"))
    with_partners = entries.withColumn("partners", partner_tiles)
    replicated = with_partners.withColumn("partner", F.explode("partners")).select(
        F.least(item_tile, "partner").alias("left"),
        F.greatest(item_tile, "partner").alias("right"),
        "owner",
        F.col("item").cast("int"),
        "value",
    )
    blocks = partition_by_stripe(replicated, stripe_count(entries)).groupBy(
        "stripe", "left", "right"
    )
    partial_sums = blocks.applyInArrow(multiply_tiles, "a int, b int, value double")
    return partial_sums.groupBy("a", "b").agg(F.sum("value").alias("value"))
