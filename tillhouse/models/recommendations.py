"""Product recommendations using item-based collaborative filtering.

A candidate's score is the sum of its similarities to the products a customer has bought, where
similarity is the fraction of a product's buyers who also bought the candidate (Deshpande and
Karypis, 2004). Ties are broken by popularity, so each customer's list is the exact top N over
the whole catalog.

Scores are the product of the interaction and similarity matrices. Each task multiplies a stripe
(hash partition) of customers by a tile of columns and returns only its top N, so individual score
contributions are never materialized as rows.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.evaluation import report_metrics
from tillhouse.operators.baskets import Baskets, symmetrize_pairs
from tillhouse.operators.frames import stage, union_all
from tillhouse.operators.gram import stripe_count
from tillhouse.operators.groups import top_n_per_group
from tillhouse.operators.lookup import Lookup
from tillhouse.plans.cleaning import normalize
from tillhouse.plans.cross_selling import build_product_baskets
from tillhouse.schemas import PRODUCT_KEY

TILE_CELLS = 2**23

# Added to a product's buyer count to shrink similarities that are based on few buyers.
_SHRINKAGE = 10


def compute_item_similarity(baskets: Baskets) -> DataFrame:
    """Return a similarity ``score`` from product ``a`` to each ``b`` that shares a buyer."""
    buyer_counts = baskets.catalog.select(
        F.col("item").alias("a"), F.col("owners").alias("buyers")
    )
    pairs = Lookup(buyer_counts, ["a"]).attach(symmetrize_pairs(baskets.pairs(1)), "b")
    similarity = F.col("owners") / (F.col("buyers") + _SHRINKAGE)
    # Multiples of 2**-20 sum exactly in floating point, so ties don't depend on summation order.
    return pairs.select("a", "b", (F.ceil(similarity * 2**20) / 2**20).alias("score"))


def recommend_popular_items(baskets: Baskets, top_n: int) -> DataFrame:
    """Return the ``top_n`` most popular items not already in each ``owner``'s basket."""
    # Item IDs are ordered by popularity, and basket size is bounded by the catalog size.
    owned = baskets.holdings.groupBy("owner").agg(F.collect_list("item").alias("items"))
    candidates = F.sequence(
        F.lit(0), F.least(F.size("items") + top_n, F.lit(baskets.item_count)) - 1
    )
    unowned = F.slice(F.sort_array(F.array_except(candidates, "items")), 1, top_n)
    return owned.select("owner", F.explode(unowned).alias("item"))


def recommend(baskets: Baskets, top_n: int, tile_cells: int = TILE_CELLS) -> DataFrame:
    """Return each ``owner``'s ``top_n`` unowned items, with ``score`` and rank (``place``)."""
    num_items = max(baskets.item_count, 1)
    tile_width = min(max(tile_cells // num_items, 1), num_items)

    def get_tile_top_n(
        key: tuple, interactions: pa.Table, similarities: pa.Table
    ) -> pa.Table:
        tile_start = key[1].as_py() * tile_width
        tile_items = np.arange(tile_start, min(tile_start + tile_width, num_items))
        similarity_matrix = np.zeros((num_items, len(tile_items)))
        for a, b, score in zip(
            similarities["a"].to_numpy(),
            similarities["b"],
            similarities["score"],
            strict=True,
        ):
            similarity_matrix[a, b.values.to_numpy() - tile_start] = (
                score.values.to_numpy()
            )
        similarity_matrix[tile_items, tile_items - tile_start] = -np.inf

        interactions = interactions.select(["owner", "item"]).sort_by("owner")
        owned_items = interactions["item"].to_numpy()
        owners, starts = np.unique(interactions["owner"].to_numpy(), return_index=True)
        top_indices = np.zeros((len(owners), min(top_n, len(tile_items))), np.int32)
        top_scores = np.zeros(top_indices.shape)
        for row, (start, end) in enumerate(
            pairwise(np.append(starts, len(owned_items)))
        ):
            item_scores = similarity_matrix[owned_items[start:end]].sum(axis=0)
            top_indices[row] = np.argsort(-item_scores, kind="stable")[:top_n]
            top_scores[row] = item_scores[top_indices[row]]
        is_unowned = top_scores >= 0
        arrays = [
            np.repeat(owners, is_unowned.sum(axis=1)),
            top_indices[is_unowned] + tile_start,
            top_scores[is_unowned],
        ]
        return pa.table(arrays, ["owner", "item", "score"])

    def explode_range(stop: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(stop - 1)))

    num_stripes = stripe_count(baskets.holdings)
    striped_interactions = baskets.holdings.withColumn(
        "stripe", F.pmod(F.hash("owner"), F.lit(num_stripes))
    )
    similarities = compute_item_similarity(baskets).withColumn(
        "tile", F.floor(F.col("b") / tile_width).cast("int")
    )
    # Similarities are replicated to every stripe, so shuffle them as one row per product and tile.
    packed = similarities.groupBy("tile", "a").agg(
        F.collect_list(F.struct("b", "score")).alias("votes")
    )
    similarities = packed.select("tile", "a", "votes.b", "votes.score")
    left = striped_interactions.withColumn(
        "tile", explode_range(math.ceil(num_items / tile_width))
    ).groupBy("stripe", "tile")
    right = similarities.withColumn("stripe", explode_range(num_stripes)).groupBy(
        "stripe", "tile"
    )
    candidates = left.cogroup(right).applyInArrow(
        get_tile_top_n, "owner bigint, item int, score double"
    )
    return top_n_per_group(candidates, ["owner"], [F.desc("score"), "item"], top_n)


def count_hits(
    catalog: Lookup, feed: DataFrame, **recommendations: DataFrame
) -> dict[str, int]:
    """Count the (``owner``, ``item``) pairs of each named list that were purchased in the feed."""
    future_purchases = normalize(
        feed.select("row_id", F.col("customer_id").alias("owner"), *PRODUCT_KEY)
    )
    purchased = (
        catalog.attach(future_purchases, "row_id").select("owner", "item").distinct()
    )
    recommended = union_all(
        df.select("owner", "item", F.lit(name).alias("list"))
        for name, df in recommendations.items()
    )
    hits = (
        recommended.join(purchased, ["owner", "item"], "left_semi")
        .groupBy("list")
        .count()
    )
    return dict.fromkeys(recommendations, 0) | dict(hits.collect())


def recommend_products(
    purchases: DataFrame, feed: DataFrame, path: str, top_n: int = 5
) -> DataFrame:
    """Recommend the ``top_n`` products for each customer from the cleaned purchases.

    ``feed`` is used only for evaluation. Hit counts for the recommendations and a popularity
    baseline are saved under ``path``.
    """
    baskets = build_product_baskets(purchases)
    baseline = recommend_popular_items(baskets, top_n)
    recommendations = stage(recommend(baskets, top_n))
    product_lookup = Lookup(baskets.catalog, PRODUCT_KEY)
    hits = count_hits(
        product_lookup, feed, hits=recommendations, hits_of_most_bought=baseline
    )
    report_metrics(purchases.sparkSession, path, hits)
    enriched = Lookup(baskets.catalog, ["item"]).attach(recommendations, "owner")
    return enriched.select(
        F.col("owner").alias("customer_id"), "place", *PRODUCT_KEY, "score"
    )
