"""Market basket construction and item co-occurrence counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import stage
from tillhouse.operators.gram import TILE_SIZE, compute_gram_matrix
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.numbering import with_row_numbers

_MASK_BITS = 63


@dataclass(frozen=True)
class Baskets:
    """Distinct (``owner``, ``item``) pairs in ``holdings``, with item metadata in ``catalog``.

    Item IDs start at 0, ordered by descending support (``owners``) and then by natural key.
    """

    holdings: DataFrame
    catalog: DataFrame
    item_count: int

    @classmethod
    def of(cls, df: DataFrame, owner_col: str, item_cols: Sequence[str]) -> Baskets:
        """Build one basket per ``owner_col`` value, identifying items by ``item_cols``."""
        interactions = stage(
            df.select(F.col(owner_col).alias("owner"), *item_cols).distinct()
        )
        popularity = interactions.groupBy(*item_cols).agg(F.count("*").alias("owners"))
        catalog = with_row_numbers(
            popularity, "item", [F.desc("owners"), *item_cols], start=0
        )
        catalog = catalog.withColumn("item", F.col("item").cast("int"))
        indexed = Lookup(catalog, item_cols).attach(interactions, "owner", "inner")
        return cls(stage(indexed.select("owner", "item")), catalog, catalog.count())

    def sizes(self) -> DataFrame:
        """Return the basket ``size`` for each ``owner``."""
        return self.holdings.groupBy("owner").agg(F.count("*").alias("size"))

    def common(self, min_support: int) -> Baskets:
        """Filter the baskets to items with at least ``min_support`` owners."""
        catalog = self.catalog.filter(F.col("owners") >= min_support)
        item_count = catalog.count()
        return Baskets(
            self.holdings.filter(F.col("item") < item_count), catalog, item_count
        )

    def pairs(self, min_support: int, tile_size: int = TILE_SIZE) -> DataFrame:
        """Return item pairs ``a`` < ``b`` that meet ``min_support``, with exact ``owners`` counts.

        A single oversized basket would make the co-occurrence matrix dense. Fewer than
        ``min_support`` baskets cannot make a pair frequent on their own, so up to
        ``min_support - 1`` of the largest are excluded from the matrix product. Their counts are
        then added to the pairs found in the remaining baskets.
        """
        frequent = self.common(min_support)
        skewed_owners = []
        if frequent.item_count > tile_size:
            largest = (
                frequent.sizes()
                .filter(F.col("size") > tile_size)
                .orderBy(F.desc("size"))
            )
            skewed_owners = [
                row.owner for row in largest.take(min(min_support - 1, _MASK_BITS))
            ]

        unskewed = frequent.holdings.filter(~F.col("owner").isin(skewed_owners))
        indicators = unskewed.withColumn("value", F.lit(1).cast("float"))
        pair_counts = compute_gram_matrix(
            indicators, frequent.item_count, tile_size
        ).filter("a < b")
        if skewed_owners:
            pair_counts = frequent._add_baskets(pair_counts, skewed_owners)
        pairs = pair_counts.select(
            "a", "b", F.col("value").cast("bigint").alias("owners")
        )
        return pairs.filter(F.col("owners") >= min_support)

    def _add_baskets(self, pair_counts: DataFrame, owners: list[int]) -> DataFrame:
        """Add the owners' baskets to the pair counts, using item bitmasks with a bit per owner."""
        bit_index = (
            F.array_position(F.lit(owners).cast("array<bigint>"), F.col("owner")) - 1
        )
        item_bits = self.holdings.select(
            "item", bit_index.cast("int").alias("bit")
        ).filter("bit >= 0")
        masks = item_bits.groupBy("item").agg(F.bit_or(F.expr("shiftleft(1L, bit)")))
        for side, other in ("ab", "ba"):
            pair_counts = Lookup(masks.toDF(side, f"mask_{side}"), [side]).attach(
                pair_counts, other
            )
        shared_count = F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b")))
        return pair_counts.withColumn(
            "value", F.col("value") + F.coalesce(shared_count, F.lit(0))
        )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair as both (a, b) and (b, a), keeping its ``owners`` count."""
    swapped = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.select(F.inline(F.array(F.struct("a", "b"), swapped)), "owners")
