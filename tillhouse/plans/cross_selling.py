"""Cross-sell analysis: product affinity and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.baskets import Baskets, symmetrize_pairs
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.schemas import PRODUCT_KEY


def build_product_baskets(purchases: DataFrame) -> Baskets:
    """Build one basket of distinct purchased products per customer."""
    return Baskets.of(purchases, "customer_id", PRODUCT_KEY)


def product_affinity(purchases: DataFrame, min_customers: int = 10) -> DataFrame:
    """Compute confidence and lift for ordered product pairs with at least ``min_customers``."""
    baskets = build_product_baskets(purchases)
    customer_count = baskets.sizes().count()
    pairs = symmetrize_pairs(baskets.pairs(min_customers))
    for side in "ab":
        products = baskets.catalog.select("item", *PRODUCT_KEY, "owners")
        products = products.toDF(side, f"item_{side}", f"category_{side}", f"of_{side}")
        pairs = pairs.join(products, side)
    confidence = F.col("owners") / F.col("of_a")
    return pairs.select(
        "item_a",
        "category_a",
        "item_b",
        "category_b",
        F.col("owners").alias("both_customers"),
        confidence.alias("confidence"),
        (confidence * customer_count / F.col("of_b")).alias("lift"),
    )


def frequent_product_sets(
    purchases: DataFrame,
    min_customers: int = 10,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Find itemsets of two or more products that meet ``min_customers`` and ``min_support``."""
    labelled = purchases.withColumn(
        "product", F.concat_ws("/", "category", "item_purchased")
    )
    baskets = Baskets.of(labelled, "customer_id", ["product"])
    customer_count = baskets.sizes().count()
    itemsets = find_frequent_itemsets(
        baskets, max(min_customers, math.ceil(customer_count * min_support))
    )
    product_names = baskets.catalog.select("item", "product")
    exploded = itemsets.withColumn("item", F.explode("items")).join(
        product_names, "item"
    )
    products = F.array_join(F.sort_array(F.collect_list("product")), "|")
    return (
        exploded.groupBy("items", "owners")
        .agg(products.alias("products"))
        .select(
            "products",
            F.size("items").alias("set_size"),
            F.col("owners").alias("customers"),
            F.try_divide("owners", F.lit(customer_count)).alias("support"),
        )
    )
