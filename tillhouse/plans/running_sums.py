"""Per-customer partial aggregates, merged across batches to rescore without rereading purchases.

Missing ratings are imputed with a median that later purchases can change. Unrated purchases are
therefore aggregated separately by category and imputed only when the aggregates are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import split_for_stable_sum
from tillhouse.functions.vocabulary import frequency_ordinal
from tillhouse.operators.lookup import Lookup
from tillhouse.plans.cleaning import given_rating, normalize, unrated_category

_ADDITIVE_COLUMNS = (
    "transaction_count",
    "total_spend",
    "promo_used_count",
    "discount_used_count",
)
_FIRST_VALUE_COLUMNS = ("previous_purchases", "subscription_status")


def customer_sums(usable: DataFrame) -> DataFrame:
    """Aggregate valid raw rows by customer and, for unrated purchases, by category."""
    normalized = normalize(usable.withColumn("median_of", unrated_category()))
    frequency = F.col("frequency_of_purchases")
    frequency_row_id = F.when(frequency.isNotNull(), F.col("row_id"))
    coarse, fine = split_for_stable_sum(given_rating())
    return normalized.groupBy("customer_id", "median_of").agg(
        F.count("*").alias("transaction_count"),
        F.sum("purchase_amount_usd").alias("total_spend"),
        F.count_if("promo_code_used").alias("promo_used_count"),
        F.count_if("discount_applied").alias("discount_used_count"),
        F.sum(coarse).alias("coarse_ratings"),
        F.sum(fine).alias("fine_ratings"),
        F.min("row_id").alias("row_id"),
        *(F.min_by(name, "row_id").alias(name) for name in _FIRST_VALUE_COLUMNS),
        F.min(frequency_row_id).alias("frequency_row_id"),
        F.min_by(frequency_ordinal(frequency), frequency_row_id).alias("freq_ordinal"),
    )


def build_rollup_from_sums(partial_sums: DataFrame, medians: Lookup) -> DataFrame:
    """Merge partial aggregates into the customer rollup, with each customer's first ``row_id``."""
    with_medians = medians.attach(partial_sums, "customer_id")
    valid_sums = with_medians.filter("median_of IS NULL OR median_rating IS NOT NULL")
    count, (coarse, fine) = F.col("transaction_count"), split_for_stable_sum(
        F.col("median_rating")
    )
    coarse_mean = F.sum(F.coalesce("coarse_ratings", count * coarse)) / F.sum(count)
    fine_mean = F.sum(F.coalesce("fine_ratings", count * fine)) / F.sum(count)
    return valid_sums.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        (coarse_mean + fine_mean).alias("avg_rating"),
        F.min("row_id").alias("row_id"),
        *(F.min_by(name, "row_id").alias(name) for name in _FIRST_VALUE_COLUMNS),
        F.coalesce(F.min_by("freq_ordinal", "frequency_row_id"), F.lit(0)).alias(
            "freq_ordinal"
        ),
    )
