"""Per-customer feature engineering for the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import clamp
from tillhouse.functions.vocabulary import RATING_SCALE
from tillhouse.plans.scoring import customer_rollup

# None of these features is derived from subscription status.
BEHAVIOUR_FEATURES = (
    "log_purchases",
    "log_order_value",
    "log_previous_purchases",
    "freq_ordinal",
    "avg_rating",
    "discount_share",
    "promo_share",
    "plausible_age",
    "age_unknown",
)

SHIPPING_HASH_BUCKETS = 32

_VALID_AGE_RANGE = (10, 100)


def shipping_share_aggregates() -> dict[str, Column]:
    """Return aggregates for ``build_customer_profiles``: purchase share per shipping type bucket.

    Shipping types are feature-hashed, so rare and unseen values are handled like any other.
    """
    bucket = F.pmod(F.hash("shipping_type"), F.lit(SHIPPING_HASH_BUCKETS))
    return {
        f"shipping_share_{index}": F.count_if(bucket == index) / F.count("*")
        for index in range(SHIPPING_HASH_BUCKETS)
    }


def build_customer_profiles(purchases: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate cleaned purchases per customer and add non-null behaviour features.

    Counts and dollar amounts are log-transformed so that a shared account doesn't dominate the fit.
    """
    age = F.avg(F.when(F.col("age").between(*_VALID_AGE_RANGE), F.col("age")))
    purchase_count = F.col("transaction_count")
    return (
        customer_rollup(purchases, age=age, **extra_aggs)
        .drop("frequency_of_purchases")
        .withColumns(
            {
                "log_purchases": F.log(purchase_count),
                "log_order_value": F.log1p(F.greatest("avg_spend", F.lit(0))),
                "log_previous_purchases": F.log1p(
                    F.greatest("previous_purchases", F.lit(0))
                ),
                "discount_share": F.col("discount_used_count") / purchase_count,
                "promo_share": F.col("promo_used_count") / purchase_count,
                "avg_rating": clamp("avg_rating", *RATING_SCALE),
                "plausible_age": F.coalesce("age", F.lit(0.0)),
                "age_unknown": F.isnull("age"),
            }
        )
    )
