"""Summing up each customer's purchases, and the scores and tiers that follow from that.

Scores are computed in doubles in the order written here and rounded once. Reordering a formula
can move a customer across a tier's edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_match
from tillhouse.functions.numbers import round_score, scale_to_100, stable_mean
from tillhouse.operators.frames import materialize
from tillhouse.schemas import SCORE

SCORE_COLUMNS = ("engagement_score", "loyalty_score", "promo_sensitivity_score")

# Tiers by their highest score.
TIERS = {33: "Low", 66: "Medium"}

Bounds = dict[str, tuple[float | None, float | None]]


def customer_rollup(clean: DataFrame, **extra: Column) -> DataFrame:
    """One row per customer with totals, first stated attributes and any ``extra`` aggregates.

    Every aggregate combines on the map side, so a shared account costs one row per task.
    """
    stated_frequency = F.when(F.isnotnull("frequency_of_purchases"), F.col("row_id"))
    return clean.groupBy("customer_id").agg(
        F.count("*").alias("transaction_count"),
        F.sum("purchase_amount_usd").alias("total_spend"),
        (F.sum("purchase_amount_usd") / F.count("*")).alias("avg_spend"),
        stable_mean(F.col("review_rating")).alias("avg_rating"),
        F.count_if("promo_code_used").alias("promo_used_count"),
        F.count_if("discount_applied").alias("discount_used_count"),
        F.min_by("previous_purchases", "row_id").alias("previous_purchases"),
        F.min_by("frequency_of_purchases", stated_frequency).alias(
            "frequency_of_purchases"
        ),
        F.min_by("subscription_status", "row_id").alias("subscription_status"),
        F.coalesce(F.min_by("freq_ordinal", stated_frequency), F.lit(0)).alias(
            "freq_ordinal"
        ),
        *(aggregate.alias(name) for name, aggregate in extra.items()),
    )


def materialize_population(rollup: DataFrame) -> DataFrame:
    """Materialize a rollup for the several passes that scoring makes over it.

    Without its one text column, the rollup runs as a hash aggregate instead of a sort.
    """
    return materialize(rollup.drop("frequency_of_purchases"))


def compute_scaling_bounds(customers: DataFrame, *measures: str) -> Bounds:
    """The least and greatest value of each measure over all customers."""
    extremes = customers.agg(
        *(F.struct(F.min(name), F.max(name)) for name in measures)
    ).first()
    return {name: tuple(pair) for name, pair in zip(measures, extremes, strict=True)}


def assign_tier(score: Column) -> Column:
    """Low, Medium or High; a score on an edge belongs to the lower tier."""
    return first_match(((score <= top, label) for top, label in TIERS.items()), "High")


def _subscription_points() -> Column:
    return F.when(F.col("subscription_status"), 100.0).otherwise(0.0)


def engagement_columns(frequency: Column, history: Column) -> dict[str, Column]:
    """Engagement and its inverse, churn risk, from frequency and history scaled to 0..100.

    The risk is a quarter higher for customers who buy at most quarterly and don't subscribe.
    """
    engagement = round_score(
        frequency * 0.4 + history * 0.4 + _subscription_points() * 0.2
    )
    base_risk = round_score(100 - engagement)
    amplified = ~F.col("subscription_status") & (F.col("freq_ordinal") <= 1)
    raised_risk = round_score(F.least(base_risk * 1.25, F.lit(100.0)))
    risk = F.when(amplified, raised_risk).otherwise(base_risk)
    return {
        "engagement_score": engagement.cast(SCORE),
        "engagement_tier": assign_tier(engagement),
        "amplified": amplified,
        "churn_risk_score": risk.cast(SCORE),
        "churn_risk_tier": assign_tier(risk),
    }


def with_scores(customers: DataFrame) -> DataFrame:
    """Add engagement, loyalty, promotion sensitivity and churn risk to a population."""
    bounds = compute_scaling_bounds(
        customers, "freq_ordinal", "previous_purchases", "avg_rating"
    )
    frequency, history, rating = (
        scale_to_100(F.col(name), *bounds[name]) for name in bounds
    )
    loyalty = history * 0.6 + _subscription_points() * 0.2 + rating * 0.2
    offers_taken = F.col("promo_used_count") + F.col("discount_used_count")
    promo_sensitivity = offers_taken / (2 * F.col("transaction_count")) * 100
    return customers.withColumns(
        {
            **engagement_columns(frequency, history),
            "loyalty_score": round_score(loyalty).cast(SCORE),
            "promo_sensitivity_score": round_score(promo_sensitivity).cast(SCORE),
        }
    )
