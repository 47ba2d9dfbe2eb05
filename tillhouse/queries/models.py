"""Queries that fit a model and score every customer or purchase with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import scoring
from tillhouse.models import clusters, customers, ratings, uplift
from tillhouse.plans.cleaning import union_with_feed
from tillhouse.queries.customers import customer_scores
from tillhouse.queries.workspace import create_scratch_warehouse, read_clean
from tillhouse.sources.dataset import read_feed, read_raw
from tillhouse.sources.folders import scratch_path


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into six clusters by engagement, loyalty and promotion sensitivity."""
    return clusters.cluster_customers(customer_scores(spark, data_dir))


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict customer churn, using absence from the feed as the training label."""
    raw = read_raw(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return customers.train_churn_model(raw, feed, scratch_path(spark, "churn-model"))


def future_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's next-period spend, using training labels from the feed."""
    raw = read_raw(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return customers.train_spend_model(raw, feed, scratch_path(spark, "spend-model"))


def subscription_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's subscription propensity from their purchase behaviour."""
    clean = read_clean(spark, data_dir)
    return customers.train_subscription_model(
        clean, scratch_path(spark, "subscription-model")
    )


def score_with_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three customer models, then reuse them on existing and new customers."""
    raw = read_raw(spark, data_dir)
    feed = read_feed(spark, data_dir)
    path = scratch_path(spark, "models")
    scoring.train_models(raw, feed, path)
    scores = scoring.store_predictions(
        create_scratch_warehouse(spark), union_with_feed(raw, feed), path
    )
    existing = (
        read_clean(spark, data_dir)
        .selectExpr("customer_id", "false AS is_new")
        .distinct()
    )
    return existing.join(scores, "customer_id", "right").fillna({"is_new": True})


def rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each purchase's rating from its customer and product to impute missing ratings."""
    raw = read_raw(spark, data_dir)
    return ratings.train_rating_model(raw, scratch_path(spark, "rating-model"))


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate promotion uplift, in USD, on each customer's order value and subsequent spend."""
    return uplift.promo_uplift(read_raw(spark, data_dir), read_feed(spark, data_dir))
