"""Queries for product affinity, recommendations and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import ratings
from tillhouse.models.recommendations import recommend_products
from tillhouse.plans import cross_selling
from tillhouse.queries.workspace import read_clean
from tillhouse.sources.dataset import read_feed, read_star
from tillhouse.sources.folders import scratch_path


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs purchased by at least ten customers, with confidence and lift."""
    return cross_selling.product_affinity(read_clean(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from customer purchases as candidates for product bundles."""
    return cross_selling.frequent_product_sets(read_clean(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products each customer has not purchased, and count hits against the feed."""
    clean = read_clean(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return recommend_products(clean, feed, scratch_path(spark, "recommendations"))


def adjusted_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product ratings adjusted for reviewer bias."""
    return ratings.adjusted_product_ratings(read_star(spark, data_dir).facts)
