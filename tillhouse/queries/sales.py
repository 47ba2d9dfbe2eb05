"""Sales reports on the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.publish import write_extract
from tillhouse.plans import sales
from tillhouse.sources.dataset import read_star
from tillhouse.sources.folders import scratch_path


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give total revenue and the mean, smallest and largest order."""
    return sales.revenue_summary(read_star(spark, data_dir).facts)


def bi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema as a denormalized purchase table for BI tools, and read it back."""
    return write_extract(read_star(spark, data_dir), scratch_path(spark, "extract"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers by region, category and season, with all subtotals."""
    return sales.revenue_cube(read_star(spark, data_dir))


def demographic_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customers and spend by age group, gender and subscription status."""
    return sales.demographic_spend(read_star(spark, data_dir))


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order value and ratings with and without discounts and promo codes."""
    return sales.discount_effect(read_star(spark, data_dir))


def shipping_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down shipping types and payment methods by subscription status."""
    return sales.shipping_payment_mix(read_star(spark, data_dir))


def top_products_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each state."""
    return sales.top_products_per_state(read_star(spark, data_dir))


def seasonal_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue by season, in calendar order."""
    return sales.seasonal_category_revenue(read_star(spark, data_dir))


def size_color_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's demand and refunds by size and color, for inventory planning."""
    return sales.size_color_demand(read_star(spark, data_dir))


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's ratings with its category's to identify underperformers."""
    return sales.product_ratings(read_star(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts by state and category, with subtotals."""
    return sales.approx_distinct_customers(read_star(spark, data_dir))


def approx_order_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per category and season."""
    return sales.approx_order_percentiles(read_star(spark, data_dir))
