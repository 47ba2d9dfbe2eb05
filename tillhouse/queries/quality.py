"""Data cleaning and data quality queries for raw purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.quarantine import quarantine_rejects
from tillhouse.operators.frames import repartition_small_scan
from tillhouse.plans import quality
from tillhouse.plans.cleaning import PurchaseCleaner
from tillhouse.queries.workspace import create_scratch_warehouse, read_clean
from tillhouse.sources.dataset import read_feed, read_raw


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse flags, normalize text, impute ratings and derive age group, region and frequency."""
    raw = read_raw(spark, data_dir)
    cleaner = PurchaseCleaner(raw)
    quarantine_rejects(cleaner, raw, create_scratch_warehouse(spark).rejected)
    return cleaner.clean(repartition_small_scan(raw, "row_id"))


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid purchases and list each with its rejection reason."""
    raw = read_raw(spark, data_dir)
    quarantine = create_scratch_warehouse(spark).rejected
    quarantine_rejects(PurchaseCleaner(raw), raw, quarantine)
    return quarantine.read().select("row_id", "customer_id", "reason")


def cleaning_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each cleaning rule and report whether a strict load would fail."""
    return quality.cleaning_gate(read_raw(spark, data_dir))


def category_rating_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median used to impute each category's ratings, and its effect on the mean."""
    return quality.category_rating_medians(read_raw(spark, data_dir))


def text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw spelling with its normalized value, to review which variants are merged."""
    return quality.text_variants(read_raw(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each customer's raw rows and revenue with rejected, dropped and loaded totals."""
    raw = read_raw(spark, data_dir)
    return quality.revenue_reconciliation(PurchaseCleaner(raw).screen(raw))


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations, frequencies and seasons missing from the lookup tables."""
    return quality.unmapped_values(read_clean(spark, data_dir))


def repeated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate purchases and the affected revenue."""
    raw = read_raw(spark, data_dir)
    return quality.find_duplicate_purchases(
        PurchaseCleaner(raw).clean(repartition_small_scan(raw, "row_id"))
    )


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers from each product's median price: bulk orders, giveaways or entry errors."""
    return quality.find_amount_outliers(read_clean(spark, data_dir))


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting gender, age group, subscription or frequency values."""
    return quality.find_attribute_conflicts(read_clean(spark, data_dir))


def upstream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's nulls and value distribution between historical data and the feed."""
    return quality.upstream_drift(read_raw(spark, data_dir), read_feed(spark, data_dir))


def heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume customers (shared or trade accounts) with at least 0.2% of all purchases."""
    return quality.find_high_volume_customers(read_raw(spark, data_dir))
