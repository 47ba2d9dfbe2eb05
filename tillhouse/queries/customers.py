"""Queries that score, segment and rank customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    cleaning,
    features,
    history,
    retention,
    rfm,
    scoring,
    segments,
)
from tillhouse.queries.workspace import read_clean, read_clean_feed
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import read_feed, read_raw, read_stored_features


def _build_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.materialize_population(customer_rollup(spark, data_dir))


def _get_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored features from a loaded warehouse, or compute them from the dataset."""
    stored_features = read_stored_features(spark, data_dir)
    return (
        customer_features(spark, data_dir)
        if stored_features is None
        else stored_features
    )


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's purchases, along with their first reported attributes."""
    return scoring.customer_rollup(read_clean(spark, data_dir))


def customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 0 to 100 for engagement, loyalty and promotion sensitivity."""
    scored = scoring.with_scores(_build_population(spark, data_dir))
    return scored.select("customer_id", *scoring.SCORE_COLUMNS, "engagement_tier")


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule-based churn risk per customer, increased for non-subscribers who rarely buy."""
    scored = scoring.with_scores(_build_population(spark, data_dir))
    return scored.select(
        "customer_id", "amplified", "churn_risk_score", "churn_risk_tier"
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer exact recency, frequency and monetary (RFM) quartiles and a segment."""
    customers = _build_population(spark, data_dir)
    ranked, thresholds = run_concurrently(
        spark,
        lambda: rfm.with_frequency_rank(customers),
        lambda: rfm.compute_exact_thresholds(customers),
    )
    return rfm.apply_thresholds(ranked, thresholds).select(
        "customer_id", "frequency_rank", *rfm.RFM_COLUMNS
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers using approximate quartile thresholds, avoiding a sort."""
    customers = _build_population(spark, data_dir)
    return rfm.apply_thresholds(
        customers, rfm.compute_approx_thresholds(customers)
    ).select(
        "customer_id",
        "previous_purchases",
        "freq_ordinal",
        "total_spend",
        *rfm.RFM_COLUMNS,
    )


def true_recency_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the feed's customers by observed recency and purchase count instead of proxies."""
    return rfm.observed_rfm(read_clean_feed(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: lifetime value, scores, tiers, frequency bucket and segment."""
    return features.customer_features(read_clean(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer history, with a new version per subscription or purchase frequency change."""
    return history.build_customer_versions(read_clean(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per engagement tier, churn tier and segment, ranked by descending size."""
    return segments.segment_distribution(_get_features(spark, data_dir))


def segment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer count and spend per tier, frequency bucket and segment."""
    return segments.segment_value(_get_features(spark, data_dir))


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's category mix, with lift and promotional revenue."""
    return segments.segment_category_mix(
        read_clean(spark, data_dir), _get_features(spark, data_dir)
    )


def retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top 100 customers at high churn risk, ranked by lifetime value."""
    return segments.retention_targets(
        read_clean(spark, data_dir), _get_features(spark, data_dir)
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and assign ABC classes at 80% and 95% of cumulative spend."""
    return segments.spend_concentration(customer_rollup(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report segment transitions after the feed is appended to the historical data."""
    raw = read_raw(spark, data_dir)
    feed = read_feed(spark, data_dir)
    before, after = run_concurrently(
        spark,
        lambda: features.customer_features(cleaning.clean_purchases(raw)),
        lambda: features.customer_features(
            cleaning.clean_purchases(cleaning.union_with_feed(raw, feed))
        ),
    )
    return segments.segment_migration(before, after)


def segment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rule-based tiers and segments against observed retention and spend."""
    raw = read_raw(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return retention.segment_outcomes(_get_features(spark, data_dir), raw, feed)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each customer's first week in the feed."""
    return retention.cohort_retention(read_clean_feed(spark, data_dir))


def observed_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customers' self-reported and observed purchase frequency."""
    return retention.observed_frequency(read_clean_feed(spark, data_dir))
