"""Test sales, segment and retention reports against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    PURCHASED_AT,
    make_feed_df,
    make_df,
    make_raw_df,
    collect_sorted_rows,
)
from tillhouse import schemas
from tillhouse.plans import quality, retention, sales, segments
from tillhouse.plans.cleaning import clean_purchases
from tillhouse.plans.star import StarSchema, dim_season
from tillhouse.sources import dataset


@pytest.fixture
def star(spark):
    columns = "customer_sk location_sk season_sk purchase_amount_usd review_rating discount_applied"
    facts = [
        (1, 1, 1, 10, Decimal(4), False),
        (1, 1, 2, 30, Decimal(5), False),
        (2, 1, 1, 15, None, True),
        (None, 9, 1, None, Decimal(2), True),
    ]
    defaults = {"product_sk": 1, "promo_code_used": False}
    return StarSchema(
        make_df(
            spark,
            dataset.STORED_FACTS,
            [dict(zip(columns.split(), f)) | defaults for f in facts],
        ),
        make_df(spark, dataset.STORED_CUSTOMERS, []),
        make_df(spark, schemas.DIM_PRODUCT, [(1, "Boot", "Footwear")]),
        make_df(spark, dataset.STORED_LOCATIONS, [(1, "Ohio")]),
        dim_season(spark),
    )


def make_features_df(spark, *customers):
    columns = ("customer_id", "clv_proxy", "rfm_segment", "churn_risk_tier")
    scores = {"engagement_score": Decimal(10), "promo_sensitivity_score": Decimal(50)}
    return make_df(
        spark, schemas.FEATURES, [dict(zip(columns, row)) | scores for row in customers]
    )


def make_visits_df(spark, *rows):
    """Build a cleaned feed from (customer ID, days since March 1, stated frequency) tuples."""
    timestamps = (PURCHASED_AT + timedelta(days=day) for _, day, _ in rows)
    overrides = (
        {
            "customer_id": customer_id,
            "frequency_of_purchases": frequency,
            "purchased_at": ts,
            "exported_at": ts,
        }
        for (customer_id, _, frequency), ts in zip(rows, timestamps)
    )
    return clean_purchases(make_feed_df(spark, *overrides))


def test_revenue_cube_counts_distinct_customers_per_subtotal(star):
    cube = collect_sorted_rows(sales.revenue_cube(star))
    assert len(cube) == 16
    assert (None, None, None, 4, 55, 55 / 3, 2) in cube
    assert ("Midwest", None, "Winter", 2, 25, 12.5, 2) in cube
    assert (None, "Footwear", "Spring", 1, 30, 30.0, 1) in cube
    assert ("Unknown", "Footwear", "Winter", 1, 0, None, 0) in cube


def test_discount_effect_compares_discounted_and_full_price_orders(star):
    assert collect_sorted_rows(sales.discount_effect(star)) == [
        ("Footwear", False, False, 2, 0.5, 20.0, 4.5, 1.0),
        ("Footwear", True, False, 2, 0.5, 15.0, 2.0, 0.75),
    ]


def test_segment_value(spark):
    features_df = make_features_df(
        spark, (1, 10, "Loyal"), (2, 50, "Loyal"), (3, 40, "At Risk")
    )
    assert collect_sorted_rows(
        segments.segment_value(features_df).filter("scheme = 'rfm_segment'")
    ) == [
        ("rfm_segment", "At Risk", 1, 40, 0.4, 40.0, 10.0, 50.0),
        ("rfm_segment", "Loyal", 2, 60, 0.6, 30.0, 10.0, 50.0),
    ]


def test_segment_migration(spark):
    before_df = make_features_df(spark, (1, 10, "Loyal"), (2, 50, "Loyal"))
    after_df = make_features_df(
        spark, (1, 10, "At Risk"), (2, 70, "Loyal"), (3, 5, "At Risk")
    )
    assert collect_sorted_rows(segments.segment_migration(before_df, after_df)) == [
        ("Loyal", "At Risk", 1, 10, 10, 0.5),
        ("Loyal", "Loyal", 1, 50, 70, 0.5),
        ("New", "At Risk", 1, 0, 5, 1.0),
    ]


def test_retention_targets_are_ranked_within_their_most_frequent_region(spark):
    locations = [
        (1, "Utah"),
        (1, "Ohio"),
        (1, "Iowa"),
        (2, "Ohio"),
        (3, "Ohio"),
        (4, "Ohio"),
    ]
    locations += [(5, "Utah"), (5, "Ohio")]
    raw_df = make_raw_df(
        spark,
        *(
            {"customer_id": customer_id, "location": state}
            for customer_id, state in locations
        ),
    )
    customers = [
        (1, 10, "High"),
        (2, 30, "High"),
        (3, 10, "High"),
        (4, 99, "Low"),
        (5, 1, "High"),
    ]
    features_df = make_features_df(
        spark,
        *((customer_id, clv, "Loyal", risk) for customer_id, clv, risk in customers),
    )
    targets_df = segments.retention_targets(
        clean_purchases(raw_df), features_df, count=2
    )
    assert collect_sorted_rows(targets_df, "region", "place", "customer_id") == [
        ("Midwest", 1, 2),
        ("Midwest", 2, 1),
        ("West", 1, 5),
    ]


def test_segment_outcomes_ignore_purchases_already_in_history(spark):
    features_df = make_features_df(spark, (1, 0, "Loyal"), (2, 0, "Loyal"))
    feed_df = make_feed_df(
        spark, {"customer_id": 2}, {"customer_id": 2, "row_id": 101}, {"row_id": 1}
    )
    outcomes_df = retention.segment_outcomes(
        features_df, make_raw_df(spark, {}), feed_df
    )
    assert collect_sorted_rows(outcomes_df.filter("label = 'Loyal'")) == [
        ("rfm_segment", "Loyal", 2, 1, 0.5, 20)
    ]


def test_cohorts_start_on_mondays(spark):
    clean_df = make_visits_df(
        spark, (1, 0, None), (2, 1, None), (1, 2, None), (1, 3, None), (3, 2, None)
    )
    assert collect_sorted_rows(retention.cohort_retention(clean_df)) == [
        (date(2025, 2, 24), 0, 2, 40, 1.0),
        (date(2025, 2, 24), 1, 1, 40, 0.5),
        (date(2025, 3, 3), 0, 1, 20, 1.0),
    ]


def test_observed_frequency_recovers_quarterly_rate_from_six_week_feed(spark):
    weekly = [(100, day, "Weekly") for day in range(0, 43, 7)]
    # With a mean purchase interval of 91 days, 6 of 13 customers return within 42 days.
    quarterly = [(n, 0, "Quarterly") for n in range(13)] + [
        (n, 8, None) for n in range(6)
    ]
    assert collect_sorted_rows(
        retention.observed_frequency(make_visits_df(spark, *weekly, *quarterly))
    ) == [
        ("Infrequent", 91, 13, 7 / 13, 6, 546, 1 / 91, 91.0),
        ("Weekly", 7, 1, 0.0, 6, 42, 1 / 7, 7.0),
    ]


def test_amount_outliers_differ_from_median_by_at_least_a_factor_of_five(spark):
    amounts = [20, 20, 20, 99, 100, 5, 4, 0, -20, -100]
    clean_df = clean_purchases(
        make_raw_df(spark, *({"purchase_amount_usd": amount} for amount in amounts))
    )
    outliers = collect_sorted_rows(
        quality.find_amount_outliers(clean_df), "purchase_amount_usd", "usual_amount"
    )
    assert outliers == [(-100, 20), (0, 20), (4, 20), (100, 20)]
