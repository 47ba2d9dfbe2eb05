"""Tests for cleaning, quarantine and data quality reports against hand-computed results."""

from __future__ import annotations

import math

import pytest

from tests.support import collect_column, make_feed_df, make_raw_df, collect_sorted_rows
from tillhouse.plans import quality
from tillhouse.plans.cleaning import PurchaseCleaner, clean_purchases


@pytest.fixture
def faulty(spark):
    return make_raw_df(
        spark,
        {"location": " ", "season": None, "age": -1, "purchase_amount_usd": -5},
        {"discount_applied": "Y", "subscription_status": None, "category": None},
        {"promo_code_used": "true", "category": "repairs", "color": " oAT "},
        {"subscription_status": ""},
        {"category": None, "item_purchased": None},
        {"item_purchased": None, "location": None},
        {"location": None, "review_rating": None},
        {"category": "REPAIRS", "review_rating": math.nan},
    )


@pytest.mark.usefixtures("either_path")
def test_imputes_missing_ratings_with_category_median_of_valid_rows(spark):
    raw_df = make_raw_df(
        spark,
        {"category": "shoes", "review_rating": 3.0},
        {"category": " SHOES\t", "review_rating": 4.5},
        {"category": "Shoes", "review_rating": None},
        {"category": "sHOES", "review_rating": math.nan},
        {"category": "", "review_rating": 2.0},
        {"category": "  ", "review_rating": None},
        {"category": "Shoes", "review_rating": 1.0, "discount_applied": "maybe"},
    )
    assert collect_column(clean_purchases(raw_df), "review_rating") == [
        3.0,
        4.5,
        3.75,
        3.75,
        2.0,
        2.0,
    ]
    assert collect_sorted_rows(quality.category_rating_medians(raw_df)) == [
        ("", 2, 1, 2.0, 2.0, 2.0),
        ("Shoes", 4, 2, 3.75, 3.75, 3.75),
    ]


def test_normalizes_values_not_seen_in_history(spark):
    cleaner = PurchaseCleaner(make_raw_df(spark, {"color": 'sea "green"\\'}))
    incoming_df = make_raw_df(
        spark, {"color": 'sea "green"\\'}, {"color": "OFF-WHITE"}, {"color": None}
    )
    assert collect_column(cleaner.clean(incoming_df), "color") == [
        'Sea "Green"\\',
        "Off-White",
        None,
    ]


def test_cleaning_gate_counts_row_under_every_failed_check(faulty):
    assert collect_sorted_rows(quality.cleaning_gate(faulty)) == [
        ("category", 2, True),
        ("discount_applied", 1, True),
        ("item_purchased", 2, True),
        ("location", 2, True),
        ("missing_rating", 2, False),
        ("promo_code_used", 1, True),
        ("subscription_status", 2, True),
        ("unfilled_rating", 2, True),
    ]
    empty_input_report_df = quality.cleaning_gate(faulty.limit(0))
    assert (
        collect_sorted_rows(empty_input_report_df, "violations", "stops_load")
        == [(0, False)] * 8
    )


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    raw_df = make_raw_df(spark, {"review_rating": 0.0}, {"review_rating": None})
    overrides = {"color": "Ink", "size": " m "}
    feed_df = make_feed_df(
        spark,
        overrides | {"review_rating": -0.0},
        overrides | {"review_rating": math.nan},
    )
    redelivered_df = feed_df.union(feed_df.limit(1))
    drift = {
        name: metrics
        for name, *metrics in collect_sorted_rows(
            quality.upstream_drift(raw_df, redelivered_df)
        )
    }
    assert drift["color"] == [0.0, 0.0, 1, 1, 1.0]
    assert drift["size"] == [0.0, 0.0, 0, 0, 0.0]
    assert drift["review_rating"] == [0.5, 0.5, 0, 0, 0.0]


def test_drift_distance_is_null_when_an_input_is_empty(spark):
    raw_df = make_raw_df(spark, {})
    feed_df = make_feed_df(spark)
    empty_feed_drift_df = quality.upstream_drift(raw_df, feed_df).drop("column_name")
    assert collect_sorted_rows(empty_feed_drift_df) == [(0.0, None, 0, 1, None)] * 14
    both_empty_drift_df = quality.upstream_drift(raw_df.limit(0), feed_df).drop(
        "column_name"
    )
    assert collect_sorted_rows(both_empty_drift_df) == [(None, None, 0, 0, None)] * 14
