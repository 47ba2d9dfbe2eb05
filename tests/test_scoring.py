"""Tests for customer scores, quartiles, segments and history using hand-computed cases."""

from __future__ import annotations

import math
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    EXPORTED_AT,
    collect_column,
    make_feed_df,
    make_df,
    make_raw_df,
    collect_sorted_rows,
    make_customer_overrides,
)
from tillhouse.errors import DuplicateQuartilesError
from tillhouse.plans import history, rfm, scoring, segments, star
from tillhouse.plans.cleaning import clean_purchases
from tillhouse.plans.features import customer_features


def make_customers_df(spark, *overrides):
    return scoring.materialize_population(
        scoring.customer_rollup(clean_purchases(make_raw_df(spark, *overrides)))
    )


@pytest.mark.parametrize("partitions", [1, 17])
def test_customer_features_match_expected_values(spark, partitions):
    columns = (
        "customer_id",
        "purchase_amount_usd",
        "review_rating",
        "previous_purchases",
        "frequency_of_purchases",
        "subscription_status",
        "discount_applied",
        "promo_code_used",
    )
    rows = [
        (1, 20, 3.0, 0, "Annually", "No", "No", "No"),
        (2, 40, 3.5, 10, "quarterly", "No", "Yes", "No"),
        (3, 60, 4.0, 20, "Monthly", "no ", "Yes", "Yes"),
        (4, 80, 4.5, 30, "BI-WEEKLY", "Yes", "No", "Yes"),
        (5, 100, 5.0, 40, "Weekly", " YES", "No", "No"),
    ]
    raw_df = make_raw_df(spark, *(dict(zip(columns, row, strict=True)) for row in rows))
    assert collect_sorted_rows(
        customer_features(clean_purchases(raw_df.repartition(partitions)))
    ) == [
        (1, 20, 0, 0, 0, "Low", "High", "Infrequent", "Hibernating"),
        (2, 40, 20, 20, 50, "Low", "High", "Infrequent", "Hibernating"),
        (3, 60, 40, 40, 100, "Medium", "Medium", "Occasional", "Potential Loyalists"),
        (4, 80, 80, 80, 50, "High", "Low", "Frequent", "Loyal Subscribers"),
        (5, 100, 100, 100, 0, "High", "Low", "Weekly", "Champions"),
    ]


def test_rollup_skips_null_frequency_but_dimension_keeps_it(spark):
    frequencies = [None, "Weekly", "Annually"]
    clean_df = clean_purchases(
        make_raw_df(spark, *({"frequency_of_purchases": f} for f in frequencies))
    )
    columns = ("frequency_of_purchases", "freq_ordinal")
    assert collect_sorted_rows(scoring.customer_rollup(clean_df), *columns) == [
        ("Weekly", 4)
    ]
    assert collect_sorted_rows(star.dim_customer(clean_df), *columns) == [(None, 0)]


def test_constant_columns_scale_to_zero_and_scores_round_half_to_even(spark):
    base_row = {"review_rating": 3.3}
    customers_df = make_customers_df(
        spark,
        base_row | {"discount_applied": "Yes"},
        *[base_row] * 15,
        base_row | {"customer_id": 2},
    )
    assert collect_sorted_rows(
        scoring.with_scores(customers_df), "customer_id", *scoring.SCORE_COLUMNS
    ) == [
        (1, 0, 0, Decimal("3.12")),
        (2, 0, 0, 0),
    ]


def test_tier_upper_bounds_are_inclusive(spark):
    scores_df = make_df(
        spark, "score double", [(s,) for s in (0.0, 33.0, 33.01, 66.0, 66.01, 100.0)]
    )
    tiers = collect_column(
        scores_df.withColumn("tier", scoring.assign_tier(F.col("score"))),
        "tier",
        "score",
    )
    assert tiers == ["Low", "Low", "Medium", "Medium", "High", "High"]


def test_churn_risk_is_increased_and_capped_for_infrequent_non_subscribers(spark):
    cases = [
        (1, False, 1, 100.0),
        (2, False, 1, 10.0),
        (3, False, 2, 100.0),
        (4, True, 1, 100.0),
    ]
    customers_df = make_df(
        spark,
        "row_id int, subscription_status boolean, freq_ordinal int, x double",
        cases,
    )
    scored_df = customers_df.withColumns(
        scoring.engagement_columns(F.lit(0.0), F.col("x"))
    )
    assert collect_column(scored_df, "churn_risk_score") == [75, 100, 60, 40]


def test_assigns_segments_by_rfm_score_and_subscription(spark):
    expected = [
        (3, False, "Hibernating"),
        (4, False, "At Risk"),
        (5, True, "Hibernating"),
        (6, False, "Potential Loyalists"),
        (7, True, "Potential Loyalists"),
        (8, False, "Loyal"),
        (9, True, "Loyal Subscribers"),
        (10, False, "Champions"),
    ]
    cases_df = make_df(
        spark, "points int, subscriber boolean, segment string", expected
    )
    assert (
        collect_sorted_rows(
            cases_df.withColumn(
                "segment", rfm.assign_segment(cases_df.points, cases_df.subscriber)
            )
        )
        == expected
    )


def test_frequency_ties_are_broken_by_customer_id(spark):
    scored_df = rfm.with_rfm(make_customers_df(spark, *make_customer_overrides(6)))
    assert collect_column(scored_df, "f_score", "customer_id") == [1, 1, 2, 3, 4, 4]


@pytest.mark.parametrize(
    "amounts", [[1, 2, 2, 2, 3, 10], [1, 1, 1, 4, 5, 6], [1, 2, 3, 9, 9, 9]]
)
def test_duplicate_quartile_boundaries_raise(spark, amounts):
    rows = (
        row | {"purchase_amount_usd": usd}
        for row, usd in zip(make_customer_overrides(6), amounts, strict=True)
    )
    with pytest.raises(DuplicateQuartilesError, match="total_spend"):
        rfm.compute_exact_thresholds(make_customers_df(spark, *rows))


@pytest.mark.parametrize(
    ("count", "first_id"), [(5, 0), (20_000, 4 * 10**9), (500, 2**62)]
)
def test_approx_thresholds_are_within_rank_tolerance(spark, count, first_id):
    customers_df = spark.range(count).selectExpr(
        f"id + {first_id} AS customer_id",
        "pmod(hash(id, 1), 3) AS previous_purchases",
        "greatest(pmod(hash(id, 2), 9) - 4, 0) AS freq_ordinal",
        "hash(id, 3) AS total_spend",
    )
    thresholds = rfm.compute_approx_thresholds(customers_df)
    quartiles_by_columns = {
        ("previous_purchases",): [(threshold,) for threshold in thresholds.recency],
        ("freq_ordinal", "customer_id"): thresholds.frequency,
        ("total_spend",): [(threshold,) for threshold in thresholds.monetary],
    }
    tolerance = 0.002 * count + 2
    for columns, quartiles in quartiles_by_columns.items():
        sorted_rows = collect_sorted_rows(customers_df, *columns)
        for k, quartile in zip((1, 2, 3), quartiles, strict=True):
            low = math.floor(k * count / 4 - tolerance)
            high = math.ceil(k * count / 4 + tolerance)
            assert (
                sorted_rows[max(low, 1) - 1]
                <= quartile
                <= sorted_rows[min(high, count) - 1]
            )


def test_observed_recency_falls_back_to_export_time(spark):
    day_offsets = [-5, -4, -3, -2, -1]
    time_overrides = [
        {"purchased_at": EXPORTED_AT + timedelta(days=day)} for day in day_offsets
    ]
    time_overrides += [
        {"purchased_at": None},
        {"purchased_at": EXPORTED_AT + timedelta(days=9)},
    ]
    feed_df = make_feed_df(
        spark,
        *(
            a | b
            for a, b in zip(make_customer_overrides(7), time_overrides, strict=True)
        ),
    )
    scored = rfm.observed_rfm(clean_purchases(feed_df)).toArrow().sort_by("customer_id")
    assert scored["last_purchase_at"].to_pylist()[-2:] == [EXPORTED_AT] * 2
    assert scored["r_score"].to_pylist() == [1, 1, 2, 2, 3, 4, 4]


@pytest.mark.usefixtures("either_path")
def test_history_creates_new_version_on_each_change(spark):
    attributes = [
        ("No", None),
        ("No", None),
        ("No", "Weekly"),
        ("No", None),
        ("Yes", None),
        ("No", "weekly"),
    ]
    rows = [
        {"subscription_status": s, "frequency_of_purchases": f} for s, f in attributes
    ]
    clean_df = clean_purchases(make_raw_df(spark, *rows, {"customer_id": 2}))
    assert collect_sorted_rows(history.build_customer_versions(clean_df)) == [
        (1, 1, False, None, 1, 3, 2),
        (1, 2, False, "Weekly", 3, 5, 2),
        (1, 3, True, "Weekly", 5, 6, 1),
        (1, 4, False, "Weekly", 6, None, 1),
        (2, 1, False, "Monthly", 7, None, 1),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("spends", "shares", "classes"),
    [
        ([80, 15, 5, 0, -7], [0.8, 0.95, 1, 1, 1], "ABCCC"),
        ([0, -1], [None, None], "CC"),
    ],
)
def test_value_class_share_thresholds_are_inclusive(spark, spends, shares, classes):
    ranked_df = segments.spend_concentration(
        make_df(spark, "customer_id bigint, total_spend bigint", enumerate(spends))
    )
    assert collect_column(ranked_df, "cumulative_share", "spend_rank") == shares
    assert collect_column(ranked_df, "value_class", "spend_rank") == list(classes)
