"""Tests for full, resumed and incremental warehouse loads, repair and publishing."""

from __future__ import annotations

import math
import re
from dataclasses import replace

import pytest

from tests.support import (
    SimulatedCrash,
    collect_column,
    make_feed_df,
    make_df,
    make_raw_df,
    collect_sorted_rows,
    make_customer_overrides,
    crash_on_write,
)
from tillhouse import schemas
from tillhouse.jobs import incremental
from tillhouse.jobs.repair import deduplicate_dimensions
from tillhouse.jobs.setup import adopt_star, reset_warehouse
from tillhouse.plans.cleaning import clean_purchases
from tillhouse.plans.features import customer_features
from tillhouse.plans.star import StarSchema, dim_season
from tillhouse.sources import dataset


@pytest.fixture
def raw(spark):
    return make_raw_df(
        spark,
        {
            "customer_id": 2**40,
            "season": "autumn",
            "location": "guam",
            "item_purchased": " ",
        },
        *make_customer_overrides(),
        *[
            {
                "color": "🧶" * 3000,
                "size": "",
                "shipping_type": None,
                "review_rating": 3.35,
            }
        ]
        * 2,
        {"customer_id": 77, "discount_applied": "Y"},
    )


@pytest.fixture
def stored(spark):
    """A star schema with surrogate key gaps, duplicate and null natural keys, and an orphan fact."""
    facts = [
        (10, 5, 4, 2, 1),
        (11, 2, 1, 1, 2),
        (20, None, 99, 3, None),
        (21, 9, 7, 1, 4),
    ]
    customers = [
        (2, 1, 40, "Male"),
        (5, 1, 41, None),
        (6, 3, 30, "Female"),
        (8, None, 1, None),
        (9, None, 2, None),
    ]
    products = [
        (1, "Scarf", "Accessories"),
        (4, "Scarf", "Accessories"),
        (6, "Hat", None),
        (7, "Hat", None),
    ]

    def make_partial_df(schema, rows):
        return make_df(
            spark, schema, [dict(zip(schema.names, row, strict=False)) for row in rows]
        )

    return StarSchema(
        make_partial_df(dataset.STORED_FACTS, facts),
        make_partial_df(dataset.STORED_CUSTOMERS, customers),
        make_df(spark, schemas.DIM_PRODUCT, products),
        make_df(spark, dataset.STORED_LOCATIONS, [(1, "Ohio"), (2, "Ohio"), (3, None)]),
        dim_season(spark),
    )


def snapshot_tables(warehouse):
    """Collect the analytics and excluded-row tables, omitting the fact surrogate key."""
    tables = [*warehouse.star_tables().values(), warehouse.features, warehouse.left_out]
    return {
        table.name: collect_sorted_rows(table.read().drop("transaction_sk"))
        for table in tables
    }


@pytest.mark.usefixtures("either_path")
def test_merge_customers_preserves_keys_and_values_missing_from_feed(
    spark, warehouse, stored
):
    adopt_star(warehouse, stored)
    feed_df = make_feed_df(
        spark,
        {"customer_id": 50},
        {"customer_id": 1, "age": 18},
        {"customer_id": 4, "subscription_status": "Y"},
        {"customer_id": 1, "age": None, "gender": " non-binary"},
        {"customer_id": 50, "age": 60},
    )
    merged_df = incremental.merge_customers(warehouse, feed_df)
    assert collect_sorted_rows(
        merged_df.drop("previous_purchases", "frequency_of_purchases")
    ) == [
        (2, 1, 40, "Non-Binary", False, "updated"),
        (5, 1, 41, "Non-Binary", False, "updated"),
        (6, 3, 30, "Female", None, "unchanged"),
        (8, None, 1, None, None, "unchanged"),
        (9, None, 2, None, None, "unchanged"),
        (10, 50, 60, "Female", False, "inserted"),
        (11, 4, 30, "Female", None, "inserted"),
    ]
    snapshot = snapshot_tables(warehouse)
    assert set(
        collect_sorted_rows(incremental.merge_customers(warehouse, feed_df), "outcome")
    ) == {("unchanged",)}
    assert snapshot_tables(warehouse) == snapshot


def test_surrogate_keys_start_at_one_for_empty_dimension(spark, warehouse):
    feed_df = make_feed_df(
        spark,
        {"item_purchased": "tie"},
        {"category": None},
        {},
        {"item_purchased": "TIE"},
    )
    assert collect_sorted_rows(incremental.merge_products(warehouse, feed_df)) == [
        (1, "Tie", "Accessories", True),
        (2, "Scarf", "Accessories", True),
    ]


def test_append_facts_is_idempotent_after_crash(spark, warehouse, stored):
    adopt_star(warehouse, stored)
    feed_df = make_feed_df(
        spark,
        {},
        {"row_id": 101},
        {"location": "Peru", "promo_code_used": "?"},
        {"location": "utah", "season": "Autumn"},
        {
            "location": "iowa",
            "item_purchased": "tie",
            "customer_id": 4,
            "review_rating": None,
        },
    )
    with crash_on_write(warehouse.facts), pytest.raises(SimulatedCrash):
        incremental.append_facts(warehouse, feed_df)
    for _ in range(2):
        incremental.append_facts(warehouse, feed_df)
        facts_df = warehouse.facts.read()
        assert sorted(collect_column(facts_df, "transaction_sk")) == [
            10,
            11,
            20,
            21,
            22,
            23,
        ]
        appended_df = facts_df.filter("row_id IS NOT NULL")
        assert collect_sorted_rows(
            appended_df, "row_id", *schemas.FACT_KEYS, "review_rating"
        ) == [
            (101, 2, 1, 1, 4, 4),
            (105, 10, 8, 5, 4, 4),
        ]
        assert collect_column(warehouse.left_out.read(), "reason") == [
            "promo_code_used",
            "season",
        ]


@pytest.mark.usefixtures("either_path")
def test_deduplicate_dimensions_keeps_lowest_key_and_recovers_from_crash(
    warehouse, stored
):
    adopt_star(warehouse, stored)
    with crash_on_write(warehouse.products), pytest.raises(SimulatedCrash):
        deduplicate_dimensions(warehouse)
    assert deduplicate_dimensions(warehouse).filter("repointed").isEmpty()
    assert collect_sorted_rows(
        warehouse.facts.read(), "transaction_sk", *schemas.FACT_KEYS
    ) == [
        (10, 2, 1, 1, 1),
        (11, 2, 1, 1, 2),
        (20, None, 99, 3, None),
        (21, 9, 7, 1, 4),
    ]
    dimensions = (warehouse.customers, warehouse.products, warehouse.locations)
    keys = [
        [row[0] for row in collect_sorted_rows(table.read())] for table in dimensions
    ]
    assert keys == [[2, 6, 8, 9], [1, 6, 7], [1, 3]]
