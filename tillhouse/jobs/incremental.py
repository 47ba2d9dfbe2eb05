"""Incrementally update a loaded warehouse from a feed, without a full refresh."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs.ingest import append_feed
from tillhouse.jobs.rescoring import Rescoring
from tillhouse.jobs.verify import require_tables, verify_load
from tillhouse.operators.dimensions import next_surrogate_key
from tillhouse.operators.frames import released_staging, stage
from tillhouse.operators.groups import filter_new_rows
from tillhouse.plans import cleaning, merges, star
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse


def merge_customers(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert the feed's latest customer attributes and return every row with its ``outcome``."""
    merged = merges.upsert_customers(warehouse.customers.read(), feed)
    warehouse.customers.revise(star.enrich_customers(merged))
    return merged


def merge_products(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Insert the feed's new products and return the full dimension with an ``inserted`` flag."""
    existing = warehouse.products.read()
    warehouse.products.append(merges.build_new_products(existing, feed))
    existing_keys = existing.select("product_sk", F.lit(False).alias("inserted"))
    return (
        warehouse.products.read()
        .join(existing_keys, "product_sk", "left")
        .fillna({"inserted": True})
    )


def merge_locations(warehouse: Warehouse, clean: DataFrame) -> None:
    """Insert new locations from the cleaned purchases."""
    warehouse.locations.append(
        merges.build_new_locations(warehouse.locations.read(), clean)
    )


def merge_dimensions(warehouse: Warehouse, feed: DataFrame) -> None:
    """Merge the feed's customers, products and locations without validating flags or ratings."""
    locations = cleaning.normalize(feed.select("row_id", "location").dropna())
    run_concurrently(
        warehouse.spark,
        partial(merge_customers, warehouse, feed),
        partial(merge_products, warehouse, feed),
        partial(merge_locations, warehouse, locations),
    )


def append_facts(warehouse: Warehouse, feed: DataFrame) -> None:
    """Merge the feed into the dimensions, then append the facts that are not yet loaded.

    Rejected rows and rows with an unknown season are written to ``left_out`` with a reason. Every
    step is idempotent, so the job can be rerun or restarted at any point.
    """
    warehouse.require_finished_load()
    _append_facts(warehouse, feed)


@released_staging()
def _append_facts(warehouse: Warehouse, feed: DataFrame) -> None:
    spark = warehouse.spark
    purchases = stage(cleaning.deduplicate_by_row_id(feed))

    def clean_and_merge_locations() -> cleaning.PurchaseCleaner:
        cleaner = cleaning.PurchaseCleaner(purchases)
        merge_locations(warehouse, cleaner.clean(purchases))
        return cleaner

    cleaner, *_ = run_concurrently(
        spark,
        clean_and_merge_locations,
        partial(merge_customers, warehouse, purchases),
        partial(merge_products, warehouse, purchases),
    )
    current_star = warehouse.unchecked_star()
    new_rows = filter_new_rows(purchases, current_star.facts, "row_id")
    resolved = star.KeyResolver(current_star.tables()).resolve(cleaner.clean(new_rows))
    first_key = next_surrogate_key(current_star.facts, "transaction_sk")
    facts = star.build_fact_rows(resolved.filter(F.isnotnull("season_sk")), first_key)

    processed_ids = facts.select("row_id").union(
        warehouse.left_out.read().select("row_id")
    )
    excluded = cleaner.screen(new_rows.join(processed_ids, "row_id", "left_anti"))
    excluded = excluded.fillna({"reason": "season"})
    run_concurrently(
        spark,
        partial(warehouse.facts.append, facts),
        partial(warehouse.left_out.append, excluded),
    )


def refresh_features(warehouse: Warehouse) -> DataFrame:
    """Rescore the raw table's customers and return their features with an ``is_new`` flag."""
    existing_ids = warehouse.features.read().select(
        "customer_id", F.lit(False).alias("is_new")
    )
    with released_staging():
        Rescoring(warehouse).store_features()
    return (
        warehouse.features.read()
        .join(existing_ids, "customer_id", "left")
        .fillna({"is_new": True})
    )


def apply_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Load the feed into the raw table and star schema, rescore, and return the post-load check.

    Customers are updated to their latest attributes, and existing facts need not come from the raw
    table, which suits an imported star schema. Use ``nightly_load`` instead to keep the warehouse
    equivalent to a full load.
    """
    require_tables(warehouse)
    warehouse.require_finished_load(unless="update")
    append_feed(warehouse, feed)
    entry = warehouse.begin("update")
    _append_facts(warehouse, feed)
    refresh_features(warehouse)
    warehouse.journal.finish(entry, warehouse.raw.version())
    warehouse.purge()
    return verify_load(warehouse)
