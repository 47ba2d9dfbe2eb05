"""Incrementally load new or corrected purchases, preserving existing surrogate keys.

Every step is idempotent, so an interrupted job can simply be rerun.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.errors import DataError
from tillhouse.functions.numbers import stored_rating
from tillhouse.jobs.ingest import append_feed
from tillhouse.jobs.rescoring import Rescoring
from tillhouse.jobs.verify import require_tables, verify_load
from tillhouse.operators.dimensions import (
    get_first_occurrences,
    build_new_members,
    next_surrogate_key,
)
from tillhouse.operators.frames import released_staging, stage
from tillhouse.operators.groups import filter_new_rows
from tillhouse.operators.lookup import Lookup, prefilter_by_join_key
from tillhouse.plans import cleaning, star
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

_CUSTOMER_COLUMNS = ("row_id", "customer_id", *star.CUSTOMER_ATTRIBUTES)


def nightly_load(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Append the feed, load all pending raw rows, and return the post-load check.

    The resulting tables match a full load except for surrogate keys: imputed ratings are updated
    when a median changes, rows rejected for their rating are loaded once their category has a
    median, and customer attributes are refreshed if a late-arriving purchase is their earliest.
    """
    require_tables(warehouse)
    warehouse.require_finished_load(unless="nightly")
    loaded_version = warehouse.journal.loaded_raw_version()
    if warehouse.raw.writes()[0].number > loaded_version:
        raise DataError(
            f"the raw table of {warehouse.root} was replaced; it needs a full load"
        )
    append_feed(warehouse, feed)
    # If the last run was a completed nightly load, only new raw rows can change a table.
    last_entries = warehouse.journal.entries()[-1:]
    nightly_completed = any(
        run.job == "nightly" and run.raw_version is not None for run in last_entries
    )
    entry = warehouse.begin("nightly")
    with released_staging():
        new_rows = warehouse.purchases(
            [w for w in warehouse.raw.writes() if w.number > loaded_version]
        )
        if not (nightly_completed and new_rows.isEmpty()):
            _load_new_rows(warehouse, new_rows)
    warehouse.journal.finish(entry, warehouse.raw.version())
    warehouse.purge()
    return verify_load(warehouse)


def release_rejected(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Correct quarantined rows, load those that are now valid, and return the post-load check.

    Each column takes its latest non-null correction, even if it is invalid. The raw table is not
    modified: corrected rows are stored in a separate table that later loads also read. Existing
    fact and dimension rows are unchanged.
    """
    require_tables(warehouse)
    entry = warehouse.begin("release")
    with released_staging():
        candidates = stage(_apply_corrections(warehouse.rejected.read(), corrections))
        changed = candidates.filter("is_corrected").drop("is_corrected")
        unchanged = warehouse.corrected.read().join(changed, "row_id", "left_anti")
        warehouse.corrected.replace(unchanged.unionByName(changed))
        _validate_and_load(
            warehouse, Rescoring(warehouse), candidates.drop("is_corrected")
        )
    warehouse.journal.finish(entry)
    warehouse.purge()
    return verify_load(warehouse)


def _load_new_rows(warehouse: Warehouse, new_rows: DataFrame) -> None:
    rescoring = Rescoring(warehouse)
    unrated = (
        warehouse.rejected.read().filter("reason = 'review_rating'").drop("reason")
    )
    redelivered = prefilter_by_join_key(new_rows, unrated, "row_id")
    candidates = new_rows.unionByName(unrated.join(redelivered, "row_id", "left_anti"))
    reimpute = partial(_reimpute_ratings, warehouse, rescoring)
    run_concurrently(warehouse.spark, reimpute, lambda: rescoring.customers)
    clean = _validate_and_load(warehouse, rescoring, candidates)
    _refresh_customer_attributes(
        warehouse, clean.join(rescoring.customers, "row_id", "left_semi")
    )


def _apply_corrections(quarantined: DataFrame, corrections: DataFrame) -> DataFrame:
    latest_values = (
        F.max_by(name, F.when(F.isnotnull(name), F.col("correction_id"))).alias(name)
        for name in schemas.CORRECTABLE_COLUMNS
    )
    latest_corrections = corrections.groupBy("row_id").agg(
        F.struct(*latest_values).alias("fix")
    )
    updates = {
        name: F.coalesce(f"fix.{name}", name) for name in schemas.CORRECTABLE_COLUMNS
    }
    corrected = quarantined.join(latest_corrections, "row_id", "left").withColumns(
        updates
    )
    return corrected.select(
        *schemas.RAW.names, F.isnotnull("fix").alias("is_corrected")
    )


def _validate_and_load(
    warehouse: Warehouse, rescoring: Rescoring, candidates: DataFrame
) -> DataFrame:
    """Validate raw rows, write dimensions, facts, rejects and features, and return clean rows."""
    spark = warehouse.spark
    cleaner = rescoring.cleaner
    clean, _ = run_concurrently(
        spark, lambda: stage(cleaner.clean(candidates)), lambda: rescoring.customers
    )

    def insert_new_members(dimension: star.Dimension, members: DataFrame) -> None:
        table = getattr(warehouse, dimension.role)
        table.append(
            build_new_members(
                members, table.read(), dimension.natural_key, dimension.surrogate
            )
        )

    first_purchases = clean.join(
        get_first_occurrences(clean, ["customer_id"]), "row_id", "left_semi"
    )
    members = {
        star.CUSTOMERS: star.enrich_customers(
            first_purchases.select(*_CUSTOMER_COLUMNS)
        ),
        star.PRODUCTS: get_first_occurrences(clean, schemas.PRODUCT_KEY),
        star.LOCATIONS: star.enrich_locations(star.location_members(clean)),
    }
    run_concurrently(
        spark, *(partial(insert_new_members, *pair) for pair in members.items())
    )

    current_star = warehouse.unchecked_star()
    existing_facts = prefilter_by_join_key(current_star.facts, clean, "row_id")
    customers = prefilter_by_join_key(current_star.customers, clean, "customer_id")
    new_rows = filter_new_rows(
        clean.filter(star.in_known_season()), existing_facts, "row_id"
    )
    resolved = star.KeyResolver(
        current_star.tables() | {"customers": customers}
    ).resolve(new_rows)
    warehouse.facts.append(
        star.build_fact_rows(
            resolved, next_surrogate_key(current_star.facts, "transaction_sk")
        )
    )

    unchanged_rejects = warehouse.rejected.read().join(
        candidates, "row_id", "left_anti"
    )
    quarantined = unchanged_rejects.unionByName(cleaner.rejected(candidates))
    run_concurrently(
        spark, partial(warehouse.rejected.revise, quarantined), rescoring.store_features
    )
    return clean


def _reimpute_ratings(warehouse: Warehouse, rescoring: Rescoring) -> None:
    """Update imputed ratings in the fact table, only if a median changed at stored precision."""
    rating = stored_rating(F.col("median_rating"))
    medians = rescoring.cleaner.medians.table.select(
        "median_of", rating.alias("refill")
    )
    previous_medians = rescoring.loaded_medians().select(
        "median_of", rating.alias("was")
    )
    changed_medians = Lookup(
        medians.join(previous_medians, "median_of").filter("refill != was"),
        ["median_of"],
    )
    if not changed_medians.size.rows:
        return
    unrated = warehouse.purchases().select(
        "row_id", cleaning.unrated_category().alias("median_of")
    )
    rating_updates = changed_medians.attach(unrated, "row_id", "inner").select(
        "row_id", "refill"
    )
    facts = Lookup(rating_updates, ["row_id"]).attach(
        warehouse.facts.read(), "transaction_sk"
    )
    warehouse.facts.revise(
        facts.withColumn("review_rating", F.coalesce("refill", "review_rating"))
    )


def _refresh_customer_attributes(
    warehouse: Warehouse, first_purchases: DataFrame
) -> None:
    """Update the customer dimension from ``first_purchases``, only if any attributes differ."""
    existing = warehouse.customers.read()
    keyed = first_purchases.join(
        existing.select("customer_id", "customer_sk"), "customer_id"
    )
    changed = stage(keyed.select(existing.columns).subtract(existing))
    if not changed.isEmpty():
        warehouse.customers.revise(
            existing.join(changed, "customer_sk", "left_anti").union(changed)
        )
