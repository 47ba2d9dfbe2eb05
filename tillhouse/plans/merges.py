"""Dimension upserts and deduplication that preserve a star schema's referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_not_null, any_of
from tillhouse.operators.dimensions import get_first_occurrences, build_new_members
from tillhouse.operators.lookup import Lookup
from tillhouse.plans.cleaning import normalize
from tillhouse.plans.star import (
    CUSTOMER_ATTRIBUTES,
    Dimension,
    enrich_locations,
    location_members,
)
from tillhouse.schemas import PRODUCT_KEY


def upsert_customers(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert each customer's latest feed record and label every row with its ``outcome``.

    Only non-null values overwrite stored ones; an invalid flag is treated as null.
    """
    latest_records = feed.groupBy("customer_id").agg(
        F.min("row_id").alias("row_id"),
        *(F.max_by(name, "row_id").alias(name) for name in CUSTOMER_ATTRIBUTES),
    )
    update_aliases = {name: f"supplied_{name}" for name in CUSTOMER_ATTRIBUTES}
    updates = Lookup(
        normalize(latest_records).withColumnsRenamed(update_aliases), ["customer_id"]
    )

    merged_values = {
        name: F.coalesce(update_aliases[name], name) for name in CUSTOMER_ATTRIBUTES
    }
    has_changed = any_of(
        ~value.eqNullSafe(F.col(name)) for name, value in merged_values.items()
    )
    existing = updates.attach(customers, "customer_sk").select(
        "customer_sk",
        "customer_id",
        *(value.alias(name) for name, value in merged_values.items()),
        F.when(has_changed, "updated").otherwise("unchanged").alias("outcome"),
    )
    members = updates.table.toDF(*latest_records.columns)
    inserted = build_new_members(members, customers, ["customer_id"], "customer_sk")
    return existing.unionByName(inserted.withColumn("outcome", F.lit("inserted")))


def build_new_products(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Build dimension rows for feed products that are not yet in ``products``."""
    raw_products = get_first_occurrences(
        feed.filter(all_not_null(*PRODUCT_KEY)), PRODUCT_KEY
    )
    members = get_first_occurrences(normalize(raw_products), PRODUCT_KEY)
    return build_new_members(members, products, PRODUCT_KEY, "product_sk")


def build_new_locations(locations: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build dimension rows for locations in cleaned purchases that are not yet in ``locations``."""
    new_members = build_new_members(
        location_members(purchases), locations, ["state"], "location_sk"
    )
    return enrich_locations(new_members)


def surplus_keys(dimension: Dimension, rows: DataFrame) -> Lookup:
    """Map each duplicate's surrogate key to ``survivor``, the lowest one for its natural key."""
    natural_key = dimension.natural_key
    surrogate_key = dimension.surrogate
    groups = rows.filter(all_not_null(*natural_key)).groupBy(*natural_key)
    key_counts = groups.agg(
        F.min(surrogate_key).alias("survivor"), F.count("*").alias("copies")
    )
    members = Lookup(key_counts.filter("copies > 1"), natural_key).attach(
        rows, surrogate_key, "inner"
    )
    duplicates = members.filter(F.col(surrogate_key) != F.col("survivor"))
    return Lookup(duplicates.select(surrogate_key, "survivor"), [surrogate_key])


def remap_fact_keys(facts: DataFrame, key_mappings: Mapping[str, Lookup]) -> DataFrame:
    """Remap each column's duplicate keys to surviving keys, flagging those rows ``repointed``."""
    facts = facts.withColumn("repointed", F.lit(False))
    for key, lookup in key_mappings.items():
        updates = {
            key: F.coalesce("survivor", key),
            "repointed": F.col("repointed") | F.isnotnull("survivor"),
        }
        facts = (
            lookup.attach(facts, "transaction_sk").withColumns(updates).drop("survivor")
        )
    return facts
