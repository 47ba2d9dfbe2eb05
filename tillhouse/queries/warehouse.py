"""Queries that build, load, update, repair and publish a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import (
    erasure,
    incremental,
    ingest,
    nightly,
    publish,
    repair,
    setup,
    verify,
)
from tillhouse.jobs.load import FullLoad
from tillhouse.operators.frames import materialize
from tillhouse.plans import star, validation
from tillhouse.plans.screening import Screening
from tillhouse.queries.workspace import (
    copy_star_schema,
    create_loaded_warehouse,
    create_scratch_warehouse,
    read_clean,
)
from tillhouse.schemas import FACT_KEYS, PURCHASE_COLUMNS
from tillhouse.sources.database import configured_or_embedded
from tillhouse.sources.dataset import (
    read_corrections,
    read_erasure_requests,
    read_feed,
    read_raw,
)
from tillhouse.sources.replay import split_feed
from tillhouse.sources.warehouse import Warehouse

_RAW_VERSION = "dataset"


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from first purchases, with surrogate keys in source order."""
    return star.dim_customer(read_clean(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per item and category, with a surrogate key."""
    return star.dim_product(read_clean(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: one row per state, with its region and a surrogate key."""
    return star.dim_location(read_clean(spark, data_dir))


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase fact table, with four dimension keys and measures cast to storage types."""
    screening = Screening(read_raw(spark, data_dir))
    return screening.facts(screening.dimensions())


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse seeded with raw purchases, and list its columns and row counts."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.raw.replace(read_raw(spark, data_dir))
    setup.reset_warehouse(warehouse)
    return validation.data_dictionary(warehouse)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the star schema and features, and validate row counts, keys and revenue."""
    return FullLoad(
        create_scratch_warehouse(spark), read_raw(spark, data_dir), _RAW_VERSION
    ).run()


def resume_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after writing the dimensions, resume it, and summarize each stored customer."""
    interrupted_warehouse = create_scratch_warehouse(spark)
    raw_df = read_raw(spark, data_dir)
    FullLoad(interrupted_warehouse, raw_df, _RAW_VERSION).store_dimensions()
    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root)
    FullLoad(resumed_warehouse, raw_df, _RAW_VERSION, resume=True).run()
    return validation.customer_ledger(resumed_warehouse).select(
        "customer_id",
        "customer_sk",
        "clv_proxy",
        "rfm_segment",
        "fact_rows",
        "fact_revenue",
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and report its row counts, nulls, revenue, dimensions and segments."""
    return verify.validate_warehouse(create_loaded_warehouse(spark, data_dir))


def warehouse_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and check its stored tables against the expected results."""
    return verify.accept_warehouse(create_loaded_warehouse(spark, data_dir))


def publish_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a loaded warehouse over JDBC, and return control totals from the target database."""
    with configured_or_embedded(spark) as database:
        return publish.publish_warehouse(
            create_loaded_warehouse(spark, data_dir), database
        )


def provision_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a loaded warehouse twice, and list the keys and row counts the database reports."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    with configured_or_embedded(spark) as database:
        for _ in range(2):
            publish.publish_warehouse(warehouse, database)
        return publish.describe_database(warehouse, database)


def nightly_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed to a loaded warehouse in two nightly runs, rerun the last, and list the facts."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    chunks = split_feed(read_feed(spark, data_dir))
    for chunk_df in [*chunks, chunks[-1]]:
        nightly.nightly_load(warehouse, chunk_df)
    return validation.fact_ledger(warehouse)


def release_rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct a loaded warehouse's quarantined purchases, and report each row's outcome."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    quarantined_df = materialize(
        warehouse.rejected.read().select("row_id", "customer_id")
    )
    nightly.release_rejected(warehouse, read_corrections(spark, data_dir))
    return validation.release_outcomes(warehouse, quarantined_df)


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer erasure requests to a loaded warehouse, and report on the affected rows."""
    requests_df = read_erasure_requests(spark, data_dir)
    return erasure.erase_customers(
        create_loaded_warehouse(spark, data_dir), requests_df
    )


def append_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the raw table in two runs, rerun the last, and return the table."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.raw.replace(read_raw(spark, data_dir))
    chunks = split_feed(read_feed(spark, data_dir))
    for chunk_df in [*chunks, chunks[-1]]:
        ingest.append_feed(warehouse, chunk_df)
    return warehouse.raw.read().select("row_id", "batch_id", *PURCHASE_COLUMNS)


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest customer attributes into the dimension, preserving surrogate keys."""
    warehouse = copy_star_schema(spark, data_dir, "customers")
    return incremental.merge_customers(warehouse, read_feed(spark, data_dir))


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new products into the dimension, preserving surrogate keys."""
    warehouse = copy_star_schema(spark, data_dir, "products")
    return incremental.merge_products(warehouse, read_feed(spark, data_dir))


def append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the stored star schema, and return the appended fact rows."""
    warehouse = copy_star_schema(spark, data_dir)
    incremental.append_facts(warehouse, read_feed(spark, data_dir))
    return (
        warehouse.facts.read()
        .filter(F.isnotnull("row_id"))
        .select(
            "transaction_sk",
            "row_id",
            *FACT_KEYS,
            "purchase_amount_usd",
            "review_rating",
        )
    )


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store historical features, then rescore all customers with the feed and flag new ones."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.raw.replace(read_raw(spark, data_dir))
    incremental.refresh_features(warehouse)
    ingest.append_feed(warehouse, read_feed(spark, data_dir))
    return incremental.refresh_features(warehouse)


def repair_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dimensions by natural key, remap fact foreign keys, and return the facts."""
    facts_df = repair.deduplicate_dimensions(copy_star_schema(spark, data_dir))
    amount = F.col("purchase_amount_usd").cast("int")
    return facts_df.select(
        "transaction_sk",
        "customer_sk",
        "product_sk",
        "location_sk",
        amount,
        "repointed",
    )
