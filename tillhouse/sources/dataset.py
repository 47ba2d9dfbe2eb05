"""Readers for a Parquet dataset: raw purchases, the feed, archived exports and a star schema.

Raw purchases and the star schema can also be read from a warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.plans.star import StarSchema
from tillhouse.schemas import BIGINT, BOOLEAN, INT, STRING, struct
from tillhouse.sources.folders import Folder
from tillhouse.sources.warehouse import Warehouse

RAW_TRANSACTIONS = struct(struct(row_id=BIGINT), schemas.PURCHASE)
EXPORT_RECORDS = struct(record_id=BIGINT, file_name=STRING, csv_text=STRING)

# A star schema loaded by other tools has 32-bit measures and no derived columns or row ids.
STORED_FACTS = struct(
    **{
        field.name: INT if field.name == "purchase_amount_usd" else field.dataType
        for field in schemas.FACT
        if field.name != "row_id"
    }
)
STORED_CUSTOMERS = struct(
    customer_sk=BIGINT,
    customer_id=BIGINT,
    age=INT,
    gender=STRING,
    subscription_status=BOOLEAN,
    previous_purchases=INT,
    frequency_of_purchases=STRING,
)
STORED_LOCATIONS = struct(location_sk=BIGINT, state=STRING)


def _is_warehouse(spark: SparkSession, data_dir: str) -> bool:
    return Folder(spark, data_dir).has("raw/transactions")


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw purchases. Each has a unique ``row_id`` that reflects source order."""
    if _is_warehouse(spark, data_dir):
        return Warehouse(spark, data_dir).raw.read().select(RAW_TRANSACTIONS.names)
    return _read(spark, data_dir, "raw_transactions", RAW_TRANSACTIONS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nightly incremental purchase batches. Rows that share a ``row_id`` are duplicates."""
    return _read(spark, data_dir, "purchase_feed", schemas.FEED)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manual corrections to raw rows. A higher ``correction_id`` is more recent."""
    return _read(spark, data_dir, "purchase_corrections", schemas.CORRECTIONS)


def read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customer data erasure requests."""
    return _read(spark, data_dir, "erasure_requests", schemas.ERASURE_REQUESTS)


def read_stored_features(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the feature table, or return None if ``data_dir`` is not a warehouse that has one."""
    if not _is_warehouse(spark, data_dir):
        return None
    warehouse = Warehouse(spark, data_dir)
    warehouse.require_finished_load()
    return warehouse.features.read() if warehouse.features.version() else None


def read_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports, with one row per CSV record."""
    return _read(spark, data_dir, "export_records", EXPORT_RECORDS)


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read a previously loaded star schema. Only surrogate key uniqueness is assumed."""
    if _is_warehouse(spark, data_dir):
        return Warehouse(spark, data_dir).star()
    return StarSchema(
        facts=_read(spark, data_dir, "stored_facts", STORED_FACTS),
        customers=_read(spark, data_dir, "stored_customers", STORED_CUSTOMERS),
        products=_read(spark, data_dir, "stored_products", schemas.DIM_PRODUCT),
        locations=_read(spark, data_dir, "stored_locations", STORED_LOCATIONS),
        seasons=_read(spark, data_dir, "stored_seasons", schemas.DIM_SEASON),
    )
