"""Shared input and warehouse setup helpers for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.load import FullLoad
from tillhouse.jobs.setup import adopt_star
from tillhouse.operators.frames import materialize, repartition_small_scan
from tillhouse.plans.cleaning import clean_purchases, deduplicate_by_row_id
from tillhouse.sources.dataset import read_feed, read_raw, read_star
from tillhouse.sources.folders import scratch_path
from tillhouse.sources.replay import RestoredExports
from tillhouse.sources.warehouse import Warehouse


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the dataset's raw purchases."""
    return clean_purchases(read_raw(spark, data_dir))


def read_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed, deduplicate it by ``row_id``, and clean it using its own medians."""
    return clean_purchases(
        materialize(deduplicate_by_row_id(read_feed(spark, data_dir)))
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def copy_star_schema(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Copy the dataset's star schema into a new warehouse, limited to ``table_names`` if given."""
    warehouse = create_scratch_warehouse(spark)
    adopt_star(warehouse, read_star(spark, data_dir), table_names)
    return warehouse


def create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Copy the dataset's raw purchases into a new warehouse and run a full load."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.raw.replace(repartition_small_scan(read_raw(spark, data_dir), "row_id"))
    FullLoad.from_raw_table(warehouse).run()
    return warehouse


def restore_exports(archive_df: DataFrame) -> RestoredExports:
    """Restore the archived exports as CSV text in a new scratch folder."""
    folder = RestoredExports(
        archive_df.sparkSession, scratch_path(archive_df.sparkSession, "exports")
    )
    folder.deliver(archive_df)
    return folder
