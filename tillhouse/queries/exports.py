"""Queries that profile, validate and load CSV exports."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import NoUsableDataError
from tillhouse.jobs import ingest, load, setup
from tillhouse.operators.lookup import Lookup
from tillhouse.plans.validation import customer_ledger
from tillhouse.queries.workspace import create_scratch_warehouse, restore_exports
from tillhouse.schemas import PURCHASE_COLUMNS
from tillhouse.sources.dataset import read_export_archive
from tillhouse.sources.exports import ACCEPTED, Exports


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's columns, records, overlong records and missing values."""
    return Exports(restore_exports(read_export_archive(spark, data_dir))).profile()


def export_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each export based on its headers, structure and required integer fields."""
    return (
        Exports(restore_exports(read_export_archive(spark, data_dir)))
        .verdicts()
        .drop("data_records")
    )


def ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest accepted exports into the raw table with values unchanged, and return the table."""
    warehouse = create_scratch_warehouse(spark)
    with suppress(NoUsableDataError):
        ingest.ingest_exports(
            warehouse, restore_exports(read_export_archive(spark, data_dir))
        )
    return warehouse.raw.read().select(
        "file_name", "record_no", "row_id", *PURCHASE_COLUMNS
    )


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from exports to star schema and return a per-customer summary."""
    warehouse = create_scratch_warehouse(spark)
    with suppress(NoUsableDataError):
        load.csv_to_warehouse(
            warehouse, restore_exports(read_export_archive(spark, data_dir))
        )
    return customer_ledger(warehouse)


def guarded_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from all exports, then only rejected ones, then empty input; return the run log."""
    warehouse = create_scratch_warehouse(spark)
    archive = read_export_archive(spark, data_dir)

    def refresh(records: DataFrame) -> None:
        with suppress(NoUsableDataError):
            load.csv_to_warehouse(warehouse, restore_exports(records))

    setup.reset_warehouse(warehouse)
    refresh(archive)
    verdicts = warehouse.export_verdicts.read()
    rejected_files = Lookup(
        verdicts.filter(F.col("verdict") != ACCEPTED), ["file_name"]
    )
    refresh(rejected_files.attach(archive, "record_id", "inner"))
    refresh(archive.limit(0))
    return warehouse.run_log.read()
