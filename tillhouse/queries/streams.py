"""Queries that replay the dataset through a streaming job, restarting it halfway through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.incremental import merge_dimensions
from tillhouse.queries.workspace import copy_star_schema, create_scratch_warehouse
from tillhouse.schemas import FACT_KEYS
from tillhouse.sources.dataset import (
    read_export_archive,
    read_feed,
    read_raw,
    read_star,
)
from tillhouse.sources.folders import scratch_path
from tillhouse.sources.replay import RestoredExports, split_export_archive, split_feed
from tillhouse.streaming.customers import (
    CustomerTotals,
    EngagementTiers,
    SubscriptionChanges,
)
from tillhouse.streaming.exports import ExportIngest
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.monitoring import DailyRevenue, QualityMonitor
from tillhouse.streaming.purchases import CleanPurchases, FactLoad


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    landing_path = scratch_path(job.spark, "landing")
    for chunk_df in split_feed(read_feed(job.spark, data_dir)):
        chunk_df.write.mode("append").parquet(landing_path)
        job.catch_up(landing_path)
    return job.result()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder for CSV exports and append the accepted ones to the raw table."""
    landing_folder = RestoredExports(spark, scratch_path(spark, "landing"))
    job = ExportIngest(create_scratch_warehouse(spark), RestoredExports)
    for chunk_df in split_export_archive(read_export_archive(spark, data_dir)):
        landing_folder.deliver(chunk_df)
        job.catch_up(landing_folder.path)
    return job.result()


def stream_clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean incoming purchases, using median ratings from the last full load."""
    return _replay_feed(
        CleanPurchases(create_scratch_warehouse(spark), read_raw(spark, data_dir)),
        data_dir,
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up dimension keys for incoming purchases; load matched rows and park the rest."""
    return _replay_feed(
        FactLoad(create_scratch_warehouse(spark), read_star(spark, data_dir)), data_dir
    )


def load_parked_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, merge its dimensions, and load streamed and parked rows into the fact table."""
    warehouse = copy_star_schema(spark, data_dir)
    streamed_df = _replay_feed(FactLoad(warehouse, warehouse.star()), data_dir)
    merge_dimensions(warehouse, read_feed(spark, data_dir))
    job = FactLoad(warehouse, warehouse.star())
    job.settle()

    fact_cols = [*FACT_KEYS, "purchase_amount_usd"]
    outcome_expr = "if(was_loaded, 'streamed', 'released')"
    prior_status_df = streamed_df.selectExpr(
        "row_id", "outcome = 'loaded' AS was_loaded"
    )
    facts_df = warehouse.facts.read().join(prior_status_df, "row_id")
    parked_df = job.parked.read().selectExpr("row_id", "NULL", *fact_cols, "'parked'")
    return facts_df.selectExpr(
        "row_id", "transaction_sk", *fact_cols, f"{outcome_expr} outcome"
    ).union(parked_df)


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's running spend, counts and mean rating."""
    return _replay_feed(CustomerTotals(create_scratch_warehouse(spark)), data_dir)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by purchase date and region, separating out late-arriving rows."""
    return _replay_feed(DailyRevenue(create_scratch_warehouse(spark)), data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, invalid flags and missing ratings per batch, and alert on spikes."""
    return _replay_feed(
        QualityMonitor(create_scratch_warehouse(spark), read_raw(spark, data_dir)),
        data_dir,
    )


def stream_subscription_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new subscriptions and cancellations from purchases that arrive out of order."""
    return _replay_feed(SubscriptionChanges(create_scratch_warehouse(spark)), data_dir)


def stream_engagement_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore engagement and churn risk from each customer's latest purchase."""
    return _replay_feed(
        EngagementTiers(create_scratch_warehouse(spark), read_raw(spark, data_dir)),
        data_dir,
    )
