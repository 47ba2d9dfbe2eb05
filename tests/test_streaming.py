"""Tests that streaming results are independent of batching, arrival order and restarts."""

from __future__ import annotations

import os
import re
import time
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    EXPORTED_AT,
    SimulatedCrash,
    assert_same_table,
    collect_column,
    connect_duckdb,
    executed_plans,
    make_feed_df,
    make_raw_df,
    collect_sorted_rows,
    crash_on_write,
)
from tillhouse.jobs.incremental import merge_dimensions
from tillhouse.jobs.setup import adopt_star, reset_warehouse
from tillhouse.queries import sql
from tillhouse.sources.dataset import read_feed, read_raw, read_star
from tillhouse.streaming.customers import (
    CustomerTotals,
    EngagementTiers,
    SubscriptionChanges,
)
from tillhouse.streaming.job import BATCH_BYTES_SETTING
from tillhouse.streaming.monitoring import DailyRevenue, QualityMonitor
from tillhouse.streaming.purchases import CleanPurchases, FactLoad


def backdate_files(*files):
    """Set file timestamps to 30 days ago to simulate late-arriving files."""
    for path in files:
        os.utime(path, (time.time() - timedelta(days=30).total_seconds(),) * 2)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that lands a batch and runs a job. Batches after the first are backdated."""

    def write_and_process(job, df=None):
        landing_dir = tmp_path / "landing"
        if df is not None:
            existing_files = set(landing_dir.glob("*.parquet"))
            df.write.mode("append").parquet(str(landing_dir))
            if existing_files:
                backdate_files(*set(landing_dir.glob("*.parquet")) - existing_files)
        job.catch_up(str(landing_dir))
        return job.result()

    return write_and_process


@pytest.mark.parametrize(
    ("job_type", "readers", "table"),
    [
        (CleanPurchases, [read_raw], "rejected"),
        (FactLoad, [read_star], "facts"),
        (CustomerTotals, [], "totals"),
        (DailyRevenue, [], "set_aside"),
        (QualityMonitor, [read_raw], "figures"),
        (SubscriptionChanges, [], "changes"),
        (EngagementTiers, [read_raw], "tiers"),
    ],
)
def test_results_are_unaffected_by_crashes_and_out_of_order_data(
    spark, dataset, warehouse, deliver, job_type, readers, table
):
    def create_job():
        return job_type(warehouse, *(read(spark, dataset) for read in readers))

    # Split each source batch across deliveries so that duplicate rows arrive separately.
    split_df = read_feed(spark, dataset).withColumn(
        "piece", F.monotonically_increasing_id() % 3
    )
    first_df, second_df, third_df = (
        split_df.filter(f"piece = {n}").drop("piece") for n in (2, 0, 1)
    )
    deliver(create_job(), first_df)

    mid_write_crash_job = create_job()
    with crash_on_write(getattr(mid_write_crash_job, table)), pytest.raises(
        StreamingQueryException
    ):
        deliver(mid_write_crash_job, second_df)

    post_write_crash_job = create_job()
    original_store = post_write_crash_job.store

    def store_and_crash(batch_df, tag):
        original_store(batch_df, tag)
        raise SimulatedCrash

    post_write_crash_job.store = store_and_crash
    with pytest.raises(StreamingQueryException):
        deliver(post_write_crash_job)

    expected = connect_duckdb(dataset).sql(
        sql.load_statement(f"stream_{job_type.name}")
    )
    assert_same_table(
        deliver(create_job(), third_df).toArrow(), expected.to_arrow_table()
    )


@pytest.mark.usefixtures("either_path")
def test_late_rows_insert_update_and_retract_subscription_changes(
    spark, warehouse, deliver
):
    job = SubscriptionChanges(warehouse)

    def process_statuses(*statuses):
        rows = (
            {"row_id": row_id, "subscription_status": status}
            for row_id, status in statuses
        )
        return collect_sorted_rows(
            deliver(job, make_feed_df(spark, *rows)),
            "row_id",
            "previous_row_id",
            "event",
        )

    assert process_statuses((10, "No"), (50, "yes"), (60, "N")) == [
        (50, 10, "subscribed")
    ]
    assert process_statuses((20, "No"), (5, "Yes")) == [
        (10, 5, "cancelled"),
        (50, 20, "subscribed"),
    ]
    assert process_statuses((40, "Yes")) == [
        (10, 5, "cancelled"),
        (40, 20, "subscribed"),
    ]


def test_daily_revenue_uses_utc_dates_and_quarantines_invalid_timestamps(
    spark, configure, warehouse, deliver
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    max_delay = timedelta(hours=72)
    epsilon = timedelta(microseconds=1)
    timestamps = [
        EXPORTED_AT,
        EXPORTED_AT - max_delay,
        EXPORTED_AT - max_delay - epsilon,
        EXPORTED_AT + epsilon,
        None,
    ]
    job = DailyRevenue(warehouse)
    totals_df = deliver(
        job,
        make_feed_df(
            spark, *({"purchased_at": t, "location": None} for t in timestamps)
        ),
    )
    assert collect_sorted_rows(totals_df) == [
        (date(2025, 2, 27), "Other", 1, 20),
        (date(2025, 3, 2), "Other", 1, 20),
    ]
    assert collect_column(job.set_aside.read(), "reason") == [
        "too_late",
        "after_export",
        "no_time",
    ]


@pytest.mark.parametrize(
    ("usual_rows", "alerts"), [(6, [False, True]), (0, [True, True])]
)
def test_alerts_only_when_rate_exceeds_three_times_baseline(
    spark, warehouse, deliver, usual_rows, alerts
):
    unrated = {"review_rating": None}
    job = QualityMonitor(
        warehouse, make_raw_df(spark, unrated, *[{}] * 5).limit(usual_rows)
    )
    metrics_df = deliver(
        job, make_feed_df(spark, unrated, {}, unrated | {"batch_id": 2})
    )
    assert collect_column(metrics_df, "rating_alert", "batch_id") == alerts
    assert collect_column(metrics_df, "flag_alert", "batch_id") == [False, False]


@pytest.mark.parametrize(
    ("history", "scores"), [([10, 20], [0, 20, 40]), ([], [0, 0, 0])]
)
def test_streaming_scores_are_clamped_to_last_load_bounds(
    spark, warehouse, deliver, history, scores
):
    def make_customer_rows(counts):
        return ({"customer_id": count, "previous_purchases": count} for count in counts)

    job = EngagementTiers(warehouse, make_raw_df(spark, *make_customer_rows(history)))
    tiers_df = deliver(job, make_feed_df(spark, *make_customer_rows([0, 15, 900])))
    assert collect_column(tiers_df, "engagement_score") == scores


def test_unmatched_rows_are_stored_unmodified(spark, dataset, warehouse, deliver):
    job = FactLoad(warehouse, read_star(spark, dataset))
    feed_df = make_feed_df(
        spark, {"color": " oAT", "discount_applied": "Y", "review_rating": 1e9}
    )
    deliver(job, feed_df)
    assert collect_sorted_rows(
        job.parked.read(), *feed_df.columns
    ) == collect_sorted_rows(feed_df)


@pytest.mark.parametrize(
    ("job_type", "log"), [(CustomerTotals, "seen"), (SubscriptionChanges, "history")]
)
def test_backlog_is_processed_in_micro_batches_without_scanning_old_history(
    spark, configure, warehouse, tmp_path, job_type, log
):
    configure(BATCH_BYTES_SETTING, 1)
    landing_dir = str(tmp_path / "landing")
    for batch_index in range(5):
        # Each batch resends the last row of the previous batch.
        batch_df = make_feed_df(
            spark, *({"row_id": 10 * batch_index + n} for n in range(11))
        )
        batch_df.coalesce(1).write.mode("append").parquet(landing_dir)
    job = job_type(warehouse)
    with executed_plans(spark) as plans:
        job.catch_up(landing_dir)
    assert (
        len(getattr(job, log).writes()) == 5 and getattr(job, log).read().count() == 51
    )
    scans = [
        match for plan in plans for match in re.findall(rf"Location: .*/{log}/.*", plan)
    ]
    assert scans and not any(
        "entries" in scan or scan.count(f"/{log}/") > 1 for scan in scans
    )
    assert not list(tmp_path.rglob("checkpoint/state"))


def test_streamed_and_pending_rows_load_exactly_once_after_crash(
    spark, dataset, warehouse, deliver
):
    adopt_star(warehouse, read_star(spark, dataset))
    feed_df = make_feed_df(
        spark, {}, {"season": "Autumn"}, {"customer_id": 2, "location": "Peru"}
    )
    merge_dimensions(warehouse, feed_df.limit(1))
    deliver(FactLoad(warehouse, warehouse.star()), feed_df)
    merge_dimensions(warehouse, feed_df)
    job = FactLoad(warehouse, warehouse.star())
    with crash_on_write(job.parked), pytest.raises(SimulatedCrash):
        job.settle()
    job.settle()
    assert collect_sorted_rows(
        warehouse.facts.read().filter("row_id > 0"), "row_id"
    ) == [(101,), (103,)]
    assert collect_sorted_rows(job.parked.read(), "row_id", "season") == [
        (102, "Autumn")
    ]
