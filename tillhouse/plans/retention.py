"""Observed retention from the timestamped feed, used to validate the scoring proxies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.literals import map_lookup
from tillhouse.functions.times import purchase_time, utc_date
from tillhouse.functions.vocabulary import FREQUENCY_DAYS, frequency_bucket
from tillhouse.operators.frames import materialize
from tillhouse.plans.cleaning import get_new_purchases
from tillhouse.plans.scoring import customer_rollup
from tillhouse.plans.segments import SEGMENTATION_COLUMNS


def with_outcomes(customers: DataFrame, raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Add ``churned`` and ``future_spend``, computed from all feed rows not in ``raw``."""
    new_purchases = get_new_purchases(feed, raw).groupBy("customer_id")
    future_spend = new_purchases.agg(F.sum("purchase_amount_usd").alias("future_spend"))
    return customers.join(future_spend, "customer_id", "left").withColumns(
        {
            "churned": F.isnull("future_spend"),
            "future_spend": F.coalesce("future_spend", F.lit(0)),
        }
    )


def segment_outcomes(features: DataFrame, raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute retention and future spend in the feed per historical tier, bucket and segment."""
    outcomes = with_outcomes(features, raw, feed)
    memberships = outcomes.unpivot(
        ["churned", "future_spend"], list(SEGMENTATION_COLUMNS), "scheme", "label"
    )
    retained_count = F.count_if(~F.col("churned"))
    return memberships.groupBy("scheme", "label").agg(
        F.count("*").alias("customers"),
        retained_count.alias("returned"),
        (retained_count / F.count("*")).alias("return_rate"),
        F.sum("future_spend").alias("later_spend"),
    )


def cohort_retention(clean_feed: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each customer's first purchase week."""
    week_start = F.trunc(utc_date(purchase_time()), "week").alias("week")
    activity = clean_feed.groupBy("customer_id", week_start).agg(
        F.sum("purchase_amount_usd").alias("usd")
    )
    # Partitions of both windows are bounded to one row per week.
    activity = activity.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohort_totals = activity.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("customers"), F.sum("usd").alias("revenue")
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_week"))
    return cohort_totals.withColumn("retention", F.col("customers") / cohort_size)


def observed_frequency(clean_feed: DataFrame) -> DataFrame:
    """Compute the observed visit frequency for each self-reported purchase interval.

    The observation window runs from a customer's first purchase date to the feed's last date,
    whether or not they return. Averaging only completed intervals would overstate the frequency
    of infrequent buyers. Customers with no recognized frequency have a null stated interval.
    """
    day = utc_date(purchase_time()).alias("day")
    visits = (
        clean_feed.select("customer_id", day)
        .distinct()
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            (F.count("*") - 1).alias("returns"),
        )
    )
    visits = materialize(visits)
    frequency = F.col("frequency_of_purchases")
    stated_interval = F.min_by(
        map_lookup(frequency, FREQUENCY_DAYS, "int"),
        F.when(frequency.isNotNull(), F.col("row_id")),
    )
    rollup = customer_rollup(
        clean_feed, stated_interval_days=stated_interval
    ).withColumn("frequency_bucket", frequency_bucket(F.col("freq_ordinal")))
    days_observed = F.datediff(visits.agg(F.max("last")).scalar(), "first")
    customers = visits.withColumn("observed", days_observed).join(rollup, "customer_id")
    return_visits = F.sum("returns")
    exposure_days = F.sum("observed")
    return customers.groupBy("frequency_bucket", "stated_interval_days").agg(
        F.count("*").alias("customers"),
        (F.count_if(F.col("returns") == 0) / F.count("*")).alias(
            "never_returned_share"
        ),
        return_visits.alias("return_visits"),
        exposure_days.alias("days_observed"),
        F.try_divide(return_visits, exposure_days).alias("visits_per_day"),
        F.try_divide(exposure_days, return_visits).alias("observed_interval_days"),
    )
