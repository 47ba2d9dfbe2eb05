"""Change tracking for customer attributes across consecutive purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import materialize, stage
from tillhouse.operators.sequences import (
    PreviousNonNull,
    Lead,
    ScanFunction,
    PrecedingSum,
    GroupTotal,
    apply_by_group_size,
)


def build_customer_versions(purchases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 customer dimension that tracks subscription and frequency changes.

    A null frequency is forward-filled from the customer's earlier purchases.
    """
    attributes = purchases.select(
        "customer_id", "row_id", "subscription_status", "frequency_of_purchases"
    )
    return apply_by_group_size(
        stage(attributes), "customer_id", "row_id", _build_versions
    )


def _build_versions(stated: DataFrame, scan: ScanFunction) -> DataFrame:
    subscription = F.col("subscription_status")
    frequency = F.col("frequency_of_purchases")
    purchases = scan(
        stated,
        ["customer_id"],
        ["row_id"],
        earlier_subscription=PreviousNonNull(subscription),
        earlier_frequency=PreviousNonNull(frequency),
        position=PrecedingSum(F.lit(1)),
        end=GroupTotal(F.lit(1)),
    ).withColumn("frequency_of_purchases", F.coalesce(frequency, "earlier_frequency"))

    same_subscription = subscription.eqNullSafe(F.col("earlier_subscription"))
    same_frequency = frequency.eqNullSafe(F.col("earlier_frequency"))
    version_starts = purchases.filter(~(same_subscription & same_frequency))
    versions = scan(
        version_starts.select(
            "customer_id", "row_id", subscription, frequency, "position", "end"
        ),
        ["customer_id"],
        ["row_id"],
        earlier_versions=PrecedingSum(F.lit(1)),
        to_row_id=Lead(F.col("row_id")),
        next_position=Lead(F.col("position")),
    )
    return versions.select(
        "customer_id",
        (F.col("earlier_versions") + 1).alias("version_no"),
        subscription,
        frequency,
        F.col("row_id").alias("from_row_id"),
        "to_row_id",
        (F.coalesce("next_position", "end") - F.col("position")).alias("purchases"),
    )


def detect_subscription_events(statuses: DataFrame) -> DataFrame:
    """Add ``previous_row_id``, and an ``event`` on rows where the ``subscriber`` flag changes."""
    return apply_by_group_size(
        materialize(statuses), "customer_id", "row_id", _detect_events
    )


def _detect_events(statuses: DataFrame, scan: ScanFunction) -> DataFrame:
    is_subscriber = F.col("subscriber")
    was_subscriber = F.col("was_subscriber")
    lagged = scan(
        statuses,
        ["customer_id"],
        ["row_id"],
        previous_row_id=PreviousNonNull(F.col("row_id")),
        was_subscriber=PreviousNonNull(is_subscriber),
    )
    event = F.when(is_subscriber & ~was_subscriber, "subscribed").when(
        ~is_subscriber & was_subscriber, "cancelled"
    )
    return lagged.withColumn("event", event).drop("was_subscriber")
