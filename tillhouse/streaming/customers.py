"""Streaming jobs that maintain per-customer metrics from the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import clamp, split_for_stable_sum, scale_to_100
from tillhouse.functions.text import normalize_text, parse_flag
from tillhouse.functions.vocabulary import frequency_ordinal
from tillhouse.operators.frames import materialize, union_all
from tillhouse.operators.lookup import Lookup
from tillhouse.plans import cleaning, scoring
from tillhouse.plans.history import detect_subscription_events
from tillhouse.schemas import BIGINT, BOOLEAN, DOUBLE, SCORE, STRING, TIMESTAMP, struct
from tillhouse.sources.tables import BucketedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import RowLog, StreamJob

TOTALS_SCHEMA = struct(
    customer_id=BIGINT,
    transaction_count=BIGINT,
    total_spend=BIGINT,
    avg_rating=DOUBLE,
    promo_used_count=BIGINT,
    discount_used_count=BIGINT,
    previous_purchases=BIGINT,
    last_purchase_at=TIMESTAMP,
)
# The totals plus the aggregation state needed to update them incrementally.
RUNNING_TOTALS_SCHEMA = struct(
    TOTALS_SCHEMA,
    first_row_id=BIGINT,
    ratings=BIGINT,
    coarse_ratings=DOUBLE,
    fine_ratings=DOUBLE,
)
TIERS_SCHEMA = struct(
    customer_id=BIGINT,
    row_id=BIGINT,
    engagement_score=SCORE,
    engagement_tier=STRING,
    churn_risk_score=SCORE,
    churn_risk_tier=STRING,
)
STATUSES_SCHEMA = struct(customer_id=BIGINT, row_id=BIGINT, subscriber=BOOLEAN)
CHANGES_SCHEMA = struct(
    row_id=BIGINT, customer_id=BIGINT, previous_row_id=BIGINT, event=STRING
)
LINKED_STATUSES = struct(CHANGES_SCHEMA, subscriber=BOOLEAN)


class CustomerTotals(StreamJob):
    """Maintains spend, counts and average rating per customer, rewriting only affected buckets."""

    name = "customer_totals"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.totals = self.table("totals", RUNNING_TOTALS_SCHEMA, BucketedTable)

    def transform(self, source: DataFrame) -> DataFrame:
        rating = cleaning.given_rating()
        coarse, fine = split_for_stable_sum(rating)
        return source.select(
            "row_id",
            "customer_id",
            "previous_purchases",
            F.col("purchased_at").alias("last_purchase_at"),
            F.lit(1).alias("transaction_count"),
            F.col("purchase_amount_usd").alias("total_spend"),
            _flag_to_int("promo_code_used").alias("promo_used_count"),
            _flag_to_int("discount_applied").alias("discount_used_count"),
            rating.isNotNull().cast("int").alias("ratings"),
            coarse.alias("coarse_ratings"),
            fine.alias("fine_ratings"),
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        new_df = self.first_deliveries(batch_df, tag).withColumnRenamed(
            "row_id", "first_row_id"
        )
        combined_df = self.totals.around(new_df).drop("avg_rating").unionByName(new_df)
        agg_overrides = {
            "first_row_id": F.min("first_row_id"),
            "previous_purchases": F.min_by("previous_purchases", "first_row_id"),
            "last_purchase_at": F.max("last_purchase_at"),
        }
        totals_df = combined_df.groupBy("customer_id").agg(
            *(
                agg_overrides.get(name, F.sum(name)).alias(name)
                for name in combined_df.columns[1:]
            )
        )
        mean = F.try_divide("coarse_ratings", "ratings") + F.try_divide(
            "fine_ratings", "ratings"
        )
        self.totals.overwrite(totals_df.withColumn("avg_rating", mean), tag)

    def result(self) -> DataFrame:
        return self.totals.read().select(TOTALS_SCHEMA.names)


def _flag_to_int(col_name: str) -> Column:
    return F.when(parse_flag(F.col(col_name)), 1).otherwise(0)


class EngagementTiers(StreamJob):
    """Scores engagement and churn risk from each customer's latest purchase.

    Scaling bounds are computed from ``history``.
    """

    name = "engagement_tiers"

    def __init__(self, warehouse: Warehouse, history: DataFrame):
        super().__init__(warehouse)
        rollup_df = scoring.customer_rollup(cleaning.clean_purchases(history))
        self._bounds = scoring.compute_scaling_bounds(
            rollup_df, "freq_ordinal", "previous_purchases"
        )
        self.tiers = self.table("tiers", TIERS_SCHEMA, BucketedTable)

    def transform(self, source: DataFrame) -> DataFrame:
        score_inputs = {
            "subscription_status": parse_flag(F.col("subscription_status")),
            "freq_ordinal": frequency_ordinal(F.col("frequency")),
            "previous_purchases": F.col("previous_purchases"),
        }
        purchases_df = source.withColumn(
            "frequency", normalize_text(F.col("frequency_of_purchases"))
        )
        valid_df = purchases_df.withColumns(score_inputs).filter(
            F.isnotnull("subscription_status")
        )
        return valid_df.select("customer_id", "row_id", *score_inputs)

    def store(self, batch_df: DataFrame, tag: str) -> None:
        score_cols = scoring.engagement_columns(
            self._scaled("freq_ordinal"), self._scaled("previous_purchases")
        )
        scored_df = materialize(
            _get_latest_per_customer(batch_df)
            .withColumns(score_cols)
            .select(TIERS_SCHEMA.names)
        )
        self.tiers.overwrite(
            _get_latest_per_customer(self.tiers.around(scored_df).union(scored_df)), tag
        )

    def result(self) -> DataFrame:
        return self.tiers.read()

    def _scaled(self, col_name: str) -> Column:
        return clamp(scale_to_100(F.col(col_name), *self._bounds[col_name]), 0.0, 100.0)


def _get_latest_per_customer(df: DataFrame) -> DataFrame:
    """Return the row with the highest ``row_id`` for each customer."""
    value_cols = (name for name in df.columns if name != "customer_id")
    return df.groupBy("customer_id").agg(
        *(F.max_by(c, "row_id").alias(c) for c in value_cols)
    )


class SubscriptionChanges(StreamJob):
    """Detects subscriptions and cancellations in source order, regardless of arrival order.

    An in-order purchase needs only the customer's ``latest`` status. A late-arriving one can add,
    update or retract a change event, so each status is also logged with its predecessor. A batch
    reads that ``history`` only as far back as its own minimum ``row_id``.
    """

    name = "subscription_changes"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.latest = self.table("latest", STATUSES_SCHEMA, BucketedTable)
        self.history = self.table("history", LINKED_STATUSES, RowLog)
        self.changes = self.table("changes", CHANGES_SCHEMA, BucketedTable)

    def transform(self, source: DataFrame) -> DataFrame:
        subscriber = parse_flag(F.col("subscription_status")).alias("subscriber")
        return source.select("customer_id", "row_id", subscriber).dropna()

    def store(self, batch_df: DataFrame, tag: str) -> None:
        statuses_df = materialize(batch_df)
        latest_df = self.latest.around(statuses_df)
        log_df = self.history.since(statuses_df, tag)
        events_df = detect_subscription_events(
            _get_affected_statuses(statuses_df, latest_df, log_df)
        ).filter("row_id >= since")
        updates_df = materialize(events_df.select(log_df.columns).subtract(log_df))

        # Write ``latest`` last: a replay needs its old values until the other tables commit.
        existing_df = self.changes.around(updates_df)
        retracted_df = updates_df.filter("event IS NULL").join(
            existing_df, "row_id", "left_semi"
        )
        dfs = (
            existing_df.join(updates_df, "row_id", "left_anti"),
            updates_df.filter("event IS NOT NULL"),
            retracted_df,
        )
        self.changes.overwrite(
            union_all(df.select(CHANGES_SCHEMA.names) for df in dfs), tag
        )
        self.history.add(updates_df, tag)
        self.latest.overwrite(
            _get_latest_per_customer(latest_df.union(statuses_df)), tag
        )

    def result(self) -> DataFrame:
        return self.changes.read().filter("event IS NOT NULL")


def _get_affected_statuses(
    batch_df: DataFrame, latest_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Return statuses from each customer's earliest batch row onward, plus the preceding one."""
    predecessors_df = log_df.filter("previous_row_id IS NOT NULL").selectExpr(
        "customer_id",
        "previous_row_id AS row_id",
        "subscriber = (event IS NULL) AS subscriber",
    )
    combined_df = union_all(
        [batch_df, latest_df, log_df.select(STATUSES_SCHEMA.names), predecessors_df]
    ).distinct()
    earliest_df = batch_df.groupBy("customer_id").agg(F.min("row_id").alias("since"))
    history_df = Lookup(earliest_df, ["customer_id"]).attach(
        combined_df, "row_id", "inner"
    )
    previous_df = (
        history_df.filter("row_id < since")
        .groupBy("customer_id", "since")
        .agg(
            F.max("row_id").alias("row_id"),
            F.max_by("subscriber", "row_id").alias("subscriber"),
        )
    )
    return history_df.filter("row_id >= since").unionByName(previous_df)
