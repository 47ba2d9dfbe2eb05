"""Small running aggregates over the whole feed: daily revenue and per-batch data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.conditions import any_of, first_match
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.text import normalize_text
from tillhouse.functions.times import utc_date
from tillhouse.functions.vocabulary import state_region
from tillhouse.plans import cleaning
from tillhouse.schemas import BIGINT, BOOLEAN, DATE, STRING, struct
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob

DAILY_TOTALS = struct(
    purchase_day=DATE, region=STRING, purchases=BIGINT, revenue=BIGINT
)
QUARANTINED = struct(schemas.FEED, reason=STRING)
BATCH_METRICS = struct(
    batch_id=BIGINT,
    delivered_rows=BIGINT,
    distinct_rows=BIGINT,
    bad_flag_rows=BIGINT,
    missing_ratings=BIGINT,
    flag_alert=BOOLEAN,
    rating_alert=BOOLEAN,
)

ALLOWED_LATENESS_HOURS = 72
ALERT_FACTOR = 3

_MICROS_PER_HOUR = 3_600_000_000


class DailyRevenue(StreamJob):
    """Aggregates revenue by purchase day and region, quarantining late or invalid timestamps.

    Lateness is measured against each row's own export time. A watermark would measure it against
    other rows, making the totals depend on arrival order.
    """

    name = "daily_revenue"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.totals = self.table("totals", DAILY_TOTALS)
        self.set_aside = self.table("set_aside", QUARANTINED)

    def transform(self, source: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("exported_at") - F.unix_micros("purchased_at")
        quarantine_rules = (
            (delay_micros.isNull(), "no_time"),
            (delay_micros < 0, "after_export"),
            (delay_micros > ALLOWED_LATENESS_HOURS * _MICROS_PER_HOUR, "too_late"),
        )
        return source.withColumn("reason", first_match(quarantine_rules))

    def store(self, batch_df: DataFrame, tag: str) -> None:
        batch_df = self.first_deliveries(batch_df, tag)
        run_concurrently(
            self.spark,
            lambda: self._add_to_totals(batch_df.filter("reason IS NULL"), tag),
            lambda: self.set_aside.append(batch_df.filter("reason IS NOT NULL"), tag),
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _add_to_totals(self, purchases_df: DataFrame, tag: str) -> None:
        if tag in self.totals.tags():
            return
        sales_df = purchases_df.withColumn(
            "state", normalize_text(F.col("location"))
        ).select(
            utc_date("purchased_at").alias("purchase_day"),
            state_region(F.col("state")).alias("region"),
            F.lit(1).alias("purchases"),
            F.col("purchase_amount_usd").alias("revenue"),
        )
        grouped = (
            self.totals.read().unionByName(sales_df).groupBy("purchase_day", "region")
        )
        totals_df = grouped.agg(
            F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
        )
        self.totals.replace(totals_df, tag)


def _build_defect_conditions() -> dict[str, Column]:
    return {
        "bad_flag_rows": any_of(cleaning.invalid_flag_conditions().values()),
        "missing_ratings": cleaning.given_rating().isNull(),
    }


class QualityMonitor(StreamJob):
    """Tracks duplicates and defects per feed batch.

    Sets an alert when a defect rate exceeds ``ALERT_FACTOR`` times its baseline in ``history``.
    """

    name = "quality_monitor"

    def __init__(self, warehouse: Warehouse, history: DataFrame):
        super().__init__(warehouse)
        counts = (
            F.count_if(cond).alias(name)
            for name, cond in _build_defect_conditions().items()
        )
        self._usual = history.agg(F.count("*").alias("rows"), *counts).first()
        self.figures = self.table("figures", BATCH_METRICS)

    def transform(self, source: DataFrame) -> DataFrame:
        conditions = _build_defect_conditions()
        indicator_cols = {name: cond.cast("int") for name, cond in conditions.items()}
        return source.withColumns(indicator_cols).select(
            "row_id", "batch_id", *conditions
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        if tag in self.figures.tags():
            return
        deduped_df = self.first_deliveries(batch_df, tag).withColumn(
            "distinct_rows", F.lit(1)
        )
        delivered_df = batch_df.select("batch_id", F.lit(1).alias("delivered_rows"))
        combined_df = (
            self.figures.read()
            .unionByName(deduped_df, True)
            .unionByName(delivered_df, True)
        )
        count_cols = ("delivered_rows", "distinct_rows", *_build_defect_conditions())
        metrics_df = combined_df.groupBy("batch_id").agg(
            *(sum_or_zero(c).alias(c) for c in count_cols)
        )
        alert_cols = {
            "flag_alert": self._is_unusual("bad_flag_rows"),
            "rating_alert": self._is_unusual("missing_ratings"),
        }
        self.figures.replace(metrics_df.withColumns(alert_cols), tag)

    def result(self) -> DataFrame:
        return self.figures.read()

    def _is_unusual(self, metric: str) -> Column:
        """Check if a defect rate exceeds its threshold, cross-multiplying decimals to be exact."""
        defects, total = (
            F.col(name).cast("decimal(19,0)") for name in (metric, "distinct_rows")
        )
        return defects * max(self._usual.rows, 1) > total * (
            ALERT_FACTOR * self._usual[metric]
        )
