"""Customer segment reports: size, value and migration between segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_match
from tillhouse.functions.numbers import decimal_mean, sum_or_zero
from tillhouse.operators.frames import materialize
from tillhouse.operators.groups import top_n_per_group
from tillhouse.operators.quantiles import histogram_medians
from tillhouse.operators.sequences import PrecedingSum, scan_groups
from tillhouse.plans.star import in_known_season

SEGMENT_GROUP_COLUMNS = ("engagement_tier", "churn_risk_tier", "rfm_segment")
SEGMENTATION_COLUMNS = (
    "engagement_tier",
    "churn_risk_tier",
    "frequency_bucket",
    "rfm_segment",
)

# ABC classes keyed by their upper bound, as a cumulative percentage of total spend.
VALUE_CLASSES = {80: "A", 95: "B"}


def segment_sizes(features: DataFrame) -> DataFrame:
    """Count customers (``n``) per engagement tier, churn tier and RFM segment."""
    return features.groupBy(*SEGMENT_GROUP_COLUMNS).agg(F.count("*").alias("n"))


def segment_distribution(features: DataFrame) -> DataFrame:
    """Rank segments by descending size. The unpartitioned window has at most 3 x 3 x 6 rows."""
    rank = F.rank().over(Window.orderBy(F.desc("n")))
    return segment_sizes(features).withColumn("size_rank", rank)


def segment_value(features: DataFrame) -> DataFrame:
    """Aggregate customer count, spend and mean scores per tier, frequency bucket and segment."""
    measures = ["clv_proxy", "engagement_score", "promo_sensitivity_score"]
    group_cols = ["scheme", "label"]
    unpivoted = features.unpivot(measures, list(SEGMENTATION_COLUMNS), *group_cols)
    histogram = unpivoted.groupBy(*group_cols, "clv_proxy").count()
    medians = histogram_medians(histogram, group_cols, "clv_proxy", "median_clv")
    totals = unpivoted.groupBy(*group_cols).agg(
        F.count("*").alias("customers"),
        F.sum("clv_proxy").alias("total_clv"),
        decimal_mean("engagement_score").alias("avg_engagement"),
        decimal_mean("promo_sensitivity_score").alias("avg_promo_sensitivity"),
    )
    share = F.try_divide(
        "total_clv", F.sum("total_clv").over(Window.partitionBy("scheme"))
    )
    return totals.join(medians, group_cols).select(
        *group_cols,
        "customers",
        "total_clv",
        share.alias("clv_share"),
        "median_clv",
        "avg_engagement",
        "avg_promo_sensitivity",
    )


def segment_category_mix(clean: DataFrame, features: DataFrame) -> DataFrame:
    """Compute sales and lift per segment and category for purchases eligible for the fact table."""
    amount = F.col("purchase_amount_usd")
    is_promoted = F.col("discount_applied") | F.col("promo_code_used")
    by_customer = (
        clean.filter(in_known_season())
        .groupBy("customer_id", "category")
        .agg(
            F.count("*").alias("purchases"),
            F.sum(amount).alias("revenue"),
            sum_or_zero(F.when(is_promoted, amount)).alias("promoted_revenue"),
        )
    )
    mix = materialize(
        by_customer.join(features, "customer_id")
        .groupBy("rfm_segment", "category")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.count("*").alias("buyers"),
            F.sum("revenue").alias("revenue"),
            F.sum("promoted_revenue").alias("promoted_revenue"),
        )
    )
    purchases = F.sum("purchases")
    segment_totals = mix.groupBy("rfm_segment").agg(purchases.alias("of_segment"))
    overall_share = (
        purchases.over(Window.partitionBy("category")) / mix.agg(purchases).scalar()
    )
    lift = F.col("purchases") / F.col("of_segment") / overall_share
    return mix.join(segment_totals, "rfm_segment").select(
        *mix.columns, lift.alias("lift")
    )


def retention_targets(
    clean: DataFrame, features: DataFrame, count: int = 100
) -> DataFrame:
    """Return each region's top ``count`` customers at high churn risk, ranked by lifetime value.

    Customers are assigned to the region where they purchase most often.
    """
    region_counts = clean.groupBy("customer_id", "region").agg(
        F.count("*").alias("rows"), F.min("row_id").alias("first_row_id")
    )
    home_regions = region_counts.groupBy("customer_id").agg(
        F.min_by("region", F.struct(-F.col("rows"), "first_row_id")).alias("region")
    )
    at_risk = features.filter(F.col("churn_risk_tier") == "High").join(
        home_regions, "customer_id"
    )
    targets = top_n_per_group(
        at_risk, ["region"], [F.desc("clv_proxy"), "customer_id"], count
    )
    return targets.select(
        "region",
        "place",
        "customer_id",
        "clv_proxy",
        "promo_sensitivity_score",
        "rfm_segment",
    )


def spend_concentration(rollup: DataFrame) -> DataFrame:
    """Rank customers by spend and assign ABC classes by the spend share of all preceding rows."""
    spend = materialize(rollup.select("customer_id", "total_spend"))
    contribution = F.greatest("total_spend", F.lit(0))
    total = spend.agg(sum_or_zero(contribution)).first()[0]
    ranked = scan_groups(
        spend.withColumn("descending", F.bitwise_not("total_spend")),
        [],
        ["descending", "customer_id"],
        customers_before=PrecedingSum(F.lit(1)),
        spend_before=PrecedingSum(contribution),
    )
    spend_before = F.col("spend_before")
    # Spend is in whole dollars, so ceiling division keeps the threshold comparison exact.
    classes = (
        (spend_before < -(-total * pct // 100), name)
        for pct, name in VALUE_CLASSES.items()
    )
    return ranked.select(
        "customer_id",
        "total_spend",
        (F.col("customers_before") + 1).alias("spend_rank"),
        (spend_before + contribution).alias("cumulative_spend"),
        F.try_divide(spend_before + contribution, F.lit(total)).alias(
            "cumulative_share"
        ),
        first_match(classes, "C").alias("value_class"),
    )


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize segment transitions between two snapshots of the feature table."""
    previous_segments = before.select(
        "customer_id",
        F.col("rfm_segment").alias("from_segment"),
        F.col("clv_proxy").alias("was"),
    )
    transitions = (
        after.join(previous_segments, "customer_id", "left")
        .groupBy(
            F.coalesce("from_segment", F.lit("New")).alias("from_segment"),
            F.col("rfm_segment").alias("to_segment"),
        )
        .agg(
            F.count("*").alias("customers"),
            sum_or_zero("was").alias("clv_before"),
            F.sum("clv_proxy").alias("clv_after"),
        )
    )
    window = Window.partitionBy("from_segment")
    return transitions.withColumn(
        "share", F.col("customers") / F.sum("customers").over(window)
    )
