"""Data quality reports on purchases: rejected rows and normalized, imputed or unmapped values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.literals import constant_array
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.text import normalize_text
from tillhouse.functions.vocabulary import FREQUENCY_ORDINALS, REGION_OF_STATE, SEASONS
from tillhouse.operators.frames import materialize
from tillhouse.operators.groups import with_group_aggregates
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.quantiles import histogram_medians
from tillhouse.plans import cleaning
from tillhouse.plans.star import in_known_season
from tillhouse.schemas import FLAG_COLUMNS, PRODUCT_KEY, PURCHASE_COLUMNS, TEXT_COLUMNS

_PURCHASES_PER_TASK = 1_000_000


def cleaning_gate(raw: DataFrame) -> DataFrame:
    """Count violations per validation check in one scan and flag those that fail a strict load."""
    checks = cleaning.rejection_conditions() | {
        "missing_rating": cleaning.given_rating().isNull()
    }
    by_category = raw.groupBy(normalize_text(F.col("category")).alias("name")).agg(
        F.count("*").alias("rows"),
        *(F.count_if(violated).alias(n) for n, violated in checks.items()),
    )
    cannot_impute = F.isnull("name") | (F.col("missing_rating") == F.col("rows"))
    totals = by_category.agg(
        *(sum_or_zero(name).alias(name) for name in checks),
        sum_or_zero(F.when(cannot_impute, F.col("rows"))).alias("unfilled_rating"),
    )
    stops_load = (F.col("violations") > 0) & (F.col("check_name") != "missing_rating")
    counts = totals.unpivot([], totals.columns, "check_name", "violations")
    return counts.withColumn("stops_load", stops_load)


def category_rating_medians(raw: DataFrame) -> DataFrame:
    """Report each category's median rating and its mean before and after median imputation."""
    rating, count = F.col("rating"), F.col("count")
    valid_rows = raw.filter(F.isnull(cleaning.rejection_reason()))
    histogram = materialize(cleaning.rating_histogram(valid_rows))
    medians = histogram_medians(
        histogram.dropna(), ["category"], "rating", "median_rating"
    )
    totals = histogram.groupBy("category").agg(
        F.sum(count).alias("purchases"),
        sum_or_zero(F.when(rating.isNull(), count)).alias("missing_ratings"),
        F.sum(rating * count).alias("given_total"),
    )
    purchases = F.col("purchases")
    missing = F.col("missing_ratings")
    rating_sum = F.col("given_total")
    return totals.join(medians, "category").select(
        "category",
        purchases,
        missing,
        "median_rating",
        (rating_sum / (purchases - missing)).alias("mean_before"),
        ((rating_sum + missing * F.col("median_rating")) / purchases).alias(
            "mean_after"
        ),
    )


def text_variants(raw: DataFrame) -> DataFrame:
    """List each raw text value, its normalized form and the number of variants of that form."""
    values = raw.unpivot([], list(TEXT_COLUMNS), "column_name", "raw_value").dropna()
    value_counts = values.groupBy("column_name", "raw_value").agg(
        normalize_text(F.col("raw_value")).alias("normalized_value"),
        F.count("*").alias("row_count"),
    )
    return with_group_aggregates(
        value_counts, ["column_name", "normalized_value"], spellings=F.count("*")
    )


def revenue_reconciliation(validated: DataFrame) -> DataFrame:
    """Reconcile each customer's raw rows and revenue with rejected, dropped and loaded totals."""
    is_valid = F.isnull("reason")
    status_conditions = {
        "raw": F.lit(True),
        "rejected": ~is_valid,
        "dropped": is_valid & ~in_known_season(),
        "fact": is_valid & in_known_season(),
    }
    totals = []
    for name, condition in status_conditions.items():
        amount = F.when(condition, F.col("purchase_amount_usd"))
        totals.append(F.count_if(condition).alias(f"{name}_rows"))
        totals.append(sum_or_zero(amount).alias(f"{name}_usd"))
    rows = validated.select("customer_id", "purchase_amount_usd", "season", "reason")
    return cleaning.normalize(rows).groupBy("customer_id").agg(*totals)


def unmapped_values(purchases: DataFrame) -> DataFrame:
    """Report unmapped locations, frequencies and seasons, with totals for the affected rows."""
    known_values_by_column = {
        "location": REGION_OF_STATE,
        "frequency_of_purchases": FREQUENCY_ORDINALS,
        "season": SEASONS,
    }
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("unknown_value"),
            F.array_contains(constant_array(known_values), F.col(name)).alias("known"),
        )
        for name, known_values in known_values_by_column.items()
    ]
    values = purchases.select(
        "row_id", "customer_id", "purchase_amount_usd", F.inline(F.array(checks))
    )
    return (
        values.filter("known IS NOT TRUE")
        .groupBy("column_name", "unknown_value")
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("purchase_amount_usd").alias("amount_usd"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def find_duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Find rows that match on every purchase column, and the excess revenue from duplicates.

    Most purchases are unique, so they are first filtered out by counting hashes. Only the rest
    are grouped by the full columns, so a task need not hold every purchase it reads in memory.
    """
    hashed = purchases.withColumn("fingerprint", F.xxhash64(*PURCHASE_COLUMNS))
    duplicate_hashes = hashed.groupBy("fingerprint").count().filter("count > 1")
    candidates = Lookup(duplicate_hashes, ["fingerprint"], "count").attach(
        hashed, "row_id", "inner"
    )
    groups = candidates.groupBy(*PURCHASE_COLUMNS).agg(
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.count("*").alias("copies"),
    )
    excess_revenue = F.col("purchase_amount_usd") * (F.col("copies") - 1)
    return groups.filter("copies > 1").select(
        "first_row_id",
        "last_row_id",
        "customer_id",
        "copies",
        excess_revenue.alias("surplus_usd"),
    )


def find_amount_outliers(clean_purchases: DataFrame, factor: int = 5) -> DataFrame:
    """Find orders and refunds at least ``factor`` times above or below the product median price."""
    amount = F.col("purchase_amount_usd")
    median_amount = F.col("usual_amount")
    purchases = clean_purchases.select("row_id", "customer_id", *PRODUCT_KEY, amount)
    price_histogram = purchases.filter(amount > 0).groupBy(*PRODUCT_KEY, amount).count()
    medians = histogram_medians(
        price_histogram, PRODUCT_KEY, "purchase_amount_usd", "usual_amount"
    )
    with_medians = Lookup(medians, PRODUCT_KEY).attach(purchases, "row_id")
    is_outlier = (F.abs(amount) >= median_amount * factor) | (
        F.abs(amount) <= median_amount / factor
    )
    return with_medians.filter(is_outlier).select(*purchases.columns, median_amount)


def find_attribute_conflicts(purchases: DataFrame) -> DataFrame:
    """Find attributes with conflicting values across a customer's purchases.

    Purchases are first aggregated into distinct customer profiles. Only the profiles are
    unpivoted, using enough partitions to bound the number of purchases per task.
    """
    attributes = (
        "gender",
        "age_group",
        "subscription_status",
        "frequency_of_purchases",
    )
    reported = purchases.withColumn(
        "age_group", F.when(F.isnotnull("age"), F.col("age_group"))
    )
    profiles = (
        reported.filter("row_id IS NOT NULL")
        .groupBy("customer_id", *attributes)
        .agg(
            F.count("*").alias("rows"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(purchases.count() / _PURCHASES_PER_TASK)
    )
    # Unlike ``unpivot``, ``stack`` preserves partitioning, which avoids a downstream shuffle.
    stack_args = ", ".join(f"'{name}', string({name})" for name in attributes)
    values = profiles.repartition(num_partitions, "customer_id").selectExpr(
        *("customer_id", "rows", "first_row_id", "last_row_id"),
        f"stack({len(attributes)}, {stack_args}) AS (attribute, value)",
    )
    value_counts = (
        values.dropna()
        .groupBy("customer_id", "attribute", "value")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("first_row_id").alias("first_row_id"),
            F.max("last_row_id").alias("last_row_id"),
        )
    )
    summary = value_counts.groupBy("customer_id", "attribute").agg(
        F.count("*").alias("distinct_values"),
        F.min_by("value", "first_row_id").alias("earliest_value"),
        F.max_by("value", "last_row_id").alias("latest_value"),
        F.min_by("value", F.struct(-F.col("rows"), "first_row_id")).alias(
            "commonest_value"
        ),
    )
    return summary.filter("distinct_values > 1")


def upstream_drift(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Measure per-column drift between the feed and history using total variation distance."""
    columns = [*TEXT_COLUMNS, *FLAG_COLUMNS]
    # Adding zero normalizes -0.0 to 0.0.
    rating = (cleaning.given_rating() + 0.0).cast("string").alias("review_rating")
    combined = raw.select(*columns, rating, F.lit(False).alias("is_feed")).unionByName(
        cleaning.deduplicate_by_row_id(feed).select(
            *columns, rating, F.lit(True).alias("is_feed")
        )
    )
    raw_values = combined.unpivot("is_feed", None, "column_name", "value")
    counts = raw_values.groupBy("column_name", "value").agg(
        F.count_if(~F.col("is_feed")).alias("in_raw"),
        F.count_if("is_feed").alias("in_feed"),
    )
    values = counts.groupBy(
        "column_name", normalize_text(F.col("value")).alias("value")
    ).agg(F.sum("in_raw").alias("in_raw"), F.sum("in_feed").alias("in_feed"))
    values = with_group_aggregates(
        values, ["column_name"], raw_rows=F.sum("in_raw"), feed_rows=F.sum("in_feed")
    )

    raw_share = F.try_divide("in_raw", "raw_rows")
    feed_share = F.try_divide("in_feed", "feed_rows")
    is_null = F.isnull("value")
    drift = values.groupBy("column_name").agg(
        F.sum(raw_share * is_null.cast("int")).alias("raw_null_share"),
        F.sum(feed_share * is_null.cast("int")).alias("feed_null_share"),
        F.count_if(~is_null & (F.col("in_raw") == 0)).alias("new_values"),
        F.count_if(~is_null & (F.col("in_feed") == 0)).alias("vanished_values"),
        (F.sum(F.abs(raw_share - feed_share)) / 2).alias("distance"),
    )
    column_names = F.explode(F.lit([*columns, "review_rating"])).alias("column_name")
    report = (
        raw.sparkSession.range(1)
        .select(column_names)
        .join(drift, "column_name", "left")
    )
    return report.fillna(0, ["new_values", "vanished_values"])


def find_high_volume_customers(raw: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find accounts with at least ``min_share`` of all rows, such as a shared walk-in account.

    The counts are exact: with map-side aggregation, a sketch would save little.
    """
    total = raw.agg(F.count("*")).scalar()
    counts = raw.groupBy("customer_id").agg(F.count("*").alias("estimated_rows"))
    shares = counts.withColumn("total_rows", total)
    return shares.filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)
