"""Sales reports on a star schema.

Where possible, facts are pre-aggregated by surrogate key before joining the dimensions. The fact
table is then scanned once, only aggregates are shuffled, and hot keys cause no join skew.
Products, locations and seasons don't grow with sales; Spark broadcasts them based on file size.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.bits import bits_of, word_of
from tillhouse.functions.numbers import mean_in_cents, sum_or_zero
from tillhouse.operators.frames import materialize
from tillhouse.operators.groups import top_n_per_group, with_group_aggregates
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.quantiles import histogram_medians
from tillhouse.plans.star import (
    DIMENSIONS,
    StarSchema,
    enrich_customers,
    enrich_locations,
)
from tillhouse.schemas import PRODUCT_KEY

AMOUNT = "purchase_amount_usd"
UNKNOWN = "Unknown"
LOW_RATING = 3.0


def _aggregate_sales(
    facts: DataFrame, *keys: str, **extra_aggregates: Column
) -> DataFrame:
    """Aggregate ``purchases``, ``priced`` (count of non-null amounts) and ``revenue`` by key."""
    return facts.groupBy(*keys).agg(
        F.count("*").alias("purchases"),
        F.count(AMOUNT).alias("priced"),
        sum_or_zero(AMOUNT).alias("revenue"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def _sum_columns(*names: str) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in names]


def _priced_facts(star: StarSchema) -> DataFrame:
    return star.facts.filter(F.isnotnull(AMOUNT))


def _products(star: StarSchema) -> DataFrame:
    return star.products.select("product_sk", *PRODUCT_KEY).dropna()


def _categories(star: StarSchema) -> DataFrame:
    return star.products.select("product_sk", "category").dropna()


def _states(star: StarSchema) -> DataFrame:
    return star.locations.select("location_sk", "state").dropna()


def revenue_summary(facts: DataFrame) -> DataFrame:
    """Return one row with total revenue and the mean, minimum and maximum order value."""
    return facts.agg(
        F.sum(AMOUNT).alias("total_revenue"),
        mean_in_cents(AMOUNT).alias("avg_order_value"),
        F.min(AMOUNT).cast("bigint").alias("min_order"),
        F.max(AMOUNT).cast("bigint").alias("max_order"),
    )


def control_totals(star: StarSchema) -> DataFrame:
    """Compute control totals to detect lost or altered rows, keys, decimals or text in a copy."""
    # Database tables have no size statistics, so each dimension's size is measured explicitly.
    facts = star.facts
    tables = star.tables() | {
        "customers": star.customers.select("customer_sk", "customer_id")
    }
    for dimension in DIMENSIONS:
        lookup = Lookup(tables[dimension.role], [dimension.surrogate])
        facts = lookup.attach(facts, "transaction_sk")
    text = F.concat_ws("", "item_purchased", "color", "shipping_type")
    return facts.groupBy("category", "region", "season_name").agg(
        F.count("*").alias("purchases"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(AMOUNT).alias("revenue"),
        F.sum("review_rating").cast("decimal(38,2)").alias("rating_total"),
        F.sum(F.length(text)).alias("text_chars"),
    )


def denormalize_facts(star: StarSchema) -> DataFrame:
    """Left join facts to their dimensions, leaving attributes null for unmatched keys."""
    customer_columns = ["customer_id", "age_group", "gender", "subscription_status"]
    customers = enrich_customers(star.customers).select(
        "customer_sk", *customer_columns
    )
    return (
        Lookup(customers, ["customer_sk"])
        .attach(star.facts, "transaction_sk")
        .join(star.products, "product_sk", "left")
        .join(enrich_locations(star.locations), "location_sk", "left")
        .join(star.seasons, "season_sk", "left")
        .select(
            "transaction_sk",
            *customer_columns,
            *PRODUCT_KEY,
            "state",
            "region",
            "season_name",
            AMOUNT,
            "review_rating",
            "discount_applied",
            "shipping_type",
        )
    )


def revenue_cube(star: StarSchema) -> DataFrame:
    """Build a cube of sales and exact distinct customer counts by region, category and season."""
    cube_columns = ["region", "category", "season_name"]
    enriched_facts = (
        star.facts.join(enrich_locations(_states(star)), "location_sk", "left")
        .join(_categories(star), "product_sk", "left")
        .join(star.seasons, "season_sk", "left")
        .fillna(UNKNOWN, cube_columns)
        .withColumn("word", word_of("customer_sk"))
    )
    sales_bitmaps = _aggregate_sales(
        enriched_facts, *cube_columns, "word", buyers=bits_of("customer_sk")
    )
    grouping_sets = [
        [*subset, "word"]
        for size in range(4)
        for subset in combinations(cube_columns, size)
    ]
    subtotals = sales_bitmaps.groupingSets(grouping_sets, *cube_columns, "word").agg(
        *_sum_columns("purchases", "priced", "revenue"),
        F.bit_count(F.bit_or("buyers")).alias("customers"),
    )
    return subtotals.groupBy(*cube_columns).agg(
        *_sum_columns("purchases", "revenue"),
        F.try_divide(F.sum("revenue"), F.sum("priced")).alias("avg_order_value"),
        *_sum_columns("customers"),
    )


def demographic_spend(star: StarSchema) -> DataFrame:
    """Aggregate customers, buyers and spend by age group, gender and subscription status."""
    sales = _aggregate_sales(star.facts, "customer_sk")
    customers = enrich_customers(star.customers).join(sales, "customer_sk", "left")
    groups = customers.groupBy("age_group", "gender", "subscription_status").agg(
        F.count("*").alias("customers"),
        F.count("purchases").alias("buyers"),
        *_sum_columns("purchases", "revenue"),
    )
    return groups.withColumn("revenue_per_buyer", F.try_divide("revenue", "buyers"))


def discount_effect(star: StarSchema) -> DataFrame:
    """Compare order value and ratings per category with and without discounts and promo codes."""
    flags = ["discount_applied", "promo_code_used"]
    sales = _aggregate_sales(
        star.facts.dropna(subset=flags),
        "product_sk",
        *flags,
        rated=F.count("review_rating"),
        rating_total=F.sum("review_rating"),
    )
    groups = (
        sales.join(_categories(star), "product_sk")
        .groupBy("category", *flags)
        .agg(
            *_sum_columns("purchases"),
            F.try_divide(F.sum("revenue"), F.sum("priced")).alias("avg_order_value"),
            F.try_divide(F.sum("rating_total").cast("double"), F.sum("rated")).alias(
                "avg_rating"
            ),
        )
    )
    category_window = Window.partitionBy("category")
    is_full_price = ~F.col("discount_applied") & ~F.col("promo_code_used")
    full_price_value = F.max(F.when(is_full_price, F.col("avg_order_value"))).over(
        category_window
    )
    return groups.select(
        "category",
        *flags,
        "purchases",
        (F.col("purchases") / F.sum("purchases").over(category_window)).alias(
            "purchase_share"
        ),
        "avg_order_value",
        "avg_rating",
        F.try_divide("avg_order_value", full_price_value).alias("order_value_ratio"),
    )


def shipping_payment_mix(star: StarSchema) -> DataFrame:
    """Break down sales by shipping type and payment method for each subscription status."""
    group_columns = ["shipping_type", "payment_method"]
    subscriptions = star.customers.select("customer_sk", "subscription_status")
    facts = Lookup(subscriptions, ["customer_sk"]).attach(star.facts, "transaction_sk")
    mix = _aggregate_sales(facts, "subscription_status", *group_columns).drop("priced")
    mix = with_group_aggregates(
        mix, ["subscription_status"], of_status=F.sum("purchases")
    )
    share = F.col("purchases") / F.col("of_status")
    return mix.withColumn("purchase_share", share).drop("of_status")


def top_products_per_state(star: StarSchema, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue in each state."""
    sales = (
        _aggregate_sales(_priced_facts(star), "location_sk", "product_sk")
        .join(_states(star), "location_sk")
        .join(_products(star), "product_sk")
        .groupBy("state", *PRODUCT_KEY)
        .agg(*_sum_columns("purchases", "revenue"))
    )
    top_products = top_n_per_group(
        sales, ["state"], [F.desc("revenue"), *PRODUCT_KEY], top_n
    )
    return top_products.select("state", "place", *PRODUCT_KEY, "purchases", "revenue")


def seasonal_category_revenue(star: StarSchema) -> DataFrame:
    """Compute revenue by category and season, including seasons with no sales."""
    categories = _categories(star)
    sales = _aggregate_sales(star.facts, "product_sk", "season_sk").join(
        categories, "product_sk"
    )
    season_keys = star.seasons.agg(F.collect_list("season_sk")).scalar()
    zero_rows = categories.select("category", season_keys.alias("calendar")).select(
        "category", F.explode("calendar").alias("season_sk"), F.lit(0).alias("revenue")
    )
    revenues = zero_rows.unionByName(sales.select(zero_rows.columns)).groupBy(
        "category", "season_sk"
    )
    category_window = Window.partitionBy("category")
    revenue = F.col("revenue")
    previous_revenue = F.lag(revenue).over(
        category_window.orderBy("sort_order", "season_sk")
    )
    return (
        revenues.agg(*_sum_columns("revenue"))
        .join(star.seasons, "season_sk")
        .select(
            "category",
            "season_sk",
            "season_name",
            revenue,
            F.try_divide(revenue, F.sum(revenue).over(category_window)).alias(
                "revenue_share"
            ),
            (revenue - previous_revenue).alias("change_usd"),
        )
    )


def size_color_demand(star: StarSchema) -> DataFrame:
    """Count each product's sales and refunds by size and color."""
    counts_by_key = (
        _priced_facts(star)
        .groupBy("product_sk", "size", "color")
        .agg(
            F.count_if(F.col(AMOUNT) >= 0).alias("sold"),
            F.count_if(F.col(AMOUNT) < 0).alias("refunded"),
        )
    )
    variants = counts_by_key.join(_products(star), "product_sk").groupBy(
        *PRODUCT_KEY, "size", "color"
    )
    demand = with_group_aggregates(
        variants.agg(*_sum_columns("sold", "refunded")),
        PRODUCT_KEY,
        of_product=F.sum("sold"),
    )
    return demand.withColumn("demand_share", F.try_divide("sold", "of_product")).drop(
        "of_product"
    )


def product_ratings(star: StarSchema) -> DataFrame:
    """Compute each product's mean and median rating, share of low ratings and category mean."""
    rating = F.col("review_rating")
    count = F.col("count")
    counts_by_key = (
        star.facts.filter(rating.isNotNull()).groupBy("product_sk", rating).count()
    )
    histogram = materialize(counts_by_key.join(_products(star), "product_sk"))
    mean = F.sum(rating * count).cast("double") / F.sum(count)
    products = histogram.groupBy(*PRODUCT_KEY).agg(
        F.sum(count).alias("ratings"),
        mean.alias("mean_rating"),
        (sum_or_zero(F.when(rating < LOW_RATING, count)) / F.sum(count)).alias(
            "low_share"
        ),
    )
    medians = histogram_medians(
        histogram, PRODUCT_KEY, "review_rating", "median_rating"
    )
    categories = histogram.groupBy("category").agg(mean.alias("category_mean"))
    return (
        products.join(medians, list(PRODUCT_KEY))
        .join(categories, "category")
        .select(
            *PRODUCT_KEY,
            "ratings",
            "mean_rating",
            "median_rating",
            "low_share",
            "category_mean",
        )
    )


def approx_distinct_customers(star: StarSchema) -> DataFrame:
    """Estimate distinct buyers by state and category, merging group sketches for subtotals.

    A theta sketch retains the 16,384 lowest hashes. It is exact below that cardinality, accurate
    to about 0.8% above it, and unaffected by input order or duplicates.
    """
    facts = (
        star.facts.filter(F.isnotnull("customer_sk"))
        .join(_states(star), "location_sk")
        .join(_categories(star), "product_sk")
    )
    sketches = facts.groupBy("state", "category").agg(
        F.count("*").alias("purchases"),
        F.theta_sketch_agg("customer_sk", 14).alias("buyers"),
    )
    estimated_buyers = F.theta_sketch_estimate(F.theta_union_agg("buyers", 14))
    return sketches.cube("state", "category").agg(
        *_sum_columns("purchases"), estimated_buyers.alias("customers")
    )


def approx_order_percentiles(star: StarSchema) -> DataFrame:
    """Estimate p50, p90 and p99 order values per category and season, within 0.01% rank error."""
    percentiles = (50, 90, 99)
    facts = _priced_facts(star).join(_categories(star), "product_sk")
    facts = facts.join(star.seasons, "season_sk")
    values = F.percentile_approx(
        F.col(AMOUNT).cast("bigint"), [p / 100 for p in percentiles], 10_000
    )
    return facts.groupBy("category", "season_name").agg(
        F.count("*").alias("orders"),
        *(
            values[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )
