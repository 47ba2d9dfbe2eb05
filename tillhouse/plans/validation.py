"""Post-load validation checks and metrics for the warehouse."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.vocabulary import CATEGORIES, REGION_OF_STATE, SEASONS
from tillhouse.operators.frames import materialize, union_all
from tillhouse.operators.lookup import Lookup, prefilter_by_join_key
from tillhouse.plans.integrity import fact_null_profile
from tillhouse.plans.sales import AMOUNT, revenue_summary
from tillhouse.plans.segments import SEGMENT_GROUP_COLUMNS
from tillhouse.schemas import FACT_KEYS, LINEAGE, PRODUCT_KEY
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

_METRIC_TYPE = "decimal(38,2)"
_CUSTOMER_VALUE_COLUMNS = ("clv_proxy", "rfm_segment")


def post_load_check(warehouse: Warehouse) -> DataFrame:
    """Return each loaded table's row count and, where applicable, null key count and USD total."""
    null_metric = F.lit(None).cast("bigint")
    null_keys = sum(F.count_if(F.isnull(key)) for key in FACT_KEYS)
    checks = (
        (warehouse.customers, null_metric, null_metric),
        (warehouse.products, null_metric, null_metric),
        (warehouse.locations, null_metric, null_metric),
        (warehouse.facts, null_keys, sum_or_zero(AMOUNT)),
        (warehouse.features, null_metric, sum_or_zero("clv_proxy")),
    )
    return union_all(
        table.read().agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            null_count.alias("null_keys"),
            total_amount.alias("amount_usd"),
        )
        for table, null_count, total_amount in checks
    )


def table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each of the seven published tables."""
    return union_all(
        table.read().agg(
            F.lit(layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for layer, table in warehouse.published_tables()
    )


def stored_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row with the raw, fact and feature row counts and the total fact revenue."""
    fact_totals = warehouse.facts.read().agg(F.count("*"), sum_or_zero(AMOUNT))
    return fact_totals.toDF("fact_rows", "fact_revenue").select(
        "*",
        _row_count(warehouse.raw.read()).alias("raw_rows"),
        _row_count(warehouse.features.read()).alias("feature_rows"),
    )


def _row_count(df: DataFrame, distinct_col: str | None = None) -> Column:
    """Return a scalar subquery counting rows, or distinct values of ``distinct_col`` if given."""
    return df.agg(
        F.count_distinct(distinct_col) if distinct_col else F.count("*")
    ).scalar()


def acceptance_checks(warehouse: Warehouse) -> DataFrame:
    """Compare stored counts with those expected from fully valid exports, one row per check."""
    star, raw = warehouse.star(), warehouse.raw.read()
    null_count = sum(
        F.count_if(F.isnull(name)) for name in (AMOUNT, "review_rating", *FACT_KEYS)
    )
    is_known = F.col("category").isin(*CATEGORIES)
    mismatches = F.count_if(~is_known) + len(CATEGORIES) - F.count_if(is_known)
    checks = {
        "dim_customer": (_row_count(raw, "customer_id"), _row_count(star.customers)),
        "dim_product": (
            _row_count(star.products, "item_purchased"),
            _row_count(star.products),
        ),
        "dim_location": (len(REGION_OF_STATE), _row_count(star.locations)),
        "dim_season": (len(SEASONS), _row_count(star.seasons)),
        "fact_transactions": (_row_count(raw), _row_count(star.facts)),
        "customer_features": (
            _row_count(star.customers),
            _row_count(warehouse.features.read()),
        ),
        "fact_nulls": (0, star.facts.agg(null_count).scalar()),
        "categories": (
            0,
            star.products.select("category").distinct().agg(mismatches).scalar(),
        ),
    }
    rows = (
        F.struct(F.lit(check_no), F.lit(name), F.lit(expected).cast("bigint"), actual)
        for check_no, (name, (expected, actual)) in enumerate(checks.items(), start=1)
    )
    results = warehouse.spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    results = materialize(results.toDF("check_no", "check_name", "expected", "actual"))
    pass_condition = (
        "if(check_name = 'dim_location', actual <= expected, actual = expected)"
    )
    return results.withColumn("passed", F.expr(pass_condition))


def data_dictionary(warehouse: Warehouse) -> DataFrame:
    """List each business column with its stored data type and its table's row count."""
    tables = warehouse.published_tables()
    schemas = run_concurrently(
        warehouse.spark, *(table.stored_schema for _, table in tables)
    )
    columns = [
        {
            "layer": layer,
            "table_name": table.name,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
        }
        for (layer, table), schema in zip(tables, schemas, strict=True)
        for field in schema
        if field.name not in ("row_id", *LINEAGE.names)
    ]
    column_metadata = warehouse.spark.createDataFrame(pa.Table.from_pylist(columns))
    return column_metadata.join(table_row_counts(warehouse), ["layer", "table_name"])


def customer_ledger(warehouse: Warehouse) -> DataFrame:
    """Return each stored customer with their features, fact row count and revenue."""
    totals = (
        warehouse.facts.read()
        .groupBy("customer_sk")
        .agg(F.count("*").alias("fact_rows"), F.sum(AMOUNT).alias("fact_revenue"))
    )
    customers = warehouse.customers.read().select(
        "customer_id", "customer_sk", "age_group"
    )
    enriched = customers.join(warehouse.features.read(), "customer_id", "left")
    ledger = enriched.join(totals, "customer_sk", "left").fillna(
        0, ["fact_rows", "fact_revenue"]
    )
    return ledger.select(*enriched.columns, "fact_rows", "fact_revenue")


def fact_ledger(warehouse: Warehouse) -> DataFrame:
    """Denormalize fact rows with dimension attributes and each customer's value and segment."""
    star = warehouse.star()
    customers = star.customers.join(warehouse.features.read(), "customer_id")
    dimensions_by_key = {
        "customer_sk": customers.select(
            "customer_sk", "customer_id", "age_group", *_CUSTOMER_VALUE_COLUMNS
        ),
        "product_sk": star.products,
        "location_sk": star.locations,
        "season_sk": star.seasons,
    }
    facts = star.facts
    tasks = (
        partial(Lookup, df, [key], unique=True) for key, df in dimensions_by_key.items()
    )
    for lookup in run_concurrently(warehouse.spark, *tasks):
        facts = lookup.attach(facts, "transaction_sk")
    return facts.select(
        *("row_id", "transaction_sk", "customer_sk", "product_sk", "location_sk"),
        *(AMOUNT, "review_rating", "customer_id", "age_group", *PRODUCT_KEY),
        *("state", "season_name", *_CUSTOMER_VALUE_COLUMNS),
    )


def release_outcomes(warehouse: Warehouse, quarantined: DataFrame) -> DataFrame:
    """Return the load outcome of each previously quarantined row.

    ``quarantined`` must contain ``row_id`` and ``customer_id``.
    """
    fact_cols = ["transaction_sk", *FACT_KEYS, AMOUNT, "review_rating"]
    features = prefilter_by_join_key(
        warehouse.features.read(), quarantined, "customer_id"
    )
    facts = prefilter_by_join_key(warehouse.facts.read(), quarantined, "row_id")
    value_lookup = Lookup(
        features.select("customer_id", *_CUSTOMER_VALUE_COLUMNS), ["customer_id"]
    )
    joined = (
        value_lookup.attach(quarantined, "row_id")
        .join(warehouse.rejected.read().select("row_id", "reason"), "row_id", "left")
        .join(facts.select("row_id", *fact_cols), "row_id", "left")
    )
    load_status = F.nvl2("transaction_sk", F.lit("loaded"), F.lit("unknown_season"))
    outcome = F.nvl2("reason", F.lit("rejected"), load_status).alias("outcome")
    return joined.select(
        "row_id", outcome, "reason", *fact_cols, *_CUSTOMER_VALUE_COLUMNS
    )


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    metric_cols = [
        F.col(name).cast(_METRIC_TYPE).alias(name) for name in metrics.columns
    ]
    return metrics.unpivot([], metric_cols, "label", "figure")


def _count_by_label(df: DataFrame, label: Column) -> DataFrame:
    return df.groupBy(label.alias("label")).agg(F.count("*").alias("figure"))


def validation_report(warehouse: Warehouse) -> DataFrame:
    """Return post-load metrics for review, one row per ``section`` and ``label``.

    Each section is sorted by label, except that segments sort by descending size first.
    """
    star = warehouse.star()
    table_label = F.concat_ws(".", F.nullif("layer", F.lit("analytics")), "table_name")
    sections = {
        "row_counts": table_row_counts(warehouse).select(
            table_label.alias("label"), F.col("row_count").alias("figure")
        ),
        "fact_nulls": _unpivot_metrics(fact_null_profile(star.facts)),
        "revenue": _unpivot_metrics(revenue_summary(star.facts)),
        "products_per_category": _count_by_label(star.products, F.col("category")),
        "states_per_region": _count_by_label(star.locations, F.col("region")),
        "segments": _count_by_label(
            warehouse.features.read(), F.concat_ws("|", *SEGMENT_GROUP_COLUMNS)
        ),
    }
    report = union_all(
        metrics.select(
            F.lit(name).alias("section"), "label", F.col("figure").cast(_METRIC_TYPE)
        )
        for name, metrics in sections.items()
    )
    section_no = F.array_position(F.lit(list(sections)), F.col("section"))
    segment_size = F.when(F.col("section") == "segments", F.col("figure"))
    return report.orderBy(section_no, segment_size.desc(), "label")
