"""Build the star schema: four dimensions with surrogate keys and the purchase fact table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.numbers import stored_rating
from tillhouse.functions.vocabulary import (
    SEASONS,
    age_group,
    frequency_ordinal,
    state_region,
)
from tillhouse.operators.dimensions import (
    assign_keys,
    get_first_occurrences,
    build_key_mapping,
)
from tillhouse.operators.frames import materialize
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.numbering import with_row_numbers
from tillhouse.plans.scoring import customer_rollup
from tillhouse.session import run_concurrently

CUSTOMER_ATTRIBUTES = (
    "age",
    "gender",
    "subscription_status",
    "previous_purchases",
    "frequency_of_purchases",
)
_TEXT_ATTRIBUTES = ("gender", "frequency_of_purchases")


@dataclass(frozen=True)
class Dimension:
    """A dimension's role, its keys and the purchase columns that map to its natural key."""

    role: str
    surrogate: str
    natural_key: tuple[str, ...]
    purchase_columns: tuple[str, ...]


CUSTOMERS = Dimension("customers", "customer_sk", ("customer_id",), ("customer_id",))
PRODUCTS = Dimension("products", "product_sk", schemas.PRODUCT_KEY, schemas.PRODUCT_KEY)
LOCATIONS = Dimension("locations", "location_sk", ("state",), ("location",))
CALENDAR = Dimension("seasons", "season_sk", ("season_name",), ("season",))
DIMENSIONS = (CUSTOMERS, PRODUCTS, LOCATIONS, CALENDAR)
DIMENSION_ROLES = tuple(dimension.role for dimension in DIMENSIONS)


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimensions, independent of storage location."""

    facts: DataFrame
    customers: DataFrame
    products: DataFrame
    locations: DataFrame
    seasons: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the five tables keyed by role."""
        return dict(vars(self))


def in_known_season() -> Column:
    """Return whether a clean purchase's season makes it eligible for the fact table. Never null."""
    return F.coalesce(F.col("season").isin(*SEASONS), F.lit(False))


def enrich_customers(customers: DataFrame) -> DataFrame:
    """Add or refresh the customer dimension's derived columns."""
    return customers.withColumns(
        {
            "age_group": age_group(F.col("age")),
            "freq_ordinal": frequency_ordinal(F.col("frequency_of_purchases")),
        }
    )


def enrich_locations(locations: DataFrame) -> DataFrame:
    """Add or refresh the location dimension's derived column."""
    return locations.withColumn("region", state_region(F.col("state")))


def _text_attributes_hash() -> Column:
    """Return a null-aware hash of the customer's string attributes on a purchase."""
    return F.xxhash64(
        *(part for name in _TEXT_ATTRIBUTES for part in (F.col(name), F.isnull(name)))
    )


def first_purchase_aggregates() -> dict[str, Column]:
    """Return the extra customer rollup aggregates that ``dim_customer`` requires.

    String attributes are hashed because they would force a sort aggregate over all purchases.
    """
    aggs = {
        "age": F.min_by("age", "row_id"),
        "wording": F.min_by(_text_attributes_hash(), "row_id"),
    }
    return {"row_id": F.min("row_id"), **aggs}


def dim_customer(clean: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Build the customer dimension from each customer's first purchase, preserving nulls.

    Pass ``customers`` to reuse a rollup that already includes ``first_purchase_aggregates``.
    """
    if customers is None:
        customers = customer_rollup(clean, **first_purchase_aggregates())
    non_text_cols = (
        name for name in CUSTOMER_ATTRIBUTES if name not in _TEXT_ATTRIBUTES
    )
    first_purchases = customers.select(
        "customer_id", "row_id", "wording", *non_text_cols
    )
    text_values = (
        clean.select(*_TEXT_ATTRIBUTES)
        .distinct()
        .withColumn("wording", _text_attributes_hash())
    )
    keyed, text_lookup = run_concurrently(
        clean.sparkSession,
        partial(assign_keys, first_purchases, "customer_sk"),
        partial(Lookup, text_values, ["wording"]),
    )
    return enrich_customers(text_lookup.attach(keyed, "customer_sk")).select(
        schemas.DIM_CUSTOMER.names
    )


def dim_product(clean: DataFrame) -> DataFrame:
    """Build the product dimension, with one row per item and category pair."""
    products = assign_keys(
        get_first_occurrences(clean, schemas.PRODUCT_KEY), "product_sk"
    )
    return products.select(schemas.DIM_PRODUCT.names)


def location_members(clean: DataFrame) -> DataFrame:
    """Return the first occurrence of each ``state`` in the clean purchases."""
    return get_first_occurrences(
        clean.withColumnRenamed("location", "state"), ["state"]
    )


def dim_location(clean: DataFrame) -> DataFrame:
    """Build the location dimension, including each state's region."""
    locations = assign_keys(location_members(clean), "location_sk")
    return enrich_locations(locations).select(schemas.DIM_LOCATION.names)


def dim_season(spark: SparkSession) -> DataFrame:
    """Build the season dimension, with surrogate keys in calendar order."""
    rows = ", ".join(
        f"({key}L, '{name}', {key})" for key, name in enumerate(SEASONS, start=1)
    )
    return spark.sql(f"VALUES {rows} AS seasons(season_sk, season_name, sort_order)")


def dimensions(
    clean: DataFrame, customers: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build all four dimensions, keyed by role. Products and locations share a single scan."""
    spark = clean.sparkSession

    def build_small_dims() -> list[DataFrame]:
        deduped = materialize(
            get_first_occurrences(clean, [*schemas.PRODUCT_KEY, "location"])
        )
        return run_concurrently(
            spark, partial(dim_product, deduped), partial(dim_location, deduped)
        )

    customer_dim, small_dims = run_concurrently(
        spark, partial(dim_customer, clean, customers), build_small_dims
    )
    return dict(
        zip(
            DIMENSION_ROLES, [customer_dim, *small_dims, dim_season(spark)], strict=True
        )
    )


class KeyResolver:
    """Resolve surrogate keys for normalized purchases.

    Duplicate dimension rows resolve to the lowest surrogate key. ``customer_counts`` optionally
    provides the purchase ``count`` per ``customer_id``, for salting.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], customer_counts: DataFrame | None = None
    ):
        def build_lookup(dimension: Dimension) -> Lookup:
            keys = build_key_mapping(
                tables[dimension.role], dimension.natural_key, dimension.surrogate
            )
            keys = keys.toDF(*dimension.purchase_columns, dimension.surrogate)
            counts = customer_counts if dimension is CUSTOMERS else None
            return Lookup(keys, dimension.purchase_columns, counts, unique=True)

        tasks = (partial(build_lookup, dimension) for dimension in DIMENSIONS)
        self._customers, *self._small = run_concurrently(
            tables["customers"].sparkSession, *tasks
        )

    def resolve(self, purchases: DataFrame) -> DataFrame:
        """Add one surrogate key column per dimension, null where no dimension row matches.

        The customer join may shuffle, so it runs last, after the other natural keys are dropped.
        """
        for lookup in self._small:
            purchases = lookup.attach(purchases, "row_id").drop(*lookup.keys)
        return self._customers.attach(purchases, "row_id")


def select_fact_columns(resolved: DataFrame) -> DataFrame:
    """Select the fact columns in their storage types, including ``transaction_sk`` if present."""
    rounded = resolved.withColumn(
        "review_rating", stored_rating(F.col("review_rating"))
    )
    return rounded.select(
        [name for name in schemas.FACT.names if name in resolved.columns]
    )


def build_fact_rows(resolved: DataFrame, start: int = 1) -> DataFrame:
    """Build fact rows from resolved purchases, numbered from ``start`` in arbitrary order."""
    facts = with_row_numbers(
        select_fact_columns(resolved), "transaction_sk", start=start
    )
    return facts.select(schemas.FACT.names)
