"""Repair a star schema whose dimensions were loaded twice."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.plans.merges import remap_fact_keys, surplus_keys
from tillhouse.plans.star import CUSTOMERS, LOCATIONS, PRODUCTS
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse


def deduplicate_dimensions(warehouse: Warehouse) -> DataFrame:
    """Keep the lowest surrogate key per natural key and return facts with a ``repointed`` flag.

    The fact table is written first, so it is valid against both the original and the deduplicated
    dimensions, and a restarted job can still find the remaining duplicates.
    """
    spark = warehouse.spark
    tables = warehouse.star_tables()
    dfs = warehouse.star().tables()
    dimensions = (CUSTOMERS, PRODUCTS, LOCATIONS)
    lookups = run_concurrently(
        spark, *(partial(surplus_keys, d, dfs[d.role]) for d in dimensions)
    )
    duplicate_keys = {
        d.surrogate: keys for d, keys in zip(dimensions, lookups, strict=True)
    }

    facts = remap_fact_keys(dfs["facts"], duplicate_keys)
    warehouse.facts.revise(facts)
    deduplicated = {
        d.role: dfs[d.role].join(
            duplicate_keys[d.surrogate].table, d.surrogate, "left_anti"
        )
        for d in dimensions
    }
    run_concurrently(
        spark, *(partial(tables[role].revise, df) for role, df in deduplicated.items())
    )
    return facts
