"""Initialize a warehouse, either empty or as a working copy of an external star schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import functions as F

from tillhouse.plans.star import (
    StarSchema,
    enrich_customers,
    enrich_locations,
    dim_season,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def reset_warehouse(warehouse: Warehouse) -> None:
    """Create the namespaces, drop and recreate all tables, and seed the season dimension.

    Streaming jobs start from scratch afterwards. Dropped data written by earlier runs remains on
    disk, and its directories are logged.
    """
    warehouse.create_namespaces()
    entry = warehouse.journal.begin("setup")
    published = [table for _, table in warehouse.published_tables()]
    working = [table for table in warehouse.working_tables() if table.version()]
    tasks = [
        table.recreate
        for table in published + working
        if table is not warehouse.seasons
    ]
    seed_seasons = partial(warehouse.seasons.replace, dim_season(warehouse.spark))
    run_concurrently(warehouse.spark, *tasks, seed_seasons)
    warehouse.journal.finish(entry, warehouse.raw.version())
    for path in warehouse.purge():
        log.warning("%s is dropped and can be deleted", path)


def adopt_star(
    warehouse: Warehouse, star: StarSchema, roles: Sequence[str] | None = None
) -> None:
    """Import a star schema's tables, or only those in ``roles``, adding missing derived columns.

    Keys are preserved. Imported facts have a null ``row_id`` because their source rows are unknown.
    """
    enriched = StarSchema(
        facts=star.facts.withColumn("row_id", F.lit(None)),
        customers=enrich_customers(star.customers),
        products=star.products,
        locations=enrich_locations(star.locations),
        seasons=star.seasons,
    )
    tables = warehouse.star_tables()
    tasks = (
        partial(tables[role].replace, getattr(enriched, role))
        for role in roles or tables
    )
    run_concurrently(warehouse.spark, *tasks)
