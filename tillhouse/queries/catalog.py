"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    customers,
    exports,
    integrity,
    models,
    products,
    quality,
    sales,
    streams,
    warehouse,
)

TOPICS = (
    exports,
    warehouse,
    quality,
    integrity,
    customers,
    sales,
    products,
    models,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
