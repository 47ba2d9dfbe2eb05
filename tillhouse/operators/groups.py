"""Group aggregates, top-N and new-row filters that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import materialize
from tillhouse.operators.lookup import Lookup


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows, treating null as a regular key value.

    Unlike a window function, this uses map-side partial aggregation and joins the results back.
    """
    keyed = materialize(rows).withColumns(
        {"_group": F.struct(*keys), "_row": F.xxhash64("*")}
    )
    agg_df = keyed.groupBy("_group").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return Lookup(agg_df, ["_group"]).attach(keyed, "_row").drop("_group", "_row")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so large groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def filter_to_key_range(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Filter ``existing`` to the min/max range of ``key`` in ``rows``.

    When keys increase over time, Parquet statistics let the scan skip most historical data.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    return existing.filter(F.col(key).between(min_key, max_key))


def filter_new_rows(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows whose unique ``key`` is not in ``existing``."""
    return rows.join(
        filter_to_key_range(rows, existing.select(key), key), key, "left_anti"
    )
