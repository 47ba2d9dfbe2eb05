"""Surrogate key assignment and lookup for dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_not_null
from tillhouse.operators.numbering import with_row_numbers


def get_first_occurrences(df: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Return each distinct natural key with its minimum ``row_id``."""
    return df.groupBy(*natural_key).agg(F.min("row_id").alias("row_id"))


def assign_keys(members: DataFrame, surrogate: str, start: int = 1) -> DataFrame:
    """Assign consecutive surrogate keys to members in order of first occurrence (``row_id``)."""
    return with_row_numbers(members, surrogate, ["row_id"], start).drop("row_id")


def next_surrogate_key(df: DataFrame, surrogate: str) -> int:
    """Return the maximum surrogate key plus one, or 1 for an empty table."""
    return (df.agg(F.max(surrogate)).first()[0] or 0) + 1


def build_new_members(
    members: DataFrame, dimension: DataFrame, natural_key: Sequence[str], surrogate: str
) -> DataFrame:
    """Return members missing from the dimension, with surrogate keys following its maximum."""
    existing_keys = dimension.select(*natural_key).distinct()
    new_members = members.join(existing_keys, list(natural_key), "left_anti")
    return assign_keys(new_members, surrogate, next_surrogate_key(dimension, surrogate))


def build_key_mapping(
    dimension: DataFrame, natural_key: Sequence[str], surrogate: str
) -> DataFrame:
    """Map each fully non-null natural key to its surrogate key, using the lowest for duplicates."""
    valid_members = dimension.filter(all_not_null(*natural_key))
    return valid_members.groupBy(*natural_key).agg(F.min(surrogate).alias(surrogate))
