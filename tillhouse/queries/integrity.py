"""Constraint checks on the stored star schema, as file-based tables don't enforce constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.verify import profile_fact
from tillhouse.plans import integrity
from tillhouse.sources.dataset import read_star


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column."""
    return integrity.not_null_check(
        read_star(spark, data_dir).tables(), prefix="stored_"
    )


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate values of each primary and natural key."""
    return integrity.unique_key_check(
        read_star(spark, data_dir).tables(), prefix="stored_"
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned fact rows whose foreign keys have no matching dimension row."""
    return integrity.foreign_key_check(read_star(spark, data_dir).tables())


def fact_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null measures and keys in the fact table, and warn about null keys."""
    return profile_fact(read_star(spark, data_dir).facts)
