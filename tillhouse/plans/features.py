"""The customer feature table used by dashboards and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.vocabulary import frequency_bucket
from tillhouse.plans.rfm import apply_thresholds, compute_exact_thresholds
from tillhouse.plans.scoring import customer_rollup, materialize_population, with_scores
from tillhouse.session import run_concurrently


def customer_features(purchases: DataFrame) -> DataFrame:
    """Score and segment customers relative to the population, using total spend as a CLV proxy."""
    return build_population_features(materialize_population(customer_rollup(purchases)))


def build_population_features(customers: DataFrame) -> DataFrame:
    """Build the feature table for a customer population."""
    scored, thresholds = run_concurrently(
        customers.sparkSession,
        lambda: with_scores(customers),
        lambda: compute_exact_thresholds(customers),
    )
    derived_columns = {
        "clv_proxy": F.col("total_spend"),
        "frequency_bucket": frequency_bucket(F.col("freq_ordinal")),
    }
    return (
        apply_thresholds(scored, thresholds)
        .withColumns(derived_columns)
        .select(schemas.FEATURES.names)
    )
