"""Holdout splitting, model evaluation metrics and metric reporting."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.operators.sequences import PrecedingSum, scan_aggregates
from tillhouse.schemas import DOUBLE, STRING, struct
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.2
METRICS_SCHEMA = struct(measure=STRING, value=DOUBLE)

_HASH_BUCKETS = 1000


def with_holdout(
    df: DataFrame, key_col: str, eligible: Column | None = None
) -> DataFrame:
    """Flag about 20% of the ``eligible`` rows (all by default) as ``held_out`` by key hash.

    The hash bucket cutoff is chosen to come closest to the target fraction. This keeps the split
    accurate for small inputs, while large inputs always get the same cutoff.
    """
    eligible = F.lit(True) if eligible is None else eligible
    bucket = F.pmod(F.xxhash64(key_col, F.lit("holdout")), F.lit(_HASH_BUCKETS))
    bucket_counts = dict(df.filter(eligible).groupBy(bucket).count().collect())
    cumulative = list(
        accumulate(
            (bucket_counts.get(index, 0) for index in range(_HASH_BUCKETS)), initial=0
        )
    )
    cutoff = min(
        range(_HASH_BUCKETS),
        key=lambda index: abs(cumulative[index] - HOLDOUT_FRACTION * cumulative[-1]),
    )
    return df.withColumn("held_out", eligible & (bucket < cutoff))


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> float | None:
    """Return the area under the ROC curve, or ``None`` if either class is missing."""
    histogram = df.groupBy(score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    ranked = scan_aggregates(histogram, [], [score_col], below=PrecedingSum(negatives))
    u_statistic = F.sum(positives * (F.col("below") + negatives / 2))
    return ranked.agg(
        F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives))
    ).first()[0]


def rank_correlation(
    df: DataFrame, x_col: str, y_col: str, row_key: str
) -> float | None:
    """Return Spearman's correlation, averaging tied ranks, or ``None`` if a column is constant."""
    ranked = df
    for value_col, rank_col in ((x_col, "x"), (y_col, "y")):
        histogram = df.groupBy(value_col).count()
        cumulative = scan_aggregates(
            histogram, [], [value_col], below=PrecedingSum(F.col("count"))
        )
        ranks = cumulative.select(
            value_col, (F.col("below") + F.col("count") / 2).alias(rank_col)
        )
        ranked = Lookup(ranks, [value_col]).attach(ranked, row_key)
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return ranked.agg(correlation).first()[0]


def get_metrics_table(spark: SparkSession, model_path: str) -> Table:
    """Return the table of holdout metrics stored alongside a model."""
    return Table(spark, f"{model_path}/quality", METRICS_SCHEMA)


def report_metrics(
    spark: SparkSession, model_path: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's holdout metrics and overwrite its metrics table with them."""
    log.info("held-out quality of %s: %s", model_path, dict(metrics))
    metric_cols = [
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    metrics_df = spark.range(1, numPartitions=1).unpivot(
        [], metric_cols, "measure", "value"
    )
    get_metrics_table(spark, model_path).replace(metrics_df)
