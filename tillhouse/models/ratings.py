"""Additive rating model: global mean plus product and customer bias terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import clamp
from tillhouse.functions.vocabulary import RATING_SCALE
from tillhouse.models import evaluation
from tillhouse.operators.effects import fit_effects
from tillhouse.operators.frames import stage
from tillhouse.operators.lookup import Lookup
from tillhouse.plans.cleaning import PurchaseCleaner, given_rating
from tillhouse.schemas import PRODUCT_KEY
from tillhouse.session import run_concurrently


def adjusted_product_ratings(facts: DataFrame, reg_param: float = 5.0) -> DataFrame:
    """Return each product's raw mean rating and its rating adjusted for customer bias."""
    ratings = facts.select("customer_sk", "product_sk", "review_rating").dropna()
    effects = fit_effects(
        ratings, "customer_sk", ["product_sk"], "review_rating", reg_param
    )
    return effects.subjects.select(
        "product_sk",
        F.col("scores").alias("ratings"),
        (F.col("total") / F.col("scores")).alias("mean_rating"),
        (F.col("subject_effect") + effects.mean).alias("adjusted_rating"),
    )


def fit_rating_model(ratings: DataFrame, path: str, reg_param: float = 2.0) -> None:
    """Fit customer and product effects to ``given_rating`` and save them to a new ``path``."""
    spark = ratings.sparkSession
    effects = fit_effects(
        ratings, "customer_id", PRODUCT_KEY, "given_rating", reg_param
    )
    global_mean = sum(RATING_SCALE) / 2 if effects.mean is None else effects.mean
    product_effects = effects.subjects.select(*PRODUCT_KEY, "subject_effect")
    global_mean_df = spark.range(1, numPartitions=1).select(
        F.lit(global_mean).alias("mean")
    )
    run_concurrently(
        spark,
        lambda: effects.raters.write.parquet(f"{path}/customers"),
        lambda: product_effects.write.parquet(f"{path}/products"),
        lambda: global_mean_df.write.parquet(f"{path}/mean"),
    )


def predict_ratings(purchases: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_rating`` from a saved model. Unseen customers and products get zero bias."""
    spark = purchases.sparkSession
    customer_lookup, product_lookup, global_mean = run_concurrently(
        spark,
        lambda: Lookup(spark.read.parquet(f"{path}/customers"), ["customer_id"]),
        lambda: Lookup(spark.read.parquet(f"{path}/products"), PRODUCT_KEY),
        lambda: spark.read.parquet(f"{path}/mean").first().mean,
    )
    effects = (
        F.coalesce(name, F.lit(0.0)) for name in ("rater_effect", "subject_effect")
    )
    rating = clamp(sum(effects, global_mean), *RATING_SCALE)
    joined = customer_lookup.attach(
        product_lookup.attach(purchases, "row_id"), "row_id"
    )
    return joined.select(*purchases.columns, rating.alias("predicted_rating"))


def train_rating_model(raw: DataFrame, path: str) -> DataFrame:
    """Train on observed ratings outside the holdout and predict every cleaned purchase's rating.

    The model is saved to a new ``path`` with its holdout RMSE and that of a category-median
    baseline.
    """
    cleaner = PurchaseCleaner(raw)
    cleaned = cleaner.clean(raw.withColumn("given_rating", given_rating()))
    purchases = stage(
        cleaned.select("row_id", "customer_id", *PRODUCT_KEY, "given_rating")
    )
    purchases = evaluation.with_holdout(
        purchases, "row_id", F.isnotnull("given_rating")
    )
    fit_rating_model(
        purchases.filter("given_rating IS NOT NULL AND NOT held_out"), path
    )

    predictions = predict_ratings(purchases, path)
    observed = F.col("given_rating")
    holdout = predictions.filter("held_out").withColumnRenamed("category", "median_of")
    metrics = cleaner.medians.attach(holdout, "row_id").agg(
        F.count("*").alias("ratings"),
        F.sqrt(F.avg((observed - F.col("predicted_rating")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((observed - F.col("median_rating")) ** 2)).alias(
            "rmse_of_category_medians"
        ),
    )
    evaluation.report_metrics(raw.sparkSession, path, metrics.first().asDict())
    return predictions.select("row_id", observed, "held_out", "predicted_rating")
