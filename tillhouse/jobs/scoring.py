"""Train the three customer models, save them under one directory, and run batch scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.models import customers
from tillhouse.operators.frames import released_staging
from tillhouse.plans.cleaning import clean_purchases
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

# Maps each prediction column to its model's subdirectory.
MODELS = {
    "churn_probability": "churn",
    "predicted_spend": "spend",
    "propensity": "subscription",
}


@released_staging()
def train_models(raw: DataFrame, feed: DataFrame, path: str) -> None:
    """Fit and save the churn, spend and subscription models. ``path`` must not contain models."""
    churn_path, spend_path, subscription_path = (
        f"{path}/{name}" for name in MODELS.values()
    )
    run_concurrently(
        raw.sparkSession,
        lambda: customers.train_churn_model(raw, feed, churn_path),
        lambda: customers.train_spend_model(raw, feed, spend_path),
        lambda: customers.train_subscription_model(
            clean_purchases(raw), subscription_path
        ),
    )


@released_staging()
def store_predictions(warehouse: Warehouse, raw: DataFrame, path: str) -> DataFrame:
    """Score the customers in ``raw`` with the saved models and overwrite the predictions table."""
    model_paths = {prediction: f"{path}/{name}" for prediction, name in MODELS.items()}
    warehouse.predictions.replace(
        customers.score_customers(clean_purchases(raw), **model_paths)
    )
    warehouse.predictions.purge()
    return warehouse.predictions.read()
