"""Churn, future spend and subscription prediction with MLlib's generalized linear models.

Each ``train_`` function fits on the training split, saves the model and its holdout metrics
to a new ``path``, and returns predictions for all customers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import compress

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models import evaluation, profiles
from tillhouse.operators.frames import materialize
from tillhouse.plans.cleaning import clean_purchases
from tillhouse.plans.retention import with_outcomes
from tillhouse.session import run_concurrently

OUTCOME_FEATURES = (*profiles.BEHAVIOUR_FEATURES, "subscription_status")

_L2_REG_PARAM = 0.01


def score_customers(purchases: DataFrame, **models: str) -> DataFrame:
    """Score each customer in the cleaned purchases with the models saved at the given paths.

    Each keyword names a prediction column. The models are applied in one pass and not modified.
    """
    customers = profiles.build_customer_profiles(
        purchases, **profiles.shipping_share_aggregates()
    )
    loaders = (
        partial(PipelineModel.load, f"{path}/stages") for path in models.values()
    )
    for name, model in zip(
        models, run_concurrently(purchases.sparkSession, *loaders), strict=True
    ):
        prediction = F.col("prediction").alias(name)
        customers = model.transform(customers).select(*customers.columns, prediction)
    return customers.selectExpr(
        "customer_id", "subscription_status AS subscriber", *models
    )


def _build_logistic_regression(
    label_col: str, prediction_col: str = "prediction"
) -> GeneralizedLinearRegression:
    return GeneralizedLinearRegression(
        family="binomial",
        labelCol=label_col,
        predictionCol=prediction_col,
        regParam=_L2_REG_PARAM,
        tol=1e-4,
    )


def _derive_prediction(expression: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS prediction FROM __THIS__"
    )


def fit_classifier(
    training: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on a boolean label, or predict 0.5 if ``training`` is empty."""
    if training.isEmpty():
        return PipelineModel([_derive_prediction("0.5D")])
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        _build_logistic_regression("label"),
    ]
    return Pipeline(stages=stages).fit(
        training.withColumn("label", F.col(label_col).cast("double"))
    )


def fit_spend_model(training: DataFrame) -> PipelineModel:
    """Fit a hurdle model of ``future_spend``: spend probability times a log-normal amount.

    Spend is zero-inflated and heavy-tailed, so a single regression fits it poorly.
    """
    spend = F.col("future_spend")
    training = training.withColumns(
        {"spends": (spend > 0).cast("double"), "log_spend": F.log(spend)}
    )
    if training.filter(spend > 0).isEmpty():
        return PipelineModel([_derive_prediction("0.0D")])

    assembler = VectorAssembler(inputCols=list(OUTCOME_FEATURES), outputCol="features")
    assembled = assembler.transform(training)
    spenders = assembled.filter(spend > 0)
    probability_model = _build_logistic_regression("spends", "chance").fit(assembled)
    amount_model = GeneralizedLinearRegression(
        labelCol="log_spend", predictionCol="log_amount", regParam=_L2_REG_PARAM
    ).fit(spenders)
    residual_variance = amount_model.transform(spenders).agg(
        F.var_pop(F.col("log_spend") - F.col("log_amount"))
    )
    prediction_stage = _derive_prediction(
        f"chance * exp(log_amount + {residual_variance.first()[0] / 2!r}D)"
    )
    return PipelineModel([assembler, probability_model, amount_model, prediction_stage])


def _materialize_with_holdout(customers: DataFrame) -> DataFrame:
    return evaluation.with_holdout(materialize(customers), "customer_id")


def _build_labelled_customers(raw: DataFrame, feed: DataFrame) -> DataFrame:
    customers = profiles.build_customer_profiles(clean_purchases(raw))
    return _materialize_with_holdout(with_outcomes(customers, raw, feed))


def _train_classifier(
    customers: DataFrame, feature_cols: Sequence[str], label_col: str, path: str
) -> DataFrame:
    spark = customers.sparkSession
    model = fit_classifier(customers.filter("NOT held_out"), feature_cols, label_col)
    predictions = model.transform(customers)
    scored = materialize(
        predictions.select("customer_id", label_col, "held_out", "prediction")
    )

    def report_holdout_metrics() -> None:
        holdout = scored.filter("held_out")
        metrics = holdout.agg(
            F.count("*").alias("customers"),
            F.avg(F.col(label_col).cast("int")).alias("observed_rate"),
            F.avg("prediction").alias("predicted_rate"),
        ).first()
        roc_auc = evaluation.area_under_roc(holdout, label_col, "prediction")
        evaluation.report_metrics(
            spark, path, metrics.asDict() | {"area_under_roc": roc_auc}
        )

    run_concurrently(
        spark, report_holdout_metrics, partial(model.save, f"{path}/stages")
    )
    return scored


def train_churn_model(raw: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Train on purchase history to predict churn, defined as no purchase in the subsequent feed."""
    scored = _train_classifier(
        _build_labelled_customers(raw, feed), OUTCOME_FEATURES, "churned", path
    )
    return scored.withColumnRenamed("prediction", "churn_probability")


def train_subscription_model(purchases: DataFrame, path: str) -> DataFrame:
    """Train a subscription propensity model on shopping behaviour in the cleaned purchases.

    Subscription status is excluded from the features to avoid target leakage.
    """
    shipping_shares = profiles.shipping_share_aggregates()
    customers = profiles.build_customer_profiles(purchases, **shipping_shares)
    customers = _materialize_with_holdout(
        customers.withColumnRenamed("subscription_status", "subscriber")
    )
    # Drop empty hash buckets: all-zero features carry no signal and would make the fit singular.
    max_shares = (
        customers.filter("NOT held_out").agg(*map(F.max, shipping_shares)).first()
    )
    feature_cols = [
        *profiles.BEHAVIOUR_FEATURES,
        *compress(shipping_shares, max_shares),
    ]
    scored = _train_classifier(customers, feature_cols, "subscriber", path)
    return scored.withColumnRenamed("prediction", "propensity")


def train_spend_model(raw: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Train on purchase history to predict each customer's dollar spend in the subsequent feed."""
    spark = raw.sparkSession
    customers = _build_labelled_customers(raw, feed)
    training = customers.filter("NOT held_out")
    model = fit_spend_model(training)
    spend = F.col("future_spend")
    predicted_spend = F.col("prediction").alias("predicted_spend")
    predictions = model.transform(customers)
    scored = materialize(
        predictions.select("customer_id", spend, "held_out", predicted_spend)
    )

    def report_holdout_metrics() -> None:
        holdout = scored.filter("held_out")
        mean_spend = training.agg(F.avg(spend)).first()[0]
        metrics = holdout.agg(
            F.count("*").alias("customers"),
            F.percentile_approx(F.abs(spend - F.col("predicted_spend")), 0.5).alias(
                "median_error"
            ),
            F.percentile_approx(F.abs(spend - mean_spend), 0.5).alias(
                "median_error_of_mean"
            ),
        ).first()
        correlation = evaluation.rank_correlation(
            holdout, "future_spend", "predicted_spend", "customer_id"
        )
        evaluation.report_metrics(
            spark, path, metrics.asDict() | {"rank_correlation": correlation}
        )

    run_concurrently(
        spark, report_holdout_metrics, partial(model.save, f"{path}/stages")
    )
    return scored
