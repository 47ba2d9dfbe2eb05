"""Uplift estimation: the revenue gained or lost by promoting one of a customer's purchases.

Comparing promoted purchases with all others would mostly measure selection bias, since customers
who seek discounts shop differently. The effect on order value is therefore estimated within
customers, from their own promoted and unpromoted orders, and the effect on future spend across
customers with similar behaviour. Both estimates are observational: they are causal only if no
unobserved confounder determines who takes an offer.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models import profiles
from tillhouse.models.customers import fit_spend_model
from tillhouse.operators.frames import materialize
from tillhouse.plans.cleaning import clean_purchases
from tillhouse.plans.retention import with_outcomes

# Covariates the order effect may vary with. Order value is excluded because promotions affect it.
_EFFECT_MODIFIERS = (
    "log_purchases",
    "freq_ordinal",
    "subscription_status",
    "plausible_age",
    "age_unknown",
)


def _order_value_aggregates() -> dict[str, Column]:
    """Return the count, mean and sum of squared deviations of log order value per treatment arm.

    Also includes the total paid and the promotion count. Refunds are not counted as orders.
    """
    amount = F.col("purchase_amount_usd")
    is_promoted = F.col("discount_applied") | F.col("promo_code_used")
    aggregates = {
        "paid": F.sum(F.greatest(amount, F.lit(0))),
        "offers": F.count_if(is_promoted),
    }
    for arm, in_arm in (("promoted", is_promoted), ("plain", ~is_promoted)):
        log_amount = F.when(in_arm & (amount > 0), F.log(amount))
        aggregates[f"{arm}_orders"] = F.count(log_amount)
        aggregates[f"{arm}_mean"] = F.avg(log_amount)
        aggregates[f"{arm}_squares"] = F.var_pop(log_amount) * F.count(log_amount)
    return aggregates


def _with_order_effect(customers: DataFrame) -> DataFrame:
    """Add ``order_effect``, the log ratio of a customer's promoted to unpromoted order value.

    A customer's observed difference is noisy or missing, so it is shrunk towards a regression
    estimate for similar customers using empirical Bayes weights.
    """
    num_treated = F.col("promoted_orders").cast("double")
    num_control = F.col("plain_orders")
    customers = customers.withColumns(
        {
            "difference": F.col("promoted_mean") - F.col("plain_mean"),
            "precision": F.try_divide(
                num_treated * num_control, num_treated + num_control
            ),
        }
    )
    has_both_arms = F.isnotnull("difference")
    if customers.filter(has_both_arms).isEmpty():
        return customers.withColumn("order_effect", F.lit(0.0))

    assembler = VectorAssembler(
        inputCols=list(_EFFECT_MODIFIERS), outputCol="modifiers"
    )
    regression = GeneralizedLinearRegression(
        featuresCol="modifiers",
        labelCol="difference",
        weightCol="precision",
        predictionCol="expected",
        regParam=0.01,
    )
    model = Pipeline(stages=[assembler, regression]).fit(
        customers.filter(has_both_arms)
    )
    customers = model.transform(customers)

    residual = F.col("difference") - F.col("expected")
    precision = F.col("precision")
    sum_of_squares = F.sum(F.col("promoted_squares") + F.col("plain_squares"))
    pooled_variance = F.try_divide(sum_of_squares, F.sum(num_treated + num_control - 2))
    excess_variation = F.sum(precision * residual**2) - F.count("*") * pooled_variance
    within_var, between_var = (
        customers.filter(has_both_arms)
        .agg(
            pooled_variance, F.greatest(excess_variation / F.sum(precision), F.lit(0.0))
        )
        .first()
    )
    shrunk_residual = F.try_divide(
        residual * precision * between_var, precision * between_var + within_var
    )
    effect = F.col("expected") + F.coalesce(shrunk_residual, F.lit(0.0))
    return customers.withColumn("order_effect", effect)


def _with_expected_future_spend(customers: DataFrame) -> DataFrame:
    """Add expected future spend for two counterfactual purchase histories.

    ``all_promoted`` assumes every past purchase was promoted, and ``none_promoted`` that none was.
    """
    model = fit_spend_model(customers)
    avg_offer_mix = customers.agg(
        F.try_divide(F.sum("discount_used_count"), F.sum("offers")),
        F.try_divide(F.sum("promo_used_count"), F.sum("offers")),
    ).first()
    for name, (discount, promo) in {
        "all_promoted": avg_offer_mix,
        "none_promoted": (0, 0),
    }.items():
        shares = {
            "discount_share": F.lit(discount or 0.0),
            "promo_share": F.lit(promo or 0.0),
        }
        counterfactual = model.transform(customers.withColumns(shares))
        customers = counterfactual.select(
            *customers.columns, F.col("prediction").alias(name)
        )
    return customers


def promo_uplift(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Estimate one promotion's dollar uplift per customer: order value, future spend and total."""
    customers = profiles.build_customer_profiles(
        clean_purchases(raw), **_order_value_aggregates()
    )
    customers = materialize(with_outcomes(customers, raw, feed))

    lift_ratio = F.exp("order_effect")
    equivalent_orders = F.col("plain_orders") + F.col("promoted_orders") * lift_ratio
    baseline_order_value = F.coalesce(
        F.try_divide("paid", equivalent_orders), F.lit(0.0)
    )
    order_uplift = baseline_order_value * (lift_ratio - 1)
    future_uplift = (F.col("all_promoted") - F.col("none_promoted")) / F.col(
        "transaction_count"
    )
    return _with_order_effect(_with_expected_future_spend(customers)).select(
        "customer_id",
        F.col("transaction_count").alias("purchases"),
        F.col("offers").alias("promoted_purchases"),
        baseline_order_value.alias("unpromoted_order_usd"),
        order_uplift.alias("order_uplift_usd"),
        future_uplift.alias("later_uplift_usd"),
        (order_uplift + future_uplift).alias("uplift_usd"),
    )
