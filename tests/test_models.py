"""Tests for models and approximate aggregations, using holdout metrics or exact results."""

from __future__ import annotations

import math
import random
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_column,
    connect_duckdb,
    make_feed_df,
    make_df,
    make_raw_df,
    collect_sorted_rows,
)
from tillhouse.models import customers, ratings, recommendations
from tillhouse.models.clusters import CENTROID_COLUMNS, cluster_customers
from tillhouse.models.evaluation import get_metrics_table, with_holdout
from tillhouse.models.uplift import promo_uplift
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.gram import partition_by_stripe, stripe_count
from tillhouse.plans.cleaning import clean_purchases
from tillhouse.plans.sales import approx_distinct_customers
from tillhouse.plans.scoring import SCORE_COLUMNS
from tillhouse.queries import sql
from tillhouse.queries.catalog import QUERIES
from tillhouse.schemas import BIGINT, SCORE, struct
from tillhouse.sources.dataset import read_feed, read_raw, read_star

PURCHASE_COLUMNS = ["customer_id", "item_purchased", "category"]


@pytest.fixture
def raw(spark, dataset):
    return read_raw(spark, dataset)


@pytest.fixture
def feed(spark, dataset):
    return read_feed(spark, dataset)


@pytest.fixture
def stated(dataset):
    return (
        lambda name: connect_duckdb(dataset)
        .sql(sql.load_statement(name))
        .to_arrow_table()
        .to_pandas()
    )


def to_indexed_pandas(df, key="customer_id") -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(key).sort_index()


def read_quality_metrics(spark, path) -> dict:
    return dict(get_metrics_table(spark, str(path)).read().collect())


def area_under_roc(labels, scores) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def compute_future_spend(run_sql) -> pd.Series:
    future_purchases = run_sql("append_raw_batches").dropna(subset="batch_id")
    spend = future_purchases.groupby("customer_id").purchase_amount_usd.sum()
    return spend.reindex(sorted(run_sql("customer_rollup").customer_id))


@pytest.mark.parametrize("count", [5, 40, 3000])
def test_holdout_is_20_percent_regardless_of_partitioning(spark, count):
    splits = [
        collect_sorted_rows(with_holdout(spark.range(count).repartition(n), "id"))
        for n in (1, 7)
    ]
    assert splits[0] == splits[1]
    assert 0.17 <= np.mean([held_out for _, held_out in splits[0]]) <= 0.23


def test_churn_model(spark, raw, feed, stated, tmp_path):
    scored = to_indexed_pandas(customers.train_churn_model(raw, feed, str(tmp_path)))
    assert scored.churned.to_dict() == compute_future_spend(stated).isna().to_dict()
    holdout = scored[scored.held_out]
    auc = area_under_roc(holdout.churned, holdout.churn_probability)
    assert auc >= 0.67
    assert holdout.churn_probability.mean() == pytest.approx(
        holdout.churned.mean(), abs=0.07
    )
    assert read_quality_metrics(spark, tmp_path)["area_under_roc"] == pytest.approx(auc)

    rescored_df = customers.score_customers(
        clean_purchases(raw), prediction=str(tmp_path)
    )
    np.testing.assert_allclose(
        to_indexed_pandas(rescored_df).prediction, scored.churn_probability
    )


def test_spend_model_beats_mean_baseline_and_ignores_holdout_labels(
    spark, raw, feed, stated, tmp_path
):
    result_df = customers.train_spend_model(raw, feed, str(tmp_path / "a"))
    scored = to_indexed_pandas(result_df)
    assert (
        scored.future_spend.to_dict()
        == compute_future_spend(stated).fillna(0).to_dict()
    )
    actual = scored.future_spend[scored.held_out]
    predicted = scored.predicted_spend[scored.held_out]
    correlation = actual.rank().corr(predicted.rank())
    assert correlation >= 0.35
    assert read_quality_metrics(spark, tmp_path / "a")[
        "rank_correlation"
    ] == pytest.approx(correlation)
    mean_spend = scored.future_spend[~scored.held_out].mean()
    assert (actual - predicted).abs().median() < (actual - mean_spend).abs().median()

    train_feed_df = feed.join(result_df.where("held_out"), "customer_id", "left_anti")
    retrained = to_indexed_pandas(
        customers.train_spend_model(raw, train_feed_df, str(tmp_path / "b"))
    )
    np.testing.assert_allclose(
        retrained.predicted_spend, scored.predicted_spend, rtol=1e-6
    )


def test_subscription_model_has_no_label_leakage(spark, raw, tmp_path):
    clean_df = clean_purchases(raw)
    scored = to_indexed_pandas(
        customers.train_subscription_model(clean_df, str(tmp_path))
    )
    holdout = scored[scored.held_out]
    assert area_under_roc(holdout.subscriber, holdout.propensity) >= 0.8

    flipped_df = clean_df.withColumn(
        "subscription_status", ~clean_df.subscription_status
    )
    rescored_df = customers.score_customers(flipped_df, prediction=str(tmp_path))
    np.testing.assert_allclose(
        to_indexed_pandas(rescored_df).prediction, scored.propensity
    )


def test_stored_models_score_new_customers(spark, dataset, stated):
    scored = to_indexed_pandas(QUERIES["score_with_stored_models"](spark, dataset))
    all_customers = stated("refresh_customer_features").set_index("customer_id")
    assert scored.is_new.to_dict() == all_customers.is_new.to_dict()
    new_customers = scored[scored.is_new]
    assert area_under_roc(new_customers.subscriber, new_customers.propensity) >= 0.65


def test_rating_model_beats_median_baseline_and_ignores_holdout_ratings(
    spark, raw, stated, tmp_path
):
    result_df = ratings.train_rating_model(raw, str(tmp_path / "a"))
    scored = to_indexed_pandas(result_df, "row_id")
    clean = stated("clean_transactions").merge(stated("category_rating_medians"))
    assert sorted(clean.row_id) == list(scored.index)
    assert scored.predicted_rating.between(1, 5).all()
    actual = scored.given_rating[scored.held_out]
    assert actual.notna().all()

    rmse, baseline_rmse = (
        math.sqrt(((actual - predicted) ** 2).mean())
        for predicted in (
            scored.predicted_rating,
            clean.set_index("row_id").median_rating,
        )
    )
    assert rmse <= 0.87 * baseline_rmse
    metrics = read_quality_metrics(spark, tmp_path / "a")
    assert (metrics["rmse"], metrics["rmse_of_category_medians"]) == pytest.approx(
        (rmse, baseline_rmse)
    )

    flagged_df = raw.join(result_df.select("row_id", "held_out"), "row_id", "left")
    corrupted_df = flagged_df.withColumn(
        "review_rating", F.expr("if(held_out, 1D, review_rating)")
    )
    retrained_df = ratings.train_rating_model(
        corrupted_df.drop("held_out"), str(tmp_path / "b")
    )
    np.testing.assert_allclose(
        to_indexed_pandas(retrained_df, "row_id").predicted_rating,
        scored.predicted_rating,
    )


def test_adjusted_ratings_are_the_fixed_point_of_alternating_fits(
    spark, dataset, stated
):
    facts = stated("described_facts").dropna(
        subset=["customer_sk", "product_sk", "review_rating"]
    )
    rating = facts.review_rating.astype(float)
    actual = to_indexed_pandas(
        QUERIES["adjusted_product_ratings"](spark, dataset), "product_sk"
    )

    by_customer = (rating - facts.product_sk.map(actual.adjusted_rating)).groupby(
        facts.customer_sk
    )
    customer_bias = by_customer.transform("sum") / (by_customer.transform("size") + 5)
    by_product = (rating - rating.mean() - customer_bias).groupby(facts.product_sk)
    refitted = rating.mean() + by_product.sum() / (by_product.size() + 5)
    np.testing.assert_allclose(actual.adjusted_rating, refitted, rtol=1e-10)
    np.testing.assert_allclose(
        actual.mean_rating, rating.groupby(facts.product_sk).mean()
    )
    assert actual.ratings.tolist() == by_product.size().tolist()


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, raw, feed, stated, tmp_path
):
    result_df = recommendations.recommend_products(
        clean_purchases(raw), feed, str(tmp_path)
    )
    recs = to_indexed_pandas(result_df, ["customer_id", "place"]).reset_index()
    purchased = stated("clean_transactions")[PURCHASE_COLUMNS].drop_duplicates()
    assert recs.place.tolist() == [1, 2, 3, 4, 5] * purchased.customer_id.nunique()
    assert recs.merge(purchased).empty and not recs.duplicated(PURCHASE_COLUMNS).any()
    assert not (recs.groupby("customer_id").score.diff() > 0).any()

    future_purchases = set(
        stated("normalized_purchases")
        .query("source == 'feed'")[PURCHASE_COLUMNS]
        .itertuples(False)
    )
    by_popularity = (
        purchased.groupby(PURCHASE_COLUMNS[1:])
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_hits = 0
    for customer, rows in purchased.groupby("customer_id"):
        seen = set(zip(rows.item_purchased, rows.category, strict=True))
        baseline_hits += sum(
            (customer, *p) in future_purchases
            for p in [p for p in by_popularity if p not in seen][:5]
        )
    hits = len(future_purchases.intersection(recs[PURCHASE_COLUMNS].itertuples(False)))
    assert read_quality_metrics(spark, tmp_path) == {
        "hits": hits,
        "hits_of_most_bought": baseline_hits,
    }
    assert hits >= 1.2 * baseline_hits


def test_recommends_fewer_products_when_few_remain_unpurchased(spark, tmp_path):
    baskets = {1: "ABCDEFG", 2: "ABCDE", 3: "G"}
    rows = [
        {"customer_id": c, "item_purchased": i}
        for c, items in baskets.items()
        for i in items
    ]
    clean_df = clean_purchases(make_raw_df(spark, *rows))
    recs = to_indexed_pandas(
        recommendations.recommend_products(clean_df, make_feed_df(spark), str(tmp_path))
    )
    recs_by_customer = (
        recs.sort_values("place").groupby("customer_id").item_purchased.sum()
    )
    assert recs_by_customer.to_dict() == {2: "GF", 3: "ABCDE"}


@pytest.mark.parametrize("tile_cells", [100, recommendations.TILE_CELLS])
def test_recommendations_match_dense_matrix_product_for_any_tile_size(
    spark, tile_cells
):
    interactions = np.random.default_rng(0).random((60, 25)) < np.linspace(
        0.4, 0.05, 25
    )
    df = make_df(spark, "owner bigint, name int", np.argwhere(interactions).tolist())
    baskets = Baskets.of(df, "owner", ["name"])
    interactions = interactions[
        :, collect_column(baskets.catalog, "name", "item")
    ].astype(float)
    scores = interactions @ (
        np.ceil(
            interactions.T
            @ interactions
            / (interactions.sum(axis=0)[:, None] + 10)
            * 2**20
        )
        / 2**20
    )
    top_items = np.argsort(
        np.where(interactions, np.inf, -scores), axis=1, kind="stable"
    )[:, :5]
    expected = [
        (o, p + 1, top_items[o, p])
        for o in np.flatnonzero(interactions.any(axis=1))
        for p in range(5)
    ]
    recs_df = recommendations.recommend(baskets, 5, tile_cells)
    assert collect_sorted_rows(recs_df, "owner", "place", "item") == expected


def assert_valid_clusters(clusters: pd.DataFrame) -> float:
    """Assert a valid k-means solution and return its inertia over the total sum of squares."""
    points = clusters[list(SCORE_COLUMNS)].astype(float)
    assigned_centroids = clusters[list(CENTROID_COLUMNS)].to_numpy()
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(centroids) == min(6, len(points.drop_duplicates()))
    assert sorted(set(clusters.cluster_no)) == list(range(1, len(centroids) + 1))
    distances = np.linalg.norm(points - assigned_centroids, axis=1)
    min_distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2).min(
        axis=1
    )
    np.testing.assert_allclose(distances, min_distances)
    means = points.groupby(clusters.cluster_no).transform("mean")
    assert np.linalg.norm(means - assigned_centroids, axis=1).max() <= 0.05
    return (distances**2).sum() / max(
        ((points - points.mean()) ** 2).to_numpy().sum(), 1e-9
    )


def test_clusters_have_low_inertia_and_do_not_depend_on_partitioning(spark, dataset):
    scores_df = QUERIES["customer_scores"](spark, dataset)
    clusters = to_indexed_pandas(cluster_customers(scores_df))
    assert assert_valid_clusters(clusters) <= 0.3
    assert to_indexed_pandas(cluster_customers(scores_df.repartition(7))).equals(
        clusters
    )


@pytest.mark.parametrize("distinct_points", [1, 4, 6, 9])
def test_clusters_are_non_empty_with_few_closely_spaced_points(spark, distinct_points):
    schema = struct(customer_id=BIGINT, **dict.fromkeys(SCORE_COLUMNS, SCORE))
    rows = [
        (n, Decimal(n % distinct_points) / 100, Decimal("33.33"), Decimal(50))
        for n in range(30)
    ]
    assert_valid_clusters(
        to_indexed_pandas(cluster_customers(make_df(spark, schema, rows)))
    )


def test_uplift_recovers_simulated_effect_despite_confounding(spark):
    # Discounts raise order amounts by 50% for subscribers only. Low spenders get most of the
    # discounts, so a naive comparison of means has the wrong sign.
    rng, rows = random.Random(0), []
    for customer in range(400):
        base_amount, discount_probability = (
            (20, 0.8) if customer % 4 < 2 else (100, 0.2)
        )
        for _ in range(8):
            has_discount = rng.random() < discount_probability
            is_subscriber = customer % 2 == 1
            amount = (
                base_amount
                * (1.5 if has_discount and is_subscriber else 1)
                * rng.lognormvariate(0, 0.1)
            )
            rows.append(
                {
                    "customer_id": customer,
                    "purchase_amount_usd": round(amount),
                    "discount_applied": "Yes" if has_discount else "No",
                    "subscription_status": "Yes" if is_subscriber else "No",
                }
            )
    naive_means = (
        pd.DataFrame(rows).groupby("discount_applied").purchase_amount_usd.mean()
    )
    assert naive_means["Yes"] < naive_means["No"]

    uplift = to_indexed_pandas(
        promo_uplift(make_raw_df(spark, *rows), make_feed_df(spark))
    )
    assert uplift.uplift_usd.groupby(uplift.index % 4).mean().tolist() == pytest.approx(
        [0, 10, 0, 50], abs=3
    )


def test_uplift_recovers_simulated_effect_on_future_spend(spark):
    # Discounts do not affect order amounts, but discounting all five orders doubles the
    # baseline future spend of $100.
    rng = random.Random(0)
    history = []
    future_purchases = []
    for customer in range(600):
        num_discounts = customer % 6
        base_row = {"customer_id": customer}
        for flag in ["Yes"] * num_discounts + ["No"] * (5 - num_discounts):
            amount = rng.randint(38, 42)
            history.append(
                base_row | {"discount_applied": flag, "purchase_amount_usd": amount}
            )
        spend = round(100 * 2 ** (num_discounts / 5) * rng.lognormvariate(0, 0.05))
        future_purchases.append(
            base_row | {"row_id": 10_000 + customer, "purchase_amount_usd": spend}
        )
    uplift = to_indexed_pandas(
        promo_uplift(
            make_raw_df(spark, *history), make_feed_df(spark, *future_purchases)
        )
    )
    assert uplift.later_uplift_usd.mean() == pytest.approx(100 / 5, rel=0.12)
    assert uplift.order_uplift_usd.mean() == pytest.approx(0, abs=0.5)


def test_approx_distinct_customers_is_close_to_exact_counts(spark, dataset):
    exact = connect_duckdb(dataset).sql(f"""
        SELECT state, category, count(*), count(DISTINCT customer_sk)
        FROM ({sql.load_statement("described_facts")})
        WHERE customer_sk IS NOT NULL AND state IS NOT NULL AND category IS NOT NULL
        GROUP BY CUBE (state, category)
        """)
    expected = {row[:3]: row[3] for row in exact.fetchall()}
    actual = {
        row[:3]: row[3]
        for row in QUERIES["approx_distinct_customers"](spark, dataset).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_approx_distinct_beyond_sketch_size_is_accurate_and_ignores_duplicates(
    spark, dataset
):
    star = read_star(spark, dataset)
    facts_df = star.facts.withColumn("copy", F.explode(F.expr("sequence(1, 20)")))
    facts_df = facts_df.withColumn("customer_sk", F.expr("transaction_sk * 20 + copy"))
    counts_df, duplicated_counts_df = (
        approx_distinct_customers(replace(star, facts=df))
        for df in (facts_df, facts_df.union(facts_df).repartition(5))
    )
    assert collect_sorted_rows(counts_df.drop("purchases")) == collect_sorted_rows(
        duplicated_counts_df.drop("purchases")
    )
    assert counts_df.where("abs(customers / purchases - 1) > 0.03").isEmpty()


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(
    spark, dataset, stated
):
    facts = stated("described_facts").dropna(subset="purchase_amount_usd")
    groups = facts.groupby(["category", "season_name"]).purchase_amount_usd
    actual = QUERIES["approx_order_percentiles"](spark, dataset).collect()
    assert {row[:2]: row.orders for row in actual} == groups.size().to_dict()
    for row in actual:
        amounts = groups.get_group(row[:2])
        tolerance = 0.002 * row.orders + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert (amounts == value).any()
            first_rank = (amounts < value).sum() + 1
            last_rank = (amounts <= value).sum()
            assert (
                first_rank - tolerance <= quantile * row.orders <= last_rank + tolerance
            )


def test_stripe_size_is_bounded_with_a_million_rows_per_core(spark):
    holdings_df = spark.range(1_000_000 * spark.sparkContext.defaultParallelism).toDF(
        "owner"
    )
    stripe_sizes_df = (
        partition_by_stripe(holdings_df, stripe_count(holdings_df))
        .groupBy("stripe")
        .count()
    )
    assert stripe_sizes_df.agg(F.max("count")).first()[0] < 500_000
