"""Tests for physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import make_raw_df, collect_sorted_rows
from tillhouse.plans import quality, star
from tillhouse.plans.cleaning import clean_purchases, get_new_purchases
from tillhouse.plans.scoring import customer_rollup
from tillhouse.queries.catalog import QUERIES
from tillhouse.sources.dataset import read_feed, read_raw


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def clean(spark, dataset):
    return clean_purchases(read_raw(spark, dataset))


@pytest.fixture
def facts(clean):
    resolved_df = star.KeyResolver(star.dimensions(clean)).resolve(clean)
    return star.select_fact_columns(resolved_df.filter("season_sk IS NOT NULL"))


def test_cleaning_and_key_lookup_avoid_shuffles_and_python_udfs(plan_of, facts):
    assert not re.search(
        r"\bExchange |Python|Arrow|NestedLoop|Cartesian", plan_of(facts)
    )


def test_codegen_methods_stay_below_jit_size_limit(plan_of, configure, clean, facts):
    configure("spark.sql.adaptive.enabled", "false")
    for df in (clean, facts):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < 8000


def test_scoring_prunes_columns_and_uses_partial_aggregation(plan_of, clean):
    plan = plan_of(customer_rollup(clean).drop("frequency_of_purchases"))
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert not re.search(
        "gender|size|color|season|shipping_type|payment_method", read_schema
    )
    assert "partial_count" in plan and "Sort" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_append_prunes_columns_and_pushes_down_feed_id_range(spark, dataset, plan_of):
    plan = plan_of(
        get_new_purchases(read_feed(spark, dataset), read_raw(spark, dataset))
    )
    scan = next(line for line in plan.splitlines() if "raw_transactions" in line)
    assert (
        "GreaterThanOrEqual(row_id," in scan
        and "ReadSchema: struct<row_id:bigint>" in scan
    )


@pytest.mark.parametrize(
    "name",
    [
        "rfm_scores",
        "spend_concentration",
        "customer_history",
        "bi_extract",
        "dim_customer",
    ],
)
def test_row_level_results_avoid_single_partition(spark, dataset, plan_of, name):
    plan = plan_of(QUERIES[name](spark, dataset))
    assert not re.search("Coalesce 1|NestedLoop|Cartesian", plan)
    # Only the summary rows (one per range) may be shuffled to a single partition.
    assert all(
        "keys=[_range#" in line for line in re.findall("SinglePartition.*\n(.*)", plan)
    )


def test_duplicate_detection_prefilters_by_hash_before_grouping_full_rows(
    spark, plan_of
):
    # Hashing skips nulls, so the last two purchases collide even though they differ.
    colliding_rows = {"size": None, "color": "Tan"}, {"size": "Tan", "color": None}
    raw_df = make_raw_df(spark, {}, {"age": 31}, {"color": " moss"}, *colliding_rows)
    duplicates_df = quality.find_duplicate_purchases(clean_purchases(raw_df))
    assert re.search(r"(?s)partial_min.*Join \[fingerprint", plan_of(duplicates_df))
    assert collect_sorted_rows(duplicates_df) == [(1, 3, 1, 2, 20)]


def test_attribute_conflicts_are_unpivoted_in_bounded_partitions(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(quality, "_PURCHASES_PER_TASK", 2)
    num_partitions = spark.sparkContext.defaultParallelism + 1
    raw_df = make_raw_df(spark, *[{}, {"gender": "Male", "age": None}] * num_partitions)
    conflicts_df = quality.find_attribute_conflicts(clean_purchases(raw_df))
    after_unpivot, before_unpivot = plan_of(conflicts_df).split("Generate stack")
    assert "Exchange" not in after_unpivot
    assert re.search(
        rf"hashpartitioning\(customer_id#\w+, {num_partitions}\)", before_unpivot
    )
    assert collect_sorted_rows(conflicts_df) == [
        (1, "gender", 2, "Female", "Male", "Female")
    ]
