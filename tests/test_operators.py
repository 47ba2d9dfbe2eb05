"""Test distributed operators against brute force, covering skewed data and large-data code paths."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import executed_plans, make_df, collect_sorted_rows
from tillhouse.operators import sequences
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.effects import fit_effects
from tillhouse.operators.frames import conform_to_schema, materialize_with_size
from tillhouse.operators.groups import top_n_per_group, with_group_aggregates
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.numbering import with_row_numbers
from tillhouse.operators.quantiles import (
    histogram_medians,
    quartile_edges,
    find_quartile_boundary_rows,
)
from tillhouse.schemas import BIGINT, STRING, struct


def generate_skewed_rows(count=600):
    """Generate (key, id, value) rows with one hot key and some null keys and values."""
    rng = random.Random(count)
    return [
        (
            rng.choice([7, 7, 7, None, rng.randrange(40)]),
            row_id,
            rng.choice([None, None, row_id % 11]),
        )
        for row_id in rng.sample(range(10**12), count)
    ]


@pytest.fixture
def skewed(spark):
    return make_df(spark, "key int, id bigint, value bigint", generate_skewed_rows())


@pytest.mark.usefixtures("either_path")
def test_rows_are_numbered_in_order(skewed):
    numbered_df = with_row_numbers(skewed, "n", [F.desc("id")], start=5)
    ids = sorted((row_id for _, row_id, _ in generate_skewed_rows()), reverse=True)
    assert collect_sorted_rows(numbered_df, "n", "id") == list(enumerate(ids, start=5))


@pytest.mark.parametrize("count", [0, 3, 600])
def test_unordered_row_numbers_are_contiguous_with_empty_partitions(skewed, count):
    numbered_df = with_row_numbers(skewed.limit(count).repartition(17, "id"), "n")
    assert collect_sorted_rows(numbered_df, "n") == [(n,) for n in range(1, count + 1)]


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_aggregates_match_sequential_scan_per_group(skewed, keys):
    def get_group_key(row):
        return repr(row[: len(keys)])

    expected = {}
    for _, group_rows in groupby(
        sorted(generate_skewed_rows(), key=lambda r: (get_group_key(r), r[1])),
        get_group_key,
    ):
        _, ids, values = zip(*group_rows, strict=True)
        for index, (row_id, next_id) in enumerate(
            zip(ids, [*ids[1:], None], strict=True)
        ):
            preceding_values = [value for value in values[:index] if value is not None]
            last_non_null = preceding_values[-1] if preceding_values else None
            expected[row_id] = (
                sum(preceding_values),
                sum(filter(None, values)),
                last_non_null,
                next_id,
            )

    value = F.col("value")
    result_df = sequences.scan_aggregates(
        skewed,
        keys,
        ["id"],
        before=sequences.PrecedingSum(value),
        total=sequences.GroupTotal(F.coalesce(value, F.lit(0))),
        last=sequences.PreviousNonNull(value),
        following=sequences.Lead(F.col("id")),
    )
    assert {row.id: tuple(row)[3:] for row in result_df.collect()} == expected


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_standard_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        "key int, name string",
        [(7, "a"), (7, "b"), (3, None), (None, "c"), (99, "d")],
    )
    joined_df = Lookup(lookup_df, ["key"]).attach(skewed, "id", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_distributes_hot_and_null_keys_across_partitions(spark):
    df = spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup = Lookup(
        spark.range(90_000).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    assert not lookup.is_small
    partition_sizes_df = lookup.attach(df, "id").groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes_df.collect()) < 90_000 / 4


def test_size_estimate_includes_strings_and_nested_values(spark):
    df = spark.range(10).selectExpr(
        "repeat('x', 1000) AS text", "array(repeat('y', 500)) AS list"
    )
    assert materialize_with_size(df)[1].bytes >= 15_000
    assert materialize_with_size(df.limit(0))[1] == (0, 0)


def test_conform_to_schema_selects_by_name_and_fills_only_optional_columns(spark):
    df = make_df(spark, "b int, c int, a string", [(1, 2, "x")])
    schema = struct(a=STRING, b=BIGINT, z=STRING)
    conformed_df = conform_to_schema(df, schema, optional=["z"])
    assert conformed_df.dtypes == [("a", "string"), ("b", "bigint"), ("z", "string")]
    assert collect_sorted_rows(conformed_df) == [("x", 1, None)]
    with pytest.raises(AnalysisException):
        conform_to_schema(df, schema)


def test_group_aggregates_treat_null_as_a_key(skewed):
    totals_df = with_group_aggregates(skewed, ["key"], rows=F.count("*"))
    group_sizes = Counter(key for key, *_ in generate_skewed_rows())
    assert sorted((row.id, row.rows) for row in totals_df.collect()) == sorted(
        (row_id, group_sizes[key]) for key, row_id, _ in generate_skewed_rows()
    )


def test_top_n_per_group_applies_limit_before_shuffle(skewed, capsys):
    top_df = top_n_per_group(skewed, ["key"], ["id"], 2)
    lowest_ids = sorted(
        row_id for key, row_id, _ in generate_skewed_rows() if key == 7
    )[:2]
    assert collect_sorted_rows(top_df.filter("key = 7"), "place", "id") == list(
        enumerate(lowest_ids, start=1)
    )
    top_df.explain()
    assert "Partial" in capsys.readouterr().out.split("WindowGroupLimit")[-1]


@pytest.mark.usefixtures("either_path")
def test_histogram_medians_handle_duplicate_values(skewed):
    histogram_df = skewed.dropna(subset="value").withColumn(
        "count", F.col("id") % 3 + 1
    )
    values_by_key = {}
    for key, row_id, value in generate_skewed_rows():
        if value is not None:
            values_by_key.setdefault(key, []).extend([value] * (row_id % 3 + 1))
    medians_df = histogram_medians(histogram_df, ["key"], "value", "median")
    assert dict(medians_df.collect()) == {
        key: statistics.median(v) for key, v in values_by_key.items()
    }


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize("count", [1, 2, 6, 7, 150, 601])
def test_quartiles_match_in_memory_reference(spark, count):
    rng = random.Random(count)
    ids = [n * n * n for n in rng.sample(range(-count, count), count)]
    rows = [
        (row_id, rng.randrange(3), int(rng.paretovariate(0.4)) % 2**50 - 9)
        for row_id in ids
    ]
    df = make_df(spark, "id bigint, few int, wide bigint", rows)
    actual_edges = quartile_edges(df, ["few", "wide"])
    for index, name in enumerate(["few", "wide"], start=1):
        sorted_rows = sorted((row[index], row[0]) for row in rows)
        expected_edges = np.quantile(
            [value for value, _ in sorted_rows], [0, 0.25, 0.5, 0.75, 1]
        )
        assert [float(edge) for edge in actual_edges[name]] == expected_edges.tolist()
        assert find_quartile_boundary_rows(df, name, "id") == [
            sorted_rows[(count - 1) * k // 4] for k in (1, 2, 3)
        ]


def generate_baskets():
    """Generate random baskets weighted by item popularity, plus three containing every item."""
    rng = random.Random(5)
    items = [f"item {n}" for n in range(12)]
    weights = [1 / (n + 1) for n in range(12)]
    random_baskets = [
        set(rng.choices(items, weights, k=rng.randint(1, 9))) for _ in range(300)
    ]
    return random_baskets + [set(items)] * 3


def brute_force_frequent_itemsets(sizes, min_support):
    counts = Counter(
        items
        for basket in generate_baskets()
        for size in sizes
        for items in combinations(sorted(basket), size)
    )
    return {
        items: support for items, support in counts.items() if support >= min_support
    }


@pytest.fixture
def baskets(spark):
    rows = [
        (owner, name)
        for owner, basket in enumerate(generate_baskets())
        for name in basket
    ]
    return Baskets.of(
        make_df(spark, "who bigint, name string", rows * 2), "who", ["name"]
    )


def decode_itemsets(baskets, itemsets):
    item_names = dict(baskets.catalog.select("item", "name").collect())
    return {
        tuple(sorted(item_names[item] for item in items)): support
        for items, support in itemsets
    }


@pytest.mark.parametrize(("tile", "min_owners"), [(1024, 10), (5, 10), (5, 3), (2, 1)])
def test_pair_counts_are_exact_for_any_tile_size(baskets, tile, min_owners):
    pairs = [
        ((row.a, row.b), row.owners)
        for row in baskets.pairs(min_owners, tile).collect()
    ]
    assert decode_itemsets(baskets, pairs) == brute_force_frequent_itemsets(
        [2], min_owners
    )


@pytest.mark.parametrize(
    ("min_owners", "candidates_per_task"), [(7, 25), (40, 1000), (1000, 1000)]
)
def test_frequent_itemsets_are_exact(baskets, min_owners, candidates_per_task):
    itemsets = find_frequent_itemsets(
        baskets, min_owners, candidates_per_task
    ).collect()
    assert decode_itemsets(baskets, itemsets) == brute_force_frequent_itemsets(
        range(2, 13), min_owners
    )


@pytest.mark.parametrize("scale", [1, 1e9])
def test_effects_match_ridge_regression_solution(spark, scale):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, n % 30]), n % 7 // 2, rng.randint(10, 50) / 10)
        for n in range(900)
    ]
    rows += [(30, 4, 5.0)] * 40
    design_matrix = np.array(
        [[*np.eye(31)[rater], *np.eye(5)[subject]] for rater, subject, _ in rows]
    )
    scores = np.array([score for *_, score in rows])
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(36),
        design_matrix.T @ (scores - scores.mean()),
    )

    ratings_df = make_df(spark, "rater bigint, subject int, score double", rows)
    scaled_df = ratings_df.withColumn("score", ratings_df.score * scale)
    effects = fit_effects(scaled_df, "rater", ["subject"], "score", 5)
    actual = collect_sorted_rows(effects.raters) + collect_sorted_rows(
        effects.subjects, "subject", "subject_effect"
    )
    assert [effect / scale for _, effect in actual] == pytest.approx(expected, abs=1e-9)
    assert effects.mean == pytest.approx(scale * scores.mean())


@pytest.mark.parametrize(
    "limit, method", [(1000, "ShuffledHashJoin"), (10, "SortMergeJoin")]
)
def test_large_lookup_uses_sort_merge_join_only_for_large_partitions(
    spark, configure, limit, method
):
    configure("spark.tillhouse.broadcastBytes", limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup = Lookup(
        spark.range(100).selectExpr("id AS key", "-id AS value"), ["key"], unique=True
    )
    joined_df = lookup.attach(spark.range(120).selectExpr("id", "id AS key"), "id")
    with executed_plans(spark) as plans:
        assert collect_sorted_rows(joined_df, "id", "value") == [
            (n, -n if n < 100 else None) for n in range(120)
        ]
    assert method in plans[-1]
