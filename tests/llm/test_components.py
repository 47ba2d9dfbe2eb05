"""Tests for connected components against a brute-force reference."""

from __future__ import annotations

import random
from itertools import pairwise

from tests.llm.samples import brute_force_components
from tests.support import make_df
from tillhouse.llm import components


def test_long_paths_and_hubs_converge_in_few_passes(spark, monkeypatch):
    rng = random.Random(0)
    edges = [
        *pairwise(range(200)),
        *pairwise(rng.sample(range(1000, 1200), 200)),
        *((2500, leaf) for leaf in range(2000, 3000) if leaf != 2500),
        *((rng.randrange(4000, 4100), rng.randrange(4100, 4200)) for _ in range(120)),
    ]
    passes, original_parents = [], components._parents
    monkeypatch.setattr(
        components, "_parents", lambda df: passes.append(1) or original_parents(df)
    )
    result = components.connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    )
    assert dict(result.collect()) == brute_force_components(
        {n for e in edges for n in e}, edges
    )
    assert len(passes) <= 14


def test_ignores_self_loops_duplicate_edges_and_nulls(spark):
    edges = make_df(
        spark,
        "a string, b string",
        [("b", "a"), ("a", "b"), ("c", "c"), ("d", None), (None, None)],
    )
    assert dict(components.connected_components(edges).collect()) == {
        "a": "a",
        "b": "a",
    }
    assert components.connected_components(edges.limit(0)).isEmpty()
