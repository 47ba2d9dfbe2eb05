"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import connect_duckdb, make_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.jaccard import join, verification
from tillhouse.llm.jaccard.join import drop_near_duplicates, similarity_groups
from tillhouse.llm.jaccard.segments import Similarity

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force_similarity_groups(texts, similarity=Similarity()):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    shingle_sets = list(map(get_shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
    ]
    roots = brute_force_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = [
            f"w{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def test_query_matches_brute_force_groups(spark, dataset):
    texts = (
        connect_duckdb(dataset)
        .sql("SELECT text FROM documents ORDER BY doc_id")
        .fetchall()
    )
    assert collect_sorted_rows(
        queries.jaccard_groups(spark, dataset)
    ) == brute_force_similarity_groups(t for (t,) in texts)


@pytest.mark.parametrize("similarity", [Similarity(80, 1), Similarity(55, 2)])
def test_pairs_near_threshold_match_brute_force_at_every_size(spark, similarity):
    rng, texts = random.Random(0), []
    for size in range(1, 130):
        max_extra = size * (100 - similarity.percent) // similarity.percent
        for variant, extra in enumerate((max_extra, max_extra + 1, max_extra)):
            words = [
                f"s{size}k{variant}n{n}"
                for n in range(size + extra + similarity.words - 1)
            ]
            offset = rng.randint(0, extra) if variant else 0
            texts += [
                " ".join(words[offset:]),
                " ".join(words[: len(words) - extra + offset]),
            ]
    texts += [
        " ".join(rng.sample("abcdefghijkl", rng.randint(1, 7))) for _ in range(150)
    ]
    rng.shuffle(texts)
    groups = similarity_groups(documents(spark, texts), similarity)
    assert collect_sorted_rows(
        groups, *RESULT_COLUMNS
    ) == brute_force_similarity_groups(texts, similarity)


@pytest.mark.usefixtures("as_if_large")
def test_handles_large_groups_chains_boilerplate_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(verification, "TILE_BYTES", 60_000)
    rng = random.Random(1)
    base = generate_text(1, 150)
    boilerplate = generate_text(2, 60)
    texts = [base] * 300 + [
        apply_random_edits(rng, base, rng.randint(1, 12)) for _ in range(300)
    ]
    texts += [
        f"{boilerplate} {generate_text(n, rng.randint(3, 40))}" for n in range(10, 160)
    ]
    texts.append(generate_text(3, 200))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        apply_random_edits(rng, EDGE_CASE_TEXTS[-1], 400),
        "ONE",
        " one\n",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        similarity_groups(documents(spark, texts)), *RESULT_COLUMNS
    ) == brute_force_similarity_groups(texts)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    rows = [
        (5, text, "a"),
        (5, text, "a"),
        (9, f"{text} more", "b"),
        (None, other_text, "c"),
    ]
    rows += [(7, other_text, None), (7, "same id", None), (8, "SAME id", "d")]
    rows += [(1, None, "e"), (2, "", "f")]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows), "digest")
    ).collect()
    assert sorted((row.doc_id, row.text or "") for row in deduplicated) == sorted(
        [(1, ""), (2, ""), (5, text), (7, other_text), (7, "same id")]
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert similarity_groups(documents(spark, [])).collect() == []


def test_group_with_shared_edits_forms_one_cell_with_central_leader(spark, monkeypatch):
    words, leaders = [f"w{n}" for n in range(120)], []
    deletions = [(), *combinations(range(10, 120, 10), 2)]
    texts = [
        " ".join(word for n, word in enumerate(words) if n not in deleted)
        for deleted in deletions
    ]

    def record_leaders(cells, candidates, similarity):
        leaders_df = (
            cells.selectExpr("leader AS doc_id").distinct().join(candidates, "doc_id")
        )
        leaders.extend(collect_sorted_rows(leaders_df, "first_id"))
        return verification.verified_links(cells, candidates, similarity)

    monkeypatch.setattr(join, "verified_links", record_leaders)
    assert collect_sorted_rows(
        similarity_groups(documents(spark, texts)), *RESULT_COLUMNS
    ) == brute_force_similarity_groups(texts)
    assert leaders == [(0,)]


def test_intersection_counts_are_exact_for_frequent_and_rare_shingles():
    incidence = np.random.default_rng(0).random((200, 300)) < np.geomspace(
        0.9, 0.005, 300
    )
    is_left = np.arange(200) % 3 == 0
    counts = dict(
        verification._count_intersections(
            np.nonzero(incidence)[1], incidence.sum(axis=1), is_left
        )
    )
    assert list(counts) == list(np.flatnonzero(is_left))
    assert np.array_equal(
        list(counts.values()), incidence[is_left].astype(int) @ incidence.T * ~is_left
    )
