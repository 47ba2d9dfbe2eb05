"""Tests for basic text statistics and per-host removal of frequent lines."""

from __future__ import annotations

import re
from collections import defaultdict

import duckdb
import pytest

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.line_frequency import LineThresholds, remove_frequent_lines
from tillhouse.llm.text_statistics import (
    COUNT_COLUMNS,
    TEXT_STATISTICS_SQL,
    with_text_statistics,
)

BASE_COLUMNS = ["doc_id", *COUNT_COLUMNS, "base_failed"]


def test_counts_match_hand_computed_values(spark):
    ngram = "a b c d e f g h"
    texts = [
        f"{ngram} x\n{ngram}",
        "a\n \n \na\na \n#é|",
        "w " * 8,
        "w " * 9,
        ngram,
        ngram,
        None,
    ]
    assert collect_sorted_rows(
        with_text_statistics(documents(spark, texts)), *BASE_COLUMNS
    ) == [
        (0, 17, 17, 0, 0, 16, True),
        (1, 4, 6, 2, 1, 0, True),
        (2, 8, 8, 0, 0, 0, True),
        (3, 9, 9, 0, 0, 9, True),
        (4, 8, 8, 0, 0, 0, True),
        (5, 8, 8, 0, 0, 0, True),
        (6, 0, 0, 0, 0, 0, True),
    ]


def test_counts_match_sql_for_edge_case_texts(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    conn = duckdb.connect().register("documents", docs.toArrow())
    stats_df = with_text_statistics(with_conflicting_columns(docs, "n_words"))
    expected = conn.sql(TEXT_STATISTICS_SQL).to_arrow_table()
    assert_same_table(stats_df.select(BASE_COLUMNS).toArrow(), expected)
    assert_conflicting_columns_preserved(stats_df.collect())


def test_query_matches_sql_and_brute_force_counts(spark, dataset):
    result = queries.line_frequency_rules(spark, dataset).toArrow()
    conn = connect_duckdb(dataset)
    assert_same_table(
        result.select(BASE_COLUMNS), conn.sql(TEXT_STATISTICS_SQL).to_arrow_table()
    )

    def normalize(line: str) -> str:
        return re.sub("[0-9]+", "0", re.sub(r"[\W_]+", " ", line.lower())).strip()

    docs = conn.sql("SELECT doc_id, source, text FROM documents ORDER BY 1").fetchall()
    doc_ids_by_line = defaultdict(set)
    for doc_id, source, text in docs:
        for line in filter(None, map(normalize, text.split("\n"))):
            doc_ids_by_line[source, line].add(doc_id)
    expected = [
        "\n".join(
            line
            for line in text.split("\n")
            if len(doc_ids_by_line[source, normalize(line)]) <= 6
        )
        for _, source, text in docs
    ]
    rows = result.sort_by("doc_id").to_pandas()
    assert rows.clean_text.tolist() == expected
    assert rows.n_removed_lines.any()
    assert (
        not rows.kept[rows.base_failed].any()
        and rows.kept[~rows.base_failed].mean() > 0.98
    )


@pytest.mark.usefixtures("as_if_large")
def test_removes_frequent_lines_per_host_and_flags_depleted_documents(spark):
    bodies = [generate_text(seed, 25) for seed in range(200)]
    boilerplate = generate_text(999, 120)
    rows = [
        (n, f"Page {n} | HOME\n{bodies[n]}\n---\npage {n}: home!", "big")
        for n in range(150)
    ]
    rows += [(200 + n, f"{boilerplate}\n{bodies[150 + n]}", None) for n in range(3)]
    rows += [
        (300, f"Page 1 | HOME\n{bodies[160]}", "other"),
        (None, "page 7 home", "big"),
    ]
    rows += [(301, "\n".join([bodies[161]] * 9), "other")] * 9
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows), "depleted")

    result = remove_frequent_lines(docs).collect()
    assert len(result) == len(rows)
    assert_conflicting_columns_preserved(result)
    actual = {
        row.doc_id: (row.clean_text, row.n_removed_lines, row.depleted)
        for row in result
    }
    assert all(actual[n] == (f"{bodies[n]}\n---", 2, False) for n in range(150))
    assert actual[200] == (bodies[150], 1, True)
    assert actual[None] == ("", 1, True)
    assert actual[300][1:] == actual[301][1:] == (0, False)


def test_handles_edge_case_texts_and_empty_input(spark):
    many_lines = "\n".join(f"menu\n{word}" for word in generate_text(1, 20_000).split())
    docs = documents(spark, [*EDGE_CASE_TEXTS, many_lines, "menu"])
    rows = sorted(
        remove_frequent_lines(docs, LineThresholds(max_documents=1)).collect()
    )
    assert [row.clean_text for row in rows[:-2]] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert [row.depleted for row in rows] == [True] * 9 + [False] * 3 + [True]
    assert rows[-2].n_removed_lines == 20_000
    assert (
        remove_frequent_lines(with_text_statistics(documents(spark, []))).collect()
        == []
    )
