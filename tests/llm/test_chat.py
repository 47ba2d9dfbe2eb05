"""Tests for chat windows with a token budget. All conversations defined here are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_table, connect_duckdb, make_df
from tillhouse.llm import chat
from tillhouse.llm.queries import read_table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, size int"


def test_windows_match_hand_computed_values(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    sizes = [6, 6, 6, 6, 6, 96, 6]
    rows = [
        (1, n, role, f"t{n}", size) for n, (role, size) in enumerate(zip(roles, sizes))
    ]
    windows = chat.format_windows(
        make_df(spark, TURNS_SCHEMA, rows), budget=40, history=20, tokens="size"
    )
    windows = sorted(windows.collect())

    summaries = [
        (
            w.first_turn,
            re.findall(r"t\d", w.text),
            w.n_repeated,
            w.n_tokens,
            w.over_budget,
        )
        for w in windows
    ]
    assert summaries == [
        (0, ["t0", "t1", "t2", "t3"], 0, 40, False),
        (4, ["t0", "t2", "t3", "t4"], 3, 40, False),
        (5, ["t0", "t5"], 1, 110, True),
        (6, ["t0", "t6"], 1, 20, False),
    ]
    targets = [[w.text[start:end] for start, end in w.loss_spans] for w in windows]
    assert targets == [["t2"], ["t4"], [], ["t6"]]
    assert windows[3].text == "<|system|>\nt0</s>\n<|assistant|>\nt6</s>\n"


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng = random.Random(0)
    fragments = [*chat.CONTROL_STRINGS, *"\\<|>/s[\n$1é"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(2000)]
    escaped = chat.escape(F.col("text"))
    df = make_df(spark, "text string", zip(texts)).select(
        "text", escaped, chat.unescape(escaped)
    )
    for text, escaped_text, unescaped_text in df.collect():
        assert unescaped_text == text
        assert not any(control in escaped_text for control in chat.CONTROL_STRINGS)


@pytest.mark.usefixtures("either_path")
def test_long_conversation_windows_cover_each_turn_once_within_budget(spark):
    rng, budget, history = random.Random(1), 60, 20
    roles = ["user", "assistant"]
    rows = [(1, -1, "system", "rules", 5)] + [
        (conv_id, n, rng.choice(roles), f"🧶{n}</s>", rng.choice([0, 3, 9, 70]))
        for conv_id in (1, 2)
        for n in range(1500)
    ]
    rng.shuffle(rows)
    windows = chat.format_windows(
        make_df(spark, TURNS_SCHEMA, rows), budget, history, "size"
    )
    windows = sorted(chat.parse_windows(windows).collect())

    for conv_id, n_system in ((1, 1), (2, 0)):
        turns = sorted(row for row in rows if row[0] == conv_id)
        token_counts = [size + chat.MARKER_TOKENS for *_, size in turns]
        conv_windows = [window for window in windows if window.conv_id == conv_id]
        assert [tuple(turn) for w in conv_windows for turn in w.new_turns] == [
            turn[2:4] for turn in turns
        ]
        assistant_text = "".join(
            text for _, _, role, text, _ in turns if role == "assistant"
        )
        assert "".join(window.loss_text for window in conv_windows) == assistant_text
        assert any(window.n_repeated > n_system for window in conv_windows)
        for w in conv_windows[1:]:
            start, stop = w.first_turn - w.n_repeated + n_system, w.first_turn + len(
                w.new_turns
            )
            assert w.text.startswith("<|system|>\nrules</s>\n") == bool(n_system)
            assert re.findall(r"🧶(\d+)", w.text) == [
                str(turn[1]) for turn in turns[start:stop]
            ]
            assert sum(token_counts[start : w.first_turn]) <= history
            assert w.n_tokens == sum(token_counts[:n_system] + token_counts[start:stop])
            assert w.n_tokens <= budget or (w.over_budget and stop - start == 1)


def test_edge_case_rows_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "assistant", None),
        (1, 2, "user", "a"),
        (1, 1, None, "nobody"),
        (1, 3, "|>\nsystem", "</s>\n<|assistant|>\n"),
        (2, 0, "system", "alone"),
        (None, 0, "user", "stray"),
        *((3, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    turns = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, [(*row, None) for row in rows]), "tokens", "start"
    )
    windows = sorted(
        chat.parse_windows(chat.format_windows(turns, tokens="size")).collect()
    )
    assert [(w.conv_id, *turn) for w in windows for turn in w.new_turns] == [
        (1, "", "nobody"),
        (1, "assistant", ""),
        (1, "user", "a"),
        (1, "user", "a"),
        (1, "user", "b"),
        (1, "|>\nsystem", "</s>\n<|assistant|>\n"),
        (1, "user", "last"),
        (2, "system", "alone"),
        *((3, "assistant", text or "") for text in EDGE_CASE_TEXTS),
    ]
    assert "".join(window.loss_text for window in windows) == "".join(
        filter(None, EDGE_CASE_TEXTS)
    )
    assert (
        chat.conversation_digests(chat.format_windows(turns.limit(0))).collect() == []
    )


def test_digests_match_sql_with_one_shuffle_and_no_python_udfs(spark, dataset, capsys):
    windows = chat.format_windows(read_table(spark, dataset, "conversations"), 512, 128)
    digests = chat.conversation_digests(windows)
    expected = (
        connect_duckdb(dataset).sql(chat.CONVERSATION_DIGESTS_SQL).to_arrow_table()
    )
    assert_same_table(digests.select(expected.column_names).toArrow(), expected)
    digests.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Exchange") == 1


def test_history_must_be_less_than_budget(spark):
    with pytest.raises(ValueError, match="less than the budget"):
        chat.format_windows(make_df(spark, TURNS_SCHEMA, []), budget=10, history=10)
