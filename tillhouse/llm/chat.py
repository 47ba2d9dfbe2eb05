"""Format conversations as training windows within a token budget, using only Spark SQL.

Each turn is rendered as ``<|role|>``, a newline, the text, ``</s>`` and another newline.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import let, to_valid_utf8
from tillhouse.operators.sequences import (
    ScanFunction,
    PrecedingSum,
    GroupTotal,
    apply_by_group_size,
)

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# Strings that must be escaped: this template's markers and other tokenizer special tokens.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
MARKER_TOKENS = 4

# Block size in token budgets. Blocks are packed independently, so a conversation can span tasks.
BUDGETS_PER_BLOCK = 64

CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS answers
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(answers) AS loss_chars,
       sha256(answers) AS loss_sha256
FROM joined
"""


def escape(text: Column) -> Column:
    """Double each backslash and insert one after the first character of each control string."""
    control_pattern = "|".join(map(re.escape, CONTROL_STRINGS))
    return F.regexp_replace(text, rf"\\|(?={control_pattern}).", r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per four letters, three digits or other symbol."""
    return F.regexp_count(text, F.lit(r"\p{IsLatin}{1,4}|[0-9]{1,3}|\S|\s{2,4}"))


def format_windows(
    turns: DataFrame, budget: int = 2048, history: int = 512, tokens: str | None = None
) -> DataFrame:
    """Split each conversation at turn boundaries into windows of at most ``budget`` tokens.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``. ``tokens`` optionally names a
    column of exact token counts to use instead of ``estimate_tokens``; other columns are ignored.
    A leading system turn is prepended to every window. Each window after the first then repeats as
    many complete preceding turns as fit in ``history`` tokens, followed by as many new turns as
    fit in the budget. Returns one row per window:

    - ``conv_id`` and ``first_turn``, the first new turn's zero-based index in the conversation.
    - ``text``, ``n_tokens`` and ``n_turns``. The first ``n_repeated`` turns appeared earlier.
    - ``loss_spans``: the ``[start, end)`` code point offsets of each new assistant turn's text.
      Repeated turns are masked, so each response is a training target exactly once.
    - ``over_budget``: whether the system turn plus the window's single new turn exceed the budget.
      Nothing is truncated.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    are dropped, and empty input produces no windows.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    role = to_valid_utf8("role")
    text = to_valid_utf8("text")
    token_count = F.coalesce(
        F.col(tokens) if tokens else F.lit(None), estimate_tokens(text)
    )
    rows = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (F.greatest(token_count, F.lit(0)) + MARKER_TOKENS)
        .cast("bigint")
        .alias("tokens"),
        F.monotonically_increasing_id().alias("row"),
    )
    blocks = apply_by_group_size(
        rows, "conv_id", "row", partial(_group_turns_into_blocks, budget, history)
    )
    return _split_into_windows(blocks, budget, history)


def _group_turns_into_blocks(
    budget: int, history: int, rows: DataFrame, scan: ScanFunction
) -> DataFrame:
    """Collect each block's rendered ``turns``, preceded by the system turn and any history."""
    header = F.concat(F.lit(ROLE_START), escape(F.col("role")), F.lit(ROLE_END))
    rendered = F.concat(header, escape(F.col("text")), F.lit(TURN_END))
    with_offsets = scan(
        rows,
        ["conv_id"],
        ["unnumbered", "turn", "role", "text", "row"],
        place=PrecedingSum(F.lit(1)),
        start=PrecedingSum(F.col("tokens")),
        offset=PrecedingSum(F.length(rendered)),
        total=GroupTotal(F.col("tokens")),
    )
    block_size = budget * BUDGETS_PER_BLOCK
    is_system = F.expr("place = 0 AND role = 'system'")
    context_end = F.when(is_system, F.col("total")).otherwise(F.col("start") + history)
    last_block = F.call_function(
        "div", F.least(context_end, F.col("total") - 1), F.lit(block_size)
    )
    first_block = F.call_function("div", F.col("start"), F.lit(block_size))
    turn = F.struct(
        "place",
        "start",
        (F.col("start") + F.col("tokens")).alias("end"),
        "offset",
        is_system.alias("is_system"),
        (first_block == F.col("block")).alias("is_new"),
        (F.col("role") == "assistant").alias("is_target"),
        F.length(header).alias("header_chars"),
        rendered.alias("rendered"),
    )
    exploded = with_offsets.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    return exploded.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )


def _split_into_windows(blocks: DataFrame, budget: int, history: int) -> DataFrame:
    turns = F.col("turns")
    blocks = blocks.withColumns(
        {
            "lead": turns[0]["is_system"].cast("int"),
            "lead_tokens": F.when(turns[0]["is_system"], turns[0]["end"]).otherwise(0),
        }
    )

    def render_windows(all_bounds: Column) -> Column:
        def render_window(bounds: Column, index: Column) -> Column:
            stop = F.coalesce(F.get(all_bounds, index + 1)["new"], F.size(turns))
            return _build_window(bounds["shown"], bounds["new"], stop)

        return F.transform(all_bounds, render_window)

    windows = blocks.select(
        "conv_id",
        F.inline(let(_compute_window_bounds(budget, history), render_windows)),
    )
    return windows.withColumn("over_budget", F.col("n_tokens") > budget)


def _compute_window_bounds(budget: int, history: int) -> Column:
    """Return the indexes of the first ``shown`` and first ``new`` turn of each window in a block."""
    turns = F.col("turns")
    n_system = F.col("lead")
    body_budget = budget - F.col("lead_tokens")

    def make_bounds(first_shown: Column, first_new: Column) -> Column:
        return F.struct(first_shown.alias("shown"), first_new.alias("new"))

    def assign_turn(acc: Column, index: Column) -> Column:
        turn = turns[index]
        current = F.try_element_at(acc, F.lit(-1))
        fits = (turn["end"] - turns[current["shown"]]["start"] <= body_budget) | (
            index == current["new"]
        )
        min_start = F.greatest(turn["start"] - history, turn["end"] - body_budget)
        skipped = F.filter(
            turns, lambda other: other["is_system"] | (other["start"] < min_start)
        )
        with_new_window = F.array_append(
            acc, make_bounds(F.least(F.size(skipped), index), index)
        )
        return F.when(turn["is_system"] | ~turn["is_new"] | fits, acc).otherwise(
            with_new_window
        )

    initial = F.when(
        F.col("block") == 0, F.array(make_bounds(n_system, n_system))
    ).otherwise(F.array())
    indexes = F.sequence(F.lit(0), F.size(turns) - 1)
    return F.aggregate(
        indexes, initial.cast("array<struct<shown:int,new:int>>"), assign_turn
    )


def _build_window(first_shown: Column, first_new: Column, stop: Column) -> Column:
    """Build a window from a block's system turn and its turns in ``[first_shown, stop)``."""
    turns, n_system = F.col("turns"), F.col("lead")
    is_first_window = (F.col("block") == 0) & (first_new == n_system)
    first_body_turn = F.get(turns, first_shown)
    shift = n_system * F.length(turns[0]["rendered"]) - first_body_turn["offset"]

    def compute_loss_span(turn: Column) -> Column:
        start = turn["offset"] + shift
        end = start + F.length(turn["rendered"]) - len(TURN_END)
        return F.struct((start + turn["header_chars"]).alias("start"), end.alias("end"))

    window_turns = F.concat(
        F.slice(turns, 1, n_system), F.slice(turns, first_shown + 1, stop - first_shown)
    )
    targets = F.filter(
        F.slice(turns, first_new + 1, stop - first_new), lambda turn: turn["is_target"]
    )
    body_tokens = F.coalesce(
        turns[stop - 1]["end"] - first_body_turn["start"], F.lit(0)
    )
    return F.struct(
        F.when(is_first_window, 0)
        .otherwise(F.get(turns, first_new)["place"])
        .alias("first_turn"),
        F.array_join(window_turns["rendered"], "").alias("text"),
        (F.col("lead_tokens") + body_tokens).alias("n_tokens"),
        (n_system + stop - first_shown).alias("n_turns"),
        F.when(is_first_window, 0)
        .otherwise(n_system + first_new - first_shown)
        .alias("n_repeated"),
        F.transform(targets, compute_loss_span).alias("loss_spans"),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows, adding unescaped ``new_turns`` and ``loss_text`` columns."""

    def parse_turn(rendered: Column) -> Column:
        parts = F.split(
            F.substr(rendered, F.lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    def extract_span_text(span: Column) -> Column:
        return unescape(
            F.substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    rendered_turns = F.split("text", re.escape(TURN_END))
    n_repeated = F.col("n_repeated")
    new_turns = F.slice(rendered_turns, n_repeated + 1, F.col("n_turns") - n_repeated)
    return windows.withColumns(
        {
            "new_turns": F.transform(new_turns, parse_turn),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span_text), ""),
        }
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute SHA-256 digests of each conversation's turns and targets to audit its windows.

    Each turn is hashed as role, newline, text, newline. The digest cannot be built from partial
    hashes, so unlike formatting, this requires each conversation's text to fit in a single row.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    part = F.struct(
        "first_turn",
        F.array_join(F.transform("new_turns", serialize_turn), "").alias("turns"),
        "loss_text",
    )
    conversations = (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("new_turns")).alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
    )
    loss_text = F.array_join("parts.loss_text", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
