"""Small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Names that the operators use for their internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "node",
    "count",
    "draw",
    "rate",
    "_salt",
    "a.b",
    "_" * 12,
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def generate_text(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Generate a text of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        rank = int(vocabulary ** rng.random())
        return "".join(_SYLLABLES[int(digit, 16)] for digit in f"{rank:x}")

    return " ".join(generate_word() for _ in range(words))


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  two\n\n spaces, isn't it?\t'll 12.5% \n",
    "no\u00a0break\u2003wide \u3000 x \u0085y \u2028 z\x1c \x1f\x00",
    "日本語のテキスト 🧶🧶 e\u0301 ÉTÉ İı ß",
    "<|endoftext|> </s> a\\b # * $ % & | < >",
    "x" * 70_000,
    "again " * 3000,
    generate_text(0, 40_000),
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with a single source and sequential ids starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add the conflicting columns and ``extra_names``, each with its own name as its value."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    """Assert that the default columns added by ``with_conflicting_columns`` are unchanged."""
    for row in rows:
        assert (
            tuple(row.asDict()[name] for name in CONFLICTING_COLUMN_NAMES)
            == CONFLICTING_COLUMN_NAMES
        )


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
