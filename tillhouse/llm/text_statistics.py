"""Per-document text statistics used by the basic quality filters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    factorize,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.columns import to_valid_utf8, with_results
from tillhouse.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
    FROM numbered
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE len(words) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
         range(8) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * coalesce(repeated.n_repeat_words, 0) > 30 * len(words)
           AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add exact full-text counts and a flag for documents that fail the basic quality rules.

    - ``n_words`` and ``word_chars``: word count and total word length in code points.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by an 8-gram that repeats within the text.
    - ``base_failed``: true if there are fewer than 20 words, or over 30% of them are repeated.

    Null text is treated as empty: all counts are 0 and it fails. Rows are processed independently,
    without a shuffle. Existing columns with these names are replaced; all others are preserved.
    """
    counts = apply_text_udf(
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        to_valid_utf8(text_col),
    )
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
    return with_results(
        docs, **{name: counts[name] for name in COUNT_COLUMNS}, base_failed=failed
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    columns = (
        words.counts,
        np.bincount(words.owners, word_lengths, len(texts)),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts],
        [_count_duplicate_lines(text) for text in encoded_texts],
        _count_repeated_words(words),
    )
    return pa.StructArray.from_arrays(
        [np.asarray(column, np.int64) for column in columns], COUNT_COLUMNS
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    ngram_counts = words.window_counts(REPEAT_WINDOW)
    text_ngram_ids = factorize(
        lengths_to_parent_indices(ngram_counts) << 32 | words.window_ids(REPEAT_WINDOW)
    )[1]
    repeat_starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], ngram_counts)[
        np.bincount(text_ngram_ids)[text_ngram_ids] > 1
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))
