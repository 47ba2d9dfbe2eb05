"""Column expressions for normalizing free text and parsing yes/no flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title-cased Latin words separated by digits, spaces or punctuation; no leading or trailing space.
_NORMALIZED_PATTERN = r"\A(?! )(?:[ -@]*+[A-Z][a-zß-öø-ÿ]*+(?![A-Z]))++\z"

_OUTER_WHITE_SPACE = r"\A\s++|(?<!\s)\s++\z"
_UNCASED_EXCEPT_SPACE = r"[^ \p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_WORD_ENDS = rf"(?U)(?![A-Za-z])(?:{_OUTER_WHITE_SPACE}|({_UNCASED_EXCEPT_SPACE}))"
_WORD_BREAK = "| "


def normalize_text(text: Column) -> Column:
    """Trim Unicode whitespace and title-case text, treating uncased characters as word boundaries.

    ``trim`` only removes ASCII spaces. ``initcap`` only starts a word after a space and would give
    ``Bi-weekly``, which matches no lookup key. To work around both, a delimiter ending in a space
    replaces the padding and is inserted after each remaining non-space uncased character, then
    removed after ``initcap``. Most values are already normalized and take a cheap regex fast path.
    """
    delimited = F.regexp_replace(text, _WORD_ENDS, f"$1{_WORD_BREAK}")
    title_cased = F.replace(F.initcap(delimited), F.lit(_WORD_BREAK))
    return F.when(text.rlike(_NORMALIZED_PATTERN), text).otherwise(title_cased)


def parse_flag(text: Column) -> Column:
    """Parse yes/no as a boolean, ignoring case and padding; return null for anything else.

    A boolean cast would also accept ``Y``, ``true`` and ``0``, hiding an upstream format change.
    """
    return (
        F.when(text == "No", False)
        .when(text == "Yes", True)
        .when(text.rlike(r"(?U)\A\s*+[Nn][Oo]\s*+\z"), False)
        .when(text.rlike(r"(?U)\A\s*+[Yy][Ee][Ss]\s*+\z"), True)
    )
