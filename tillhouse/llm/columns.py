"""Column helpers that prevent name collisions between an operator's columns and the caller's."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PACKED_PREFIX = "packed_"


def to_valid_utf8(column: str = "text") -> Column:
    """Return valid UTF-8, replacing null with an empty string and malformed bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if used inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def packed_name(name: str) -> str:
    """Return a column's ``pack`` alias, which needs no quoting and matches no working column."""
    return _PACKED_PREFIX + name.encode().hex()


def pack(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Rename all input columns to avoid name collisions, and add the working columns."""
    return rows.select("*", *working_cols.values()).toDF(
        *map(packed_name, rows.columns), *working_cols
    )


def unpack(packed: DataFrame, **results: Column) -> DataFrame:
    """Undo ``pack`` and append the result columns, replacing any with the same names."""
    hex_names = (
        name.removeprefix(_PACKED_PREFIX)
        for name in packed.columns
        if name.startswith(_PACKED_PREFIX)
    )
    names = (bytes.fromhex(hex_name).decode() for hex_name in hex_names)
    restored = {
        name: F.col(packed_name(name)) for name in names if name.lower() not in results
    }
    return packed.select(
        *(column.alias(name) for name, column in (restored | results).items())
    )


def with_results(rows: DataFrame, **results: Column) -> DataFrame:
    """Append the result columns, dropping any existing columns with the same names."""
    return unpack(pack(rows, **results), **{name: F.col(name) for name in results})
