"""Column expressions for numeric parsing, rounding, scaling and aggregation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import RATING

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_integer(text: Column) -> Column:
    """Parse a bigint, allowing a sign and padding spaces; return null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; return null if invalid or not finite."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value between ``low`` and ``high``; null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round_score(value: Column) -> Column:
    """Round to two decimal places: multiply by 100, round half to even, then divide by 100.

    ``round`` and ``bround`` use the decimal representation and can put a score in a different tier.
    """
    return F.rint(value * 100) / 100


def scale_to_100(value: Column, low: float | None, high: float | None) -> Column:
    """Min-max scale from ``low``..``high`` to 0..100; return 0 if bounds are missing or equal."""
    if low is None or high is None or math.isclose(low, high, rel_tol=1e-15):
        return F.lit(0.0)
    factor = 100 / (float(high) - float(low))
    return value.cast("double") * factor - float(low) * factor


def try_stored_rating(rating: Column) -> Column:
    """Round to 15 significant digits, then to one decimal place; return null on overflow.

    The first step removes floating-point error, so that the midpoint of 3.3 and 3.4 rounds up.
    """
    is_rounded = F.rint(rating * 10) / 10 == rating
    return F.when(is_rounded, rating.try_cast(RATING)).when(
        ~is_rounded, F.format_string("%.14e", rating).try_cast(RATING)
    )


def stored_rating(rating: Column) -> Column:
    """Convert a rating like ``try_stored_rating``, but fail the job on overflow."""
    overflow = F.raise_error(
        F.format_string("review_rating %s does not fit decimal(3,1)", rating)
    )
    return F.when(rating.isNotNull(), F.coalesce(try_stored_rating(rating), overflow))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def decimal_mean(value: Column | str) -> Column:
    """Compute the unrounded mean of a decimal column; ``avg`` only adds four digits of scale."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def mean_in_cents(value: Column | str) -> Column:
    """Compute the exact mean of integers, rounded half away from zero to two decimal places."""
    total = F.sum(value).cast("decimal(19,0)")
    count = F.count(value).cast("decimal(19,0)")
    return F.try_divide(total, count).cast("decimal(38,2)")


def split_for_stable_sum(value: Column) -> tuple[Column, Column]:
    """Split a small double into two parts whose sums are independent of row order.

    The quantized part is a multiple of 2**-16, so its sum is exact. The residual is small enough
    that its rounding errors don't affect the result.
    """
    quantized = F.rint(value * 2**16) / 2**16
    return quantized, value - quantized


def stable_mean(value: Column) -> Column:
    """Compute a mean of small doubles that is independent of row order."""
    quantized, residual = split_for_stable_sum(value)
    return F.avg(quantized) + F.avg(residual)
