"""Clean and validate raw purchases, and identify the rows to reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codegen import force_codegen_split
from tillhouse.functions.conditions import first_match
from tillhouse.functions.numbers import nan_to_null
from tillhouse.functions.text import normalize_text, parse_flag
from tillhouse.functions.vocabulary import (
    KNOWN_VALUES,
    age_group,
    frequency_ordinal,
    state_region,
)
from tillhouse.operators.groups import filter_new_rows
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.quantiles import histogram_medians
from tillhouse.schemas import FLAG_COLUMNS, TEXT_COLUMNS

REQUIRED_TEXT_COLUMNS = ("category", "item_purchased", "location")


def deduplicate_by_row_id(feed: DataFrame) -> DataFrame:
    """Deduplicate a feed by ``row_id``. Identical purchases with different ids are kept."""
    return feed.dropDuplicates(["row_id"])


def get_new_purchases(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the deduplicated feed rows that are not yet in the raw layer."""
    return filter_new_rows(deduplicate_by_row_id(feed), raw, "row_id")


def union_with_feed(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the union of the raw layer and the feed's new purchases."""
    return raw.unionByName(get_new_purchases(feed, raw).select(raw.columns))


def given_rating() -> Column:
    """Return the raw ``review_rating``, with NaN converted to null."""
    return nan_to_null(F.col("review_rating"))


def invalid_flag_conditions() -> dict[str, Column]:
    """Map each flag column to a condition that is true when it cannot be parsed as yes or no."""
    return {name: F.isnull(parse_flag(F.col(name))) for name in FLAG_COLUMNS}


def rejection_conditions() -> dict[str, Column]:
    """Map each validated column to its rejection condition, in order of precedence."""
    return invalid_flag_conditions() | {
        name: F.isnull(name) for name in REQUIRED_TEXT_COLUMNS
    }


def rejection_reason() -> Column:
    """Return the name of the first column that fails validation, or null if all pass."""
    return first_match(
        (is_invalid, name) for name, is_invalid in rejection_conditions().items()
    )


def _normalize_column(name: str) -> Column:
    """Normalize a text column. Known values are already normalized and take a much cheaper path."""
    text = F.col(name)
    if name not in KNOWN_VALUES:
        return normalize_text(text)
    return F.when(text.isin(*KNOWN_VALUES[name]), text).otherwise(normalize_text(text))


def normalize(df: DataFrame) -> DataFrame:
    """Parse the flag columns and normalize the text columns that are present in ``df``."""
    flag_exprs = {
        name: parse_flag(F.col(name)) for name in df.columns if name in FLAG_COLUMNS
    }
    text_exprs = {
        name: _normalize_column(name) for name in df.columns if name in TEXT_COLUMNS
    }
    return df.withColumns(
        {
            name: force_codegen_split(expr)
            for name, expr in (flag_exprs | text_exprs).items()
        }
    )


def unrated_category() -> Column:
    """Return the normalized category for raw rows with a missing rating, and null otherwise."""
    return F.when(F.isnull(given_rating()), normalize_text(F.col("category")))


def rating_histogram(usable: DataFrame) -> DataFrame:
    """Return the ``count`` of raw rows per ``category`` and ``rating``, including null ratings.

    Categories are normalized after aggregation, so the same pair can appear in multiple rows.
    """
    return normalize(usable.groupBy("category", given_rating().alias("rating")).count())


def compute_category_medians(histogram: DataFrame) -> DataFrame:
    """Return ``median_rating`` and rating count (``total``) per rated category (``median_of``)."""
    rated = histogram.filter("rating IS NOT NULL").withColumnRenamed(
        "category", "median_of"
    )
    return histogram_medians(
        rated, ["median_of"], "rating", "median_rating", with_total=True
    )


def clean_screened_rows(screened: DataFrame) -> DataFrame:
    """Apply imputed ratings, parse flags, normalize text and add the derived columns."""
    imputed = screened.withColumn("review_rating", F.col("filled_rating")).drop(
        "filled_rating"
    )
    return normalize(imputed).withColumns(
        {
            "age_group": age_group(F.col("age")),
            "region": state_region(F.col("location")),
            "freq_ordinal": frequency_ordinal(F.col("frequency_of_purchases")),
        }
    )


class PurchaseCleaner:
    """Validate and clean purchases, imputing missing ratings with category medians.

    Medians come from a stored rating ``histogram`` if given, or from the raw rows in ``history``.
    """

    def __init__(
        self, history: DataFrame | None = None, histogram: DataFrame | None = None
    ):
        self._broken_guard = rejection_reason()
        if histogram is None:
            histogram = rating_histogram(history.filter(F.isnull(self._broken_guard)))
        self.medians = Lookup(
            compute_category_medians(histogram), ["median_of"], counts="total"
        )

    def screen(self, raw: DataFrame) -> DataFrame:
        """Add ``filled_rating`` and the rejection ``reason``, leaving the raw columns unchanged."""
        rating = given_rating()
        keyed = raw.withColumn("median_of", unrated_category())
        filled_rating = F.coalesce(rating, "median_rating")
        reason = F.coalesce(
            self._broken_guard, F.when(F.isnull(filled_rating), "review_rating")
        )
        return (
            self.medians.attach(keyed, "row_id")
            .withColumns({"filled_rating": filled_rating, "reason": reason})
            .drop("median_of", "median_rating")
        )

    def clean(self, raw: DataFrame) -> DataFrame:
        """Clean and return the rows that pass validation, preserving any extra columns."""
        return clean_screened_rows(
            self.screen(raw).filter("reason IS NULL").drop("reason")
        )

    def rejected(self, raw: DataFrame) -> DataFrame:
        """Return the raw rows that fail validation, with the first matching ``reason``."""
        return self.screen(raw).filter("reason IS NOT NULL").drop("filled_rating")


def clean_purchases(raw: DataFrame) -> DataFrame:
    """Clean raw purchases using category medians computed from the same data."""
    return PurchaseCleaner(raw).clean(raw)
