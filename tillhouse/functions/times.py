"""Date and timestamp expressions for feed rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def purchase_time() -> Column:
    """Return ``purchased_at``, or ``exported_at`` if the purchase time is null or later."""
    return F.least("purchased_at", "exported_at")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
