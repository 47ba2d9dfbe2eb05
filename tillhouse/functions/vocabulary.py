"""Business reference data and column lookups for normalized values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_match
from tillhouse.functions.literals import map_lookup

# In calendar order.
SEASONS = ("Winter", "Spring", "Summer", "Fall")

# The 50 states by US Census region.
STATES_BY_REGION = {
    "Northeast": (
        "Connecticut",
        "Maine",
        "Massachusetts",
        "New Hampshire",
        "New Jersey",
        "New York",
        "Pennsylvania",
        "Rhode Island",
        "Vermont",
    ),
    "Midwest": (
        "Illinois",
        "Indiana",
        "Iowa",
        "Kansas",
        "Michigan",
        "Minnesota",
        "Missouri",
        "Nebraska",
        "North Dakota",
        "Ohio",
        "South Dakota",
        "Wisconsin",
    ),
    "South": (
        "Alabama",
        "Arkansas",
        "Delaware",
        "Florida",
        "Georgia",
        "Kentucky",
        "Louisiana",
        "Maryland",
        "Mississippi",
        "North Carolina",
        "Oklahoma",
        "South Carolina",
        "Tennessee",
        "Texas",
        "Virginia",
        "West Virginia",
    ),
    "West": (
        "Alaska",
        "Arizona",
        "California",
        "Colorado",
        "Hawaii",
        "Idaho",
        "Montana",
        "Nevada",
        "New Mexico",
        "Oregon",
        "Utah",
        "Washington",
        "Wyoming",
    ),
}
REGION_OF_STATE = {
    state: region for region, states in STATES_BY_REGION.items() for state in states
}
OTHER_REGION = "Other"

# Ordinal encoding of self-reported purchase frequency; higher means more frequent.
FREQUENCY_ORDINALS = {
    "Weekly": 4,
    "Bi-Weekly": 3,
    "Fortnightly": 3,
    "Monthly": 2,
    "Every 3 Months": 1,
    "Quarterly": 1,
    "Annually": 0,
}

# Days between purchases for each self-reported frequency.
FREQUENCY_DAYS = {
    "Weekly": 7,
    "Bi-Weekly": 14,
    "Fortnightly": 14,
    "Monthly": 30,
    "Every 3 Months": 91,
    "Quarterly": 91,
    "Annually": 365,
}

# Product categories in the standard catalog.
CATEGORIES = ("Accessories", "Clothing", "Footwear", "Outerwear")

KNOWN_VALUES = {
    "category": CATEGORIES,
    "frequency_of_purchases": tuple(FREQUENCY_ORDINALS),
    "season": SEASONS,
}

# Reporting buckets by frequency ordinal; lower ordinals map to "Infrequent".
FREQUENCY_BUCKETS = {4: "Weekly", 3: "Frequent", 2: "Occasional"}

# Minimum and maximum valid review rating.
RATING_SCALE = (1.0, 5.0)

# Age group labels keyed by inclusive upper bound.
AGE_GROUPS = {25: "18-25", 35: "26-35", 50: "36-50"}


def age_group(age: Column) -> Column:
    """Map an age to its group. Minors map to the youngest group and nulls to the oldest."""
    return first_match(
        ((age <= max_age, label) for max_age, label in AGE_GROUPS.items()), "51+"
    )


def state_region(state: Column) -> Column:
    """Map a state name to its Census region, or to ``Other`` if it is unknown or null."""
    return F.coalesce(map_lookup(state, REGION_OF_STATE), F.lit(OTHER_REGION))


def frequency_ordinal(frequency: Column) -> Column:
    """Encode a purchase frequency from 0 (annually, unknown or null) to 4 (weekly)."""
    return F.coalesce(map_lookup(frequency, FREQUENCY_ORDINALS, "int"), F.lit(0))


def frequency_bucket(ordinal: Column) -> Column:
    """Map a frequency ordinal to its reporting bucket."""
    cases = ((ordinal == rank, bucket) for rank, bucket in FREQUENCY_BUCKETS.items())
    return first_match(cases, "Infrequent")
