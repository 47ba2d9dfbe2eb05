"""Tests for column expressions against Python, NumPy and hand-computed results."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_df
from tillhouse.functions import numbers, text, vocabulary

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ACUTE = chr(0x301)
TRICKY_CHARACTERS = f"aAzZ éÉßÿшШ限🧶2-'|$\\.\t\n\r{NO_BREAK_SPACE}{WIDE_SPACE}{ACUTE}"


def apply_to_values(spark, func, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(func(F.col("value"))).collect()]


def assert_maps(spark, func, data_type, expected):
    assert (
        dict(
            zip(
                expected, apply_to_values(spark, func, data_type, expected), strict=True
            )
        )
        == expected
    )


def test_text_is_stripped_and_title_cased(spark):
    expected = {
        "bi-weekly": "Bi-Weekly",
        "XL": "Xl",
        "men's 2nd": "Men'S 2Nd",
        f"{NO_BREAK_SPACE}new  york\t{WIDE_SPACE}": "New  York",
        "McCoy": "Mccoy",
        "a| b |": "A| B |",
        "Winter\n": "Winter",
        " \t": "",
        "": "",
        None: None,
    }
    assert_maps(spark, text.normalize_text, "string", expected)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text(TRICKY_CHARACTERS, max_size=8), min_size=50, max_size=200))
def test_normalization_matches_python(spark, values):
    assert_maps(
        spark, text.normalize_text, "string", {v: v.strip().title() for v in values}
    )


def test_normalization_matches_python_on_latin_greek_and_cyrillic(spark):
    # Skip two letters that gained uppercase forms in Unicode 16, which Spark supports but older Pythons don't.
    letters = [
        chr(codepoint) for codepoint in range(0x20, 0x530) if chr(codepoint) not in "ƛɤ"
    ]
    values = [
        pattern.format(letter) for letter in letters for pattern in ("{}ab", "A{}b")
    ]
    assert_maps(
        spark, text.normalize_text, "string", {v: v.strip().title() for v in values}
    )


def test_long_text_is_normalized_without_truncation(spark):
    values = ["Long Words " * 30_000 + "end", "a" + " " * 200_000 + "b "]
    assert_maps(
        spark, text.normalize_text, "string", {v: v.strip().title() for v in values}
    )


def test_parse_flag_accepts_only_yes_and_no(spark):
    valid = {
        "Yes": True,
        " yES\t": True,
        "No": False,
        f"{NO_BREAK_SPACE}no{WIDE_SPACE}": False,
    }
    invalid = dict.fromkeys(["Y", "true", "0", "", "yes no", "no\nmore", None])
    assert_maps(spark, text.parse_flag, "string", valid | invalid)


def test_parse_integer_accepts_only_plain_64_bit_integers(spark):
    valid = {
        " 7 ": 7,
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys(
        ["20.0", "1e3", "7\t", "7\n", "1 0", "-", "", "७", str(2**63), None]
    )
    assert_maps(spark, numbers.parse_integer, "string", valid | invalid)


def test_parse_decimal_accepts_only_finite_numbers(spark):
    valid = {" 4.5 ": 4.5, "+4": 4.0, ".5": 0.5, "4.": 4.0, "45e-1": 4.5}
    invalid = dict.fromkeys(["inf", "NaN", "1e999", "4.5d", "0x1p1", "four", "", None])
    assert_maps(spark, numbers.parse_decimal, "string", valid | invalid)


def test_round_score_matches_numpy(spark):
    values = [0.575, 33.005, 3.125, 66.005, *(step / 200 for step in range(2000))]
    assert (
        apply_to_values(spark, numbers.round_score, "double", values)
        == np.round(values, 2).tolist()
    )


@pytest.mark.parametrize(
    ("low", "high", "expected"),
    [(10, 30, [0, 25, 100]), (5, 5, [0, 0, 0]), (None, None, [0, 0, 0])],
)
def test_min_max_scaling(spark, low, high, expected):
    scaled = apply_to_values(
        spark, lambda v: numbers.scale_to_100(v, low, high), "int", [10, 15, 30]
    )
    assert scaled == expected


def test_stored_rating_rounds_half_away_from_zero_despite_float_error(spark):
    expected = {
        (3.3 + 3.4) / 2: "3.4",
        3.34999: "3.3",
        4.25: "4.3",
        -4.25: "-4.3",
        99.94: "99.9",
    }
    decimals = {value: Decimal(digits) for value, digits in expected.items()}
    assert_maps(spark, numbers.stored_rating, "double", decimals | {None: None})


@pytest.mark.parametrize("rating", [99.95, 100.0, math.inf])
def test_stored_rating_raises_on_overflow(spark, rating):
    assert apply_to_values(spark, numbers.try_stored_rating, "double", [rating]) == [
        None
    ]
    with pytest.raises(PySparkException, match="does not fit"):
        apply_to_values(spark, numbers.stored_rating, "double", [rating])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1] + [0] * 199, "0.01"),
        ([-1] + [0] * 199, "-0.01"),
        ([100] + [0] * 20_000, "0.00"),
    ],
)
def test_mean_in_cents_avoids_double_rounding(spark, values, expected):
    assert apply_to_values(spark, numbers.mean_in_cents, "int", values) == [
        Decimal(expected)
    ]


def test_stable_mean_does_not_depend_on_row_order(spark):
    ratings = [random.Random(n).randint(10, 50) / 10 for n in range(3000)]
    means = {
        apply_to_values(spark, numbers.stable_mean, "double", r)[0]
        for r in (ratings, sorted(ratings))
    }
    assert list(means) == [pytest.approx(math.fsum(ratings) / len(ratings), rel=1e-15)]
    assert apply_to_values(spark, numbers.stable_mean, "double", [3.3] * 3000) == [3.3]


def test_maps_ages_to_groups(spark):
    expected = {
        -1: "18-25",
        25: "18-25",
        26: "26-35",
        35: "26-35",
        36: "36-50",
        50: "36-50",
    }
    assert_maps(
        spark, vocabulary.age_group, "bigint", expected | {51: "51+", None: "51+"}
    )


def test_maps_states_to_regions(spark):
    state_counts = {
        region: len(states) for region, states in vocabulary.STATES_BY_REGION.items()
    }
    assert state_counts == {"Northeast": 9, "Midwest": 12, "South": 16, "West": 13}
    expected = {
        "Maine": "Northeast",
        "Utah": "West",
        "District Of Columbia": "Other",
        None: "Other",
    }
    assert_maps(spark, vocabulary.state_region, "string", expected)


def test_maps_frequencies_to_ordinals_and_buckets(spark):
    ordinals = {
        "Weekly": 4,
        "Fortnightly": 3,
        "Quarterly": 1,
        "Annually": 0,
        "Daily": 0,
        None: 0,
    }
    assert_maps(spark, vocabulary.frequency_ordinal, "string", ordinals)
    buckets = {
        4: "Weekly",
        3: "Frequent",
        2: "Occasional",
        1: "Infrequent",
        0: "Infrequent",
    }
    assert_maps(spark, vocabulary.frequency_bucket, "int", buckets)
