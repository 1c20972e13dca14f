"""Unit tests for the masking, tokenization and pattern-matching functions. All identifiers are fictitious."""

from __future__ import annotations

import re
import sys
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartveil.functions import masks, tokens
from chartveil.functions.patterns import (
    match_keyword_categories,
    match_pattern_categories,
)
from chartveil.functions.periods import floor_to_band, month_number
from chartveil.functions.text import WHITE_SPACE, missing_to_null, normalize_text
from chartveil.rules import DEFAULT_RULES, PATTERNS
from tests.helpers import evaluate, sha256

MASK_TEST_CASES = {
    "ssn": (
        masks.mask_ssn,
        {
            "900-12-3456": "XXX-XX-3456",
            "1a2b3c4\n": "XXX-XX-1234",
            "12x": "XXX-XX-XXXX",
            None: None,
        },
    ),
    "phone": (
        masks.mask_phone,
        {
            "555-010-0199 x12": "###-###-9912",
            "unlisted": "###-###-####",
            "５５５０": "###-###-####",
            None: None,
        },
    ),
    "year": (
        masks.year_from_text,
        {"3/7/1984": "1984", "01192020": "1920", "1899-01-01": "REDACTED", None: None},
    ),
    "initial": (
        masks.name_initial,
        {
            "\tada": "A***",
            "ßeta": "SS***",
            "\U0001f600x": "\U0001f600***",
            "  ": "***",
            None: None,
        },
    ),
    "redact": (masks.redact, {"": "REDACTED", None: None}),
    "zip": (masks.zip_prefix, {"02134-0001": "021", "9": "9", None: None}),
    "prefix": (
        masks.mask_keep_prefix,
        {"ada": "a***", " a": " ***", "": "***", None: None},
    ),
    "suffix": (
        lambda value: masks.mask_keep_suffix(value, "XXX-XX-"),
        {"12x": "XXX-XX-12x", None: "XXX-XX-"},
    ),
    "constant": (masks.mask_constant, {"Quill": "REDACTED", None: "REDACTED"}),
    "token": (
        tokens.token_sha256,
        {"A-77": sha256("A-77"), "é": sha256("é"), None: None},
    ),
    "short token": (tokens.token_short, {"A-77": "83f8c08c", None: None}),
    "salted token": (tokens.salted("pepper"), {"1": sha256("pepper:1"), None: None}),
    "missing": (
        lambda value: missing_to_null()(value),
        {"NA": None, "": None, " NA": " NA", "na": "na"},
    ),
    "month number": (
        month_number,
        {"2024-12": 2024 * 12 + 12, "2025-01": 2024 * 12 + 13, None: None},
    ),
}


@pytest.mark.parametrize("name", MASK_TEST_CASES)
def test_text_function_returns_expected_values(spark, name):
    function, expected = MASK_TEST_CASES[name]
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


@pytest.mark.parametrize(
    ("column_name", "expected"),
    [
        ("City", "Salem"),
        ("town", "Salem"),
        ("city_address", "REDACTED"),
        ("county", "REDACTED"),
    ],
)
def test_generalize_geo_redacts_all_but_city_columns(spark, column_name, expected):
    masked = evaluate(
        spark,
        lambda value: masks.generalize_geo(value, F.lit(column_name)),
        [" Salem", None],
    )
    assert masked == [expected, None]


def test_date_generalization_uses_calendar_year_and_month(spark):
    dates = [date(2025, 12, 30), date(1, 1, 1), None]
    assert evaluate(spark, masks.date_to_month, dates, "date") == [
        "2025-12",
        "0001-01",
        None,
    ]
    assert evaluate(spark, masks.date_to_year, dates, "date") == [2025, 1, None]
    assert evaluate(
        spark, lambda year: floor_to_band(year, 20), [1979, 1980, None], "int"
    ) == [1960, 1980, None]


def test_numeric_and_string_values_produce_same_token(spark):
    assert evaluate(spark, tokens.token_sha256, [2**40], "bigint") == [sha256(2**40)]


def test_rejects_empty_salt():
    with pytest.raises(ValueError, match="salt"):
        tokens.salted("")


def test_whitespace_trimming_matches_python_strip(spark):
    assert set(WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }
    texts = [f"{space}a{space}b{space}" for space in WHITE_SPACE] + [
        WHITE_SPACE,
        "\u200bà",
        "Å",
        "\U0001f600",
    ]
    assert evaluate(spark, normalize_text, texts) == [text.strip() for text in texts]


def test_keywords_match_any_substring_of_column_name(spark):
    expected = {
        "Ethnicity": ["Geographic"],
        "nursing_unit": ["SSN"],
        "IP_ADDRESS": ["Geographic", "IP Address"],
        "first_name": ["Name"],
        "town": [],
        None: [],
    }
    assert evaluate(
        spark, lambda name: match_keyword_categories(name, DEFAULT_RULES), expected
    ) == list(expected.values())


_ALPHABET = "0123456789٣７-./() +@_%aZé½:htps\t\n\x1c\xa0\u0301"
_PATTERN_MATCH_STRATEGY = st.one_of(
    *(
        st.from_regex(pattern, fullmatch=True, alphabet=_ALPHABET)
        for pattern in PATTERNS.values()
    )
)
_NEAR_MATCH_STRATEGY = st.builds(
    lambda text, index, replacement: text[:index] + replacement + text[index + 1 :],
    _PATTERN_MATCH_STRATEGY,
    st.integers(0, 16),
    st.text(_ALPHABET, max_size=2),
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(_PATTERN_MATCH_STRATEGY | _NEAR_MATCH_STRATEGY, min_size=20, max_size=40)
)
def test_patterns_match_python_regex_semantics(spark, texts):
    expected = [
        [
            category
            for category, pattern in PATTERNS.items()
            if re.fullmatch(pattern, text)
        ]
        for text in texts
    ]
    assert (
        evaluate(
            spark, lambda text: match_pattern_categories(text, DEFAULT_RULES), texts
        )
        == expected
    )
