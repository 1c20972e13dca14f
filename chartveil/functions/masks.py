"""Column expressions for masking individual values.

The first group is for auto-detected columns, which may hold dirty data: these masks tolerate whitespace and
punctuation and preserve nulls. The second group is for user-defined policies and does not normalize its input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartveil.functions.text import extract_digits, contains_any, normalize_text
from chartveil.rules import CITY_WORDS, STREET_WORDS

# Placeholders used in masked values.
REDACTED = "REDACTED"
MASK_SUFFIX = "***"
SSN_PREFIX = "XXX-XX-"
PHONE_PREFIX = "###-###-"
UNKNOWN_YEAR = "XXXX"

# Matches a year from 1900 to 2099 anywhere in a string.
YEAR_PATTERN = "(19|20)[0-9]{2}"


def last_four_digits(text: Column) -> Column:
    """Return the last four ASCII digits, ignoring other characters, or null if there are fewer than four."""
    suffix = F.substring(text, -4, 4)
    digits = extract_digits(text)
    # Fast path: most values end in four digits, so digit extraction can be skipped.
    return F.when(suffix.rlike("^[0-9]{4}"), suffix).when(
        F.length(digits) >= 4, F.substring(digits, -4, 4)
    )


def extract_year(text: Column) -> Column:
    """Return the first match of ``YEAR_PATTERN``, or null if there is none. The value is not parsed as a date."""
    return F.regexp_substr(text, F.lit(YEAR_PATTERN))


def mask_ssn(text: Column) -> Column:
    return F.concat(
        F.lit(SSN_PREFIX), _with_fallback(text, last_four_digits(text), "XXXX")
    )


def mask_phone(text: Column) -> Column:
    return F.concat(
        F.lit(PHONE_PREFIX), _with_fallback(text, last_four_digits(text), "####")
    )


def year_from_text(text: Column, fallback: Column | str = REDACTED) -> Column:
    return _with_fallback(text, extract_year(text), fallback)


def name_initial(text: Column) -> Column:
    return F.concat(
        F.upper(F.substring(normalize_text(text), 1, 1)), F.lit(MASK_SUFFIX)
    )


def redact(text: Column) -> Column:
    return F.when(F.isnotnull(text), REDACTED)


def is_city_column(column_name: Column) -> Column:
    """Return whether the column name contains a city keyword and no street address keyword."""
    lower_name = F.lower(column_name)
    return contains_any(lower_name, CITY_WORDS) & ~contains_any(
        lower_name, STREET_WORDS
    )


def generalize_geo(text: Column, column_name: Column) -> Column:
    """Keep values in city columns and redact all other geographic values."""
    return F.when(is_city_column(column_name), normalize_text(text)).otherwise(
        redact(text)
    )


def _with_fallback(text: Column, extracted: Column, fallback: Column | str) -> Column:
    return F.when(F.isnotnull(text), F.coalesce(extracted, F.lit(fallback)))


def zip_prefix(text: Column) -> Column:
    return F.substring(text, 1, 3)


def mask_keep_prefix(text: Column, length: int = 1) -> Column:
    return F.concat(F.substring(text, 1, length), F.lit(MASK_SUFFIX))


def mask_keep_suffix(text: Column, prefix: str, length: int = 4) -> Column:
    """Return ``prefix`` plus the last ``length`` characters, digits or not. Null input returns only the prefix."""
    return F.concat_ws("", F.lit(prefix), F.substring(text, -length, length))


def mask_constant(_value: Column, text: str = REDACTED) -> Column:
    """Replace every value with ``text``, which also hides whether the original was null."""
    return F.lit(text)


def date_to_year(day: Column) -> Column:
    """Return the year of a date, timestamp or ISO date string.

    Other strings return null, because a cast error would leak the value in its message.
    """
    return F.year(day.try_cast("date"))


def date_to_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``. Accepts the same inputs as ``date_to_year``."""
    return F.date_format(day.try_cast("date"), "yyyy-MM")
