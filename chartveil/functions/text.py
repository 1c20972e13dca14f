"""String normalization and expression helpers shared by detection and masking."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

# Unicode's White_Space characters, plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers that spreadsheets and data tools write to CSV files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that it can contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_text(field: StructField) -> Column:
    """Cast a column of any type to string, treating NaN as null."""
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, StringType):
        return value
    if isinstance(field.dataType, (FloatType, DoubleType)):
        value = F.when(~F.isnan(value), value)
    return value.cast("string")


def normalize_text(value: Column) -> Column:
    """Cast to string and strip leading and trailing whitespace. ``trim`` would only remove plain spaces."""
    return F.btrim(value.cast("string"), F.lit(WHITE_SPACE))


def missing_to_null(
    markers: Sequence[str] = MISSING_MARKERS,
) -> Callable[[Column], Column]:
    """Return a function that replaces exact matches of ``markers`` with null and keeps other values."""
    literals = [F.lit(marker) for marker in markers]
    return lambda text: F.when(~text.isin(literals), text) if literals else text


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """Return whether ``text`` contains any of ``words`` as a literal substring."""
    return F.rlike(text, F.lit("|".join(map(re.escape, words))))


def case_by_key(key: Column, cases: Mapping[str, Column | str]) -> Column:
    """Build a CASE expression that looks up ``key`` in ``cases``. Defaults to null unless ``otherwise`` is chained."""
    return case_when((key == name, result) for name, result in cases.items())


def case_when(cases: Iterable[tuple[Column, Column | str | int]]) -> Column:
    """Build a CASE WHEN from (condition, result) pairs. Defaults to null unless ``otherwise`` is chained."""
    first, *rest = cases
    case_expr = F.when(*first)
    for condition, result in rest:
        case_expr = case_expr.when(condition, result)
    return case_expr


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = F.array(
        *(
            F.when(condition, label).otherwise("")
            for label, condition in conditions.items()
        )
    )
    return F.array_remove(labels, "")
