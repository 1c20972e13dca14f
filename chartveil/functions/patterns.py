"""Match column names against keywords and values against identifier regexes."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartveil.functions.text import WHITE_SPACE, matching_labels, bind_once
from chartveil.rules import PATTERNS, RuleSet

# Java's shorthand character classes are ASCII-only, but rules expect Unicode semantics.
_UNICODE_CLASSES = {
    r"\d": r"\p{Nd}",
    r"\D": r"\P{Nd}",
    r"\w": r"[\p{L}\p{N}_]",
    r"\W": r"[^\p{L}\p{N}_]",
    r"\s": f"[{WHITE_SPACE}]",
    r"\S": f"[^{WHITE_SPACE}]",
}

# Cheap necessary conditions for the default patterns. They short-circuit the regex for most values.
_PRECHECKS: dict[str, Callable[[Column], Column]] = {
    PATTERNS["SSN"]: lambda text: F.length(text) == 11,
    PATTERNS["Phone/Fax"]: lambda text: F.length(text).between(10, 14),
    PATTERNS["Email"]: lambda text: text.contains("@"),
    PATTERNS["Date"]: lambda text: F.length(text).between(8, 10),
    PATTERNS["ZIP"]: lambda text: F.length(text).isin(5, 10),
    PATTERNS["IP Address"]: lambda text: text.contains("."),
    PATTERNS["URL"]: lambda text: text.startswith("http"),
}


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``."""
    unicode_pattern = re.sub(
        r"\\.", lambda escape: _UNICODE_CLASSES.get(escape[0], escape[0]), pattern
    )
    is_match = F.rlike(text, F.lit(rf"\A(?:{unicode_pattern})\z"))
    return _PRECHECKS[pattern](text) & is_match if pattern in _PRECHECKS else is_match


def matches_any(text: Column, rules: RuleSet) -> Column:
    return reduce(
        or_,
        (matches(text, pattern) for pattern in rules.patterns.values()),
        F.lit(False),
    )


def match_pattern_categories(text: Column, rules: RuleSet) -> Column:
    """Return the categories whose pattern matches ``text``, in rule order."""
    return matching_labels(
        {
            category: matches(text, pattern)
            for category, pattern in rules.patterns.items()
        }
    )


def match_keyword_categories(column_name: Column, rules: RuleSet) -> Column:
    """Return the categories with a keyword in the lowercased name, in rule order. A null name matches none."""
    pairs = [
        {"category": category, "word": word}
        for category, words in rules.keywords.items()
        for word in words
    ]
    keywords = F.from_json(
        F.lit(json.dumps(pairs)), "array<struct<category: string, word: string>>"
    )
    matched = bind_once(
        F.lower(column_name),
        lambda name: F.filter(keywords, lambda rule: F.contains(name, rule.word)),
    )
    return F.array_distinct(matched.category)
