from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartveil.llm.licenses import match_confidence, format_labels, scan_licenses
from chartveil.llm.template_automata import Template, TemplateSet
from chartveil.llm.texts import ALPHANUMERIC_TABLE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents,
    prose,
    make_texts,
)

# The copyright holder is fictitious.
BSD_LICENSE_TEXT = """Copyright (c) 2020 Example Widgets. All rights reserved.
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
 *    disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 * 3. Neither the name of Example Widgets, Inc. nor the names of its contributors may be used to endorse or promote
 *    products derived from this software without specific prior written permission.
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED"""

# Template markup fragments, each paired with the equivalent regex over single-letter words.
REGIONS = [
    ("a", "a"),
    ("B, a", "ba"),
    ("<<beginOptional>>b<<endOptional>>", "b?"),
    (
        "<<beginOptional>>a <<beginOptional>>c<<endOptional>> b<<endOptional>>",
        "(ac?b)?",
    ),
    ("<<beginOptional>>c <<beginOptional>>a<<endOptional>><<endOptional>>", "(ca?)?"),
    ('<<var;name="x";original="c";match="c|a b|">>', "(c|ab|)"),
    ('<<var;name="x";match=".{0,2}">>', ".{0,2}"),
    ('<<var;name="x";match=".+">>', ".+"),
]


def find_spans(markup: str, texts: list[str]) -> list[tuple[int, int]]:
    _, starts, ends = TemplateSet([Template("t", "t", markup)]).find(
        make_texts(texts).words(ALPHANUMERIC_TABLE)
    )
    return list(zip(starts.tolist(), ends.tolist()))


@settings(max_examples=300, deadline=None)
@given(
    regions=st.lists(st.sampled_from(REGIONS), max_size=4),
    letters=st.text("abc", max_size=14),
)
def test_automaton_matches_equivalent_regex(regions, letters):
    markup, pattern = (
        separator.join(["a", *parts]) for separator, *parts in zip((" ", ""), *regions)
    )
    spans = find_spans(markup, [" ".join(letters)])
    assert bool(spans) == bool(re.search(pattern, letters))
    assert all(re.fullmatch(pattern, letters[start:end]) for start, end in spans)


def test_matches_can_overlap_but_do_not_cross_text_boundaries():
    assert find_spans("a a", ["a a a", "a", "a b"]) == [(0, 2), (1, 3)]
    assert find_spans('a <<var;name="x";match=".+">> b', ["a c", "c b"]) == []


@pytest.mark.parametrize("match", [".+", ".*"])
@pytest.mark.parametrize("length", [25, 5000])
def test_unbounded_wildcard_extends_to_next_literal_match(match, length):
    markup = f'a <<var;name="x";match="{match}">> b c'
    text = f"a b {'x ' * (length - 1)} b c "
    assert find_spans(markup, [text + text + "b c"]) == [
        (0, length + 3),
        (length + 3, 2 * length + 6),
    ]
    assert find_spans(markup.replace(match, ".{1,24}"), [text]) == []


def test_unbounded_wildcard_does_not_consume_next_match():
    markup = 'a <<beginOptional>>by <<var;name="x";match=".+">><<endOptional>> b'
    assert find_spans(markup, ["a by x b a b"]) == [(0, 4), (4, 6)]


def test_detects_license_with_many_copyright_holders(spark):
    # The copyright holders are fictitious.
    holders = ", ".join(f"Example Widgets {i}" for i in range(40))
    text = BSD_LICENSE_TEXT.replace("Example Widgets, Inc.", holders).replace(
        "THE COPYRIGHT HOLDERS", holders
    )
    scanned_df = scan_licenses(make_documents(spark, [(1, text)]))
    assert (
        scanned_df.select(format_labels(F.col("matches"))).first()[0]
        == "bsd-3-clause,reserved"
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        '<<var;match=".+">> a',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        find_spans(markup, [])


def test_labels_require_exact_match_of_mandatory_text(spark):
    expected = {
        BSD_LICENSE_TEXT: "bsd-3-clause,reserved",
        re.sub(
            r"3\. Neither.*permission", "", BSD_LICENSE_TEXT, flags=re.DOTALL
        ): "bsd-2-clause,reserved",
        BSD_LICENSE_TEXT.replace("are permitted", "are not permitted"): "reserved",
        f"{prose(0, 100_000)} Released under the MIT License.": "mit",
        "Under the terms of the MIT licence": "mit",
        "She studied under the MIT faculty": "",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc,cc-by-nc-sa",
        "the GNU General Public License as published by the Free Software Foundation; either version 2": "gpl,gpl-2.0",
        "the GNU GENERAL\nPUBLIC LICENSE, version 3": "gpl,gpl-3.0",
        "acc by, all rights reservedé": "",
    } | dict.fromkeys(EDGE_CASE_TEXTS, "")
    rows = [*enumerate(expected), (None, BSD_LICENSE_TEXT), (0, BSD_LICENSE_TEXT)]
    scanned_df = scan_licenses(make_documents(spark, rows))
    labels_df = scanned_df.select(
        "doc_id",
        format_labels(F.col("matches")),
        match_confidence(F.col("matches")) > 0,
    )
    assert collect_multiset(labels_df) == Counter(
        (doc_id, expected[text], bool(expected[text])) for doc_id, text in rows
    )
