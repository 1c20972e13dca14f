from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from chartveil.llm.texts import ALPHANUMERIC_TABLE, NON_SPACE_TABLE, TextBatch
from tests.llm.corpora import make_texts

TEXTS = st.lists(st.none() | st.text("aB1_ é\x00\x0b\x1c.", max_size=40), max_size=6)


@pytest.mark.parametrize(
    ("word_bytes", "pattern"),
    [
        (NON_SPACE_TABLE, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_TABLE, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@given(values=TEXTS)
def test_word_splitting_matches_regex(word_bytes, pattern, values):
    expected = [re.findall(pattern, (value or "").encode().lower()) for value in values]
    words = make_texts(values).words(word_bytes)
    actual = words.take(np.arange(len(words))).to_pylist()
    assert words.counts.tolist() == list(map(len, expected))
    assert actual == sum(expected, [])
    assert (
        len(set(zip(actual, words.hashes().tolist())))
        == len(set(actual))
        == len(set(words.hashes().tolist()))
    )


def test_text_batch_respects_arrow_slice_bounds():
    assert list(TextBatch.of(pa.array(["ab", None, "cde", "f"])[1:3])) == [b"", b"cde"]
