from __future__ import annotations

import os
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chartveil.llm.bpe import PieceEncoder, PrefixTable, Vocabulary
from chartveil.llm.pieces import SPLIT_PATTERN, pretokenize
from chartveil.llm.tokenization import (
    Tokenizer,
    make_decode_udf,
    reencode_edited_documents,
    encode_documents,
)
from chartveil.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents,
    assign_random_ids,
    prose,
    make_texts,
)

FRAGMENTS = [
    "a",
    "aa",
    "e",
    "the",
    " ",
    "\n",
    "'s",
    "0",
    "00",
    "=",
    "-",
    "é",
    "日本",
    "🙂",
    "\x1c",
    "\x85",
    "ing",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


def build_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    ranks = tokenizer.vocabulary.ranks
    return tiktoken.Encoding(
        "own", pat_str=tokenizer.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def tokenizer(spark, request) -> Tokenizer:
    return Tokenizer.load(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )


@pytest.fixture(scope="module")
def library(tokenizer) -> tiktoken.Encoding:
    return build_tiktoken_encoding(tokenizer)


@pytest.fixture(scope="module")
def unsplit_tokenizer(tokenizer) -> Tokenizer:
    return Tokenizer(tokenizer.vocabulary, r"(?s).+")


@pytest.fixture(scope="module")
def unsplit_library(unsplit_tokenizer) -> tiktoken.Encoding:
    return build_tiktoken_encoding(unsplit_tokenizer)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS | st.text(), max_size=4))
def test_token_ids_match_tiktoken(tokenizer, library, texts):
    assert tokenizer.encode(make_texts(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text("'' stremlvdS1.\n\xa0é", max_size=12), max_size=6))
def test_pretokenize_matches_split_pattern(texts):
    pieces, offsets = pretokenize(make_texts(texts))
    decoded = [piece.decode() for piece in pieces]
    assert [decoded[start:end] for start, end in pairwise(offsets)] == [
        regex.findall(SPLIT_PATTERN, t) for t in texts
    ]


@settings(deadline=None)
@given(texts=st.lists(TEXTS, max_size=3))
def test_supports_custom_split_pattern(unsplit_tokenizer, unsplit_library, texts):
    ids = unsplit_tokenizer.encode(make_texts(texts))
    assert ids.to_pylist() == list(map(unsplit_library.encode_ordinary, texts))


def test_unicode_character_classes_match_tiktoken(tokenizer, library):
    code_points = [
        code_point for code_point in range(0x32400) if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(
        f"{chr(code_point)}'s "
        for code_point in code_points[:0x3400] + code_points[0x3400::7]
    )
    assert tokenizer.encode(make_texts([text])).equals(
        pa.array([library.encode_ordinary(text)], pa.list_(pa.int32()))
    )


@settings(deadline=None)
@given(parts=st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_incremental_append_encodes_every_prefix(tokenizer, unsplit_library, parts):
    table = PrefixTable(tokenizer.vocabulary)
    for part in parts:
        table.append(part.encode())
    for prefix in ("".join(parts[:count]) for count in range(len(parts) + 1)):
        assert table.ids(len(prefix.encode())) == unsplit_library.encode_ordinary(
            prefix
        )


@settings(deadline=None)
@given(before=TEXTS, old=TEXTS, new=TEXTS, after=TEXTS)
def test_incremental_edit_matches_full_reencode(
    tokenizer, library, before, old, new, after
):
    old_text, new_text = (before + middle + after * 8 for middle in (old, new))
    table = PrefixTable(tokenizer.vocabulary).append(old_text.encode())
    edit = len(before.encode()), len((before + old).encode()), new.encode()
    table.replace(*edit)
    assert (
        table.last == PrefixTable(tokenizer.vocabulary).append(new_text.encode()).last
    )
    head, middle, tail = tokenizer.around_edit(library.encode_ordinary(old_text), *edit)
    assert head + library.encode_ordinary(
        middle.decode()
    ) + tail == library.encode_ordinary(new_text)


def test_edit_reencodes_only_nearby_bytes(tokenizer, monkeypatch):
    table = PrefixTable(tokenizer.vocabulary).append(prose(0, 2000).encode())
    calls = []
    original_next_entry = PrefixTable._next_entry
    monkeypatch.setattr(
        PrefixTable,
        "_next_entry",
        lambda self: calls.append(1) or original_next_entry(self),
    )
    table.replace(100, 103, b"edit")
    assert len(calls) < tokenizer.vocabulary.longest + 20
    (ids,) = tokenizer.encode(make_texts(["one two three four five"])).to_pylist()
    assert tokenizer.around_edit(ids, 9, 10, b"") == (ids[:2], b" tree", ids[3:])


def test_encode_decode_round_trip(spark, tokenizer, library):
    rows = assign_random_ids(
        [*EDGE_CASE_TEXTS, "<|endoftext|>", "ab" * 10_000, prose(0, 50_000)]
    ) + [(None, "a"), (None, "a")]
    encoded_df = encode_documents(make_documents(spark, rows), tokenizer)
    assert collect_multiset(
        encoded_df.withColumn("decoded", make_decode_udf(spark, tokenizer)("ids"))
    ) == Counter(
        (doc_id, tuple(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_reencode_applies_edits_and_appends_to_stored_ids(spark, tokenizer, library):
    old_ids = library.encode("the cat sat on the mat")
    edits = [
        (1, old_ids, 4, 7, "é"),
        (2, old_ids, None, None, "tress"),
        (3, old_ids, 3, None, None),
        (None, None, None, None, "a"),
    ]
    edits_df = create_local_df(
        spark, edits, "doc_id int, ids array<int>, start int, end int, text string"
    )
    reencoded_df = reencode_edited_documents(edits_df, tokenizer)
    expected = {
        1: "the é sat on the mat",
        2: "the cat sat on the mattress",
        3: "the",
        None: "a",
    }
    assert dict(reencoded_df.collect()) == {
        doc_id: library.encode(text) for doc_id, text in expected.items()
    }


def test_token_unreachable_by_merges_matches_only_whole_piece():
    vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    )
    assert PieceEncoder(vocabulary).encode(make_texts(["abc", "abca"])).to_pylist() == [
        [256],
        list(b"abca"),
    ]


def test_rejects_invalid_ids_and_vocabularies(tokenizer):
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(IndexError):
        tokenizer.decode(pa.array([[10**6]]))
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="order of the merges"):
        Vocabulary(single_bytes | {b"abc": 256, b"ab": 257})
