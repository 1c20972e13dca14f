from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartveil.llm.substring_dedup import remove_repeated_passages
from chartveil.llm.suffix_sort import rank_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Rows,
    collect_multiset,
    make_documents,
    edited,
    assign_random_ids,
    prose,
)


def brute_force_substring_dedup(rows: Rows, window: int) -> Counter:
    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank: dict[bytes, float] = {}
    for rank, _, data in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(data) - window + 1):
            min_rank.setdefault(data[start : start + window], rank)
    result = Counter()
    for rank, doc_id, data in ranked:
        removed_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if min_rank[data[start : start + window]] < rank:
                removed_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removed_mask) if not removed
        )
        result[
            doc_id, len(data), tuple((run[0], run[-1] + 1) for run in runs), kept_bytes
        ] += 1
    return result


@settings(deadline=None)
@given(
    pieces=st.lists(
        st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abab" * 4, b"a" * 19]),
        max_size=60,
    ),
    depth=st.integers(8, 50),
    shallow=st.sampled_from([2, 16]),
    trie_suffixes=st.sampled_from([1, 5, 500]),
)
def test_suffix_ranks_match_naive_sort(pieces, depth, shallow, trie_suffixes):
    data = b"".join(pieces)
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    ranks = rank_suffixes(
        np.frombuffer(data, np.uint8),
        np.arange(len(prefixes)),
        depth,
        shallow,
        trie_suffixes,
    )
    assert ranks.tolist() == list(map(sorted(prefixes).index, prefixes))


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(50, 20_000), (50, 1 << 22), (9, 50_000), (100, 50_000)]
)
def test_substring_dedup_matches_brute_force(spark, window, block_bytes):
    rng = random.Random(1)
    passage = prose(0, 40)
    original = prose(1, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(seed, rng.randrange(80), vocabulary=3) for seed in range(30)),
    ]
    texts += [
        f"{prose(seed, 9)} {passage[rng.randrange(60) :]} {prose(-seed, 9)}"
        for seed in range(100, 200)
    ]
    texts += (
        [original] * 20
        + [edited(original, seed, 4) for seed in range(20)]
        + ["é" * 40, "è" + "é" * 30 + "ê"]
    )
    rows = assign_random_ids([*texts, f"{prose(2, 20_000)} {passage}"])
    rows += [
        (None, passage),
        (None, prose(3, 50)),
        (None, prose(3, 50)),
        (7777, prose(4, 50)),
        (7777, prose(4, 50)),
    ]
    result = remove_repeated_passages(make_documents(spark, rows), window, block_bytes)
    assert collect_multiset(result) == brute_force_substring_dedup(rows, window)


def test_removes_50_byte_duplicates_but_keeps_49_byte_duplicates(spark):
    passage = prose(0, 30)[:50]
    rows = [
        (1, f"<{passage}>"),
        (2, f"({passage})"),
        (3, f"[{passage[:49]}]"),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(make_documents(spark, rows)).collect()
    }
    assert (rows_by_id[2].kept, rows_by_id[2].removed) == (b"()", [(1, 51)])
    assert not any(rows_by_id[doc_id].removed for doc_id in (1, 3, 4, 5))


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "short"), (2, "short")], [(1, prose(0, 99))]]
)
def test_corpus_without_repeated_passages_is_unchanged(spark, rows):
    assert collect_multiset(
        remove_repeated_passages(make_documents(spark, rows))
    ) == brute_force_substring_dedup(rows, 50)
