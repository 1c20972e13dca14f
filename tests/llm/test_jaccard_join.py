from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from chartveil.llm import jaccard_join
from chartveil.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    similarity_join,
)
from chartveil.llm.prefix_signatures import SignatureScheme, shingle_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Rows,
    collect_multiset,
    make_documents,
    edited,
    assign_random_ids,
    prose,
    make_texts,
)


def build_shingle_set(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(b" ".join(words[start : start + width]) for start in starts)


def is_similar(left: frozenset, right: frozenset, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_jaccard_groups(rows: Rows, width: int, threshold: Fraction) -> Counter:
    shingles = {doc_id: build_shingle_set(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        if right_id not in groups[left_id] and is_similar(
            shingles[left_id], shingles[right_id], threshold
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id in shingles
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate variants of short and long base texts, with similarities above and below typical thresholds."""
    rng, texts = random.Random(seed), []
    for n_words in (3, 9, 18, 33, 66, 130, 270):
        original = prose(seed + n_words, n_words, vocabulary=rng.choice([4, 1000]))
        texts += [
            edited(original, rng.random(), rng.randrange(n_words // 20 + 2))
            for _ in range(15)
        ]
        texts += [
            " ".join(original.split()[: n_words * percent // 100])
            for percent in range(70, 101, 5)
        ]
    return texts


@pytest.mark.parametrize("class_limits", [(), (2,), (2, 3), (3, 12), (2, 2, 2)])
@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_similar_pairs_share_a_signature_within_size_bounds(threshold, class_limits):
    texts = generate_near_duplicates(len(class_limits))
    rows, tokens = shingle_hashes(make_texts(texts), 3)
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    max_sizes = defaultdict(dict)
    for row, signature, max_size in zip(
        *SignatureScheme(threshold, class_limits).sign(rows, tokens, counts[inverse])
    ):
        max_sizes[row][signature] = max_size
    shingles = [build_shingle_set(text, 3) for text in texts]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if is_similar(shingles[a], shingles[b], threshold)
    ]
    assert pairs
    for a, b in pairs:
        shared = max_sizes[a].keys() & max_sizes[b].keys()
        assert any(
            max_sizes[a][sig] >= len(shingles[b])
            and max_sizes[b][sig] >= len(shingles[a])
            for sig in shared
        )


@pytest.mark.parametrize(
    ("width", "threshold", "pairs_per_holder"),
    [(4, Fraction(17, 20), 16), (5, Fraction(4, 5), 0)],
)
def test_components_match_brute_force(
    spark, monkeypatch, width, threshold, pairs_per_holder
):
    monkeypatch.setattr(jaccard_join, "SLICE_HOLDERS", 3)
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_HOLDER", pairs_per_holder)
    chain_words = prose(5, 400).split()
    long_text = prose(6, 20_000)
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 150, 6)]
    rows = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *generate_near_duplicates(7),
            *chain,
            long_text,
            edited(long_text, 0, 100),
        ]
    )
    result = find_near_duplicates(
        make_documents(spark, rows),
        width,
        float(threshold),
        (4, 12),
        block_bytes=50_000,
    )
    assert collect_multiset(
        result.documents.drop("copy_of")
    ) == brute_force_jaccard_groups(rows, width, threshold)
    shingles = {doc_id: build_shingle_set(text, width) for doc_id, text in rows}
    for a, b, intersection, union in result.links.collect():
        assert (intersection, union) == (
            len(shingles[a] & shingles[b]),
            len(shingles[a] | shingles[b]),
        )


def test_join_links_distinct_texts_and_includes_exact_duplicates_in_link_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SLICE_HOLDERS", 3)
    rows = assign_random_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *generate_near_duplicates(9)]
    )
    shingles = {doc_id: build_shingle_set(text, 5) for doc_id, text in rows}
    pairs = [
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if is_similar(shingles[a], shingles[b], Fraction(4, 5))
    ]
    joined = similarity_join(make_documents(spark, rows), class_limits=(4, 12))

    copy_of = dict(joined.documents.select("doc_id", "copy_of").collect())
    assert collect_multiset(joined.links, "a", "b") == Counter(
        (a, b) for a, b in pairs if (copy_of[a], copy_of[b]) == (a, b)
    )
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    assert collect_multiset(joined.documents, "doc_id", "n_links") == Counter(
        (doc_id, degrees[doc_id]) for doc_id in shingles
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, no_broadcast):
    original = prose(0, 200)
    result = find_near_duplicates(
        make_documents(spark, [(n, f"{original} end{n}") for n in range(600)])
    )
    assert collect_multiset(result.documents, "component_id") == {(0,): 600}
    assert result.links.count() < 2 * 600


def test_dedup_keeps_smallest_id_and_threshold_is_inclusive(spark):
    words = prose(0, 14).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:12]).upper()),
        (3, " ".join(words[3:])),
        (4, None),
        (5, ""),
    ]
    documents = make_documents(
        spark, [*rows, (6, "again"), (6, "again"), (None, "again")]
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        [(1,), (3,), (4,), (5,), (6,), (None,)]
    )
