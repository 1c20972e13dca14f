from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartveil.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from chartveil.llm.quotient_filter import QuotientFilter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Rows,
    collect_multiset,
    make_documents,
    assign_random_ids,
    prose,
)


def brute_force_exact_dedup(rows: Rows) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    result = Counter()
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        result.update(
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                hashlib.sha256(text).hexdigest(),
            )
            for doc_id in ids
        )
    return result


def make_quotient_filter(counts: dict[int, int], bits: int) -> QuotientFilter:
    fingerprints = sorted(counts)
    frequencies = np.array(
        [counts[fingerprint] for fingerprint in fingerprints], np.int64
    )
    return QuotientFilter.from_counts(
        np.array(fingerprints, np.uint64), frequencies, bits
    )


@given(data=st.data(), bits=st.sampled_from([2, 5, 13, 63, 64]))
def test_quotient_filters_of_any_size_merge_losslessly(data, bits):
    multisets = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.sampled_from([1, 1, 2, 3, 257, 10**12]),
        max_size=40,
    )
    partial_counts = data.draw(st.lists(multisets, min_size=1, max_size=4))
    merged = QuotientFilter.merge(
        [
            QuotientFilter.from_bytes(make_quotient_filter(counts, bits).to_bytes())
            for counts in partial_counts
        ]
    )
    expected = sum(map(Counter, partial_counts), Counter())
    assert list(zip(*(column.tolist() for column in merged.counts()))) == sorted(
        expected.items()
    )


def test_serialized_quotient_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.random.default_rng(0).integers(1 << 32, size=15_000).tolist()
    assert len(
        make_quotient_filter(Counter(fingerprints), 32).to_bytes()
    ) < 0.75 * 4 * len(fingerprints)


@pytest.mark.parametrize("fingerprint_bits", [64, 6])
def test_duplicate_groups_match_brute_force_despite_fingerprint_collisions(
    spark, no_broadcast, fingerprint_bits
):
    long_text = prose(0, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "Ab",
        "aB",
        "ab ",
        long_text,
        long_text.upper(),
        f"{long_text}!",
        *["hot"] * 1500,
    ]
    rows = assign_random_ids([*texts, *(prose(seed % 2500, 3) for seed in range(3000))])
    rows += [(None, "ab"), (None, "alone"), (10**15, "twice"), (10**15, "twice")]
    assert collect_multiset(
        find_exact_duplicates(make_documents(spark, rows), fingerprint_bits)
    ) == brute_force_exact_dedup(rows)


def test_dedup_keeps_one_row_per_text_with_all_columns(spark):
    documents_df = make_documents(
        spark,
        [
            (1, "a"),
            (3, "A"),
            (2, "a"),
            (4, None),
            (5, ""),
            (6, "b"),
            (6, "b"),
            (None, "c"),
        ],
    )
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text", "kept") == Counter(
        [(3, "A", "kept"), (5, "", "kept"), (6, "b", "kept"), (None, "c", "kept")]
    )


@pytest.mark.parametrize("shared_id", [None, -1])
def test_dedup_avoids_partition_skew_on_duplicate_or_null_ids(
    spark, no_broadcast, many_partitions, shared_id
):
    expected_rows = [
        (index if index % 2 else shared_id, f"text {index}") for index in range(3000)
    ]
    deduplicated_df = drop_exact_duplicates(
        make_documents(spark, [*expected_rows, (0, "TEXT 1")])
    )
    actual_rows = deduplicated_df.select(
        "doc_id", "text", F.spark_partition_id().alias("task")
    ).collect()
    assert Counter(row[:2] for row in actual_rows) == Counter(expected_rows)
    assert (
        max(Counter(row.task for row in actual_rows).values()) < len(expected_rows) / 4
    )
