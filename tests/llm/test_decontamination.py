from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chartveil.llm import decontamination
from chartveil.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from chartveil.llm.texts import WordSpans
from chartveil.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Rows,
    collect_multiset,
    make_documents,
    assign_random_ids,
    prose,
    make_texts,
)

# Synthetic benchmark questions.
BENCHMARK_ITEMS = [(item_id, prose(item_id, 30)) for item_id in (2, 9, 10, 11)] + [
    (12, prose(2, 12)),
    (12, "What is É?"),
    (13, "W7"),
    (14, None),
    (15, "?!"),
    (None, "nameless item"),
]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows: Rows, items: Rows) -> Counter:
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    result = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 10, len(words)) + 1):
                if item_ids := ngram_index.get(tuple(words[start:end])):
                    matched_positions.update(range(start, end))
                    matched_item_ids |= item_ids - {None}
        result[
            doc_id,
            len(words),
            tuple(sorted(matched_positions)),
            tuple(sorted(map(str, matched_item_ids))),
        ] += 1
    return result


def make_benchmark(spark, items: Rows):
    return create_local_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    ("items", "max_benchmark_bytes"),
    [(BENCHMARK_ITEMS, 1 << 20), (BENCHMARK_ITEMS * 2, 500), ([], 1 << 20)],
)
def test_contamination_matches_brute_force_with_single_or_multiple_scans(
    spark, items, max_benchmark_bytes
):
    item_words = prose(2, 30).split()
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item_words[3:12]),
        " ".join(item_words[3:13]).upper(),
        ", ".join(item_words),
        "what is é",
        "WHAT-is É",
    ]
    texts += [
        "what is",
        "É",
        f"{prose(9, 30)} {prose(10, 30)} gap {prose(11, 15)}",
        "a nameless item",
        "w7 w7 w77",
    ]
    rows = assign_random_ids([*texts, f"{prose(1, 20_000)} {prose(11, 30)}"]) + [
        (None, "w7"),
        (999, "w7"),
        (999, "w7"),
    ]
    result_df = find_contamination(
        make_documents(spark, rows, 1),
        make_benchmark(spark, items),
        10,
        max_benchmark_bytes,
    )
    actual = Counter()
    for doc_id, n_words, spans, item_ids in result_df.collect():
        matched_positions = tuple(
            position
            for span in spans
            for position in range(span.first_word, span.end_word)
        )
        actual[doc_id, n_words, matched_positions, tuple(item_ids)] += 1
    assert actual == brute_force_contamination(rows, items)


def test_hash_collisions_cause_no_false_positives_or_negatives(monkeypatch):
    monkeypatch.setattr(
        WordSpans, "hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    ngram_index = decontamination._NgramIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 2
    )
    empty_spans = pa.array(
        [[]] * 3,
        pa.list_(pa.struct({"first_word": pa.int64(), "end_word": pa.int64()})),
    )
    matches = ngram_index.scan(make_texts(["x a b", "c d a", "b a d"]), empty_spans)
    assert matches.field("item_ids").to_pylist() == [["1"], ["2"], []]


def test_removes_contaminated_spans_or_whole_documents(spark):
    documents_df = make_documents(
        spark, [(1, "Über: WHAT is É? Then w7."), (2, "clean"), (3, None), (4, "w7")]
    )
    spans_removed_df, filtered_df = (
        decontaminate(documents_df, make_benchmark(spark, BENCHMARK_ITEMS))
        for decontaminate in (cut_contamination, drop_contaminated)
    )
    assert spans_removed_df.columns == filtered_df.columns == documents_df.columns
    assert collect_multiset(spans_removed_df, "doc_id", "text") == Counter(
        [(1, "Über: ? Then ."), (2, "clean"), (3, None), (4, "")]
    )
    assert collect_multiset(filtered_df, "doc_id", "found") == Counter(
        [(2, "found"), (3, "found")]
    )
