from __future__ import annotations

import pyarrow as pa
import pytest
from chartveil.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import collect_multiset, make_documents, prose


def test_duplicate_rows_get_consistent_results_across_blocks(spark):
    text_a, text_b = prose(1, 30), prose(2, 30)
    rows = [(1, text_a), *[(2, text_a)] * 300, *[(3, text_b)] * 301, (4, text_b)]
    deduplicated_df = remove_repeated_passages(
        make_documents(spark, rows), block_bytes=5000
    ).selectExpr("doc_id", "string(kept)")
    assert collect_multiset(deduplicated_df) == {
        (1, text_a): 1,
        (2, ""): 300,
        (3, text_b): 301,
        (4, ""): 1,
    }
