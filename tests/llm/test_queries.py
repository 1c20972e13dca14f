from __future__ import annotations

import hashlib
import math
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chartveil.llm import queries
from chartveil.llm.tokenization import Tokenizer
from chartveil.sources.tables import read_table
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_multiset,
    edited,
    prose,
)
from tests.llm.test_quality import junk
from tests.llm.test_tokenization import build_tiktoken_encoding


def write_corpus(
    output_dir: Path, texts: list, quality_labels: list, benchmark_texts: list
) -> str:
    def write_table(name: str, id_column: str, **columns: pa.Array) -> None:
        n_rows = len(next(iter(columns.values())))
        extra_columns = {
            col_name: pa.array([col_name] * n_rows, pa.string())
            for col_name in CONFLICTING_COLUMN_NAMES
        }
        ids = {id_column: pa.array(range(n_rows), pa.int64())}
        pq.write_table(
            pa.table(ids | columns | extra_columns), output_dir / f"{name}.parquet"
        )

    text = pa.array(texts, pa.string())
    nulls = pa.nulls(len(texts), pa.string())
    write_table(
        "documents",
        "doc_id",
        text=text,
        lang=nulls,
        source=nulls,
        n_chars=nulls.cast(pa.int64()),
    )
    write_table("pages", "page_id", url=nulls, html=text)
    write_table("labels", "doc_id", quality=pa.array(quality_labels, pa.int32()))
    write_table("benchmark", "item_id", text=pa.array(benchmark_texts, pa.string()))
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "cc by CC-BY; all rights reserved",
        prose(0, 300),
        edited(prose(0, 300), 1, 2),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        texts,
        [0, 1, None],
        [None, "", "b a", prose(0, 20)],
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [], [])


def read_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus"])
def test_token_digests_match_tiktoken(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    encoding = build_tiktoken_encoding(Tokenizer.load(spark))
    expected = Counter()
    for doc_id, text in read_texts(data_dir).items():
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected[doc_id, len(ids), *digests] += 1
    assert collect_multiset(queries.token_round_trip(spark, data_dir)) == expected


def test_quality_model_is_accurate_on_held_out_labels(spark, medium_dir):
    scored = (
        queries.quality_scores(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in scored)
    held_out = [row for row in scored if row.held_out]
    assert sum(row.predicted == row.quality for row in held_out) >= 0.95 * len(held_out)


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = [prose(seed, 120) for seed in range(60)]
    injected_texts = [
        clean_texts[0].upper().lower(),
        edited(clean_texts[1], 0, 1),
        f"{prose(500, 60)} {prose(900, 12)} {prose(501, 60)}",
    ]
    texts = [
        *clean_texts,
        *(junk(seed, 120) for seed in range(100, 120)),
        *injected_texts,
    ]
    data_dir = write_corpus(tmp_path, texts, [1] * 60 + [0] * 20, [prose(900, 30)])

    documents = read_table(spark, data_dir, "documents")
    stage_df, remaining_ids = documents, set(range(len(texts)))
    for (name, stage_fn), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(60, 80), [0], [81], [82]]
    ):
        stage_fn(spark, stage_df, data_dir).write.parquet(str(tmp_path / name))
        stage_df, remaining_ids = spark.read.parquet(
            str(tmp_path / name)
        ), remaining_ids - set(dropped_ids)
        assert collect_multiset(stage_df) == collect_multiset(
            documents.where(documents.doc_id.isin(remaining_ids))
        )

    encoding = build_tiktoken_encoding(Tokenizer.load(spark))
    assert collect_multiset(
        corpus_pipeline.run(spark, data_dir), "doc_id", "ids"
    ) == Counter(
        (doc_id, tuple(encoding.encode_ordinary(texts[doc_id])))
        for doc_id in remaining_ids
    )


@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_duplicate_rows(
    spark, odd_corpus, name, function
):
    documents = read_table(spark, odd_corpus, "documents")
    input_df = documents.union(documents).union(
        documents.withColumn("doc_id", documents.n_chars)
    )
    result = function(spark, input_df, odd_corpus)
    if name == "tokenization":
        assert collect_multiset(result, "doc_id") == collect_multiset(
            input_df, "doc_id"
        )
    else:
        assert result.columns == input_df.columns and collect_multiset(
            result
        ) <= collect_multiset(input_df)
