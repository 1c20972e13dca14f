"""Exact deduplication: counting quotient filters select candidates, and a byte comparison confirms them.

Each partition counts its text fingerprints in quotient filters, one per fingerprint range. The filters for each
range are merged, and only texts whose fingerprint occurs more than once are compared. Even a text with a billion
duplicates takes one counter in each partition's filter, and is aggregated within each task first.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.llm.arrays import run_offsets, to_struct_array
from chartveil.llm.quotient_filter import QuotientFilter
from chartveil.llm.tasks import (
    even_slices,
    id_and_text,
    keep_documents,
    stage,
    supply_package,
    text_function,
)
from chartveil.llm.texts import TextBatch
from chartveil.operators.skew import lookup, parallelism

# Approximate bounds on fingerprints per filter. A small corpus uses smaller filters to keep the merge parallel.
MAX_FILTER_KEYS = 1 << 20
MIN_FILTER_KEYS = 1 << 10


def find_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after lowercasing A-Z, keeping the largest ``doc_id`` in each group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the
    digest of the lowercased text. Lowering ``fingerprint_bits`` gives smaller filters and more comparisons, but
    does not change the result.

    Null text is treated as empty, and empty texts form a group like any other. Duplicate rows are all counted and get
    the same result. A row with a null id is kept only if every id in its group is null. Texts are compared in full.
    """
    if not 2 <= fingerprint_bits <= 64:
        raise ValueError("a fingerprint has 2 to 64 bits")
    rows = id_and_text(documents)
    duplicate_fingerprints = stage(_find_duplicate_fingerprints(rows, fingerprint_bits))

    def hash_texts(texts: TextBatch) -> pa.Array:
        lowered = texts.lowered()
        digests = pa.array(
            [hashlib.sha256(text).hexdigest() for text in lowered], pa.string()
        )
        return to_struct_array(
            fingerprint=_fingerprints(lowered, fingerprint_bits).view(np.int64),
            text_sha256=digests,
        )

    hash_udf = text_function(
        rows.sparkSession, hash_texts, "fingerprint long, text_sha256 string"
    )
    hashed = rows.withColumn("hashes", hash_udf("text")).select(
        "doc_id", "text", "hashes.*"
    )
    lowered = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    ).cast("binary")
    staged = stage(
        lookup(
            hashed, duplicate_fingerprints, "fingerprint", spread_by="doc_id"
        ).select(
            "doc_id",
            "text_sha256",
            F.when(F.col("count") > 1, lowered).alias("content"),
        )
    )

    candidates = staged.where("content IS NOT NULL")
    groups = candidates.groupBy("content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = staged.where("content IS NULL").selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )
    with_groups = lookup(candidates, groups, "content", spread_by="doc_id").unionByName(
        singletons
    )
    return with_groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate ``documents`` by text using ``find_exact_duplicates``. Rows with a null id are always kept."""
    return keep_documents(documents, find_exact_duplicates(documents))


def _find_duplicate_fingerprints(rows: DataFrame, bits: int) -> DataFrame:
    """Return each ``fingerprint`` that occurs in more than one row, with its ``count``."""
    supply_package(rows.sparkSession)
    row_count = rows.count()
    target_ranges = max(
        1,
        row_count / MAX_FILTER_KEYS,
        min(parallelism(rows.sparkSession), row_count / MIN_FILTER_KEYS),
    )
    stored_bits = max(2, bits - math.ceil(math.log2(target_ranges)))

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            slices = even_slices(pc.binary_length(batch["text"]))
            buffer += [
                _fingerprints(TextBatch.of(batch["text"][row_slice]).lowered(), bits)
                for row_slice in slices
            ]
            if sum(map(len, buffer)) >= MAX_FILTER_KEYS:
                yield _build_range_filters(np.concatenate(buffer), stored_bits)
                buffer.clear()
        if buffer:
            yield _build_range_filters(np.concatenate(buffer), stored_bits)

    def merge_filters(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged: list[QuotientFilter] = []
        for batch in batches:
            merged = [
                QuotientFilter.merge(
                    [
                        *merged,
                        *map(QuotientFilter.from_bytes, batch["filter"].to_pylist()),
                    ]
                )
            ]
        low_bits, counts = merged[0].counts()
        fingerprints = low_bits.view(np.int64) | key[0].as_py()
        yield pa.record_batch(
            {"fingerprint": fingerprints[counts > 1], "count": counts[counts > 1]}
        )

    filters = rows.select("text").mapInArrow(
        build_filters, "high_bits long, filter binary"
    )
    return filters.groupBy("high_bits").applyInArrow(
        merge_filters, "fingerprint long, count long"
    )


def _build_range_filters(fingerprints: np.ndarray, stored_bits: int) -> pa.RecordBatch:
    """Partition fingerprints by their high bits and build a filter of the low ``stored_bits`` for each range."""
    distinct, counts = np.unique(fingerprints, return_counts=True)
    low_bits = distinct & np.uint64((1 << stored_bits) - 1)
    high_bits = (distinct ^ low_bits).view(np.int64)
    offsets = run_offsets(high_bits)
    filters = [
        QuotientFilter.from_counts(
            low_bits[start:end], counts[start:end], stored_bits
        ).to_bytes()
        for start, end in pairwise(offsets)
    ]
    return pa.record_batch(
        {"high_bits": high_bits[offsets[:-1]], "filter": pa.array(filters, pa.binary())}
    )


def _fingerprints(texts: TextBatch, bits: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts)) >> (
        64 - bits
    )
