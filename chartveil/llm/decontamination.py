"""Detect and remove benchmark contamination in training documents by word n-gram overlap.

The benchmark's n-grams are broadcast as a hash set. Each task hashes every n-gram of its documents, probes the set,
and verifies the few hits word by word. The documents are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_struct_array,
)
from chartveil.llm.tasks import ROW_BYTES, stage, text_bytes, text_function
from chartveil.llm.texts import ALPHANUMERIC_TABLE, TextBatch, WordSpans
from chartveil.operators.numbering import add_running_total
from chartveil.operators.skew import lookup
from chartveil.sources.tables import union_all

# Maximum benchmark text per broadcast. The broadcast index is about eight times the size of the text.
MAX_BENCHMARK_BYTES = 8 << 20

_SPANS_DDL = "array<struct<first_word: long, end_word: long, start: long, end: long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Find where each document shares ``window_words`` consecutive words with a ``benchmark`` item (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A shorter item is a single
    n-gram. Returns one row per input row: ``doc_id``, ``n_words``, the maximal ``spans`` of matched words as word and
    UTF-8 byte offsets, and the matched ``item_ids``, deduplicated and sorted as strings.

    A benchmark larger than ``max_benchmark_bytes`` is split into shards of that size, with one scan per shard.

    Null and empty texts have no words, in either table. Rows that share an ``item_id`` count as one item. An item with
    a null id produces spans but is not listed. Each document row is scanned independently and in full, whatever its id.
    """
    return _scan_documents(
        documents, benchmark, window_words, max_benchmark_bytes
    ).select("row.doc_id", "found.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return the rows of ``documents`` for which ``find_contamination`` reports no matches."""
    scanned = _scan_documents(documents, benchmark, window_words, max_benchmark_bytes)
    return scanned.where(F.size("found.spans") == 0).select("row.*")


def cut_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from ``text``, keeping all rows. Null text stays null."""
    scanned = _scan_documents(documents, benchmark, window_words, max_benchmark_bytes)
    starts = F.array_prepend("found.spans.end", F.lit(0).cast("long"))
    ends = F.array_append("found.spans.start", F.octet_length("row.text").cast("long"))
    content = F.col("row.text").cast("binary")
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    text = F.when(content.isNotNull(), F.array_join(parts, ""))
    return scanned.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _scan_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    max_benchmark_bytes: int,
) -> DataFrame:
    """Return each document as the struct ``row``, with its scan results in the struct ``found``."""
    rows = documents.select(F.struct("*").alias("row"))
    empty_spans = F.array().cast(_SPANS_DDL)

    def scan(items: DataFrame, prior_spans: Column) -> Column:
        broadcast_index = rows.sparkSession.sparkContext.broadcast(
            _NgramIndex(items.toArrow(), window_words)
        )
        return_type = f"n_words long, spans {_SPANS_DDL}, item_ids array<string>"
        scan_udf = text_function(
            rows.sparkSession,
            lambda texts, prior: broadcast_index.value.scan(texts, prior),
            return_type,
        )
        return scan_udf(F.col("row.text").cast("string"), prior_spans)

    *prior_shards, last_shard = _split_benchmark(benchmark, max_benchmark_bytes)
    if not prior_shards:
        return rows.withColumn("found", scan(last_shard, empty_spans))

    # Stage only the hits of the earlier scans, deduplicated by text. The last scan merges them with its own.
    keyed = rows.withColumns(
        {"digest": F.sha2("row.text", 256), "doc_id": F.col("row.doc_id")}
    )
    scans = (
        keyed.select("digest", scan(shard, empty_spans).alias("found"))
        for shard in prior_shards
    )
    hits = union_all(
        stage(scanned.where(F.size("found.spans") > 0).distinct()) for scanned in scans
    )
    prior_hits = hits.groupBy("digest").agg(
        *(
            F.flatten(F.collect_list(f"found.{field}")).alias(field)
            for field in ("spans", "item_ids")
        )
    )
    with_prior_hits = lookup(keyed, prior_hits, "digest", spread_by="doc_id")
    last_scan = with_prior_hits.withColumn(
        "found", scan(last_shard, F.coalesce("spans", empty_spans))
    )
    item_ids = F.sort_array(
        F.array_union("found.item_ids", F.coalesce("item_ids", F.array()))
    )
    return last_scan.select(
        "row", F.col("found").withField("item_ids", item_ids).alias("found")
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards that exceed ``max_bytes`` by at most one item."""
    items = benchmark.select(
        *(F.col(name).cast("string").alias(name) for name in ("item_id", "text"))
    )
    items = items.where("text IS NOT NULL")
    if text_bytes(items) <= max_bytes:
        return [items]
    with_offsets = add_running_total(
        items.distinct(), ["item_id", "text"], F.octet_length("text") + ROW_BYTES, "end"
    )
    shard_id = F.floor((F.col("end") - 1) / max_bytes)
    return [
        with_offsets.where(shard_id == i).drop("end")
        for i in range(math.ceil(text_bytes(with_offsets) / max_bytes))
    ]


class _NgramIndex:
    """The distinct n-grams of benchmark items, sorted by hash, with a bitmap prefilter that rejects most lookups."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = TextBatch.of(items["text"]).words(ALPHANUMERIC_TABLE)
        self.words = words.take(np.arange(len(words)))
        widths = np.minimum(words.counts, window_words)
        ngram_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts, widths = concat_ranges(words.offsets[:-1], ngram_counts), np.repeat(
            widths, ngram_counts
        )
        self.widths_in_use = set(np.unique(widths).tolist())
        hashes = np.zeros(len(starts), np.uint64)
        for width, width_hashes in _ngram_hashes(words, self.widths_in_use):
            hashes[widths == width] = width_hashes[starts[widths == width]]

        # Deduplicate n-grams by their words, so that a hash collision does not drop either one.
        codes = pc.dictionary_encode(self.words).indices.to_numpy()
        ngram_ids = widths
        for position in range(window_words):
            word_codes = codes[starts + np.minimum(position, widths - 1)]
            _, unique_idx, ngram_ids = np.unique(
                ngram_ids << 32 | word_codes, return_index=True, return_inverse=True
            )
        order = np.argsort(hashes[unique_idx])
        self.hashes, self.starts, self.widths = (
            field[unique_idx[order]] for field in (hashes, starts, widths)
        )
        self._list_items(
            items["item_id"],
            lengths_to_segment_ids(ngram_counts),
            np.argsort(order)[ngram_ids],
        )

        self.shift = 64 - min(24, len(order).bit_length() + 7)
        self.maybe = np.zeros(1 << (64 - self.shift), bool)
        self.maybe[self.hashes >> self.shift] = True

    def scan(self, texts: TextBatch, prior_spans: pa.ListArray) -> pa.StructArray:
        """Return each text's word count, its matched spans merged with ``prior_spans``, and the matched item ids."""
        words = texts.words(ALPHANUMERIC_TABLE)
        starts, ngram_ids = self._verified(words, *self._hits(words))
        rows = words.rows(starts)
        ends = starts + self.widths[ngram_ids]
        item_ids = self._items_by_row(rows, ngram_ids, len(texts))

        prior = prior_spans.flatten()
        prior_rows = lengths_to_segment_ids(prior_spans.value_lengths().to_numpy())
        rows, starts, ends = merge_spans(
            np.append(rows, prior_rows),
            np.append(
                starts, prior.field("first_word").to_numpy() + words.offsets[prior_rows]
            ),
            np.append(
                ends, prior.field("end_word").to_numpy() + words.offsets[prior_rows]
            ),
        )
        spans = to_struct_array(
            first_word=starts - words.offsets[rows],
            end_word=ends - words.offsets[rows],
            start=words.starts[starts] - texts.offsets[rows],
            end=words.ends[ends - 1] - texts.offsets[rows],
        )
        return to_struct_array(
            n_words=words.counts,
            spans=to_list_array(spans, rows, len(texts)),
            item_ids=item_ids,
        )

    def _list_items(
        self, item_ids: pa.ChunkedArray, item_rows: np.ndarray, ngram_ids: np.ndarray
    ) -> None:
        self.item_ids = item_ids.unique().drop_null().sort()
        items = pc.fill_null(pc.index_in(item_ids, self.item_ids), -1).to_numpy()[
            item_rows
        ]
        ngram_ids, self.items = _distinct_pairs(
            ngram_ids[items >= 0], items[items >= 0]
        )
        self.item_offsets = lengths_to_offsets(
            np.bincount(ngram_ids, minlength=len(self.hashes))
        )

    def _hits(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate matches as pairs of a start word index and the id of an n-gram with the same hash."""
        starts = [np.zeros(0, np.int64)]
        ngram_ids = [np.zeros(0, np.int64)]
        for _, hashes in _ngram_hashes(words, self.widths_in_use):
            candidates = np.flatnonzero(
                self.maybe[(hashes >> self.shift).view(np.int64)]
            )
            low, high = (
                np.searchsorted(self.hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            starts.append(np.repeat(candidates, high - low))
            ngram_ids.append(concat_ranges(low, high - low))
        return np.concatenate(starts), np.concatenate(ngram_ids)

    def _verified(
        self, words: WordSpans, starts: np.ndarray, ngram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the candidates that lie within a single text and match their n-gram word for word."""
        is_match = (
            starts + self.widths[ngram_ids] <= words.offsets[words.rows(starts) + 1]
        )
        for position in range(max(self.widths_in_use, default=0)):
            hits = np.flatnonzero(is_match & (self.widths[ngram_ids] > position))
            is_equal = pc.equal(
                words.take(starts[hits] + position),
                self.words.take(self.starts[ngram_ids[hits]] + position),
            )
            is_match[hits] = is_equal.to_numpy(zero_copy_only=False)
        return starts[is_match], ngram_ids[is_match]

    def _items_by_row(
        self, rows: np.ndarray, ngram_ids: np.ndarray, row_count: int
    ) -> pa.ListArray:
        rows, ngram_ids = _distinct_pairs(rows, ngram_ids)
        counts = self.item_offsets[ngram_ids + 1] - self.item_offsets[ngram_ids]
        rows, items = _distinct_pairs(
            np.repeat(rows, counts),
            self.items[concat_ranges(self.item_offsets[ngram_ids], counts)],
        )
        return to_list_array(self.item_ids.take(items), rows, row_count)


def _ngram_hashes(
    words: WordSpans, widths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the rolling hash of the n-gram starting at every word, ignoring text boundaries."""
    rolling = hashes = words.hashes()
    for width in range(1, max(widths, default=0) + 1):
        if width in widths:
            yield width, rolling
        rolling = rolling[:-1] * GOLDEN_RATIO_64 + hashes[width:]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF
