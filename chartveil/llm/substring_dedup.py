"""Exact substring deduplication across documents, using partitioned suffix arrays.

A window is the first ``min_bytes`` of a suffix. Identical windows must land in the same suffix array, but
shuffling every window would move fifty times the corpus size. Instead:

1. Each window gets an anchor: the minimum hash of its shorter substrings (a minimizer). Identical windows have
   the same anchor, and adjacent windows usually do too. Anchors are counted across the corpus.
2. Each run of windows whose anchor occurs more than once is shuffled to that anchor's bucket as one text segment.
   Segments are deduplicated within a block first. To avoid skew, the windows of a hot anchor are distributed
   across all buckets by their own hashes.
3. Each bucket sorts its suffixes (``suffix_sort``), finds the smallest document ID in every interval of identical
   windows, and reports back to each block which of its windows are duplicates.
4. Each block removes those windows from its documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from chartveil.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack,
    concat_ranges,
    to_struct_array,
)
from chartveil.llm.blocks import (
    ADDRESS_DDL,
    ANSWERS_DDL,
    BLOCK_BYTES,
    Block,
    Blocks,
    bucket_of,
    dealt,
    entry_offsets,
    parcels,
    reply,
    unpack,
)
from chartveil.llm.suffix_sort import KEY_BYTES, rank_suffixes
from chartveil.llm.texts import TextBatch, sliding_uint64, span_hashes

RESULT_DDL = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_SEGMENTS_DDL = f"{ADDRESS_DDL}, data binary, windows binary, ids binary"

SEGMENT_WINDOWS = 32
# An anchor is hot when its corpus-wide count exceeds the mean block size in bytes divided by this value.
HOT_ANCHOR_SPACING = 512
# Compute anchors in chunks of this many windows so the working set fits in the CPU cache.
_STRIDE = 1 << 15
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs in a document with a smaller ID.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as UTF-8 byte offsets,
    and the ``kept`` bytes, which are binary because a span boundary may split a multi-byte character. Substrings
    are compared bytewise, never span documents, and are matched against the original input, before any removal.

    Null text is treated as empty, and a null ID as the largest ID. Duplicates within a document, or between rows
    with the same ID, are kept. Each text is processed in a single task, regardless of its length.
    """
    if min_bytes < KEY_BYTES:
        raise ValueError(f"min_bytes must be at least {KEY_BYTES}")
    blocks = Blocks(documents, block_bytes)
    build_plan = partial(
        _BlockPlan,
        window=min_bytes,
        hot_count=max(8, blocks.mean_bytes // HOT_ANCHOR_SPACING),
    )

    anchor_counts = blocks.tally(lambda texts: _find_anchor_runs(texts, min_bytes)[2])
    segments_df = blocks.map(
        lambda block: build_plan(block).questions(),
        _SEGMENTS_DDL,
        anchors=anchor_counts,
    )
    flags_df = dealt(segments_df, "bucket", blocks.count).applyInArrow(
        _make_duplicate_marker(min_bytes), ANSWERS_DDL
    )
    return blocks.map(
        lambda block: build_plan(block).cut(),
        RESULT_DDL,
        anchors=anchor_counts,
        verdicts=flags_df,
    )


@dataclass(frozen=True)
class _Segments:
    """Runs of consecutive windows in ``data``, each with a document ID and a routing hash that selects its bucket."""

    data: np.ndarray
    window: int
    starts: np.ndarray
    windows: np.ndarray
    ids: np.ndarray
    routes: np.ndarray

    def take(self, index: np.ndarray) -> _Segments:
        fields = self.starts, self.windows, self.ids, self.routes
        return _Segments(self.data, self.window, *(field[index] for field in fields))

    def split(self, max_windows: np.ndarray) -> _Segments:
        """Split each segment into chunks of at most ``max_windows`` windows, preserving order."""
        chunk_counts = -(-self.windows // max_windows)
        chunks = self.take(lengths_to_segment_ids(chunk_counts))
        max_windows = np.repeat(max_windows, chunk_counts)
        offsets = concat_ranges(0, chunk_counts) * max_windows
        return replace(
            chunks,
            starts=chunks.starts + offsets,
            windows=np.minimum(chunks.windows - offsets, max_windows),
        )

    def texts(self) -> TextBatch:
        width = self.window + SEGMENT_WINDOWS
        lengths = self.windows + self.window - 1
        rows = sliding_window_view(np.pad(self.data, (0, width)), width)[self.starts]
        return TextBatch(
            rows[np.tri(width, k=-1, dtype=bool)[lengths]], lengths_to_offsets(lengths)
        )


class _DistinctSegments:
    """Segments deduplicated by content and sorted by routing hash, each with its smallest document ID."""

    def __init__(self, segments: _Segments) -> None:
        texts = segments.texts()
        encoded = pc.dictionary_encode(pack(texts.data, texts.offsets))
        codes = encoded.indices.to_numpy()
        representatives = np.zeros(len(encoded.dictionary), np.int64)
        representatives[codes] = np.arange(len(codes))
        order = np.argsort(segments.routes[representatives], kind="stable")
        self._copies = segments
        self._which = np.argsort(order)[codes]
        self.segments = replace(
            segments.take(representatives[order]),
            ids=_min_by_group(segments.ids, self._which, len(order)),
        )

    def verdicts_for_copies(self, is_duplicate: np.ndarray) -> np.ndarray:
        """Expand per-window duplicate flags from the distinct segments to all of the original segments."""
        window_offsets = lengths_to_offsets(self.segments.windows)[self._which]
        is_later_copy = self._copies.ids > self.segments.ids[self._which]
        return is_duplicate[
            concat_ranges(window_offsets, self._copies.windows)
        ] | np.repeat(is_later_copy, self._copies.windows)


class _BlockPlan:
    """A block's candidate duplicate windows and their routing to buckets.

    The plan is built twice: once to emit the lookup requests and once to remove the duplicates.
    """

    def __init__(self, block: Block, window: int, hot_count: int) -> None:
        self.block = block
        self.window = window
        data = block.texts.data
        starts, window_counts, anchors = _find_anchor_runs(block.texts, window)
        anchor_counts = block.totals("anchors", anchors)
        doc_ids = pc.fill_null(block.rows["doc_id"], _MAX_DOC_ID).to_numpy()[
            self._rows_at(starts)
        ]
        runs = _Segments(data, window, starts, window_counts, doc_ids, anchors).take(
            anchor_counts > 1
        )

        self.candidates = runs.split(np.full(len(runs.starts), SEGMENT_WINDOWS))
        self.by_anchor = _DistinctSegments(self.candidates)
        hot_anchors = anchors[anchor_counts > hot_count]
        segments = self.by_anchor.segments
        chunks = segments.split(
            np.where(_is_in(segments.routes, hot_anchors), 1, SEGMENT_WINDOWS)
        )
        hot_indices = np.flatnonzero(_is_in(chunks.routes, hot_anchors))
        chunks.routes[hot_indices] = span_hashes(
            data, chunks.starts[hot_indices], np.full(len(hot_indices), window)
        )
        self.sent = _DistinctSegments(chunks)

    def questions(self) -> pa.Table:
        segments = self.sent.segments
        buckets = bucket_of(segments.routes, self.block.bucket_count)
        window_counts = segments.windows.astype(np.uint8)
        return parcels(
            self.block.number,
            buckets,
            data=segments.texts(),
            windows=window_counts,
            ids=segments.ids,
        )

    def cut(self) -> pa.Table:
        texts = self.block.texts
        flags = self.block.answers("verdicts", bool)
        is_duplicate = self.by_anchor.verdicts_for_copies(
            self.sent.verdicts_for_copies(flags)
        )
        starts = concat_ranges(self.candidates.starts, self.candidates.windows)[
            is_duplicate
        ]
        rows, starts, ends = merge_spans(
            self._rows_at(starts), starts, starts + self.window
        )

        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        kept_lengths = texts.lengths - np.bincount(
            rows, ends - starts, len(texts)
        ).astype(np.int64)
        spans = to_struct_array(
            start=starts - texts.offsets[rows], end=ends - texts.offsets[rows]
        )
        return pa.table(
            {
                "doc_id": self.block.rows["doc_id"],
                "n_bytes": texts.lengths,
                "removed": to_list_array(spans, rows, len(texts)),
                "kept": pack(texts.data[keep_mask], lengths_to_offsets(kept_lengths)),
            }
        )

    def _rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.block.texts.offsets, positions, "right") - 1


def _make_duplicate_marker(window: int) -> Callable[[pa.Table], pa.Table]:
    """Return a per-bucket function that flags each window that also occurs in a document with a smaller ID."""

    def mark_duplicates(requests: pa.Table) -> pa.Table:
        data = unpack(requests["data"], np.uint8)
        doc_ids = unpack(requests["ids"], np.int64)
        window_counts = unpack(requests["windows"], np.uint8).astype(np.int64)
        starts = lengths_to_offsets(window_counts + window - 1)[:-1]
        distinct = _DistinctSegments(
            _Segments(
                data,
                window,
                starts,
                window_counts,
                doc_ids,
                np.zeros(len(doc_ids), np.uint64),
            )
        )

        segments = distinct.segments
        ranks = rank_suffixes(
            data, concat_ranges(segments.starts, segments.windows), window
        )
        window_doc_ids = np.repeat(segments.ids, segments.windows)
        is_duplicate = distinct.verdicts_for_copies(
            window_doc_ids > _min_by_group(window_doc_ids, ranks, len(ranks))[ranks]
        )
        return reply(
            requests,
            is_duplicate,
            lengths_to_offsets(window_counts)[
                entry_offsets(requests["windows"], np.uint8)
            ],
        )

    return mark_duplicates


def _find_anchor_runs(
    texts: TextBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each run of consecutive same-anchor windows within a text."""
    total_windows = max(len(texts.data) - window + 1, 0)
    anchors = np.empty(total_windows, np.uint64)
    for start in range(0, total_windows, _STRIDE):
        anchors[start : start + _STRIDE] = _minimizers(
            texts.data[start : start + _STRIDE + window - 1], window
        )
    is_run_start = np.ones(total_windows, bool)
    is_run_start[1:] = anchors[1:] != anchors[:-1]
    is_run_start[texts.offsets[texts.offsets < total_windows]] = True

    starts = np.flatnonzero(is_run_start)
    text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
    window_counts = np.minimum(
        np.diff(starts, append=total_windows), text_ends - window + 1 - starts
    )
    starts = starts[window_counts > 0]
    window_counts = window_counts[window_counts > 0]
    return starts, window_counts, mix64(anchors[starts])


def _minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimizer: the minimum hash of its k-grams, where k is about half the window length."""
    kgram_length = 8 * max(1, window // 16)
    kgram_count = len(data) - kgram_length + 1
    hashes = mix64(sliding_uint64(data).copy())
    min_hashes = hashes[:kgram_count]
    for offset in range(8, kgram_length, 8):
        min_hashes = (
            min_hashes * GOLDEN_RATIO_64 + hashes[offset : offset + kgram_count]
        )
    covered = 1
    kgrams_per_window = window - kgram_length + 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _min_by_group(
    values: np.ndarray, groups: np.ndarray, group_count: int
) -> np.ndarray:
    group_mins = np.full(group_count, _MAX_DOC_ID)
    np.minimum.at(group_mins, groups, values)
    return group_mins


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
