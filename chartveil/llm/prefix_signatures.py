"""Shingling and prefix filtering with token-combination signatures, at least one of which any similar pair shares.

The scheme follows Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for unstructured text"
(2016). Tokens are sorted by corpus frequency and divided into classes. A rare token is a signature on its own,
while tokens of class k are only indexed in combinations of k, which are far more selective. To keep the number of
combinations linear, each class is hash-partitioned, and only tokens in the same cell (class and partition) combine.

Why there are no false negatives: consider the first token at which two sets share k tokens in a cell of class k.
Before it, each cell has at most k - 1 shared tokens, so every additional token in a cell is missing from the other
set. The threshold bounds how many tokens can be missing, and the prefix is extended until it exceeds that bound by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from chartveil.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from chartveil.llm.texts import NON_SPACE_TABLE, TextBatch

# Minimum document frequencies at which a token is indexed in pairs and in triples, respectively.
CLASS_LIMITS = (16, 1024)


def shingle_hashes(
    texts: TextBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as ``(row, 64-bit token)`` arrays, sorted by row and then token."""
    words = texts.words(NON_SPACE_TABLE)
    word_hashes, row_starts = words.padded_hashes(shingle_words - 1)
    rolling_hashes = word_hashes
    for width in range(1, shingle_words):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[width:]
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    rows = lengths_to_segment_ids(counts)
    tokens = mix64(rolling_hashes[concat_ranges(row_starts, counts)])
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        tokens[start:end].sort()
    unique_indices = run_offsets(rows, tokens)[:-1]
    return rows[unique_indices], tokens[unique_indices]


def extract_shingles(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return a text's shingles as unhashed word tuples."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


@dataclass(frozen=True)
class SignatureScheme:
    threshold: Fraction
    class_limits: Sequence[int] = CLASS_LIMITS

    def sign(
        self, rows: np.ndarray, tokens: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute ``(row, signature, reach)``, sorted by row, from ``shingle_hashes`` output and token frequencies.

        ``reach`` is an upper bound on the size of a matching set: two similar sets share a signature for which the
        reach of each is at least the size of the other. Tokens unique to one document produce no signatures, so most
        documents in a corpus have none.
        """
        sizes = np.bincount(rows)
        is_candidate = np.bincount(rows, frequencies > 1) >= self._least_overlap(sizes)
        indices = np.flatnonzero(is_candidate[rows])
        indices = indices[
            np.argsort(rows[indices] << 32 | frequencies[indices], kind="stable")
        ]

        # The partition count depends on set size, so a pair is matched at the size level of its larger set.
        levels = _floor_log2(sizes)
        max_levels = _floor_log2(
            sizes * self.threshold.denominator // self.threshold.numerator
        )
        level_results = []
        while len(indices) or not level_results:
            level_results.append(
                self._sign_at(
                    levels, sizes, rows[indices], tokens[indices], frequencies[indices]
                )
            )
            levels = levels + 1
            indices = indices[(levels <= max_levels)[rows[indices]]]
        columns = [np.concatenate(column) for column in zip(*level_results)]
        order = np.argsort(columns[0], kind="stable")
        return tuple(column[order] for column in columns)

    def _sign_at(
        self,
        levels: np.ndarray,
        sizes: np.ndarray,
        rows: np.ndarray,
        tokens: np.ndarray,
        frequencies: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Compute signatures at one size level per row. Expects complete sets, each sorted by ascending frequency."""
        num_partitions = self._parts(1 << levels)[rows]
        classes = np.where(
            num_partitions > 0,
            np.searchsorted(self.class_limits, frequencies, "right") + 1,
            1,
        )
        partition_ids = (tokens >> 1).view(np.int64) % np.maximum(num_partitions, 1)
        cells = rows << 36 | partition_ids * (len(self.class_limits) + 2) + classes
        cell_order = np.argsort(cells, kind="stable")
        rank_in_cell = concat_ranges(0, np.diff(run_offsets(cells[cell_order])))

        ends_combination = np.zeros(len(rows), bool)
        ends_combination[cell_order] = rank_in_cell >= classes[cell_order] - 1
        cumulative_counts = lengths_to_offsets(ends_combination)
        max_overlap = sizes[rows] - (
            cumulative_counts[:-1] - cumulative_counts[np.searchsorted(rows, rows)]
        )
        in_prefix = (
            ends_combination
            & (frequencies > 1)
            & (max_overlap >= self._least_overlap(sizes)[rows])
        )

        # Enumerate combinations backwards from their last token, extending each with every earlier token in the cell.
        positions = np.flatnonzero(in_prefix[cell_order])
        last_indices = cell_order[positions]
        signatures = tokens[last_indices] + levels[rows[last_indices]].astype(np.uint64)
        for combination_size in range(1, len(self.class_limits) + 1):
            is_incomplete = classes[last_indices] > combination_size
            fanout = np.where(is_incomplete, rank_in_cell[positions], 1)
            parents = lengths_to_segment_ids(fanout)
            last_indices = last_indices[parents]
            signatures = signatures[parents]
            is_incomplete = is_incomplete[parents]
            positions = positions[parents] - is_incomplete * concat_ranges(1, fanout)
            signatures = np.where(
                is_incomplete,
                mix64(signatures) + tokens[cell_order[positions]],
                signatures,
            )

        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            rows[last_indices],
            signatures,
            max_overlap[last_indices] * (numerator + denominator) // numerator
            - sizes[rows[last_indices]],
        )

    def _parts(self, min_sizes: np.ndarray) -> np.ndarray:
        """Return about one partition per standard prefix token, capped so any qualifying overlap fills some cell."""
        prefix_lengths = min_sizes - self._least_overlap(min_sizes)
        slack_per_partition = max(1, sum(range(len(self.class_limits) + 1)))
        return np.minimum(
            prefix_lengths, (self._least_overlap(min_sizes) - 1) // slack_per_partition
        )

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)


def _floor_log2(sizes: np.ndarray) -> np.ndarray:
    """Return ``floor(log2(size))`` for each size, treating 0 as 1."""
    return np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1
