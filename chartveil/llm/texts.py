"""Store and tokenize a batch of texts as a single byte array, avoiding a Python object per text or word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartveil.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack,
    concat_ranges,
)

# Lookup tables marking which bytes are part of a word, for two tokenization rules: everything except ASCII
# whitespace, or ASCII letters and digits plus all non-ASCII bytes.
NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(
    byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBatch:
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from an Arrow string or binary column. Nulls become empty texts."""
        values = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if len(values) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def words(self, word_byte_table: bytes) -> WordSpans:
        """Tokenize each text into maximal runs of the bytes marked in ``word_byte_table``, lowercasing ASCII."""
        in_word = np.frombuffer(self.data.tobytes().translate(word_byte_table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordSpans(
            self.lowered().data, starts, ends, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class WordSpans:
    """Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word in ``positions``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, positions: np.ndarray) -> pa.BinaryArray:
        return self._words_and_gaps.take(2 * positions)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends - self.starts)

    def padded_hashes(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes with ``padding`` zeros around each text, and each text's offset in that array."""
        text_starts = self.offsets[:-1] + padding * np.arange(1, len(self.offsets))
        padded = np.zeros(len(self) + padding * len(self.offsets), np.uint64)
        padded[concat_ranges(text_starts, self.counts)] = self.hashes()
        return padded, text_starts

    @cached_property
    def _words_and_gaps(self) -> pa.BinaryArray:
        return pack(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight bytes starting at each position of ``data`` as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans can be of any length."""
    chunks = sliding_uint64(data)
    sums = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = long_spans[lengths_to_segment_ids(tail_counts)]
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    sums[long_spans] += np.add.reduceat(
        mix64(tail_chunks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return mix64(sums)
