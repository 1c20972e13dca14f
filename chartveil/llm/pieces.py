"""Pre-tokenization: splitting texts into pieces that are encoded independently."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from chartveil.llm.arrays import lengths_to_offsets
from chartveil.llm.texts import TextBatch

# Pre-tokenization regex for the 50k vocabularies: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _DIGIT, _SPACE = range(4)

# Letters and digits added after Unicode 16.0. tiktoken treats them as symbols, so they are split the same way here.
_NEWER_CHARACTERS = (
    "[՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢꟱꭬꭭"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff"
    "\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)


def pretokenize(
    texts: TextBatch, pattern: str = SPLIT_PATTERN
) -> tuple[TextBatch, np.ndarray]:
    """Return all matches of ``pattern`` as one flat batch, along with each text's offsets into that batch."""
    if pattern == SPLIT_PATTERN:
        starts = _find_piece_starts(texts)
        return TextBatch(
            texts.data, np.append(starts, len(texts.data))
        ), np.searchsorted(starts, texts.offsets)
    matches = [
        [match[0] for match in regex.finditer(pattern, text.decode())] for text in texts
    ]
    pieces_by_text = pa.array(matches, pa.list_(pa.string()))
    return TextBatch.of(pieces_by_text.flatten()), lengths_to_offsets(
        pieces_by_text.value_lengths().to_numpy()
    )


def _find_piece_starts(texts: TextBatch) -> np.ndarray:
    """Return the byte offset of each ``SPLIT_PATTERN`` match, derived from the classes of adjacent characters."""
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_offsets = np.flatnonzero(texts.data & 0xC0 != 0x80)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[np.searchsorted(byte_offsets, texts.offsets)] = True

    classes = _character_classes()[code_points]
    is_space = classes == _SPACE
    is_start = is_text_boundary.copy()
    # Each run of one character class is a piece, except that the last whitespace character before non-whitespace is
    # split off from its run. If it is a plain space, it becomes the start of the next piece.
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & ~(
        is_last_space & (code_points[:-1] == ord(" "))
    )
    is_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(contraction)] = False, True
    return byte_offsets[is_start[:-1]]


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_chars), _SIGN, np.uint8)
    for pattern, char_class in (
        (r"\p{L}", _LETTER),
        (r"\p{N}", _DIGIT),
        (r"\s", _SPACE),
        (_NEWER_CHARACTERS, _SIGN),
    ):
        for match in regex.finditer(f"{pattern}+", all_chars):
            classes[match.start() : match.end()] = char_class
    return classes
