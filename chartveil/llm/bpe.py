"""Byte-pair encoding by dynamic programming over prefixes (van Antwerpen and Neubeck, "So many tokens, so little
time", 2024; Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own bytes. Each
prefix of a text therefore has exactly one valid last token: the one that ends there and is compatible with the last
token of the preceding prefix. A table of these tokens gives the encoding of any prefix, supports incremental
appends, and after an edit only needs recomputing until it converges with the old table.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from chartveil.llm.arrays import lengths_to_offsets, pack
from chartveil.llm.texts import TextBatch

# Pieces up to this length are encoded in a vectorized pass. Longer pieces each use their own ``PrefixTable``.
MAX_VECTORIZED_BYTES = 96

_NO_TOKEN = -1
# Sentinel rank for a token pair that does not merge.
_NO_MERGE_RANK = 1 << 62


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is its id, and lower-ranked merges are applied first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves = {
            rank: halves
            for token, rank in ranks.items()
            if (halves := self._last_merge(token))
        }
        if any(
            half > rank and half in self.halves
            for rank, pair in self.halves.items()
            for half in pair
        ):
            raise ValueError("the ranks are not in the order of the merges")
        # Index every suffix of each token reachable by merges, with its rank if it is itself a reachable token.
        reachable = {
            token: rank
            for token, rank in ranks.items()
            if len(token) == 1 or rank in self.halves
        }
        self.endings = {
            token[start:]: _NO_TOKEN
            for token in reachable
            for start in range(1, len(token))
        } | reachable
        self.longest = max(map(len, reachable))

    @classmethod
    def from_lines(cls, lines: Iterable[str]) -> Vocabulary:
        """Parse a rank file in which each line holds a Base64-encoded token and its rank."""
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(str.split, filter(str.strip, lines))
            }
        )

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Merges are undone in reverse order. The pair is invalid if the two subtokens at the boundary would have merged
        before the step just undone. Rank ties go to the leftmost merge.
        """
        rank_limit = _NO_MERGE_RANK
        while (
            self.ranks.get(self.tokens[left] + self.tokens[right], _NO_MERGE_RANK)
            >= rank_limit
        ):
            if right in self.halves and (right >= left or left not in self.halves):
                rank_limit = right + 1
                right = self.halves[right][0]
            elif left in self.halves:
                rank_limit, left = left, self.halves[left][1]
            else:
                return True
        return False

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """Return the pair of token ids whose merge produces ``token``, or None if there is no such pair."""
        parts = [token[start : start + 1] for start in range(len(token))]
        while len(parts) > 2:
            rank, i = min(
                (self.ranks.get(parts[i] + parts[i + 1], _NO_MERGE_RANK), i)
                for i in range(len(parts) - 1)
            )
            if rank == _NO_MERGE_RANK:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None


@dataclass
class PrefixTable:
    """Incremental BPE table in which ``last[i]`` is the last token of the encoding of ``data[: i + 1]``."""

    vocabulary: Vocabulary
    data: bytes = b""
    last: list[int] = field(default_factory=list)

    def append(self, suffix: bytes) -> PrefixTable:
        self.data += suffix
        while len(self.last) < len(self.data):
            self.last.append(self._next_entry())
        return self

    def replace(self, start: int, end: int, replacement: bytes) -> PrefixTable:
        """Replace ``data[start:end]`` with ``replacement``, recomputing only the entries near the edit.

        An entry depends on at most ``vocabulary.longest`` preceding bytes and entries. Once that many consecutive
        entries after the edit are unchanged, the remaining ones can be reused.
        """
        old_entries = self.last[end:]
        edit_end = start + len(replacement)
        self.data, self.last = (
            self.data[:start] + replacement + self.data[end:],
            self.last[:start],
        )
        num_unchanged = 0
        while (
            len(self.last) < len(self.data) and num_unchanged < self.vocabulary.longest
        ):
            entry = self._next_entry()
            old_index = len(self.last) - edit_end
            num_unchanged = (
                num_unchanged + 1
                if old_index >= 0 and entry == old_entries[old_index]
                else 0
            )
            self.last.append(entry)
        self.last += old_entries[len(self.last) - edit_end :]
        return self

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids of the first ``length`` bytes, or of all the data by default."""
        ids = []
        end = len(self.data) if length is None else length
        while end:
            ids.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[ids[-1]])
        return ids[::-1]

    def _next_entry(self) -> int:
        suffixes = self.vocabulary.endings
        data = self.data
        end = len(self.last) + 1
        min_start = end - 1
        while min_start and data[min_start - 1 : end] in suffixes:
            min_start -= 1
        for start in range(min_start, end - 1):
            token = suffixes[data[start:end]]
            if token != _NO_TOKEN and (
                start == 0 or self.vocabulary.may_follow(self.last[start - 1], token)
            ):
                return token
        # Exactly one token is valid, so fall back to the single-byte token if no longer one is.
        return suffixes[data[end - 1 : end]]


class PieceEncoder:
    """Vectorized BPE encoder that fills the prefix tables of many pieces with numpy, one prefix length per step."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        ranks = vocabulary.ranks
        suffixes = vocabulary.endings
        ids = range(max(vocabulary.tokens) + 1)
        self._lengths = np.array(
            [len(vocabulary.tokens.get(rank, b"")) for rank in ids]
        )
        self._halves = np.array(
            [vocabulary.halves.get(rank, (_NO_TOKEN, _NO_TOKEN)) for rank in ids]
        ).T.copy()
        unreachable = [
            token
            for token, rank in ranks.items()
            if token and suffixes.get(token) != rank
        ]
        self._never_made = pa.array(unreachable, pa.binary())

        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = {
            ranks[left] << 32 | ranks[right]: rank
            for left, right, rank in splits
            if {left, right} <= ranks.keys()
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_MERGE_RANK])

        # Trie of reversed suffixes. Each node is keyed by its first byte and the node id of the remaining bytes.
        node_ids = {suffix: node_id for node_id, suffix in enumerate([b"", *suffixes])}
        self._trie = pd.Index(
            [node_ids[suffix[1:]] << 8 | suffix[0] for suffix in suffixes],
            dtype=np.int64,
        )
        self._trie_tokens = np.array([_NO_TOKEN, *suffixes.values()])

    def encode(self, pieces: TextBatch) -> pa.ListArray:
        """Return each piece's token ids. A piece in the vocabulary is one token, even if unreachable by merges."""
        is_unreachable = pc.is_in(
            pack(pieces.data, pieces.offsets), self._never_made
        ).to_numpy(zero_copy_only=False)
        needs_fallback = is_unreachable | (pieces.lengths > MAX_VECTORIZED_BYTES)
        starts = pieces.offsets[:-1][~needs_fallback]
        ends = pieces.offsets[1:][~needs_fallback]
        last = self._last_tokens(pieces.data, starts, ends)

        is_token_end = np.zeros(len(last), bool)
        while len(active := np.flatnonzero(ends > starts)):
            starts, ends = starts[active], ends[active]
            is_token_end[ends - 1] = True
            ends = ends - self._lengths[last[ends - 1]]
        for start, end in zip(
            pieces.offsets[:-1][needs_fallback], pieces.offsets[1:][needs_fallback]
        ):
            piece = pieces.data[start:end].tobytes()
            ranks = self._vocabulary.ranks
            ids = (
                [ranks[piece]]
                if piece in ranks
                else PrefixTable(self._vocabulary).append(piece).ids()
            )
            positions = start - 1 + np.cumsum(self._lengths[ids])
            last[positions], is_token_end[positions] = ids, True
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token_end)[pieces.offsets].astype(np.int32),
            last[is_token_end],
        )

    def _last_tokens(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the last token of the prefix ending at each byte of the pieces, computing duplicate prefixes once."""
        last = np.zeros(len(data), np.int32)
        prefix_ids = np.zeros(len(starts), np.int64)
        for length in range(1, (ends - starts).max(initial=0) + 1):
            active = np.flatnonzero(ends - starts >= length)
            starts, ends = starts[active], ends[active]
            positions = starts + length - 1
            prefix_ids, unique_prefixes = pd.factorize(
                prefix_ids[active] << 8 | data[positions]
            )
            representatives = np.zeros(len(unique_prefixes), np.int64)
            representatives[prefix_ids] = positions

            token_ends, tokens = self._tokens_ending(data, representatives, length)
            lengths = self._lengths[tokens]
            valid = lengths == length
            inner = np.flatnonzero((lengths > 1) & (lengths < length))
            valid[inner] = self._may_follow(
                last[token_ends[inner] - lengths[inner]].astype(np.int64), tokens[inner]
            )
            # Exactly one token is valid, so fall back to the single-byte token if no longer one is.
            last[representatives] = tokens[: len(representatives)]
            last[token_ends[valid]] = tokens[valid]
            last[positions] = last[representatives][prefix_ids]
        return last

    def _tokens_ending(
        self, data: np.ndarray, positions: np.ndarray, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each position with every token of up to ``max_length`` bytes that ends there, shortest tokens first."""
        nodes = np.zeros(len(positions), np.int64)
        levels = []
        while len(levels) < max_length and len(positions):
            nodes = (
                self._trie.get_indexer(nodes << 8 | data[positions - len(levels)]) + 1
            )
            matched = np.flatnonzero(nodes)
            nodes = nodes[matched]
            positions = positions[matched]
            levels.append(np.stack([positions, self._trie_tokens[nodes]]))
        positions, tokens = np.hstack(levels)
        return positions[tokens != _NO_TOKEN], tokens[tokens != _NO_TOKEN]

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized ``Vocabulary.may_follow`` that evaluates each distinct pair once."""
        pair_ids, pairs = pd.factorize(left << 32 | right)
        left = pairs >> 32
        right = pairs & 0xFFFFFFFF
        rank_limit = np.full(len(pairs), _NO_MERGE_RANK)
        allowed = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            would_merge = (
                self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]
                < rank_limit
            )
            allowed[pending[would_merge]] = False
            inner_left = self._halves[1][left]
            inner_right = self._halves[0][right]
            right_is_later = (inner_right >= 0) & ((right >= left) | (inner_left < 0))
            next_state = np.where(
                right_is_later,
                [left, inner_right, right + 1],
                [inner_left, right, left],
            )
            active = np.flatnonzero(~would_merge & (right_is_later | (inner_left >= 0)))
            pending, (left, right, rank_limit) = pending[active], next_state[:, active]
        return allowed[pair_ids]
