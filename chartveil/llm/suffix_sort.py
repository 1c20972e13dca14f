"""Deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a lightweight suffix array construction
algorithm", 2004).

Suffixes are bucketed by their first two bytes and sorted by multikey quicksort down to a shallow depth. Suffixes
still tied at that depth tend to share a much longer prefix, so each tied group is inserted into a blind trie,
which needs only one string comparison per suffix. Groups too large for a trie stay in the quicksort until they
are small enough. Each step is vectorized across all groups, so it takes only a few NumPy calls.
"""

from __future__ import annotations

import numpy as np

from chartveil.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from chartveil.llm.texts import sliding_uint64

# Width of a quicksort key in bytes.
KEY_BYTES = 8
SHALLOW_BYTES = 16
TRIE_SUFFIXES = 24


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_BYTES,
    max_trie_size: int = TRIE_SUFFIXES,
) -> np.ndarray:
    """Return the rank of each suffix in ``starts``, comparing only the first ``depth`` bytes.

    Tied suffixes share their minimum rank, so ``argsort`` of the result is the suffix array and equal ranks mark
    its intervals with a common prefix of ``depth`` bytes. Every suffix must be at least ``depth`` bytes long,
    and ``depth`` must be at least ``KEY_BYTES``.
    """
    keys = sliding_uint64(data, ">")
    ranks, needs_deep_sort = _shallow_sort(
        keys, starts, depth, shallow_depth, max_trie_size
    )
    deep_indices = np.flatnonzero(needs_deep_sort)
    deep_indices = deep_indices[np.argsort(ranks[deep_indices])]
    ranks[deep_indices] += _BlindTries(
        data,
        keys,
        starts[deep_indices],
        np.diff(run_offsets(ranks[deep_indices])),
        depth,
    ).ranks()
    return ranks


def _shallow_sort(
    keys: np.ndarray,
    starts: np.ndarray,
    depth: int,
    shallow_depth: int,
    max_trie_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting rank of each suffix's group, and whether that group still needs to be sorted by a trie."""
    ranks = np.zeros(len(starts), np.int64)
    needs_deep_sort = np.zeros(len(starts), bool)
    # Each group uses its last member as the pivot, so shuffling the order randomizes the pivots.
    members = np.random.default_rng(0).permutation(len(starts))
    group_ids = (keys[starts[members]] >> 48).astype(np.int64)
    sizes = np.bincount(group_ids)
    offsets = lengths_to_offsets(sizes)[:-1]
    prefix_lengths = np.full(len(sizes), 2)

    while len(members):
        is_sorted = (sizes <= 1) | (prefix_lengths >= depth)
        use_trie = (
            ~is_sorted & (prefix_lengths >= shallow_depth) & (sizes <= max_trie_size)
        )
        is_active = ~(is_sorted | use_trie)
        in_active_group = is_active[group_ids]
        finished = np.flatnonzero(~in_active_group)
        remaining = np.flatnonzero(in_active_group)
        ranks[members[finished]], needs_deep_sort[members[finished]] = (
            offsets[group_ids[finished]],
            use_trie[group_ids[finished]],
        )
        members = members[remaining]
        group_ids = (np.cumsum(is_active) - 1)[group_ids[remaining]]
        offsets = offsets[is_active]
        prefix_lengths = prefix_lengths[is_active]

        key = keys[
            starts[members] + np.minimum(prefix_lengths, depth - KEY_BYTES)[group_ids]
        ].astype(np.uint64)
        pivots = np.zeros(len(offsets), np.uint64)
        pivots[group_ids] = key
        pivot = pivots[group_ids]
        group_ids = 3 * group_ids + (key >= pivot) + (key > pivot)
        sizes = np.bincount(group_ids, minlength=3 * len(offsets))
        offsets = np.column_stack(
            [offsets, offsets + sizes[::3], offsets + sizes[::3] + sizes[1::3]]
        ).ravel()
        prefix_lengths = np.column_stack(
            [prefix_lengths, prefix_lengths + KEY_BYTES, prefix_lengths]
        ).ravel()
    return ranks, needs_deep_sort


class _BlindTries:
    """One binary trie per group of consecutive suffixes, where each node stores only its branching bit position.

    Inserting suffix ``i`` creates node ``i``, with children ``links[2 * i]`` and ``links[2 * i + 1]``. Root links
    are stored after all child links. A negative link ``~i`` is the leaf for suffix ``i`` and any equal suffixes.
    """

    def __init__(
        self,
        data: np.ndarray,
        keys: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        depth: int,
    ) -> None:
        self.data = data
        self.keys = keys
        self.starts = starts
        self.depth = depth
        self.roots = 2 * len(starts) + lengths_to_segment_ids(sizes)
        self.branch_bits = np.zeros(len(starts), np.int64)
        self.links = np.concatenate(
            [np.zeros(2 * len(starts), np.int64), ~lengths_to_offsets(sizes)[:-1]]
        )
        index_in_group = concat_ranges(0, sizes)
        for i in range(1, sizes.max(initial=0)):
            self._insert(np.flatnonzero(index_in_group == i))

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group: the number of suffixes in leaves to the left of its own."""
        ranks = np.zeros(len(self.starts), np.int64)
        suffixes = np.arange(len(ranks))
        nodes = self.links[self.roots]
        while len(internal := np.flatnonzero(nodes >= 0)):
            suffixes = suffixes[internal]
            nodes = nodes[internal]
            branches = self._bits(suffixes, self.branch_bits[nodes])
            ranks[suffixes] += (
                branches
                * np.bincount(nodes[branches == 0], minlength=len(ranks))[nodes]
            )
            nodes = self.links[2 * nodes + branches]
        return ranks

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert at most one suffix per trie, using a blind search to find the leaf with the longest common prefix."""
        max_bits = 8 * self.depth
        nearest_leaves = ~self.links[
            self._descend(suffixes, np.full(len(suffixes), max_bits))
        ]
        lcp_bits = self._shared_bits(suffixes, nearest_leaves)
        suffixes = suffixes[lcp_bits < max_bits]
        lcp_bits = lcp_bits[lcp_bits < max_bits]
        link_indices = self._descend(suffixes, lcp_bits)
        branches = self._bits(suffixes, lcp_bits)
        self.branch_bits[suffixes] = lcp_bits
        self.links[2 * suffixes + branches] = ~suffixes
        self.links[2 * suffixes + 1 - branches] = self.links[link_indices]
        self.links[link_indices] = suffixes

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Find the first link on each suffix's path that points to a leaf or a node branching at or past its limit."""
        link_indices = self.roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self.links[link_indices[active]]
            can_descend = (nodes >= 0) & (self.branch_bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            link_indices[active] = 2 * nodes + self._bits(
                suffixes[active], self.branch_bits[nodes]
            )
        return link_indices

    def _bits(self, suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[suffixes] + (positions >> 3)] >> (7 - (positions & 7))
            & 1
        )

    def _shared_bits(self, suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the length in bits of each pair's longest common prefix (LCP), capped at ``depth`` bytes."""
        lcp_bits, pairs = np.full(len(suffixes), 8 * self.depth), np.arange(
            len(suffixes)
        )
        for offset in [
            *range(0, self.depth - KEY_BYTES, KEY_BYTES),
            self.depth - KEY_BYTES,
        ]:
            left, right = (
                self.keys[self.starts[side[pairs]] + offset]
                for side in (suffixes, others)
            )
            mismatch = left != right
            lcp_bits[pairs[mismatch]] = 8 * offset + _count_leading_zeros(
                (left ^ right)[mismatch]
            )
            pairs = pairs[~mismatch]
        return lcp_bits


def _count_leading_zeros(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return 64 - np.bitwise_count(values).astype(np.int64)
