"""A counting quotient filter (Pandey, Bender, Johnson and Patro, "A general-purpose counting filter", 2017).

A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored. Remainders with the
same quotient form a sorted run at or after the home slot, and a remainder seen more than once is followed by counter
slots. Because slots are ordered by full fingerprint, filters of any size can be merged losslessly.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from chartveil.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
)

MAX_LOAD_FACTOR = 0.95
# Header fields: fingerprint bits, quotient bits and number of slots.
_HEADER = struct.Struct("<BBQ")


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of ``bits``-bit fingerprints. The i-th set bits of ``occupied`` and ``run_ends`` mark the same run."""

    bits: int
    quotient_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    is_counter: np.ndarray
    slots: np.ndarray

    @classmethod
    def from_counts(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        """Build the smallest filter that holds the given sorted, distinct fingerprints and their counts."""
        min_slots = len(counts) + np.count_nonzero(counts > 1)
        quotient_bits = min(
            bits - 1, math.ceil(math.log2(max(min_slots, 1) / MAX_LOAD_FACTOR))
        )
        remainder_bits = bits - quotient_bits
        remainder_mask = np.uint64((1 << remainder_bits) - 1)

        quotients = (fingerprints >> remainder_bits).astype(np.int64)
        counter_lengths = -(-np.frexp(counts - 1)[1] // remainder_bits)
        packed_offsets = lengths_to_offsets(counter_lengths + 1)[:-1]
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
        num_slots = max(
            1 << quotient_bits, (positions + counter_lengths + 1).max(initial=0)
        )

        slots = np.zeros(num_slots, np.uint64)
        is_counter = np.zeros(num_slots, bool)
        run_ends = np.zeros(num_slots, bool)
        slots[positions] = fingerprints & remainder_mask
        counter_positions = concat_ranges(positions + 1, counter_lengths)
        shifts = concat_ranges(0, counter_lengths) * remainder_bits
        slots[counter_positions] = (
            np.repeat(counts - 1, counter_lengths) >> shifts
        ).astype(np.uint64) & remainder_mask
        is_counter[counter_positions] = True
        run_ends[(positions + counter_lengths)[run_offsets(quotients)[1:] - 1]] = True
        occupied = np.bincount(quotients, minlength=1 << quotient_bits) > 0
        return cls(bits, quotient_bits, occupied, run_ends, is_counter, slots)

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters, summing their counts. Remainder bits move into the quotient as the filter grows."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.counts() for qf in filters))
        )
        # Each input is already sorted, so a stable sort only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        run_starts = run_offsets(fingerprints[order])[:-1]
        return cls.from_counts(
            fingerprints[order[run_starts]],
            np.add.reduceat(counts[order], run_starts),
            filters[0].bits,
        )

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct fingerprints and their counts."""
        remainder_bits = self.bits - self.quotient_bits
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        run_lengths = np.minimum(ends - quotients, np.diff(ends, prepend=0))
        used_slots = concat_ranges(ends - run_lengths, run_lengths)
        entry_starts = np.flatnonzero(~self.is_counter[used_slots])
        home_slots = np.repeat(quotients, run_lengths)[entry_starts].astype(np.uint64)
        fingerprints = (
            home_slots << remainder_bits | self.slots[used_slots[entry_starts]]
        )

        counter_lengths = np.diff(entry_starts, append=len(used_slots)) - 1
        counts = np.ones(len(entry_starts), np.int64)
        shifted_digits = (
            self.slots[self.is_counter].astype(np.int64)
            << concat_ranges(0, counter_lengths) * remainder_bits
        )
        np.add.at(counts, lengths_to_segment_ids(counter_lengths), shifted_digits)
        return fingerprints, counts

    def to_bytes(self) -> bytes:
        """Serialize the filter using three metadata bits and one remainder per slot."""
        slot_bits = np.unpackbits(self.slots.astype(">u8").view(np.uint8)).reshape(
            -1, 64
        )
        remainders = slot_bits[:, self.quotient_bits - self.bits :].ravel()
        body = np.packbits(
            np.concatenate([self.occupied, self.run_ends, self.is_counter, remainders])
        )
        return (
            _HEADER.pack(self.bits, self.quotient_bits, len(self.slots))
            + body.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        bits, quotient_bits, num_slots = _HEADER.unpack_from(data)
        body = np.unpackbits(np.frombuffer(data, np.uint8, offset=_HEADER.size)).view(
            bool
        )
        section_ends = np.cumsum(
            [
                1 << quotient_bits,
                num_slots,
                num_slots,
                num_slots * (bits - quotient_bits),
            ]
        )
        occupied, run_ends, is_counter, remainders, _ = np.split(body, section_ends)
        slot_bits = np.zeros((num_slots, 64), bool)
        slot_bits[:, quotient_bits - bits :] = remainders.reshape(num_slots, -1)
        slots = np.packbits(slot_bits).view(">u8").astype(np.uint64)
        return cls(bits, quotient_bits, occupied, run_ends, is_counter, slots)
