"""A counting quotient filter: a compact multiset of fingerprints that supports lossless merging.

A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored. Remainders with the
same quotient form a sorted *run*, shifted right as needed to follow earlier runs. Bit vectors mark occupied quotients
and run ends, so the n-th occupied quotient maps to the n-th run. Only counts greater than one use extra counter
slots, which follow the remainder.
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from gaugebook.llm.arrays import (
    changes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)

_MAX_LOAD_FACTOR = 0.9
_HEADER_FORMAT = "<BBQ"


@dataclass(frozen=True)
class QuotientFilter:
    """Stores fingerprints and their counts. ``bits`` is the fingerprint width, at most 63."""

    bits: int
    remainder_bits: int
    occupied: np.ndarray
    ends_run: np.ndarray
    is_counter: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> Self:
        """Build a filter sized to fit the fingerprints, which must be distinct and in ascending order."""
        min_slots = (
            len(fingerprints) + np.count_nonzero(counts > 1)
        ) / _MAX_LOAD_FACTOR
        remainder_bits = max(1, bits - int(min_slots).bit_length())
        quotients = fingerprints >> remainder_bits
        mask = 2**remainder_bits - 1
        n_digits = -(-np.frexp(counts - 1)[1].astype(np.int64) // remainder_bits)
        packed_offsets = lengths_to_offsets(1 + n_digits)[:-1]
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)

        n_slots = int((positions + n_digits).max(initial=-1)) + 1
        slots = np.zeros(n_slots, np.int64)
        slots[positions] = fingerprints & mask
        counter_slots = expand_ranges(positions + 1, n_digits)
        entry_ids = offsets_to_segment_ids(lengths_to_offsets(n_digits))
        slots[counter_slots] = (counts[entry_ids] - 1) >> (
            counter_slots - positions[entry_ids] - 1
        ) * remainder_bits & mask
        run_ends = (positions + n_digits)[np.roll(changes(quotients), -1)]
        occupied = _bit_vector(quotients, 2 ** (bits - remainder_bits))
        ends_run = _bit_vector(run_ends, n_slots)
        is_counter = _bit_vector(counter_slots, n_slots)
        return cls(bits, remainder_bits, occupied, ends_run, is_counter, slots)

    @classmethod
    def merge(cls, filters: Iterable[Self]) -> Self:
        """Merge filters by summing their counts. The filters must have the same ``bits`` but may differ in size.

        Each filter's fingerprints are already sorted, so the stable sort only has to merge them. As the result grows,
        bits move from the remainder to the quotient, so no information is lost.
        """
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.items() for qf in filters), strict=True)
        )
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(changes(fingerprints[order]))
        return cls.of(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
            filters[0].bits,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        run_stops = np.flatnonzero(self.ends_run) + 1
        run_starts = np.maximum(quotients, np.append(0, run_stops)[:-1])
        used_slots = expand_ranges(run_starts, run_stops - run_starts)
        is_counter = self.is_counter[used_slots]
        positions = used_slots[~is_counter]
        counter_slots = used_slots[is_counter]
        entry_ids = np.searchsorted(positions, counter_slots) - 1
        counts = np.ones(len(positions), np.int64)
        np.add.at(
            counts,
            entry_ids,
            self.slots[counter_slots]
            << (counter_slots - positions[entry_ids] - 1) * self.remainder_bits,
        )
        quotients = np.repeat(quotients, run_stops - run_starts)[~is_counter]
        return quotients << self.remainder_bits | self.slots[positions], counts

    def to_bytes(self) -> bytes:
        """Serialize as a header, the slots (truncated to the bytes a remainder needs) and the three bit vectors."""
        slots = (
            self.slots.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : -(-self.remainder_bits // 8)]
        )
        flags = np.packbits(
            np.concatenate([self.ends_run, self.is_counter, self.occupied])
        )
        return (
            struct.pack(_HEADER_FORMAT, self.bits, self.remainder_bits, len(self.slots))
            + slots.tobytes()
            + flags.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter written by ``to_bytes``."""
        bits, remainder_bits, n_slots = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        width = -(-remainder_bits // 8)
        slots = np.zeros((n_slots, 8), np.uint8)
        slots[:, :width] = body[: n_slots * width].reshape(n_slots, width)
        flags = np.unpackbits(
            body[n_slots * width :], count=2 * n_slots + 2 ** (bits - remainder_bits)
        ).view(bool)
        ends_run = flags[:n_slots]
        is_counter = flags[n_slots : 2 * n_slots]
        occupied = flags[2 * n_slots :]
        return cls(
            bits,
            remainder_bits,
            occupied,
            ends_run,
            is_counter,
            slots.view("<i8").ravel(),
        )


def _bit_vector(set_indices: np.ndarray, length: int) -> np.ndarray:
    bits = np.zeros(length, bool)
    bits[set_indices] = True
    return bits
