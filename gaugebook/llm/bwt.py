"""Find repeated windows in a set of byte strings by merging the Burrows-Wheeler transforms (BWTs) of small shards.

Suffixes are sorted only within a shard. The shard BWTs are merged by refining an *interleave*, which records the
source shard of each row in the merged BWT (Holt and McMillan, 2014). Rows that are still tied after a pass form
blocks, and the pass that separates two adjacent rows gives their longest common prefix (LCP) length (Egidi and
Manzini, 2017). Here each pass doubles the prefix length instead of adding one byte, so 200-byte windows take seven
passes.
"""

from typing import NamedTuple

import numpy as np

from gaugebook.llm.arrays import (
    changes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_size,
)

SHARD_SYMBOLS = 2**16
_TERMINATOR = 0


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each sorted suffix. A symbol is a byte plus 1, or the terminator 0."""

    last_column: np.ndarray
    suffix_array: np.ndarray


class MergedTransform(NamedTuple):
    """For each row of the merged BWT, its row index in the concatenated shards and its common prefix length.

    ``common_prefix`` is the greatest refinement depth at which the row still matched the previous row.
    """

    interleave: np.ndarray
    common_prefix: np.ndarray


def mark_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, length: int
) -> np.ndarray:
    """Mark the start of each ``length``-byte window that occurs at least twice; string i counts ``copies[i]`` times."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], _TERMINATOR)
    symbol_offsets = offsets + np.arange(len(offsets))
    shards = [
        slice(symbol_offsets[rows.start], symbol_offsets[rows.stop])
        for rows in slice_by_size(np.diff(symbol_offsets), SHARD_SYMBOLS)
    ]
    transforms = [transform(symbols[shard]) for shard in shards]
    merged = merge_transforms([bwt.last_column for bwt in transforms], length)

    suffixes = [
        shard.start + bwt.suffix_array
        for shard, bwt in zip(shards, transforms, strict=True)
    ]
    suffix_array = np.concatenate(suffixes)[merged.interleave]
    string_ids = offsets_to_segment_ids(symbol_offsets)
    interval_starts = np.flatnonzero(merged.common_prefix < length)
    occurrences = np.add.reduceat(copies[string_ids[suffix_array]], interval_starts)
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = np.repeat(
        occurrences > 1, np.diff(interval_starts, append=len(symbols))
    )
    is_repeated &= (
        np.arange(length, length + len(symbols)) < symbol_offsets[1:][string_ids]
    )
    return is_repeated[symbols != _TERMINATOR]


def transform(symbols: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of strings that each end in a terminator. Terminators sort in input order.

    Suffixes are ranked by increasingly long prefixes. Each sort key packs as many ranks as fit, plus the position.
    """
    n = len(symbols)
    is_terminator = symbols == _TERMINATOR
    position_bits = (n - 1).bit_length()
    positions = np.arange(n, dtype=np.uint64)
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator) - 1, symbols + is_terminator.sum() - 1
    ).astype(np.uint64)
    depth = 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for shift in range(depth, ranks_per_key * depth, depth):
            keys <<= np.uint64(rank_bits)
            keys[: max(0, n - shift)] |= ranks[shift:]
        keys = np.sort(keys << np.uint64(position_bits) | positions)
        suffix_array = (keys & np.uint64(2**position_bits - 1)).view(np.int64)
        is_new_rank = changes(keys >> np.uint64(position_bits))
        if is_new_rank.all():
            return BurrowsWheelerTransform(symbols[suffix_array - 1], suffix_array)
        ranks[suffix_array] = np.cumsum(is_new_rank) - 1
        depth *= ranks_per_key


def merge_transforms(last_columns: list[np.ndarray], depth: int) -> MergedTransform:
    """Interleave BWTs so that their rows are sorted by their first ``depth`` symbols.

    A row's 2d-symbol prefix is its d-symbol prefix followed by that of the row starting d symbols later. Rows within
    a shard are already sorted by any such key, so each pass only merges one sorted run per shard.
    """
    shard_offsets = lengths_to_offsets([len(column) for column in last_columns])
    # Sorting a last column gives psi, the inverse LF mapping, which maps each row to the row starting one symbol later.
    psi = np.concatenate(
        [
            shard_offsets[i] + np.argsort(column, kind="stable")
            for i, column in enumerate(last_columns)
        ]
    )
    first_column = np.concatenate(last_columns)[psi].astype(np.int32)
    terminator_rows = np.flatnonzero(first_column == _TERMINATOR)
    psi[terminator_rows] = terminator_rows
    first_column += len(terminator_rows)
    first_column[terminator_rows] = np.arange(len(terminator_rows))

    block_ids = np.empty(len(psi), np.int32)
    common_prefix = np.zeros(len(psi), np.int32)

    def refine_blocks(keys: np.ndarray, depth_increment: int) -> np.ndarray:
        interleave = np.argsort(keys, kind="stable")
        is_block_start = changes(keys.take(interleave))
        block_ids[interleave] = np.cumsum(is_block_start, dtype=np.int32)
        np.add(
            common_prefix,
            ~is_block_start * np.int32(depth_increment),
            out=common_prefix,
        )
        return interleave

    interleave, jump_pointers, current_depth = refine_blocks(first_column, 1), psi, 1
    for depth_bit in map(int, f"{depth:b}"[1:]):
        keys = block_ids * np.int64(len(block_ids) + 1) + block_ids.take(jump_pointers)
        jump_pointers = jump_pointers.take(jump_pointers)
        if depth_bit:
            keys = keys * (len(terminator_rows) + 257) + first_column.take(
                jump_pointers
            )
            jump_pointers = psi.take(jump_pointers)
        interleave = refine_blocks(keys, current_depth + depth_bit)
        current_depth += current_depth + depth_bit
    return MergedTransform(interleave, common_prefix)
