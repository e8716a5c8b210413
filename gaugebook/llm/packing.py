"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

``chunk_documents`` creates chunks, ``assign_sequences`` bin-packs them, and ``assemble_sequences`` concatenates them.
Token ids are stored as binary columns of little-endian uint32 values, the layout that data loaders memory-map.
"""

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugebook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    split_batches,
)
from gaugebook.llm.documents import select_id_and_text
from gaugebook.llm.tokenizing import create_shared_encoder
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.skew import repartition_by_key
from gaugebook.scratch import checkpoint_and_measure

CHUNKS_PER_GROUP = 50_000
_BATCH_BYTES = 2 * 2**20


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids``. A null or empty text yields one chunk containing only the EOS token. Each row is a separate document, even
    if its id is null or duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    encoder = create_shared_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            token_ids, offsets = encoder.get().encode(batch["text"], eos_id)
            n_chunks = -(-np.diff(offsets) // capacity)
            doc_indices = offsets_to_segment_ids(lengths_to_offsets(n_chunks))
            chunk_indices = expand_ranges(np.zeros_like(n_chunks), n_chunks)
            chunk_offsets = np.append(
                offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), chunk_offsets
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def assign_sequences(
    chunks: DataFrame, capacity: int = 2048, pieces_per_group: int = CHUNKS_PER_GROUP
) -> DataFrame:
    """Bin-pack chunks by ``length``, adding ``sequence_id`` and the chunk's ``offset`` within that sequence.

    Chunks are hash-partitioned into groups of about ``pieces_per_group``, and a task packs each group using only the
    lengths. Groups have the same length distribution, so partitioning costs about one partial sequence per group.

    Duplicate rows are assigned separately. Existing ``sequence_id`` and ``offset`` columns are overwritten, and other
    columns are preserved. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    rows = chunks.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS row", "monotonically_increasing_id() AS item"
    )
    items, metrics = checkpoint_and_measure(
        rows, n="count(*)", n_fit=f"count_if(row.length BETWEEN 1 AND {capacity:d})"
    )
    if metrics.n_fit < metrics.n:
        raise ValueError(
            f"{metrics.n - metrics.n_fit} pieces have no length between 1 and {capacity}"
        )
    n_groups = max(1, math.ceil(metrics.n / pieces_per_group))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        bins, offsets = pack_lengths(group["length"].to_pylist(), capacity)
        sequence_ids = np.array(bins) * n_groups + key[0].as_py()
        return pa.table(
            {"item": group["item"], "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths = items.selectExpr(
        "item",
        "int(row.length) AS length",
        f"pmod(xxhash64(item), {n_groups}) AS group",
    )
    assignments = (
        repartition_by_key(lengths, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "item bigint, sequence_id bigint, offset bigint")
    )
    return items.join(assignments, "item").select("row.*", "sequence_id", "offset")


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate assigned chunks into one row per sequence, with its ``length``, ``ids`` and source ``documents``."""
    chunks_expr = "sort_array(collect_list(struct(offset, length, doc_id, piece, ids)))"
    return aggregate(
        assigned_chunks, ["sequence_id"], length="sum(length)", pieces=chunks_expr
    ).selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces.ids, binary(''), (joined, more) -> concat(joined, more)) AS ids",
        "transform(pieces, p -> struct(p.doc_id, p.piece, p.offset, p.length)) AS documents",
    )


def pack_lengths(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return the bin and the offset of each item; ``lengths`` must be in descending order.

    A bin holds at most two items larger than a third of the capacity, so packing those is a matching problem. The
    remaining items are packed with best-fit decreasing, opening a new bin when none has enough space.
    """
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    n_large = sum(3 * length > capacity for length in lengths)
    free_space_index, n_bins = _FreeSpaceIndex(), 0
    for bin_items in _pair_large_items(lengths[:n_large], capacity):
        used_space = 0
        for item in bin_items:
            bins[item], offsets[item] = n_bins, used_space
            used_space += lengths[item]
        free_space_index.add(capacity - used_space, n_bins)
        n_bins += 1
    for item in range(n_large, len(lengths)):
        free_space, bin_id = free_space_index.take_tightest(lengths[item]) or (
            capacity,
            n_bins,
        )
        n_bins += bin_id == n_bins
        bins[item], offsets[item] = bin_id, capacity - free_space
        free_space_index.add(free_space - lengths[item], bin_id)
    return bins, offsets


def _pair_large_items(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Build a maximum matching by greedily pairing the longest unmatched item with the longest one that fits.

    Items are processed longest first. Shorter items are pushed onto a stack once they fit, leaving the longest on top.
    """
    left, right, candidates = 0, len(lengths) - 1, []
    while left <= right:
        while right > left and lengths[left] + lengths[right] <= capacity:
            candidates.append(right)
            right -= 1
        yield [left, candidates.pop()] if candidates else [left]
        left += 1
    candidates.reverse()
    for start in range(0, len(candidates), 2):
        yield candidates[start : start + 2]


class _FreeSpaceIndex:
    """Bins indexed by remaining capacity for best-fit lookups."""

    def __init__(self):
        self._sizes: list[int] = []
        self._bins: dict[int, list[int]] = {}

    def add(self, free_space: int, bin_id: int) -> None:
        if free_space not in self._bins:
            bisect.insort(self._sizes, free_space)
        self._bins.setdefault(free_space, []).append(bin_id)

    def take_tightest(self, required_space: int) -> tuple[int, int] | None:
        """Remove the best-fit bin and return its free space and id, or None if no bin has enough space."""
        index = bisect.bisect_left(self._sizes, required_space)
        if index == len(self._sizes):
            return None
        free_space = self._sizes[index]
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            del self._bins[free_space], self._sizes[index]
        return free_space, bin_id
