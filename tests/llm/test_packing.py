"""Tests that sequence packing preserves every token, places chunks contiguously and uses few sequences."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm.jobs import PACKING_TOKENIZER, packed_pieces
from gaugebook.llm.packing import (
    assemble_sequences,
    assign_sequences,
    chunk_documents,
    pack_lengths,
)
from gaugebook.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    load_sample_documents,
    reference_token_ids,
)
from tests.support import assert_same_rows, make_df


def expected_pieces(rows, capacity):
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            ids[start : start + capacity].tobytes(),
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(PACKING_TOKENIZER, rows, 0), strict=True
        )
        for start in range(0, len(ids), capacity)
    ]


def count_sequences(assignments, capacity) -> int:
    """Count sequences, asserting that their chunks are contiguous from offset 0 and fit within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(assignments):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(total <= capacity for total in sequence_lengths.values())
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(capacity - length)
    return len(free_space)


def test_pairs_large_items_and_uses_best_fit_for_small_items():
    bins, offsets = pack_lengths([80, 60, 55, 45, 35, 20, 5], 100)
    assert bins == [0, 1, 2, 2, 1, 0, 1]
    assert offsets == [0, 0, 0, 55, 60, 80, 95]


@settings(max_examples=400)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_uses_no_more_bins_than_best_fit_decreasing(lengths):
    lengths = sorted(lengths, reverse=True)
    bins, offsets = pack_lengths(lengths, 30)
    assert count_sequences(
        zip(bins, offsets, lengths, strict=True), 30
    ) <= best_fit_decreasing(lengths, 30)
    assert all(
        n <= 2
        for n in Counter(
            b for b, length in zip(bins, lengths, strict=True) if length > 10
        ).values()
    )


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, sample_dir):
    packed = packed_pieces(spark, sample_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_pieces(load_sample_documents(sample_dir), 2048)
    ]
    assert_same_rows([row[:5] for row in packed], expected)
    n_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed], 2048
    )
    assert n_sequences <= 1.005 * math.ceil(sum(row.length for row in packed) / 2048)


def test_edge_case_documents_reassemble_across_packing_groups(spark, as_if_large):
    chunks_df = chunk_documents(
        documents(spark, EDGE_CASE_DOCUMENTS),
        resolve_vocabulary_path(PACKING_TOKENIZER),
        0,
        capacity=64,
    )
    assigned_df = assign_sequences(chunks_df, capacity=64, pieces_per_group=500)
    rows = assigned_df.collect()
    assert_same_rows(
        [row[:5] for row in rows], expected_pieces(EDGE_CASE_DOCUMENTS, 64)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }
    assert len(sequences) == count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 64
    )
    for row in rows:
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )
        assert (row.doc_id, row.piece, row.offset, row.length) in sequences[
            row.sequence_id
        ].documents


def test_document_exactly_at_capacity_is_not_split(spark):
    docs_df = documents(spark, [(1, "a " * 7), (2, "a " * 8)])
    chunks_df = chunk_documents(
        docs_df, resolve_vocabulary_path(PACKING_TOKENIZER), 0, capacity=8
    )
    assert_same_rows(chunks_df.drop("ids"), [(1, 0, 0, 8), (2, 0, 0, 8), (2, 1, 8, 1)])


def test_duplicate_rows_are_balanced_across_groups_with_columns_preserved(spark):
    chunks_df = spark.range(900).selectExpr(
        "4L AS length", "'x' AS item", "'y' AS group", "-1 AS offset"
    )
    rows = assign_sequences(chunks_df, capacity=12, pieces_per_group=100).collect()
    assert {row[:3] for row in rows} == {(4, "x", "y")}
    assert (
        300
        <= count_sequences(
            [(row.sequence_id, row.offset, row.length) for row in rows], 12
        )
        <= 306
    )
    assert max(Counter(row.sequence_id % 9 for row in rows).values()) < 150


@pytest.mark.parametrize("length", [None, 0, 13])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        assign_sequences(
            make_df(spark, "length bigint", [(3,), (length,)]), capacity=12
        )


def test_empty_input(spark):
    assert assign_sequences(
        chunk_documents(
            documents(spark, []), resolve_vocabulary_path(PACKING_TOKENIZER), 0
        )
    ).isEmpty()
