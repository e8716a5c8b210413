"""Tests that token files round-trip losslessly, preserve order and detect corruption."""

import hashlib
import tracemalloc
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from gaugebook.llm.jobs import FILE_TOKENIZER, token_file_index
from gaugebook.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from gaugebook.llm.token_files import read_token_files, write_token_files
from gaugebook.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    load_sample_documents,
    reference_token_ids,
)
from tests.support import assert_same_rows


def bits_per_id(ids) -> float:
    ids = np.asarray(ids, np.uint32)
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / max(1, len(ids))


@settings(max_examples=60)
@given(st.lists(st.integers(0, 5) | st.integers(0, 3000), max_size=600))
def test_arbitrary_ids_round_trip(ids):
    bits_per_id(ids)


def test_full_range_random_ids_round_trip():
    assert (
        bits_per_id([*np.random.default_rng(0).integers(0, MAX_ID, 300_001), MAX_ID])
        < 22
    )


def test_compression_adapts_to_token_frequencies():
    weights = 0.5 ** np.arange(1, 21)
    ids = 1000 * np.random.default_rng(0).choice(20, 400_000, p=weights / weights.sum())
    assert bits_per_id(ids) < 2 + 0.8


def test_compression_uses_first_order_context():
    cycle = np.random.default_rng(0).permutation(500)
    assert bits_per_id(np.tile(cycle, 800)) < 1


def test_compression_uses_second_order_context():
    ids = [0, 1]
    permutation = np.random.default_rng(0).permutation(31)
    while len(ids) < 400_000:
        ids.append(permutation[(ids[-1] + ids[-2]) % 31])
    assert len(set(pairwise(ids))) > 5 * len(set(ids))
    assert bits_per_id(ids) < 1


@pytest.mark.parametrize(
    ("top", "sha256"),
    [
        (0, "a82e7d49bce27976dbe251523b998481384195ae03a4f419786410e9f07cab51"),
        (50_256, "b36d9f038904d4ede3791db9baee5483b84c5ac48d86294baf08793780d06fd9"),
        (MAX_ID, "63749b8312fe772a788da97134d7b174f98589452b3a5d927cb2f127fa852148"),
    ],
)
def test_serialized_format_is_stable(top, sha256):
    positions = np.arange(100_003)
    ids = top - np.where(positions % 7, (positions % 1000) ** 3, positions**2) % (
        top + 1
    )
    block = encode_block(ids)
    assert hashlib.sha256(block).hexdigest() == sha256
    assert np.array_equal(decode_block(block), ids)


def test_encoder_peak_memory_is_bounded():
    tracemalloc.start()
    try:
        encode_block(np.arange(50_000, 50_257))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * 2**20


def test_detects_truncation_and_bit_flip_at_every_offset():
    block = encode_block(np.arange(40, dtype=np.uint32))
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


@pytest.mark.parametrize("bad", [-1, MAX_ID + 1])
def test_rejects_out_of_range_ids(bad):
    with pytest.raises(ValueError, match="must lie between"):
        encode_block(np.array([1, bad]))


def test_sample_corpus_index_matches_reference(spark, sample_dir):
    rows = sorted(load_sample_documents(sample_dir))
    ids = reference_token_ids(FILE_TOKENIZER, rows, 2)
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(tokens), zlib.crc32(tokens))
        for row, tokens, start in zip(rows, ids, starts, strict=False)
    ]
    assert_same_rows(token_file_index(spark, sample_dir), expected)


def test_edge_case_documents_round_trip_across_shards_and_blocks(
    spark, tmp_path, as_if_large
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, EDGE_CASE_DOCUMENTS),
        output_dir,
        resolve_vocabulary_path(FILE_TOKENIZER),
        2,
        tokens_per_block=500,
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = zip(
        EDGE_CASE_DOCUMENTS,
        reference_token_ids(FILE_TOKENIZER, EDGE_CASE_DOCUMENTS, 2),
        strict=True,
    )
    assert_same_rows(
        [(row.doc_id, row.ids) for row in actual],
        [(row[0], ids.tobytes()) for row, ids in expected],
    )
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        i for i, _ in EDGE_CASE_DOCUMENTS if i is not None
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    blocks = pq.read_table(output_dir).to_pylist()
    assert len(blocks) > len({block["shard"] for block in blocks}) > 1
    assert all(
        block["n_tokens"] <= 500 or len(block["doc_ids"]) == 1 for block in blocks
    )


def test_write_rejects_existing_path_and_read_rejects_corrupt_file(spark, tmp_path):
    docs_df = documents(spark, [(1, "some text")])
    vocabulary_path = resolve_vocabulary_path(FILE_TOKENIZER)
    write_token_files(docs_df, str(tmp_path / "good"), vocabulary_path, 2)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs_df, str(tmp_path / "good"), vocabulary_path, 2)
    blocks = pq.read_table(tmp_path / "good")
    truncated = pa.array([payload[:-1] for payload in blocks["payload"].to_pylist()])
    pq.write_table(
        blocks.drop_columns("payload").append_column("payload", truncated),
        tmp_path / "bad.parquet",
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path / "bad.parquet")).collect()


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "tokens"),
        resolve_vocabulary_path(FILE_TOKENIZER),
        2,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
