"""Tests that the SQL encoder matches tiktoken and that decoding is lossless."""

import base64
import random
import sys
import unicodedata
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm import byte_bpe
from gaugebook.llm.arrays import flatten_lists
from gaugebook.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, MergeEngine
from gaugebook.llm.jobs import BYTE_PAIR_RANKS, byte_pair_round_trip
from gaugebook.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, load_sample_documents
from tests.support import assert_same_rows


def reference_encoder(rank_file: bytes):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def compare_encoders(rank_file: bytes):
    engine = MergeEngine(rank_file)
    reference_encode = reference_encoder(rank_file)

    def assert_matches_reference(texts: list[str]) -> None:
        ids = engine.encode(pa.array(texts), SPLIT_PATTERN)
        assert ids.to_pylist() == [reference_encode(text) for text in texts]
        assert engine.decode(*flatten_lists(ids)).to_pylist() == [
            text.encode() for text in texts
        ]

    return assert_matches_reference


@pytest.fixture(scope="module")
def rank_file() -> bytes:
    return Path(resolve_vocabulary_path(BYTE_PAIR_RANKS)).read_bytes()


@pytest.fixture(scope="module", params=[BYTE_PAIR_RANKS, "byte_bpe_multi_50k.tiktoken"])
def compare(request):
    return compare_encoders(Path(resolve_vocabulary_path(request.param)).read_bytes())


@settings(max_examples=60)
@given(
    texts=st.lists(st.text("aabst' \n.-01é漢 🙂", max_size=60), min_size=1, max_size=8)
)
def test_arbitrary_texts_match_tiktoken(compare, texts):
    compare(texts)


def test_recent_unicode_letters_and_digits_match_tiktoken(compare):
    unassigned = "".join(
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) == "Cn"
    )
    recent_chars = regex.findall(r"[\p{L}\p{N}]", unassigned)
    compare(
        [
            "It's plain",
            *(
                f"a{character}'s 1{character}'ll  \n\x85 it "
                for character in recent_chars
            ),
        ]
    )


def test_very_long_words_match_tiktoken(compare):
    random_word = "".join(random.Random(0).choices("etaoinshr", k=40_000))
    compare(
        [
            " " + "a" * 30_001,
            "abc" * 9_000,
            "x" + "-" * 5_003,
            " " * 4_000 + "x",
            "漢字かな" * 3_000,
            random_word,
        ]
    )


@pytest.mark.parametrize("seed", range(4))
def test_arbitrary_merge_rank_order_matches_tiktoken(seed, monkeypatch):
    monkeypatch.setattr(byte_bpe, "WINDOW_BYTES", 8)
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 9))) for _ in range(70)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    words = ["".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(25)]
    compare_encoders(rank_file)(
        [*words, *(token.decode() for token in multibyte_tokens)]
    )


def test_decode_rejects_unknown_token_id(rank_file):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        MergeEngine(rank_file).decode(np.array([5, 99_999], np.int32), np.array([0, 2]))


def test_sample_corpus_round_trip(spark, sample_dir, rank_file):
    encode = reference_encoder(rank_file)
    expected = []
    for doc_id, text in load_sample_documents(sample_dir):
        ids = np.array(encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(byte_pair_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS, [(1, None)], []], ids=["odd", "only null", "none"]
)
def test_edge_case_documents_round_trip(spark, rank_file, rows):
    codec = BytePairCodec(spark, resolve_vocabulary_path(BYTE_PAIR_RANKS))
    encode = reference_encoder(rank_file)
    expected = [
        (i, np.array(encode(text or ""), "<u4").tobytes(), (text or "").encode(), "a.b")
        for i, text in rows
    ]
    for result_df in (
        codec.decode(codec.encode(documents(spark, rows))),
        codec.round_trip(documents(spark, rows)),
    ):
        assert_same_rows(
            result_df.select("doc_id", "ids", "decoded", "`a.b`"), expected
        )
