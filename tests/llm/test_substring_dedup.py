"""Tests that substring deduplication matches a brute-force count of all sliding windows."""

from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm import bwt, substring_dedup
from gaugebook.llm.arrays import lengths_to_offsets
from gaugebook.llm.jobs import repeated_passage_report
from gaugebook.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    load_sample_documents,
)
from tests.support import assert_same_rows

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=25).map(bytes),
    min_size=1,
    max_size=5,
)


def sliding_windows(text, length):
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, length)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for start, window in enumerate(sliding_windows(text, length)):
            if counts[hash(window)] > 1:
                duplicate_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(text), tuple(boundaries), np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def run_substring_dedup(spark, rows, length):
    results = remove_repeated_passages(documents(spark, rows), length).collect()
    return [
        (
            row.doc_id,
            row.n_bytes,
            tuple(boundary for span in row.spans for boundary in span),
            row.kept,
        )
        for row in results
    ]


def as_symbols(strings):
    return np.array(
        [
            symbol
            for string in strings
            for symbol in (*(byte + 1 for byte in string), 0)
        ],
        np.uint16,
    )


def test_bwt_of_banana():
    last_column, suffix_array = bwt.transform(as_symbols([b"banana"]))
    assert (
        "".join(chr(symbol - 1) if symbol else "$" for symbol in last_column)
        == "annb$aa"
    )
    assert suffix_array.tolist() == [6, 5, 3, 1, 0, 4, 2]


@settings(max_examples=200)
@given(
    shards=st.lists(BYTE_STRING_LISTS, min_size=1, max_size=4), depth=st.integers(1, 9)
)
def test_merged_bwt_matches_unsharded_bwt(shards, depth):
    strings = [string for shard in shards for string in shard]
    shard_bwts = [bwt.transform(as_symbols(shard)).last_column for shard in shards]
    expected_bwt = bwt.transform(as_symbols(strings)).last_column
    assert np.array_equal(
        np.concatenate(shard_bwts)[bwt.merge_transforms(shard_bwts, 26).interleave],
        expected_bwt,
    )

    suffixes = sorted(
        string[start:] for string in strings for start in range(len(string) + 1)
    )
    exact_lcp = np.array(
        [
            0,
            *(
                len(commonprefix(pair))
                for pair in zip(suffixes, suffixes[1:], strict=False)
            ),
        ]
    )
    merged_lcp = bwt.merge_transforms(shard_bwts, depth).common_prefix
    assert np.array_equal(merged_lcp == depth, exact_lcp >= depth)
    assert (merged_lcp <= exact_lcp).all() and (
        np.minimum(exact_lcp, depth) <= 2 * merged_lcp
    ).all()


def test_repeats_match_across_shards_without_spanning_string_boundaries(monkeypatch):
    monkeypatch.setattr(bwt, "SHARD_SYMBOLS", 8)
    strings = [b"xabcy", b"ab", b"cabc", b"twice"]
    counts = np.array([1, 1, 1, 2])
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets([len(string) for string in strings])
    assert np.flatnonzero(
        bwt.mark_repeated_windows(data, offsets, counts, 3)
    ).tolist() == [1, 8, 11, 12, 13]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(boundaries) // 2,
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, boundaries, deduped_bytes in brute_force(
            load_sample_documents(sample_dir), 200
        )
    ]
    assert_same_rows(repeated_passage_report(spark, sample_dir), expected)


def test_edge_case_documents_and_match_boundaries(spark):
    at_threshold, below_threshold, internal_repeat, split_passage = (
        random_text(seed, 99)[:size]
        for seed, size in ((1, 200), (2, 199), (3, 260), (4, 300))
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}",
        f"4{below_threshold}5",
        f"6{below_threshold}7",
        f"<{internal_repeat}|{internal_repeat}>",
    ]
    texts += [split_passage, split_passage[:150], split_passage[150:]]
    texts += [
        "b" * 200,
        "c" * 201,
        f"é{random_text(5, 60)}é",
        f"ũ{random_text(5, 60)}è",
        random_text(15, 60_000)[32_700:33_000],
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts, 20)]
    assert_same_rows(run_substring_dedup(spark, rows, 200), brute_force(rows, 200))


@pytest.mark.parametrize("length", [1, 40])
def test_splitting_skewed_anchors_preserves_matches(
    spark, as_if_large, monkeypatch, length
):
    monkeypatch.setattr(substring_dedup, "CROWDED_BYTES", 300)
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", 500)
    monkeypatch.setattr(bwt, "SHARD_SYMBOLS", 150)
    passage = random_text(0, 12)
    rows = [
        (n, f"{random_text(n % 50, 9)} {passage[n % 7 :]} {random_text(n % 61, 9)}")
        for n in range(80)
    ] + [(90, "ab" * 500)]
    assert_same_rows(
        run_substring_dedup(spark, rows, length), brute_force(rows, length)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "short")], [(1, random_text(1, 200))]],
    ids=["none", "no window", "no repeat"],
)
def test_input_without_repeats_is_unchanged(spark, rows):
    assert_same_rows(run_substring_dedup(spark, rows, 200), brute_force(rows, 200))
