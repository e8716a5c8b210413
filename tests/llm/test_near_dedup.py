"""Tests that near-duplicate groups match an all-pairs comparison, even when cells are too large for one task."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm import near_dedup
from gaugebook.llm.bottom_k import SimilarityConfig, cluster_similar_texts
from gaugebook.llm.jobs import near_duplicate_groups
from gaugebook.llm.jobs_sql import NEAR_DUPLICATE_GROUPS
from gaugebook.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import assert_matches_sql, assert_same_rows

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        endpoint_labels = {labels[a], labels[b]}
        labels = [
            min(endpoint_labels) if label in endpoint_labels else label
            for label in labels
        ]
    return labels


def compare_all_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    threshold = Fraction(str(similarity.threshold))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (n := len(a & b)) >= threshold * (len(a) + len(b) - n)
    ]
    return shingle_sets, connected_components(len(shingle_sets), edges)


def brute_force(rows, similarity):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets, labels = compare_all_pairs([text for _, text in rows], similarity)
    ids = [doc_id for doc_id, _ in rows]
    return [
        (i, len(shingle_set), ids[label], i == ids[label])
        for i, shingle_set, label in zip(ids, shingle_sets, labels, strict=True)
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def make_adversarial_corpus():
    """Build a large near-duplicate group, borderline pairs, a transitive chain and boilerplate-heavy texts."""
    boilerplate = random_text(1, 300)
    chain_words = random_text(2, 500).split()
    texts = [apply_random_edits(random_text(3, 200), 1, seed) for seed in range(90)]
    texts += [
        apply_random_edits(random_text(4, 250), 2 + seed % 5, seed)
        for seed in range(100, 150)
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 300, 12)]
    texts += [
        f"{boilerplate} {random_text(seed, 25 + seed % 70)}" for seed in range(200, 270)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 100))


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, sample_dir), sample_dir, NEAR_DUPLICATE_GROUPS
    )


def test_edge_case_documents_and_threshold_boundary(spark):
    short_texts = [
        "two words",
        "TWO\x0bwords ",
        "two words",
        "two words more",
        "É",
        "é",
        "word word",
        "word word word",
    ]
    borderline_texts = [
        numbered_words(*bounds)
        for bounds in ((0, 2002), (0, 1702), (3000, 5002), (3000, 4701))
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, apply_random_edits(random_text(15, 60_000), 900, 0)),
        (21, random_text(12, 80)),
    ]
    rows += enumerate(short_texts + borderline_texts, 30)
    expected = brute_force(rows, TRIGRAM_SIMILARITY)
    assert {(39, 1700, 38, False), (41, 1699, 41, True)} <= set(expected)
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), TRIGRAM_SIMILARITY), expected
    )


@pytest.mark.parametrize(
    "similarity", [TRIGRAM_SIMILARITY, SimilarityConfig()], ids=["3 words", "5 words"]
)
def test_tiling_large_cells_preserves_duplicate_groups(
    spark, as_if_large, monkeypatch, similarity
):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_TILE", 4_000)
    rows = make_adversarial_corpus()
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), similarity),
        brute_force(rows, similarity),
    )


def test_work_scales_linearly_with_duplicate_group_size(spark, monkeypatch):
    tile_sizes = []
    original_compare = near_dedup._compare

    def compare_spy(tiles_df, *args):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("cell", "tile").count().collect()
        )
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "NODES_PER_TILE", 40)
    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    rows = [
        (seed, apply_random_edits(random_text(3, 200), 1, seed))
        for seed in range(2_000)
    ]
    assert (
        find_near_duplicates(documents(spark, rows), TRIGRAM_SIMILARITY)
        .where("kept")
        .count()
        == 1
    )
    assert max(tile_sizes) < 2 * 40
    assert sum(tile_sizes) < 10 * len(rows)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9, apply_random_edits(random_text(9, 300), 1, 0)),
        (30, apply_random_edits(random_text(9, 300), 2, 0)),
        (31, random_text(12, 80)),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert deduped_df.exceptAll(docs_df).isEmpty()
    assert_same_rows(
        docs_df.exceptAll(deduped_df).select("doc_id"),
        [(9,), (9,), (30,), (None,), (2**63 - 1,)],
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@settings(max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from("abcA"), min_size=1, max_size=14).map(" ".join),
        min_size=1,
        max_size=12,
    )
)
def test_local_clustering_matches_all_pairs_comparison(texts):
    similarity = SimilarityConfig(shingle_words=2, threshold=0.6)
    labels = cluster_similar_texts(pa.array(texts), np.arange(len(texts)), similarity)
    assert labels.tolist() == compare_all_pairs(texts, similarity)[1]


def test_sketch_filter_keeps_pairs_exactly_at_threshold():
    starts = [base + shift for base in range(0, 300_000, 1500) for shift in (0, 75)]
    texts = [numbered_words(start, start + 927) for start in starts]
    assert cluster_similar_texts(
        pa.array(texts), np.arange(400), TRIGRAM_SIMILARITY
    ).tolist() == [n - n % 2 for n in range(400)]


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="large sketch"):
        SimilarityConfig(threshold=0.1, sketch_size=16)
