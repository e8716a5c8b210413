"""Tests that M-tree search exactly matches brute force and prunes distance computations where possible."""

import math
import operator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm import vector_search
from gaugebook.llm.jobs import nearest_embeddings
from gaugebook.llm.jobs_sql import NEAREST_EMBEDDINGS
from gaugebook.llm.m_tree import MTree
from gaugebook.llm.vector_search import quantize, top_inner_products
from tests.support import assert_matches_sql, assert_same_rows


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(operator.mul, query, vector)), i)
            for i, vector in candidates
            if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def search_one_tree(vectors, query_slice, k, page_capacity):
    ids = np.arange(len(vectors))[::-1]
    tree = MTree(ids, vectors, page_capacity)
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    actual = zip(
        *(
            column.tolist()
            for column in tree.top_k(ids[query_slice], vectors[query_slice], k)
        ),
        strict=True,
    )
    assert_same_rows(
        actual,
        [
            (query_id, *result)
            for query_id, _, *result in brute_force(rows[query_slice], rows, k)
        ],
    )
    return tree


def make_vectors_df(spark, rows, vector_col="vector", dtype=pa.int64()):
    ids = pa.array([i for i, _ in rows], pa.int64())
    vectors = pa.array([v for _, v in rows], pa.list_(dtype))
    df = spark.createDataFrame(pa.table({"vec_id": ids, vector_col: vectors}))
    return df.selectExpr("*", "1 AS shard", "2 AS block", "3 AS score", "4 AS rank")


@settings(max_examples=150)
@given(
    seed=st.integers(0, 10**6),
    shape=st.tuples(st.integers(1, 150), st.integers(0, 5)),
    spread=st.sampled_from([0, 1, 3, 300, 10**8]),
    k=st.integers(1, 7),
)
def test_random_vectors_with_ties_match_brute_force(seed, shape, spread, k):
    search_one_tree(
        np.random.default_rng(seed).integers(-spread, spread + 1, shape),
        slice(0, None, 2),
        k,
        4,
    )


def test_search_prunes_most_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-200, 200, (40, 32)).repeat(100, axis=0) + rng.integers(
        -9, 9, (4000, 32)
    )
    tree = search_one_tree(vectors, slice(0, None, 200), 5, 64)
    assert tree.n_distances < 0.2 * 20 * 4000


def test_nearest_embeddings_match_sql_spec(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir), sample_dir, NEAREST_EMBEDDINGS
    )


def test_skewed_vectors_across_shards_and_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "COMPONENTS_PER_TASK", 16 * 40)
    rng = np.random.default_rng(0)
    rows = [
        (i, [9, 9, 9] if i % 3 == 0 else rng.integers(-9, 10, 3).tolist())
        for i in range(300)
    ]
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::2]), make_vectors_df(spark, rows), 5
    )
    assert_same_rows(result_df, brute_force(rows[::2], rows, 5))


def test_handles_nulls_duplicates_and_mixed_dimensions(spark):
    valid_rows = [(0, [1, 2]), (1, [3, 4]), (1, [3, 4]), (2, []), (3, [-5, 1, 7])]
    df = make_vectors_df(spark, [*valid_rows, (None, [9, 9]), (4, None)])
    assert_same_rows(
        top_inner_products(df, df, 5),
        brute_force(dict(valid_rows).items(), valid_rows, 5),
    )


def test_scores_are_clamped_to_int64_range(spark):
    df = make_vectors_df(spark, [(0, [2**40]), (1, [2**40]), (2, [3]), (3, [-(2**40)])])
    expected = [(0, 1, 1, 2**63 - 1), (0, 2, 2, 3 * 2**40), (0, 3, 3, -(2**63))]
    assert_same_rows(top_inner_products(df.where("vec_id = 0"), df, 5), expected)


def test_quantize_rounds_down_and_drops_invalid_embeddings(spark):
    rows = [
        (0, [0.5, -0.001, 0.0039]),
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (5, [3e38]),
    ]
    quantized_df = quantize(make_vectors_df(spark, rows, "embedding", pa.float32()))
    assert_same_rows(
        quantized_df, [(0, [128, -1, 0]), (5, [9_200_000_000_000_000_000])]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])]], ids=["none", "only the query"])
def test_no_candidates_returns_empty_result(spark, rows):
    assert top_inner_products(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows), 5
    ).isEmpty()
