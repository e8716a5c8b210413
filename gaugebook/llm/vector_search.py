"""Exact top-k inner product search, using one M-tree per shard of vectors.

Vectors are partitioned into shards and queries into blocks, both of bounded size, and each task searches one shard for
one block. This gives k results per query and shard, of which each task emits only its top k. Nothing is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugebook.llm.arrays import flatten_lists
from gaugebook.llm.m_tree import MTree
from gaugebook.operators.grouping import get_top_k_per_key
from gaugebook.operators.skew import repartition_by_key
from gaugebook.scratch import checkpoint_and_measure

COMPONENTS_PER_TASK = 2**20


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component of ``embedding`` to floor(scale * x), returning ``vec_id`` and ``vector``.

    Embeddings that are null or contain a null or non-finite component are dropped. Components are clamped to 64 bits.
    """
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    vector_expr = f"transform(embedding, x -> floor(greatest(least({scale:d} * double(x), 9.2e18), -9.2e18))) AS vector"
    return embeddings.where(is_finite).selectExpr("vec_id", vector_expr)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both inputs need ``vec_id`` and ``vector``, an array of non-null integers. Other columns are ignored, as are rows
    where either is null. A query never matches a candidate with its own id, and returns fewer than ``k`` results if
    there are too few candidates. Ties are broken by the smaller id. Duplicate candidates are kept, duplicate queries
    are removed, and queries that share an id share one ranking. Shorter vectors are zero-padded, and scores are clamped
    to 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    blocks, n_blocks = _assign_partitions(
        _select_valid_vectors(queries).distinct(), "block"
    )
    shards, n_shards = _assign_partitions(_select_valid_vectors(candidates), "shard")
    blocks = repartition_by_key(
        blocks.selectExpr("*", f"explode(sequence(0, {n_shards - 1})) AS shard"),
        "shard",
        "block",
    )
    shards = repartition_by_key(
        shards.selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS block"),
        "shard",
        "block",
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = [np.empty(0, np.int64)] * 3
        if len(block) and len(shard):
            vectors = _as_matrix(
                pa.concat_arrays([*block["vector"].chunks, *shard["vector"].chunks])
            )
            tree = MTree(shard["vec_id"].to_numpy(), vectors[len(block) :])
            matches = tree.top_k(block["vec_id"].to_numpy(), vectors[: len(block)], k)
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    cogrouped = blocks.groupBy("shard", "block").cogroup(
        shards.groupBy("shard", "block")
    )
    matches = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    return get_top_k_per_key(matches, ["query_id"], "score DESC, vec_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    ).dropna()


def _assign_partitions(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Add a partition id column ``name``, balanced regardless of content. Return the rows and the partition count."""
    with_row_ids = rows.selectExpr("*", "monotonically_increasing_id() AS place")
    checkpointed, metrics = checkpoint_and_measure(
        with_row_ids, size="count(*) * greatest(max(size(vector)), 16)"
    )
    n_partitions = max(1, math.ceil(metrics.size / COMPONENTS_PER_TASK))
    return (
        checkpointed.selectExpr(
            "vec_id", "vector", f"int(pmod(xxhash64(place), {n_partitions})) AS {name}"
        ),
        n_partitions,
    )


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix
