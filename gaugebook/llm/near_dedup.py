"""Near-duplicate detection with bottom-k MinHash: connected components of documents with similar word shingle sets.

1. Exact duplicates collapse into one *node*, with a sketch of its smallest shingle hashes.
2. Sketch values form an inverted index. Similar nodes share many values, including one of their rarest, so each node
   is kept only in those posting lists (prefix filtering). This stops common phrases and quoted passages from pairing
   unrelated documents.
3. Posting lists with the same minimum node are merged into a candidate *bucket* (the ``cell`` column), so a group of
   near duplicates spans few buckets.
4. A task compares the texts in a bucket by posting list overlap, then the union-sketch estimate, then the full sets.
   It returns a spanning forest rather than all pairs.
5. A bucket too large for one task is first hash-partitioned into tiles twice, which is enough to connect a group of
   near duplicates. Only nodes that remain disconnected are then compared with the rest of their bucket, tile by tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugebook.llm.arrays import to_list_array, offsets_to_segment_ids, split_batches
from gaugebook.llm.bottom_k import (
    Shingles,
    SimilarityConfig,
    bottom_k,
    cluster_similar_texts,
)
from gaugebook.llm.documents import (
    TEXT_OR_EMPTY,
    digest_expr,
    join_texts,
    select_id_and_text,
)
from gaugebook.llm.text_lookup import BloomFilterLookup
from gaugebook.operators.components import connected_components
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.skew import LookupTable, salted_join, repartition_by_key
from gaugebook.scratch import checkpoint

SHINGLES_PER_TILE = 400_000
NODES_PER_TILE = 1_000
_BATCH_BYTES = 2 * 2**20
# Posting lists are keyed by the low bits of a hash. Collisions only add extra candidates.
_LIST_KEY_BITS = 48
_DIGEST = f"{digest_expr(TEXT_OR_EMPTY)} AS digest"


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    A text that is null or has no words has no shingles and matches nothing. Rows with null ids are included, but
    ``component_id`` is null only if all ids in the component are. Each row is matched on its own text, so rows with
    the same id can get different results. ``kept`` is true wherever ``doc_id`` equals ``component_id`` (null-safe).
    Other columns are ignored, and empty input gives an empty result.
    """
    digests = checkpoint(select_id_and_text(docs).selectExpr("doc_id", _DIGEST))
    return (
        salted_join(digests, _group_texts(docs, similarity), ["digest"], "left")
        .selectExpr(
            "doc_id",
            "coalesce(n_shingles, 0) AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping a row with the minimum id and all its columns."""
    duplicate_groups = (
        _group_texts(docs, similarity)
        .where("group_size > 1")
        .drop("n_shingles", "group_size")
    )
    joined = BloomFilterLookup(duplicate_groups, ["digest"]).join(
        docs.selectExpr("struct(*) AS row", _DIGEST), "left"
    )
    min_id_rows = joined.where("root IS NOT NULL AND row.doc_id <=> component_id")
    representatives = aggregate(min_id_rows, ["root"], row="min_by(row, digest)")
    return (
        joined.where("root IS NULL")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _group_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``n_shingles``, ``root``, ``component_id`` and ``group_size`` per ``digest``, for texts with words."""
    texts = select_id_and_text(docs).selectExpr("*", _DIGEST)
    distinct_texts = aggregate(
        _compute_sketches(texts, similarity).where("n_shingles > 0"),
        ["digest", "n_shingles", "required"],
        first_id="min(doc_id)",
        copies="count(*)",
        sketch="first(sketch)",
    )
    nodes = checkpoint(
        distinct_texts.selectExpr("*", "monotonically_increasing_id() AS node")
    )
    members = checkpoint(_assign_candidate_buckets(nodes))
    candidates = nodes.select("node", "digest").join(members, "node", "semi")
    roots = _link_within_buckets(
        members,
        checkpoint(join_texts(texts, candidates).select("node", "text")),
        similarity,
    )

    nodes_with_roots = roots.join(nodes.drop("sketch"), "left").selectExpr(
        "* EXCEPT (root)", "coalesce(root, node) AS root"
    )
    components = aggregate(
        nodes_with_roots,
        ["root"],
        component_id="min(first_id)",
        group_size="sum(copies)",
    )
    return salted_join(nodes_with_roots, components, ["root"]).select(
        "digest", "n_shingles", "root", "component_id", "group_size"
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            shingles = Shingles(batch["text"], similarity.shingle_words)
            shingle_sets, offsets = shingles.sets(shingles.hashes())
            sketch_hashes, sketch_offsets = bottom_k(
                shingle_sets, offsets, similarity.sketch_size
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "n_shingles": np.diff(offsets),
                    "required": similarity.required_overlap(np.diff(offsets)).astype(
                        np.int32
                    ),
                    "sketch": to_list_array(
                        sketch_hashes & (2**_LIST_KEY_BITS - 1), sketch_offsets
                    ),
                }
            )

    schema = "doc_id bigint, digest binary, n_shingles bigint, required int, sketch array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _assign_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``cell``, ``node`` and ``load`` (comparison cost) such that any two similar nodes share a bucket.

    Prefix filtering: if two nodes share r values, the first in any global order is not among the last r - 1 of either.
    """
    postings = nodes.selectExpr("node", "explode(sketch) AS value")
    posting_counts = checkpoint(
        aggregate(postings, ["value"], n="count(*)").where("n > 1")
    )
    # The number of shared values grows with the corpus, so they are never broadcast.
    shared_postings = salted_join(
        postings, posting_counts, ["value"], sizes=posting_counts
    ).repartition("node")
    postings_by_node = aggregate(
        shared_postings, ["node"], listed="collect_list(struct(n, value))"
    ).join(nodes.drop("sketch"), "node")
    load_expr = f"greatest(n_shingles, {SHINGLES_PER_TILE // NODES_PER_TILE}) AS load"
    prefix_expr = "explode(slice(sort_array(listed).value, 1, size(listed) - required + 1)) AS value"
    probes = checkpoint(
        postings_by_node.where("size(listed) >= required").selectExpr(
            "node", load_expr, prefix_expr
        )
    )
    buckets = checkpoint(
        aggregate(probes, ["value"], cell="min(node)", n="count(*)").where("n > 1")
    )
    return (
        salted_join(probes, buckets, ["value"], sizes=buckets)
        .select("cell", "node", "load")
        .distinct()
    )


def _link_within_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> LookupTable:
    """Link similar texts within each bucket and return the connected components."""
    n_tiles_expr = f"least(ceil(sum(load) / {SHINGLES_PER_TILE}), ceil(count(*) / 2))"
    buckets = LookupTable(
        aggregate(members, ["cell"], n_tiles=n_tiles_expr),
        ["cell"],
        n_large="count_if(n_tiles > 1)",
    )
    members = buckets.join(members)
    tiles = members.selectExpr(
        "*", "explode(if(n_tiles > 1, array(0, 1), array(0))) AS deal"
    ).selectExpr(
        "cell",
        "2 * pmod(xxhash64(cell, node, deal), n_tiles) + deal AS tile",
        "node",
        "node AS label",
    )
    roots = connected_components(_compare(tiles, texts, similarity))
    if not buckets.measured.n_large:
        return roots

    large_buckets = roots.join(members.where("n_tiles > 1"), "left")
    large_buckets = checkpoint(
        large_buckets.selectExpr(
            "cell", "node", "load", "coalesce(root, node) AS label"
        )
    )
    unresolved = _find_unresolved_buckets(large_buckets)
    if unresolved.measured.most_minor_blocks > 1:
        large_buckets = checkpoint(
            large_buckets.join(
                _find_isolated_nodes(
                    texts.join(large_buckets, "node", "semi"), similarity
                ),
                "node",
                "anti",
            )
        )
        unresolved = _find_unresolved_buckets(large_buckets)
    if not unresolved.measured.n_rows:
        return roots
    edges = checkpoint(
        _compare(_assign_block_pairs(unresolved.join(large_buckets)), texts, similarity)
    )
    return roots if edges.isEmpty() else connected_components(edges.union(roots.rows))


def _find_unresolved_buckets(members: DataFrame) -> LookupTable:
    """Return multi-label buckets with their highest-load label (``major``) and block counts for it and the rest."""
    label_loads = aggregate(members, ["cell", "label"], load="sum(load)")
    buckets = aggregate(
        label_loads,
        ["cell"],
        major="max(struct(load, label)).label",
        n_major=f"ceil(max(load) / {SHINGLES_PER_TILE // 2})",
        n_minor=f"ceil((sum(load) - max(load)) / {SHINGLES_PER_TILE // 2})",
    )
    return LookupTable(
        buckets.where("n_minor > 0"),
        ["cell"],
        most_minor_blocks="coalesce(max(n_minor), 0)",
    )


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member to one tile per block pair it belongs to, skipping pairs within the ``major`` label."""
    block_expr = "if(label = major, n_minor + pmod(xxhash64(node), n_major), pmod(xxhash64(node), n_minor)) AS block"
    partner_expr = (
        "explode(sequence(0, n_minor + if(label = major, 0, n_major) - 1)) AS partner"
    )
    tile_expr = "greatest(block, partner) * n_minor + least(block, partner) AS tile"
    return members.selectExpr("*", block_expr, partner_expr).selectExpr(
        "cell", tile_expr, "node", "label"
    )


def _find_isolated_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes with too many unshared shingles to match any other, e.g. boilerplate plus unique content."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            shingles = Shingles(batch["text"], similarity.shingle_words)
            shingle_sets, offsets = shingles.sets(shingles.hashes())
            unique_hashes, first_indices, counts = np.unique(
                shingle_sets, return_index=True, return_counts=True
            )
            text_indices = offsets_to_segment_ids(offsets)[first_indices]
            node_columns = {
                "node": batch["node"].take(text_indices),
                "size": np.diff(offsets)[text_indices],
            }
            yield pa.record_batch(
                {"shingle": unique_hashes, "n": counts} | node_columns
            )

    partial_counts = texts.mapInArrow(
        count_shingles, "shingle bigint, n bigint, node bigint, size bigint"
    )
    unshared = aggregate(
        partial_counts, ["shingle"], n="sum(n)", node="min(node)", size="min(size)"
    ).where("n = 1")
    numerator, denominator = similarity.ratio
    unshared_counts = aggregate(unshared, ["node", "size"], n_unshared="count(*)")
    return unshared_counts.where(
        f"{denominator} * (size - n_unshared) < {numerator} * size"
    ).select("node")


def _compare(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the labels of all similar texts in each ``cell`` and ``tile``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        old_labels = tile["label"].to_numpy()
        new_labels = cluster_similar_texts(
            tile["text"].combine_chunks(), old_labels, similarity
        )
        return pa.table(
            {
                "a": old_labels[old_labels != new_labels],
                "b": new_labels[old_labels != new_labels],
            }
        )

    tile_texts = salted_join(tiles, texts, ["node"]).select(
        "cell", "tile", "label", "text"
    )
    return (
        repartition_by_key(tile_texts, "cell", "tile")
        .groupBy("cell", "tile")
        .applyInArrow(compare_tile, "a bigint, b bigint")
    )
