"""Exact deduplication of texts that are identical after ASCII lowercasing.

Each partition counts its text fingerprints in counting quotient filters, one per fingerprint range, and the filters
are then merged by range. A duplicate group of any size takes one entry per filter. Only documents whose fingerprint
occurs more than once are compared byte for byte, so a hash collision costs time but never drops a document.
"""

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugebook.llm.arrays import changes, split_batches
from gaugebook.llm.documents import ID_KEY, TEXT_OR_EMPTY, select_id_and_text
from gaugebook.llm.quotient_filter import QuotientFilter
from gaugebook.llm.text_lookup import BloomFilterLookup
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.skew import LookupTable, salted_join, repartition_by_key
from gaugebook.scratch import checkpoint, checkpoint_and_measure

FINGERPRINTS_PER_FILTER = 1_000_000
_BATCH_BYTES = 8 * 2**20
_NORMALISED = f"translate({TEXT_OR_EMPTY}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 56) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` for each row.

    Each duplicate group keeps exactly one row, the one with the largest id, even if that id is repeated. Null ids sort
    lowest, and null text is treated as empty. Other columns are ignored; empty input gives empty output.
    """
    digests, candidates = _find_duplicate_candidates(docs, fingerprint_bits)
    unique_docs = candidates.join(digests, "anti").selectExpr(
        "doc_id",
        "doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "lower(hex(digest)) AS text_sha256",
    )
    return unique_docs.union(
        _group_by_normalized_text(
            candidates.join(
                select_id_and_text(docs).selectExpr("*", f"{ID_KEY} AS id_key"), "semi"
            )
        )
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 56) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    _, candidates = _find_duplicate_candidates(docs, fingerprint_bits)
    rows = docs.selectExpr("struct(*) AS row", "doc_id", "text", f"{ID_KEY} AS id_key")
    deduped = aggregate(
        candidates.join(rows, "semi"),
        [_NORMALISED],
        row="max_by(row, struct(doc_id, xxhash64(text)))",
    )
    return candidates.join(rows, "anti").select("row.*").union(deduped.select("row.*"))


def find_duplicate_fingerprints(
    fingerprints: DataFrame, n_rows: int, bits: int
) -> DataFrame:
    """Return each ``fingerprint`` (a ``bits``-bit integer) that occurs more than once, with its count ``n``."""
    n_filters = max(
        n_rows / FINGERPRINTS_PER_FILTER,
        fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    low_bits = max(1, bits - math.ceil(math.log2(n_filters)))

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _batch_arrays(
            (batch["fingerprint"].to_numpy() for batch in batches),
            4 * FINGERPRINTS_PER_FILTER,
        ):
            distinct, counts = np.unique(values, return_counts=True)
            starts = np.flatnonzero(changes(distinct >> low_bits))
            parts = zip(
                np.split(distinct & (2**low_bits - 1), starts[1:]),
                np.split(counts, starts[1:]),
                strict=True,
            )
            filters = [QuotientFilter.of(*part, low_bits).to_bytes() for part in parts]
            yield pa.record_batch(
                {"prefix": distinct[starts] >> low_bits, "filter": filters}
            )

    def merge_filters(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        suffixes, counts = QuotientFilter.merge(
            map(QuotientFilter.from_bytes, group["filter"].to_pylist())
        ).items()
        return pa.table(
            {
                "fingerprint": key[0].as_py() << low_bits | suffixes[counts > 1],
                "n": counts[counts > 1],
            }
        )

    filters = fingerprints.select("fingerprint").mapInArrow(
        build_filters, "prefix bigint, filter binary"
    )
    return (
        repartition_by_key(filters, "prefix")
        .groupBy("prefix")
        .applyInArrow(merge_filters, "fingerprint bigint, n bigint")
    )


def _find_duplicate_candidates(
    docs: DataFrame, bits: int
) -> tuple[DataFrame, BloomFilterLookup]:
    """Return every row's ``digest``, and an ``id_key`` lookup of the rows that share a fingerprint with another row."""
    if not 1 <= bits <= 63:
        raise ValueError("A fingerprint has 1 to 63 bits")

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            digests = [
                sha256(text).digest()
                for text in pc.ascii_lower(batch["text"]).cast(pa.binary()).to_pylist()
            ]
            fingerprints = [
                int.from_bytes(digest[:8]) >> (64 - bits) for digest in digests
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": digests,
                    "fingerprint": fingerprints,
                }
            )

    hashed = select_id_and_text(docs).mapInArrow(
        hash_texts, "doc_id bigint, digest binary, fingerprint bigint"
    )
    digests, metrics = checkpoint_and_measure(
        hashed.selectExpr("*", f"{ID_KEY} AS id_key"), n="count(*)"
    )
    duplicates = LookupTable(
        find_duplicate_fingerprints(digests, metrics.n, bits), ["fingerprint"]
    )
    return digests, BloomFilterLookup(
        duplicates.join(digests, "semi", sizes=duplicates.rows)
        .select("id_key")
        .distinct()
    )


def _group_by_normalized_text(candidates: DataFrame) -> DataFrame:
    """Group rows by full normalised text. Each partition shuffles a text only once, with the ids of its duplicates."""
    rank = "struct(doc_id, monotonically_increasing_id() AS copy) AS rank"
    rows = candidates.selectExpr(
        f"{_NORMALISED} AS normalised", "spark_partition_id() AS part", rank
    )
    partial_groups = checkpoint(
        aggregate(rows, ["normalised", "part"], ranks="collect_list(rank)")
    )
    groups = aggregate(
        partial_groups,
        ["normalised"],
        best="max(array_max(ranks))",
        group_size="sum(size(ranks))",
    )
    return (
        salted_join(partial_groups, groups, ["normalised"])
        .selectExpr(
            "best", "group_size", "sha2(normalised, 256) AS text_sha256", "ranks"
        )
        .selectExpr("*", "inline(ranks)")
        .selectExpr(
            "doc_id",
            "best.doc_id AS keep_id",
            "group_size",
            "copy = best.copy AS kept",
            "text_sha256",
        )
    )


def _batch_arrays(arrays: Iterator[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least ``min_size`` values. The last batch may be smaller."""
    buffer, size = [], 0
    for values in arrays:
        buffer.append(values)
        size += len(values)
        if size >= min_size:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)
