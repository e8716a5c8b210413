"""Shared helpers for the operators' input, a documents table with ``doc_id`` and ``text`` columns.

Both columns may contain nulls and duplicates. Operators that compare documents therefore key on a digest of the text
and only join back to the ids at the end.
"""

from pyspark.sql import DataFrame

from gaugebook.llm.text_lookup import BloomFilterLookup
from gaugebook.operators.grouping import aggregate

TEXT_OR_EMPTY = "coalesce(string(text), '')"
# Null-safe join key for document ids.
ID_KEY = "coalesce(string(doc_id), '')"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_OR_EMPTY} AS text")


def digest_expr(text: str) -> str:
    """Return a SQL expression for the first 128 bits of the SHA-256 of a string or binary value."""
    return f"unhex(substring(sha2({text}, 256), 1, 32))"


def join_texts(texts: DataFrame, target_digests: DataFrame) -> DataFrame:
    """Join ``text`` onto ``target_digests`` (one row per ``digest``) from ``texts``, which may contain duplicates.

    The texts are shuffled once. Before the shuffle, each task prunes them with a Bloom filter and deduplicates them.
    """
    candidates = BloomFilterLookup(target_digests.select("digest")).candidates(texts)
    return aggregate(candidates, ["digest"], text="first(text)").join(
        target_digests, "digest"
    )
