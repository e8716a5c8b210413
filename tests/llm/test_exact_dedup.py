"""Tests that quotient filters keep exact counts and fingerprint collisions never merge distinct texts."""

import string
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm import exact_dedup
from gaugebook.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from gaugebook.llm.jobs import exact_duplicate_groups
from gaugebook.llm.jobs_sql import EXACT_DUPLICATE_GROUPS
from gaugebook.llm.quotient_filter import QuotientFilter
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import assert_matches_sql, assert_same_rows

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *enumerate(["Äpfel", "äpfel", "ÄPFEL", "WORD", "word ", "K", "K"], 20),
    *((100 + n, "A hot text" if n % 3 == 0 else random_text(n, 5)) for n in range(300)),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
        ].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


@settings(max_examples=300)
@given(data=st.data(), bits=st.sampled_from([1, 3, 6, 12, 56, 63]))
def test_filter_serialization_and_merge_preserve_exact_counts(data, bits):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.integers(1, 3) | st.integers(1, 2**45),
        max_size=40,
    )
    partition_counts = data.draw(st.lists(counts_strategy, min_size=1, max_size=4))
    filters = []
    for counts in partition_counts:
        keys = sorted(counts)
        quotient_filter = QuotientFilter.of(
            np.array(keys, np.int64),
            np.array([counts[key] for key in keys], np.int64),
            bits,
        )
        filters.append(QuotientFilter.from_bytes(quotient_filter.to_bytes()))
    merged = QuotientFilter.merge(filters).items()
    assert list(zip(*merged, strict=True)) == sorted(
        sum(map(Counter, partition_counts), Counter()).items()
    )


def test_counts_are_summed_across_partitions_and_fingerprint_ranges(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FINGERPRINTS_PER_FILTER", 40)
    df = spark.range(3000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, 7, pmod(xxhash64(id), 4096)) AS fingerprint"
    )
    expected = df.groupBy("fingerprint").count().where("count > 1").collect()
    assert_same_rows(find_duplicate_fingerprints(df, 3000, 12), expected)


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_matches_sql(
        exact_duplicate_groups(spark, sample_dir), sample_dir, EXACT_DUPLICATE_GROUPS
    )


@pytest.mark.parametrize("bits", [2, 9, 56])
def test_edge_case_documents_and_fingerprint_collisions(spark, bits):
    assert_same_rows(
        find_exact_duplicates(documents(spark, ROWS), bits), brute_force(ROWS)
    )


def test_skewed_group_without_broadcast_joins(spark, as_if_large):
    assert_same_rows(find_exact_duplicates(documents(spark, ROWS)), brute_force(ROWS))


def test_deduplication_leaves_retained_rows_unchanged(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert deduped_df.exceptAll(docs_df).isEmpty()
    assert_same_rows(
        deduped_df.select("doc_id"), [row[:1] for row in brute_force(ROWS) if row[3]]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
