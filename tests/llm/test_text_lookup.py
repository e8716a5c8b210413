"""Tests that lookups too large to broadcast match a plain join and prefilter unmatched rows before the shuffle."""

import pytest

from gaugebook.llm import text_lookup
from gaugebook.llm.text_lookup import BloomFilterLookup
from tests.support import assert_same_rows, make_df, physical_plan


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share a join key and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id) END AS key"
    )
    return spark.range(600, numPartitions=4).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "n_keys", [0, 30, 3_000], ids=["no key", "false positives", "full filter"]
)
def test_bloom_filter_join_matches_plain_join(
    spark, rows, as_if_large, monkeypatch, how, n_keys
):
    monkeypatch.setattr(text_lookup, "MAX_PAGES", 2)
    monkeypatch.setattr(text_lookup, "WORDS_PER_PAGE", 1)
    keys = ["hot", None, *map(str, range(0, 7 * n_keys, 7))][:n_keys]
    lookup_df = make_df(spark, "label int, key string", list(enumerate(keys)))
    assert_same_rows(
        BloomFilterLookup(lookup_df, ["key"]).join(rows, how),
        rows.join(lookup_df, "key", how).collect(),
    )


def test_prefilter_has_low_false_positive_rate_and_no_shuffle(spark, as_if_large):
    candidates_df = BloomFilterLookup(spark.range(0, 200_000, 10)).candidates(
        spark.range(200_000)
    )
    assert "Exchange hashpartitioning" not in physical_plan(candidates_df)
    assert candidates_df.where("id % 10 = 0").count() == 20_000
    assert candidates_df.where("id % 10 != 0").count() < 0.01 * 180_000


def test_rejects_mismatched_join_key_types(spark, as_if_large):
    with pytest.raises(ValueError, match="same types"):
        BloomFilterLookup(spark.range(3)).candidates(
            spark.range(3).selectExpr("int(id) AS id")
        )
