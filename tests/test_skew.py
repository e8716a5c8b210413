"""Test that skew handling distributes hot keys across tasks without changing results."""

from itertools import pairwise

import numpy as np
import pytest

from gaugebook.functions.moments import moments, pooled_stats
from gaugebook.operators import skew
from gaugebook.operators.components import connected_components
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.iteration import IterativeEstimator, iterate_groups
from gaugebook.operators.periods import compute_monthly_stats_from_daily_means
from gaugebook.operators.ranking import add_running_total
from tests.support import assert_same_rows, make_df, physical_plan

N_ROWS = 1200


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share a hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 200) END AS key"
    return spark.range(N_ROWS, numPartitions=16).selectExpr(key_expr, "id")


def max_partition_size(df) -> int:
    partition_sizes_df = aggregate(
        df.selectExpr("spark_partition_id() AS place"), ["place"], n="count(*)"
    )
    return max(row.n for row in partition_sizes_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = make_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("5", 3), (None, 4), ("absent", 5)],
    )
    assert_same_rows(
        skew.salted_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize("n_buckets", [8, skew.KEY_BUCKETS])
def test_salted_join_preserves_rows_with_shared_or_oversized_buckets(
    skewed, as_if_large, monkeypatch, n_buckets
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(skew, "KEY_BUCKETS", n_buckets)
    joined_df = skew.salted_join(skewed, skewed.select("key").distinct(), ["key"])
    assert "_salt" in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.where("key IS NOT NULL").collect())


def test_join_without_hot_keys_is_not_salted(skewed, as_if_large):
    assert "_salt" not in physical_plan(
        skew.salted_join(skewed, skewed.select("id"), ["id"])
    )


def test_mismatched_join_key_types_are_rejected(skewed):
    with pytest.raises(ValueError, match="same types"):
        skew.salted_join(skewed, skewed.selectExpr("int(id) AS id"), ["id"])


def test_hot_key_is_split_across_partitions(skewed, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "32")
    key_counts_df = aggregate(skewed, ["key"], size="count(*)")
    assert max_partition_size(skewed.join(key_counts_df, "key")) >= N_ROWS / 3
    assert (
        max_partition_size(skew.salted_join(skewed, key_counts_df, ["key"]))
        < N_ROWS / 8
    )
    assert (
        max_partition_size(add_running_total(skewed, ["key"], "id", "1")) < N_ROWS / 6
    )


def test_hot_key_in_single_input_partition_is_redistributed(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", "32")
    df = spark.range(N_ROWS, numPartitions=1).selectExpr(
        "'hot' AS key", "id", "map('a', id) AS tags"
    )
    joined_df = skew.salted_join(
        df, make_df(spark, "key string, label int", [("hot", 1)]), ["key"]
    )
    assert joined_df.count() == N_ROWS
    assert max_partition_size(joined_df) < N_ROWS / 6


def test_many_small_groups_are_iterated_in_bounded_batches(spark):
    def compute_terms(points, state):
        return [points["value"], np.full(len(points["value"]), len(points["value"]))]

    def update_state(state, sums):
        return {
            "total": sums[0],
            "at_once": sums[1] / state["n"],
            "done": np.ones(len(state["n"])),
        }

    estimator = IterativeEstimator(
        {"n": "sum(weight)", "total": "0", "at_once": "0", "done": "0"},
        2,
        compute_terms,
        update_state,
    )
    df = spark.range(1_000_000).selectExpr(
        "id % 500 AS key", "double(id % 500) AS value"
    )
    states = iterate_groups(df, ["key"], estimator).collect()
    assert sorted((row.key, row.total) for row in states) == [
        (key, 2000 * key) for key in range(500)
    ]
    assert max(row.at_once for row in states) < 70_000


@pytest.mark.parametrize("n_stations", [400, 2000])
def test_monthly_stats_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, n_stations
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 3000)
    readings_df = spark.range(60 * n_stations).selectExpr(
        "string(id DIV 60) AS inventoryId",
        "DATE '2020-06-01' + int(id % 30) AS obs_date",
        "double(id % 30) AS value",
    )
    stats_df = compute_monthly_stats_from_daily_means(readings_df)
    assert physical_plan(stats_df).count("Exchange") == 1
    assert max_partition_size(stats_df) < 100
    assert_same_rows(
        stats_df,
        [
            (2020, 6, str(n), 30, 14.5, np.std(range(30), ddof=1), True)
            for n in range(n_stations)
        ],
    )


def test_hot_key_rows_are_deduplicated_before_shuffle(skewed, as_if_large):
    df = skewed.selectExpr("key", "id % 7 AS value")
    distinct_df = skew.distinct_by_group(df, ["key"])
    assert "HashAggregate" in physical_plan(distinct_df).partition("Union")[2]
    assert_same_rows(distinct_df, df.distinct().collect())


def test_lookup_size_estimate_includes_array_elements(spark):
    arrays_df = spark.range(3).selectExpr(
        "id", "if(id > 0, array_repeat(struct('four' AS word), 100), NULL) AS words"
    )
    assert skew.LookupTable(arrays_df, ["id"]).measured.n_bytes == 3 * 16 + 8 + 2 * (
        24 + 100 * 20
    )


def test_lookup_is_broadcast_only_below_size_threshold(skewed, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 20_000)
    for length, is_broadcast in ((1, True), (200, False)):
        lookup_df = (
            skewed.select("key")
            .distinct()
            .selectExpr("key", f"struct(repeat('x', {length}) AS text) AS note")
        )
        assert (
            "SortMergeJoin"
            not in physical_plan(skew.LookupTable(lookup_df, ["key"]).join(skewed))
        ) == is_broadcast


def test_connected_components_of_permuted_path_and_star(spark):
    path = np.random.default_rng(0).permutation(120).tolist()
    edges = [
        *pairwise(path),
        *((299, leaf) for leaf in range(150, 299)),
        (130, 130),
        (141, 140),
    ]
    expected = [
        *((node, 0) for node in range(1, 120)),
        (141, 140),
        *((node, 150) for node in range(151, 300)),
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)).rows, expected
    )


def test_pooled_moments_are_numerically_stable_for_large_mean_and_small_variance(spark):
    df = spark.range(500).selectExpr(
        "floor(sqrt(id)) AS part_no", "1e6 + id * id % 17 / 100 AS value"
    )
    values = [row.value for row in df.collect()]
    result_df = aggregate(
        aggregate(df, ["part_no"], part=moments("value")), [], **pooled_stats("part")
    )
    assert_same_rows(result_df, [(500, np.mean(values), np.std(values, ddof=1))])
