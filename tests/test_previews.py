"""Test that approximate results match exact results within their stated error bounds."""

import math
import re
from collections import Counter

import pytest

from gaugebook.plans import previews
from gaugebook.plans.word_counts import approx_frequent_words
from gaugebook.schemas import METRICS
from tests.support import (
    assert_same_rows,
    read_pandas,
    run_sql,
    read_valid_observations,
)

STATION_MONTH_KEYS = ["station_id", "obs_year", "obs_month"]


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    monthly_groups = (
        read_valid_observations(data_dir, STATION_MONTH_KEYS)
        .groupby(["obs_year", "obs_month"])
        .mean_temp
    )
    result = previews.approx_monthly_quantiles(spark, data_dir).collect()
    assert len(result) == monthly_groups.ngroups
    for year, month, n, *estimates in result:
        values = monthly_groups.get_group((year, month))
        assert n == len(values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert estimate in set(values)
            assert (values < estimate).sum() <= (quantile + 0.01) * n
            assert (values <= estimate).sum() >= (quantile - 0.01) * n


def test_station_counts_at_all_rollup_levels(spark, data_dir, target):
    exact_sql = """
        SELECT ['month', 'year', NULL, 'all'][1 + grouping(obs_year, obs_month)], obs_year, obs_month, count(*),
            count(DISTINCT station_id)
        FROM observations WHERE station_id IS NOT NULL AND obs_year IS NOT NULL AND obs_month BETWEEN 1 AND 12
        GROUP BY ROLLUP (obs_year, obs_month)
    """
    expected = {row[:-1]: row[-1] for row in run_sql(data_dir, exact_sql).fetchall()}
    estimates = {
        row[:-1]: row[-1]
        for row in previews.approx_station_counts(spark, data_dir, target).collect()
    }
    assert estimates == pytest.approx(expected, rel=0.03, abs=1)
    assert target.table("station_sketches").read().count() == sum(
        key[0] == "month" for key in expected
    )


def test_aux_group_counts(spark, data_dir):
    exact_sql = "SELECT count(*) FROM (SELECT DISTINCT obs_year, station_id, {} FROM observations)"
    expected = {
        metric: run_sql(data_dir, exact_sql.format(metric)).fetchall()[0][0]
        for metric in METRICS
    }
    assert dict(
        previews.approx_aux_group_counts(spark, data_dir).collect()
    ) == pytest.approx(expected, rel=0.03)


def test_duplicate_rows_do_not_change_distinct_estimates(spark, sample_dir, tmp_path):
    df = spark.read.parquet(f"{sample_dir}/observations.parquet")
    df.union(df).repartition(3).write.parquet(str(tmp_path / "observations.parquet"))
    for job in (previews.approx_aux_group_counts, previews.approx_station_counts):
        assert_same_rows(
            job(spark, str(tmp_path)).drop("n_rows"),
            job(spark, sample_dir).drop("n_rows").collect(),
        )


def test_sample_estimates_yearly_means(spark, data_dir, target):
    yearly_groups = (
        read_valid_observations(data_dir, ["station_id", "obs_year"])
        .groupby("obs_year")
        .mean_temp
    )
    result = previews.sampled_yearly_average(spark, data_dir, target).collect()
    sample_groups = (
        target.table("sample/mean_temp").read().toPandas().groupby("obs_year").mean_temp
    )
    assert {row.year: row.n_rows for row in result} == {
        year: n for year, n in yearly_groups.count().items() if n >= 200
    }
    for row in result:
        population = yearly_groups.get_group(row.year)
        sample = sample_groups.get_group(row.year)
        assert (row.n_sampled, row.avg, row.std_error) == pytest.approx(
            (len(sample), sample.mean(), sample.sem())
        )
        assert abs(row.n_sampled - row.n_rows / 10) <= 2 * math.sqrt(row.n_rows)
        assert abs(row.avg - population.mean()) <= 6 * population.std() / math.sqrt(
            row.n_sampled
        )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, sample_dir, configure):
    baseline_rows = previews.sampled_yearly_average(spark, sample_dir).collect()
    configure("spark.sql.files.maxPartitionBytes", "100k")
    assert_same_rows(previews.sampled_yearly_average(spark, sample_dir), baseline_rows)
    reseeded_rows = previews.sampled_yearly_average(spark, sample_dir, seed=1).collect()
    assert sorted(row[:3] for row in reseeded_rows) != sorted(
        row[:3] for row in baseline_rows
    )


@pytest.mark.parametrize("min_share", [0.001, 0.005])
def test_frequent_words_have_full_recall_and_bounded_error(spark, data_dir, min_share):
    exact_counts = Counter(
        re.findall("[^ \r\n]+", " ".join(read_pandas(data_dir, "text_files").file_text))
    )
    threshold = min_share * exact_counts.total()
    result = approx_frequent_words(spark, data_dir, min_share=min_share).collect()
    assert (
        {row.word for row in result}
        >= {word for word, count in exact_counts.items() if count >= threshold}
        != set()
    )
    for word, estimate, total in result:
        assert total == exact_counts.total()
        assert exact_counts[word] >= threshold / 2 >= abs(estimate - exact_counts[word])
