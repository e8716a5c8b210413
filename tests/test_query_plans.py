"""Test that physical plans include the optimizations needed for large inputs."""

import re

import pytest

from gaugebook.catalog import JOBS
from gaugebook.operators import updates
from gaugebook.operators.periods import compute_period_statistic
from gaugebook.operators.skew import LookupTable
from gaugebook.sources.delivery import DeliveredFiles
from gaugebook.sources.station_csv import (
    validate_lines,
    get_quarantined_lines,
    parse_rows_by_position,
)
from gaugebook.sources.tables import read_table
from tests.support import make_df, physical_plan

SHUFFLE_COUNTS = {
    "period_summary": 2,
    "monthly_average_matrix": 2,
    "weighted_monthly_stats": 1,
    "moving_stats_30_days": 2,
    "top_stations_by_year": 2,
    "profile_metrics": 1,
    "repeated_station_days": 2,
    "reporting_gaps": 2,
    "stuck_sensor_runs": 2,
    "monthly_anomalies": 2,
    "filled_yearly_averages": 2,
    "least_squares_backtest": 2,
    "best_aux_column": 2,
    "seasonal_cycle_fit": 1,
    "metric_correlations": 1,
    "approx_monthly_quantiles": 1,
}


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_archive_is_scanned_once_and_partially_aggregated_before_shuffle(
    spark, odd_dir, name
):
    plan = physical_plan(JOBS[name](spark, odd_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == SHUFFLE_COUNTS[name]
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, odd_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(JOBS["monthly_anomalies"](spark, odd_dir))
    assert (
        "ReadSchema: struct<station_id:string,obs_year:int,obs_month:int,mean_temp:double>"
        in plan
    )
    assert "LessThanOrEqual(mean_temp,140.0)" in plan


def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        physical_plan(JOBS["top_stations_by_year"](spark, odd_dir)),
    )


def test_metric_filter_prunes_partitions(spark, odd_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    max_temp_df = JOBS["all_metrics_by_month"](spark, odd_dir).where(
        "metric = 'max_temp'"
    )
    assert re.search(r"PartitionFilters: \[[^]]*max_temp", physical_plan(max_temp_df))


def test_each_line_is_parsed_and_validated_once(spark, odd_dir, configure):
    configure("spark.sql.debug.maxToStringFields", "1000")
    delivery = DeliveredFiles(spark, odd_dir).open()
    means_plan = physical_plan(
        compute_period_statistic(
            parse_rows_by_position(delivery, {"value": "mean_temp"}),
            "value",
            "avg",
            "year",
        )
    )
    quarantine_plan = physical_plan(get_quarantined_lines(validate_lines(delivery)))
    assert (
        means_plan.count("from_csv")
        == quarantine_plan.count("from_csv")
        == quarantine_plan.count("bad_period")
        == 1
    )


def test_selective_jobs_filter_input_regardless_of_key_count(
    spark, odd_dir, target, as_if_large
):
    latest_df = updates.get_latest_messages(
        read_table(spark, odd_dir, "observation_feed")
    )
    refreshed_df = updates.recompute_affected_monthly_stats(
        read_table(spark, odd_dir, "observations"), latest_df, "mean_temp"
    )
    assert "LeftSemi" in physical_plan(refreshed_df)
    for name in ("requested_station_stats", "delivery_changes"):
        assert "LeftSemi" in physical_plan(JOBS[name](spark, odd_dir))

    files = DeliveredFiles(spark, odd_dir)
    assert files.only(LookupTable(files.listing().limit(2))).open().count() == 2

    table = target.keyed_table("values", ["key"])
    table.upsert(
        make_df(spark, "key string, value int", [("a", 1), ("b", 2), (None, 3)])
    )
    assert {
        row.value
        for row in table.read(
            only=make_df(spark, "key string", [("a",), (None,)])
        ).collect()
    } == {1, 3}
