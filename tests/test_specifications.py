"""Test that every job with a SQL specification returns the same rows as that query."""

import pytest

from gaugebook.catalog import JOBS
from tests.support import assert_matches_sql, run_sql, get_sql_spec

JOBS_WITH_SQL_SPEC = [name for name in JOBS if get_sql_spec(name)]

# Jobs that choose between a broadcast and a salted join, or have a separate code path for large groups.
SIZE_DEPENDENT_JOBS = [
    "check_job_requests",
    "run_job_requests",
    "requested_station_stats",
    "find_resent_files",
    "delivery_changes",
    "resume_file_load",
    "replace_station_years",
    "merge_feed_into_archive",
    "refresh_monthly_results",
    "station_year_quartiles",
    "export_sorted_monthly_report",
    "daily_outliers",
    "sigma_clipped_stats",
    "linked_site_averages",
    "predicted_averages",
    "stream_outlier_alerts",
]

JOBS_REQUIRING_FILES = [
    "average_by_year",
    "average_by_month",
    "stdev_by_year",
    "stdev_by_month",
    "least_squares_group_count",
    "predicted_averages_from_files",
]
EMPTY_INPUT_ROW_COUNTS = {"metric_correlations": 21, "approx_aux_group_counts": 7}


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_spec(spark, data_dir, name):
    assert (
        run_sql(data_dir, get_sql_spec(name)).limit(1).fetchall()
    ), "the tables must give the job something to find"
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, get_sql_spec(name))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_input_code_paths_match_sql_spec(spark, odd_dir, as_if_large, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, get_sql_spec(name))


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_REQUIRING_FILES]
)
def test_job_accepts_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", JOBS_REQUIRING_FILES)
def test_job_fails_without_input_paths(spark, empty_dir, name):
    with pytest.raises(ValueError, match="No input path is left"):
        JOBS[name](spark, empty_dir)
