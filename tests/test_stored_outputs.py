"""Tests for the jobs' stored outputs and logs, using synthetic data small enough to verify by hand."""

import logging
import math
from datetime import date, datetime
from pathlib import Path

import pytest

from gaugebook.catalog import JOBS
from gaugebook.schemas import STANDARD_HEADER
from tests.odd_tables import make_message, metric_specs, make_observation
from tests.support import append_to_table, assert_same_rows, get_log_args

# Station A's temperature is twice its dewpoint plus one, on average. The last line has an invalid date.
STATION_CSV = f"""{STANDARD_HEADER}
A,2019-01-01,2019,1,3,1,,,,,,
A,2020-01-01,2020,1,4,2,,,,,,
A,2020-02-01,2020,2,6,2,,,,,,
A,2020-02-30,2020,2,,,,,,,,
"""
STATION_CSV_PATH = "s3a://days/a.csv"


@pytest.fixture
def run(spark, tmp_path, target, caplog):
    """Return a function that appends rows to input tables, passed as keyword arguments, and then runs a job."""
    append_to_table(tmp_path, "metric_specs", metric_specs())
    append_to_table(
        tmp_path,
        "observation_files",
        [(STATION_CSV_PATH, datetime(2025, 1, 1), STATION_CSV)],
    )
    caplog.set_level(logging.INFO, "gaugebook")

    def append_and_run(job: str, **tables: list):
        for name, rows in tables.items():
            append_to_table(tmp_path, name, rows)
        return JOBS[job](
            spark, str(tmp_path), *([] if job == "aux_mean_features" else [target])
        )

    return append_and_run


def make_requests() -> list[dict]:
    job_inputs = [
        ("average_by_year", STATION_CSV_PATH),
        ("stdev_by_year", STATION_CSV_PATH),
        ("least_squares", STATION_CSV_PATH),
        ("median", STATION_CSV_PATH),
    ]
    columns = {"metric_column": "Mean_Temp", "aux_column": "Month"}
    return [
        {"request_id": request_id, "job_name": job, "input_paths": [path]} | columns
        for request_id, (job, path) in enumerate(
            [*job_inputs, ("stdev_by_month", "s3a://days/absent.csv")]
        )
    ]


def make_point(year: int, dewpoint: float | None, temperature: float, **values) -> dict:
    return make_observation(
        "A", date(year, 1, 1), mean_dewpoint=dewpoint, mean_temp=temperature, **values
    )


def test_invalid_requests_are_stored_with_outcome(run, target):
    run("check_job_requests", job_requests=make_requests())
    rejected_df = (
        target.table("refused_requests").read().select("request_id", "outcome")
    )
    assert_same_rows(rejected_df, [(3, "unknown_job"), (4, "path_not_found")])


def test_requests_write_to_both_collections_and_skipped_requests_are_recorded(
    run, target
):
    run("run_job_requests", job_requests=make_requests())
    key_columns = ("request_id", "grain", "metric", "year", "inventoryId")
    averages_df = target.collection("averages").read().select(*key_columns, "avg")
    assert_same_rows(
        averages_df,
        [
            (0, "year", "mean_temp", 2019, "A", 3.0),
            (0, "year", "mean_temp", 2020, "A", 5.0),
        ],
    )
    stdev_df = target.collection("stdev").read().select("request_id", "year", "stdev")
    assert_same_rows(stdev_df, [(1, 2019, None), (1, 2020, 2**0.5)])
    skipped_df = target.table("requests_not_run").read().select("request_id", "reason")
    assert_same_rows(
        skipped_df, [(2, "other_job"), (3, "unknown_job"), (4, "path_not_found")]
    )


def test_rejected_messages_are_stored_without_duplicates(run, target):
    missing_key = make_message(1, "2025-01-02", None, "2025-01-01", 1.0)
    valid = make_message(2, "2025-01-02", "A", "2025-01-01", 2.0)
    run(
        "merge_feed_into_archive",
        observations=[],
        observation_feed=[missing_key, missing_key, valid],
    )
    run(
        "merge_feed_into_archive",
        observation_feed=[valid | {"message_id": 3, "obs_date": None}],
    )
    rejected_df = target.keyed_table("rejected_messages", ["message_id"]).read()
    assert_same_rows(
        rejected_df.select("message_id", "mean_temp"), [(1, 1.0), (3, 2.0)]
    )


@pytest.mark.parametrize("job", ["predicted_averages", "predicted_averages_from_files"])
def test_predictions_are_appended(run, target, caplog, job):
    run(
        job,
        observations=[
            make_point(2019, 1.0, 3.0),
            make_point(2020, 2.0, 4.0),
            make_point(2020, 2.0, 6.0),
        ],
    )
    assert get_log_args(caplog, "predictions of") == (2, "mean_temp", "mean_dewpoint")
    run(job)
    stored_df = (
        target.collection("predicted_averages")
        .read()
        .select("job", "year", "aux_value", "avg", "predicted_avg")
    )
    assert_same_rows(
        stored_df, [(job, 2019, 1.0, 3.0, 3.0), (job, 2020, 2.0, 5.0, 5.0)] * 2
    )


def test_next_year_trend_forecast_is_appended(run, target):
    days = [
        date(year, month, 1) for year in (2018, 2019, 2020) for month in range(1, 13)
    ]
    run(
        "yearly_trend_forecast",
        observations=[
            make_observation("A", day, mean_temp=day.year - 2000.0) for day in days
        ],
    )
    stored_df = (
        target.collection("predicted_averages")
        .read()
        .select("job", "year", "inventoryId", "predicted_avg")
    )
    assert_same_rows(stored_df, [("yearly_trend_forecast", 2021, "A", 21.0)])


def test_sentinels_are_nulled_in_clean_rows_and_preserved_in_quarantined_rows(
    run, target
):
    run(
        "validate_observations",
        observations=[
            make_point(2019, math.nan, 9999.9),
            make_point(2020, 500.0, 9999.9),
        ],
    )
    stored_df = (
        target.table("validated_observations")
        .read()
        .select("verdict", "outcome", "mean_dewpoint", "mean_temp")
    )
    assert_same_rows(
        stored_df,
        [("clean", "ok", None, None), ("quarantined", "out_of_range", 500.0, 9999.9)],
    )


def test_delivery_is_partitioned_by_year_and_invalid_lines_are_quarantined(
    spark, run, target
):
    run("load_observation_files")
    (batch,) = target.table("delivery").current_batches()
    assert {path.name for path in Path(batch.folder).glob("verdict=loaded/*")} == {
        "obs_year=2019",
        "obs_year=2020",
    }
    partition_df = spark.read.parquet(f"{batch.folder}/verdict=loaded/obs_year=2020")
    assert_same_rows(partition_df.select("mean_temp"), [(4.0,), (6.0,)])
    quarantined_df = spark.read.parquet(f"{batch.folder}/verdict=quarantined").select(
        "line_no", "reason", "raw_line"
    )
    assert_same_rows(quarantined_df, [(5, "bad_date", "A,2020-02-30,2020,2,,,,,,,,")])


def test_logs_count_of_groups_without_aux_value(run, caplog):
    rows = [
        make_point(2019, 1.0, 3.0),
        make_point(2019, 1.0, 5.0),
        *[make_point(2019, None, 1.0)] * 2,
        make_point(2020, math.nan, 1.0),
    ]
    assert run("aux_mean_features", observations=rows).collect() == [
        (2019, "A", 1.0, 4.0, [1.0])
    ]
    assert get_log_args(caplog, "groups have no number") == (2, "mean_dewpoint")


def test_model_jobs_log_row_counts_and_prediction_error(run, caplog):
    features = ("mean_dewpoint", "max_temp", "min_temp", "mean_windspeed")
    samples = [
        {name: float(mask >> bit & 1) for bit, name in enumerate(features)}
        for mask in range(16)
    ]
    rows = [
        make_observation(
            "A", date(2020, 1, 1), mean_temp=2 * sample["max_temp"], **sample
        )
        for sample in samples
    ]
    run(
        "multi_feature_least_squares", observations=[*rows, make_point(2020, None, 1.0)]
    )
    assert get_log_args(caplog, "are left out") == ("mean_temp", 16, 1)

    feed = [
        make_message(n, "2025-01-02", "A", "2025-01-01", value, **samples[2])
        for n, value in enumerate([5.0, 9999.9])
    ]
    run("score_feed_with_saved_model", observation_feed=feed)
    assert get_log_args(caplog, "labelled messages") == pytest.approx((3.0, 1))


def test_external_readers_see_only_latest_export(spark, run, target):
    for temperature in (1.0, 3.0):
        run(
            "export_station_documents",
            observations=[make_point(2020, None, temperature)],
            stations=[],
        )
        run("export_sorted_monthly_report")
    documents_df = spark.read.json(target.path("station_documents/mean_temp"))
    assert_same_rows(
        documents_df.selectExpr("inventoryId", "series[0].avg"), [("A", 2.0)]
    )
    report_df = spark.read.csv(target.path("monthly_report/mean_temp"), header=True)
    assert_same_rows(report_df, [("2020", "1", "A", "2.0")])
