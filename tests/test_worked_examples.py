"""Check hand-calculated results on synthetic data to catch bugs shared by a job and its reference SQL."""

import math
from datetime import date, datetime

import pytest

from gaugebook.catalog import JOBS
from gaugebook.schemas import INVENTORY_HEADER, MONTH_COUNTS, STANDARD_HEADER
from tests.odd_tables import make_message, metric_specs, make_observation
from tests.support import append_to_table, assert_same_rows

SQRT_2 = math.sqrt(2)


def day(station: str | None, iso_date: str, mean_temp: float | None, **values) -> dict:
    return make_observation(
        station, date.fromisoformat(iso_date), mean_temp=mean_temp, **values
    )


def make_station_file(
    name: str, modified_day: int, *lines: str, header: str = STANDARD_HEADER
) -> tuple:
    return (
        f"s3a://days/{name}",
        datetime(2025, 1, modified_day),
        "\n".join([header, *lines]),
    )


def make_inventory_entry(station: str, year: int, **counts: int) -> dict:
    return {"station_id": station, "inv_year": year} | counts


@pytest.fixture
def given(tmp_path):
    """Return a function that populates input tables, passed as keyword arguments."""
    append_to_table(tmp_path, "metric_specs", metric_specs())

    def populate_tables(**tables: list) -> None:
        for name, rows in tables.items():
            append_to_table(tmp_path, name, rows)

    return populate_tables


@pytest.fixture
def expect(spark, tmp_path):
    """Return a function that asserts a job's output, optionally filtered by `where`, matches the expected rows."""

    def assert_job_output(job: str, *expected_rows: tuple, where: str = "true") -> None:
        assert_same_rows(JOBS[job](spark, str(tmp_path)).where(where), expected_rows)

    return assert_job_output


def test_single_station_summaries(given, expect):
    given(
        observations=[
            day("A", "2020-01-01", 1.0, temp_count=3),
            day("A", "2020-01-30", 3.0, temp_count=1),
            day("A", "2020-03-01", 8.0, temp_count=0),
            day("A", "2020-03-02", 9999.9),
        ]
    )
    overall_stats = (3, 4.0, math.sqrt(13))
    expect(
        "period_summary",
        ("station_month", "A", 2020, 1, 2, 2.0, SQRT_2),
        ("station_month", "A", 2020, 3, 1, 8.0, None),
        ("station_year", "A", 2020, None, *overall_stats),
        ("station", "A", None, None, *overall_stats),
        ("year", None, 2020, None, *overall_stats),
        ("all", None, None, None, *overall_stats),
    )
    expect("monthly_average_matrix", ("A", 2020, 2.0, None, 8.0, *[None] * 9, 2, None))
    expect("weighted_monthly_stats", (2020, 1, "A", 2, 4, 1.5, 1.0))
    expect(
        "all_metrics_by_month",
        ("mean_temp", 2020, 3, "A", 1, 8.0, None),
        where="month = 3",
    )
    expect(
        "append_to_collections",
        (6, "averages", "year", "mean_temp", 2020, None, "A", 2502.975),
        where="run = 6",
    )
    expect("reporting_gaps", ("A", date(2020, 1, 31), date(2020, 2, 29), 30))
    expect(
        "moving_stats_30_days",
        ("A", date(2020, 1, 1), 1, 1.0, None),
        ("A", date(2020, 1, 30), 2, 2.0, SQRT_2),
        ("A", date(2020, 3, 1), 1, 8.0, None),
    )


def test_duplicate_and_invalid_values(given, expect):
    first_day_rows = [
        day("A", "2020-01-01", value)
        for value in (1.0, 1.0, 5.0, None, math.nan, 9999.9, 141.0)
    ]
    given(observations=[*first_day_rows, day("A", "2020-01-02", 5.0)])
    expect("repeated_station_days", ("A", date(2020, 1, 1), 7, 6, 1.0, 5.0))
    expect("clean_monthly_stats", (2020, 1, "A", 2, 4.0, SQRT_2, False))
    expect(
        "profile_metrics",
        ("mean_temp", 2020, 1, 1, 1, 1, 4, 1.0, 5.0, 3.0),
        where="metric = 'mean_temp'",
    )


def test_single_outlier_in_constant_series(given, expect):
    baseline_rows = [
        day("A", f"{year}-01-0{day_num}", 0.0)
        for year in range(2010, 2017)
        for day_num in range(1, 6)
    ]
    outlier = make_message(2, "2025-01-02", "A", "2025-01-01", 25.0)
    given(
        observations=[*baseline_rows, day("A", "2020-01-01", 36.0)],
        observation_feed=[
            make_message(1, "2025-01-02", "A", "2025-01-01", 19.0),
            outlier,
            outlier,
        ],
    )
    expect("daily_outliers", ("A", date(2020, 1, 1), 36.0, 1, 35 / 6))
    expect("sigma_clipped_stats", ("A", 1, 35, 1, 1, 0.0, 0.0))
    expect("stream_outlier_alerts", (2, "A", date(2025, 1, 1), 25.0, 4.0))
    expected_run = ("A", "mean_temp", date(2010, 1, 1), date(2010, 1, 5), 5, 0.0)
    expect("stuck_sensor_runs", expected_run, where="year(run_start) = 2010")


def test_rankings(given, expect):
    readings = {
        "steady": [5.0] * 100,
        "swinging": [0.0, 2.0] * 50,
        "too few": [9.0] * 99,
    }
    given(
        observations=[
            day(station, "2020-01-01", value)
            for station, values in readings.items()
            for value in values
        ]
    )
    expect(
        "top_stations_by_year",
        (2020, "avg", 1, "steady", 100, 5.0),
        (2020, "avg", 2, "swinging", 100, 1.0),
        (2020, "stdev", 1, "swinging", 100, math.sqrt(100 / 99)),
        (2020, "stdev", 2, "steady", 100, 0.0),
    )


def test_normals_anomalies_and_cross_station_aggregates(given, expect):
    means = {
        "A": {2017: 1.0, 2019: 2.0, 2020: 6.0},
        "B": {2017: 10.0, 2019: 10.0, 2020: 10.0},
    }
    given(
        observations=[
            day(name, f"{year}-01-01", value)
            for name in means
            for year, value in means[name].items()
        ],
        stations=[
            {"station_id": "A", "country": "XX", "latitude": 0.0, "longitude": 0.0},
            {
                "station_id": "B",
                "country": "XX",
                "latitude": 60.0,
                "longitude": 0.0,
                "previous_id": "A",
            },
        ],
    )
    expect("monthly_normals", ("A", 1, 3, 3.0, math.sqrt(7)), ("B", 1, 3, 10.0, 0.0))
    anomalies = [
        (2017, 1, "A", 1.0, -2.0, None),
        (2019, 1, "A", 2.0, -1.0, None),
        (2020, 1, "A", 6.0, 3.0, 4.0),
    ]
    expect("monthly_anomalies", *anomalies, where="inventoryId = 'A'")
    expect(
        "country_monthly_stats",
        ("XX", 2020, 1, 2, 2, 8.0, 2 * SQRT_2),
        where="year = 2020",
    )
    weight_a, weight_b = (
        math.cos(math.radians(centre_lat)) for centre_lat in (2.5, 62.5)
    )
    expect(
        "global_anomaly_index",
        (2020, 1, 2, 2, 3 * weight_a / (weight_a + weight_b)),
        where="year = 2020",
    )
    expect("linked_site_averages", ("A", 2020, 2, 2, 8.0), where="year = 2020")


def test_missing_months_are_imputed_from_normals(given, expect):
    rows = [
        day("A", f"{year}-{month:02}-01", float(month))
        for year in (2017, 2018, 2019)
        for month in range(1, 13)
    ]
    given(observations=[*rows, day("A", "2020-01-01", 1.0)])
    expect("filled_yearly_averages", (2020, "A", 1, 1.0, 6.5), where="year = 2020")


def test_linear_regression_on_three_points(given, expect):
    points = [
        ("2019-01-01", 0.0, 0.0),
        ("2019-01-02", 1.0, 2.0),
        ("2020-01-01", 2.0, 1.0),
    ]
    message = make_message(1, "2025-01-02", "B", "2025-01-01", 1.0, mean_dewpoint=1.0)
    given(
        observations=[
            day("A", iso_date, y, mean_dewpoint=x) for iso_date, x, y in points
        ]
        * 10,
        observation_feed=[message] * 2,
    )
    expect("least_squares_fit", ("A", 3, 0.5, 0.5, 0.25))
    expect("least_squares_backtest", ("A", 2020, 20, 10, 3.0, 0.0))
    expect("best_aux_column", ("A", "mean_dewpoint", 30, 0.25, 0.5, 0.5))
    expect(
        "metric_correlations", ("mean_dewpoint", "mean_temp", 30, 0.5), where="n > 0"
    )
    expect("stream_least_squares", ("A", 30, 0, 0.5, 0.5), ("B", 1, 1, None, None))


def test_inventory(given, expect):
    full_year = dict.fromkeys(MONTH_COUNTS, 1)
    given(
        inventory=[
            *(
                make_inventory_entry("B", year, **full_year)
                for year in (2015, 2017, 2018)
            ),
            *[make_inventory_entry("A", 2020, n_feb=4)] * 2,
        ],
        inventory_files=[
            (
                "new.csv",
                f"{INVENTORY_HEADER}\nA,,2020,9\nB,,2015,12\nB,,2017,6,6\nC,,2020,n/a",
            )
        ],
        observations=[day("A", "2020-01-01", 2.0), day("C", "2020-01-01", 3.0)],
        stations=[{"station_id": "A", "station_name": "Hill", "country": "XX"}],
    )
    changes = [
        ("A", 2020, "changed", 8, 9),
        ("B", 2018, "removed", 12, None),
        ("C", 2020, "added", None, 0),
    ]
    expect("inventory_changes", *changes)
    expect(
        "inventory_station_coverage",
        ("A", 2020, 2020, 1, 1, 0),
        ("B", 2015, 2018, 3, 36, 2),
    )
    expect(
        "averages_with_inventory",
        (2020, "A", "Hill", "XX", 1, 2.0, 2, 8),
        (2020, "C", None, None, 1, 3.0, 0, None),
    )
    discrepancies = [
        ("A", 2020, 1, "not_listed", 0, 1),
        ("A", 2020, 2, "not_loaded", 8, 0),
    ]
    expect("inventory_reconciliation", *discrepancies, where="inventoryId = 'A'")


def test_feed_and_requests(given, expect):
    correction = make_message(1, "2020-01-10 08:00", "A", "2020-01-02", 5.0)
    request = {
        "request_id": 7,
        "job_name": "average_by_year",
        "inventory_id": "A",
        "metric_column": "MEAN_TEMP",
    }
    given(
        observations=[
            day("A", "2020-01-01", 1.0),
            day("A", "2020-01-02", 2.0),
            day("A", "2020-02-01", 6.0),
        ],
        observation_feed=[
            correction,
            correction,
            make_message(2, "2020-01-10 09:00", "B", "2020-01-09", None),
        ],
        job_requests=[request],
    )
    expect(
        "refresh_monthly_results",
        (2020, 1, "A", 2, 3.0, 2 * SQRT_2, True),
        (2020, 2, "A", 1, 6.0, None, False),
    )
    expect("stream_feed_delays", (date(2020, 1, 10), 3, 2, 1, 1, 4.5, 8))
    expect("requested_station_stats", (7, 2020, None, 3, 3.0))


def test_file_ingestion(given, expect):
    lines = ["A,2020-01-01,2020,1,4.5,,900,,,,,", "A,2020-01-02,2020,1,N/A,,,,,,,"]
    reordered_file = make_station_file(
        "c.csv", 3, "1,1.5,A,2020", header="month,mean_temp,id,year"
    )
    given(
        observation_files=[
            make_station_file("a.csv", 1, *lines),
            make_station_file("b.csv", 2, *lines),
            reordered_file,
        ],
        observations=[day("A", "2020-01-01", 1.0), day("A", "2020-06-01", 2.0)],
    )
    path_a = "s3a://days/a.csv"
    path_b = "s3a://days/b.csv"
    expect("find_resent_files", (path_b, path_a, 2))
    expect("delivery_changes", (2020, "A", path_b, 2, 1, 1.5, 4.5))
    expect("replace_station_years", (2020, "A", path_b, 1, 4.5))
    expect("read_files_by_header", (2020, 1, "A", 5, 3.5, 900.0))
    expect("resume_file_load", (path_a, 1, 1, 1), (path_b, 1, 1, 1))
    expect(
        "quarantine_observation_lines",
        (path_a, 3, "bad_number", lines[1]),
        (path_b, 3, "bad_number", lines[1]),
    )
    types = [
        (path_a, "Mean_Temp", "string", 2, 1),
        (path_a, "Mean_Pressure", "integer", 1, 0),
    ]
    expect(
        "infer_column_types",
        *types,
        where=f"file_path = '{path_a}' AND column_name RLIKE 'Mean_(Temp|Pressure)'",
    )


def test_word_count_by_language(given, expect):
    given(documents=[(1, "a a  b ", "en"), (2, "a\n", "en"), (3, "a", None)])
    expect(
        "word_count_by_language",
        ("en", "a", 3, 2),
        ("en", "", 1, 1),
        ("en", "b", 1, 1),
        (None, "a", 1, 1),
    )
