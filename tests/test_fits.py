"""Tests that least-squares jobs without a SQL specification match NumPy's solvers on the same input."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from gaugebook.plans.climate import station_and_year_effects
from gaugebook.plans.least_squares import (
    aux_mean_features,
    least_squares_by_location,
    predicted_averages,
    robust_line_fit,
    seasonal_cycle_fit,
)
from tests.odd_tables import make_observation
from tests.support import (
    append_to_table,
    assert_same_rows,
    least_squares,
    monthly_mean_temperatures,
    read_pandas,
    read_valid_observations,
)


def test_fit_by_location_matches_numpy(spark, data_dir):
    stations = read_pandas(data_dir, "stations").query(
        "-90 <= latitude <= 90 and -500 <= elevation <= 9000"
    )
    expected = []
    for period, group in (
        monthly_mean_temperatures(data_dir)
        .merge(stations)
        .groupby(["obs_year", "obs_month"])
    ):
        abs_lat = group.latitude.abs()
        elev_km = group.elevation / 1000
        if (
            len(group) >= 5
            and min(abs_lat.nunique(), elev_km.nunique()) > 1
            and abs_lat.corr(elev_km) ** 2 <= 0.9999
        ):
            coefficients, rmse = least_squares([abs_lat, elev_km], group.mean_temp)
            expected.append((*period, len(group), *coefficients, rmse))
    assert expected
    assert_same_rows(least_squares_by_location(spark, data_dir), expected, 1e-7)


def test_seasonal_cycle_fit_matches_numpy(spark, data_dir):
    expected = []
    for station, group in read_valid_observations(
        data_dir, ["station_id", "obs_date"]
    ).groupby("station_id"):
        if group.obs_date.dt.month.nunique() == 12:
            angle = (
                2
                * np.pi
                * (group.obs_date - pd.Timestamp("2000-01-01")).dt.days
                / 365.25
            )
            coefficients, rmse = least_squares(
                [np.cos(angle), np.sin(angle)], group.mean_temp
            )
            expected.append(
                (station, len(group), *coefficients, np.hypot(*coefficients[1:]), rmse)
            )
    assert expected
    assert_same_rows(seasonal_cycle_fit(spark, data_dir), expected, 1e-7)


def huber_loss(residuals: np.ndarray) -> float:
    return np.where(
        np.abs(residuals) <= 5, residuals**2 / 2, 5 * (np.abs(residuals) - 2.5)
    ).mean()


def min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    residuals = np.zeros(len(x))
    for _ in range(300):
        coefficients = np.polyfit(x, y, 1, w=np.maximum(np.abs(residuals), 5) ** -0.5)
        residuals = y - np.polyval(coefficients, x)
    return huber_loss(residuals)


def check_huber_lines(spark, data_dir: str) -> None:
    fits_by_station = {
        row.inventoryId: row for row in robust_line_fit(spark, data_dir).collect()
    }
    assert fits_by_station
    for station, group in read_valid_observations(
        data_dir, ["station_id"], ["mean_temp", "mean_dewpoint"]
    ).groupby("station_id"):
        x = group.mean_dewpoint.to_numpy()
        y = group.mean_temp.to_numpy()
        if len(x) >= 30 and x.min() < x.max():
            fit = fits_by_station.pop(station)
            assert fit.n == len(x)
            assert fit.loss == pytest.approx(
                huber_loss(y - fit.intercept - fit.slope * x), abs=1e-9
            )
            assert fit.loss <= min_huber_loss(x, y) + 1e-9
    assert not fits_by_station


def test_robust_fit_minimizes_huber_loss(spark, data_dir):
    check_huber_lines(spark, data_dir)


def test_robust_fit_with_stations_split_across_tasks(spark, odd_dir, as_if_large):
    check_huber_lines(spark, odd_dir)


def test_robust_fit_with_mostly_outliers(spark, tmp_path):
    rng = np.random.default_rng(3)
    points_by_station = {
        "noise": rng.uniform(-130, 140, (31, 2)),
        "two levels": [(x, 100 * (-1) ** x) for x in range(40)],
        "lone lever": [(0, y) for y in rng.normal(0, 30, 40)] + [(140, -130)],
    }
    rows = [
        make_observation(
            station, date(2020, 1, 1), mean_dewpoint=float(x), mean_temp=float(y)
        )
        for station, points in points_by_station.items()
        for x, y in points
    ]
    append_to_table(tmp_path, "observations", rows)
    check_huber_lines(spark, str(tmp_path))


def check_year_effects(spark, data_dir: str) -> None:
    means = monthly_mean_temperatures(data_dir)
    design_matrix = pd.get_dummies(means.obs_year, dtype=float).assign(
        value=means.mean_temp
    )
    demeaned = design_matrix - design_matrix.groupby(
        [means.station_id, means.obs_month]
    ).transform("mean")
    effects = np.linalg.lstsq(
        demeaned.drop(columns="value"), demeaned["value"], rcond=1e-10
    )[0]
    expected = (
        means.groupby("obs_year")
        .mean_temp.agg(["count", "mean"])
        .assign(level=effects + means.mean_temp.mean())
    )
    assert_same_rows(station_and_year_effects(spark, data_dir), expected.itertuples())


def test_year_effects_with_many_years(spark, tmp_path):
    rows = [
        make_observation(station, date(year, 1, 1), mean_temp=baseline + year % 7)
        for station, baseline, years in (
            ("early", 10.0, range(1000, 1600)),
            ("late", 30.0, range(1500, 2001)),
        )
        for year in years
    ]
    append_to_table(tmp_path, "observations", rows)
    effects = station_and_year_effects(spark, str(tmp_path)).collect()
    assert len(effects) == 1001
    assert np.ptp([row.adjusted_avg - row.year % 7 for row in effects]) < 1e-9


def test_year_effects_match_numpy(spark, data_dir):
    check_year_effects(spark, data_dir)


def test_year_effects_with_disconnected_year_groups(spark, tmp_path):
    years_by_station = {
        "early": (2001, 2002, 2003),
        "overlapping": (2003, 2004),
        "late": (2010, 2011),
        "alone": (2020,),
    }
    rows = [
        make_observation(
            station,
            date(year, 1, 1) + timedelta(offset),
            mean_temp=float(year * len(station) % 17 + offset),
        )
        for station, station_years in years_by_station.items()
        for year in station_years
        for offset in (0, 40)
    ]
    append_to_table(tmp_path, "observations", rows)
    check_year_effects(spark, str(tmp_path))


@pytest.mark.parametrize("job", [aux_mean_features, predicted_averages])
def test_output_is_sorted_by_year(spark, odd_dir, as_if_large, job):
    years = [row.year or 0 for row in job(spark, odd_dir).collect()]
    assert years == sorted(years)


def test_aux_column_must_be_numeric(spark, odd_dir):
    with pytest.raises(ValueError, match="not numeric"):
        aux_mean_features(spark, odd_dir, aux="obs_date")
