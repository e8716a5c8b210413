"""Test neighbor search, site linking and homogenization using brute-force results and injected step changes."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from gaugebook.operators.neighbors import find_nearest_stations
from gaugebook.operators.sites import link_sites
from gaugebook.plans import network
from gaugebook.sources.target import Target
from tests.odd_tables import make_observation
from tests.support import (
    append_to_table,
    assert_same_rows,
    make_df,
    monthly_mean_temperatures,
    read_pandas,
    read_valid_observations,
)

INJECTED_STEP_CHANGES = [
    ("s1", date(2018, 4, 1), 3.0),
    ("s4", date(2017, 1, 1), -2.5),
    ("s4", date(2020, 9, 1), 4.0),
]


def brute_force_neighbors(stations_pdf: pd.DataFrame) -> list[tuple]:
    valid_pdf = stations_pdf.query("-90 <= latitude <= 90 and -180 <= longitude <= 180")
    latitudes = np.radians(valid_pdf.latitude.to_numpy())
    longitudes = np.radians(valid_pdf.longitude.to_numpy())
    pairs = []
    for station, latitude, longitude in zip(
        valid_pdf.station_id, latitudes, longitudes, strict=True
    ):
        longitude_term = (
            np.cos(latitude)
            * np.cos(latitudes)
            * np.sin((longitudes - longitude) / 2) ** 2
        )
        haversine = np.minimum(
            np.sin((latitudes - latitude) / 2) ** 2 + longitude_term, 1
        )
        distances_m = np.rint(2 * 6_371_000 * np.arcsin(np.sqrt(haversine))).astype(int)
        candidates = [
            (dist, neighbor)
            for dist, neighbor in zip(distances_m, valid_pdf.station_id, strict=True)
            if neighbor != station
        ]
        pairs += [
            (station, neighbor, dist)
            for dist, neighbor in sorted(candidates)[:5]
            if dist <= 50_000
        ]
    return pairs


def test_neighbor_comparison(spark, data_dir):
    means_pdf = (
        monthly_mean_temperatures(data_dir)
        .set_index(["obs_year", "obs_month", "station_id"])
        .mean_temp.unstack()
    )
    expected = []
    for station, neighbor, distance_m in brute_force_neighbors(
        read_pandas(data_dir, "stations")
    ):
        overlap_pdf = means_pdf.reindex(columns=[station, neighbor]).dropna()
        diffs = overlap_pdf[station] - overlap_pdf[neighbor]
        stats = (
            diffs.mean() if len(diffs) else None,
            diffs.std() if len(diffs) > 1 else None,
        )
        expected.append((station, neighbor, distance_m, len(diffs), *stats))
    assert expected
    assert_same_rows(network.neighbor_comparison(spark, data_dir), expected)


@pytest.mark.parametrize("large", [False, True])
def test_nearest_stations_in_dense_clusters_and_at_pole_and_antimeridian(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = np.random.default_rng(5)
    clusters = [
        (10, 20, 0),
        (10, 20, 1e-5),
        (10, 20, 1e-3),
        (10, 20, 0.4),
        (-30, 180, 0.3),
        (0, 0, 2),
        (0, 90, 1e-2),
    ]
    coordinates = [
        (lat + rng.normal(0, std), lon + rng.normal(0, std))
        for lat, lon, std in clusters * 60
    ]
    coordinates += [
        (90 - rng.choice([0, rng.uniform(0, 0.5)]), rng.uniform(-180, 180))
        for _ in range(40)
    ]
    rows = [
        {
            "station_id": f"id {i}",
            "latitude": latitude,
            "longitude": (longitude + 180) % 360 - 180,
        }
        for i, (latitude, longitude) in zip(
            rng.permutation(len(coordinates)), coordinates, strict=True
        )
    ]
    neighbors_df = find_nearest_stations(make_df(spark, "stations", rows), 5, 50_000)
    assert_same_rows(neighbors_df, brute_force_neighbors(pd.DataFrame(rows)))


def test_link_sites_handles_long_chains_cycles_and_stars(spark):
    rng = np.random.default_rng(2)
    chain, cycle, star = (
        [f"{prefix} {i:03d}" for i in rng.permutation(70)] for prefix in "crs"
    )
    edges = [
        *zip(chain[1:], chain, strict=False),
        *zip(cycle, [*cycle[1:], cycle[47]], strict=True),
    ]
    edges += [(station, star[0]) for station in star]
    sites_df = link_sites(
        make_df(spark, "station_id string, previous_id string", edges)
    )
    assert_same_rows(
        sites_df,
        [(station, min(site)) for site in (chain, cycle, star) for station in site],
    )


@pytest.fixture(scope="module")
def homogenized(spark, tmp_path_factory) -> tuple[Target, dict]:
    """Homogenize synthetic data for seven nearby stations and an isolated one, with spikes and ``INJECTED_STEP_CHANGES``."""
    rng = np.random.default_rng(11)
    base_dir = tmp_path_factory.mktemp("planted")
    days = [date(2015, 1, 1) + timedelta(offset) for offset in range(0, 8 * 365, 2)]
    base_temps = {
        day: 50 - 15 * np.cos(day.timetuple().tm_yday / 58) + rng.normal(0, 6)
        for day in days
    }
    latitudes = {f"s{i}": 40 + i / 20 for i in range(7)} | {"lone": -40.0}
    rows = []
    for station, latitude in latitudes.items():
        for day in days:
            shift = sum(
                delta
                for name, start, delta in INJECTED_STEP_CHANGES
                if name == station and day >= start
            )
            noise = rng.normal(0, 1) + 40 * (rng.random() < 0.002)
            rows.append(
                make_observation(
                    station,
                    day,
                    mean_temp=base_temps[day] + latitude / 10 + shift + noise,
                )
            )
    append_to_table(
        base_dir, "observations", [row for row in rows if rng.random() < 0.9]
    )
    station_rows = [
        {"station_id": name, "latitude": latitude, "longitude": 5.0}
        for name, latitude in latitudes.items()
    ]
    append_to_table(base_dir, "stations", station_rows)
    target = Target(spark, str(base_dir / "target"))
    trends_df = network.homogenized_trends(spark, str(base_dir), target)
    return target, {row.inventoryId: row for row in trends_df.collect()}


def test_detects_injected_step_changes_without_false_positives(homogenized):
    target, _ = homogenized
    detected = sorted(target.table("series_steps/mean_temp").read().collect())
    assert [(row.inventoryId, date(row.year, row.month, 1)) for row in detected] == [
        step[:2] for step in INJECTED_STEP_CHANGES
    ]
    assert [row.step for row in detected] == pytest.approx(
        [delta for _, _, delta in INJECTED_STEP_CHANGES], abs=0.3
    )


def test_series_is_adjusted_to_latest_segment(homogenized):
    target, _ = homogenized
    for row in target.table("homogenized_series/mean_temp").read().collect():
        month = date(row.year, row.month, 1)
        adjustment = sum(
            delta
            for name, start, delta in INJECTED_STEP_CHANGES
            if name == row.inventoryId and start > month
        )
        assert row.adjusted_avg - row.avg == pytest.approx(
            adjustment, abs=0.4 if adjustment else 0
        )


def test_homogenization_removes_spurious_trend(homogenized):
    _, trends = homogenized
    regional_slope = np.mean(
        [trends[station].raw_slope for station in ("s0", "s2", "s3", "s5", "s6")]
    )
    assert trends["s1"].raw_slope - regional_slope > 0.4
    assert trends["s1"].adjusted_slope == pytest.approx(regional_slope, abs=0.1)
    assert trends["lone"].adjusted_slope == pytest.approx(trends["lone"].raw_slope)


def test_status_distinguishes_untested_from_homogeneous_stations(homogenized):
    target, trends = homogenized
    expected = dict.fromkeys(trends, "no_step_found") | {
        "s1": "corrected",
        "s4": "corrected",
        "lone": "untested",
    }
    assert {station: row.status for station, row in trends.items()} == expected
    series_df = target.table("homogenized_series/mean_temp").read()
    assert_same_rows(
        series_df.select("inventoryId", "status").distinct(), expected.items()
    )


@pytest.mark.parametrize(
    "rise", ["4", "4 - 8 * (crc32(station_id) % 2)"], ids=["all up", "up or down"]
)
def test_detects_injected_step_changes_at_testable_stations_in_sparse_sample(
    spark, sample_dir, tmp_path, rise
):
    def get_statuses(data_dir) -> dict[str, str]:
        return dict(
            network.homogenize_station_series(spark, str(data_dir))
            .select("inventoryId", "status")
            .collect()
        )

    source_dir = Path(sample_dir).with_name("sf0.1")
    is_selected = "crc32(station_id) % 5 = 0"
    archive_df = spark.read.parquet(str(source_dir / "observations.parquet"))
    # Inject a four-degree step change somewhere in the middle half of each selected station's time series.
    is_after_step = "percent_rank() OVER (PARTITION BY station_id ORDER BY obs_date) > 0.25 + crc32(station_id) % 101 / 200"
    shifted_expr = (
        f"mean_temp + if({is_selected} AND {is_after_step}, {rise}, 0) AS mean_temp"
    )
    archive_df.selectExpr("* EXCEPT (mean_temp)", shifted_expr).write.parquet(
        str(tmp_path / "observations.parquet")
    )
    (tmp_path / "stations.parquet").symlink_to(source_dir / "stations.parquet")
    selected_ids = {
        row.station_id
        for row in archive_df.where(is_selected)
        .select("station_id")
        .distinct()
        .collect()
    }

    statuses_before = get_statuses(source_dir)
    statuses_after = get_statuses(tmp_path)
    homogeneous_ids = {
        station
        for station, status in statuses_before.items()
        if status == "no_step_found"
    }
    corrected_ids = {
        station for station, status in statuses_after.items() if status == "corrected"
    }
    assert len(homogeneous_ids & selected_ids) >= 20
    assert len(homogeneous_ids & selected_ids & corrected_ids) >= 0.8 * len(
        homogeneous_ids & selected_ids
    )
    assert len((homogeneous_ids - selected_ids) & corrected_ids) <= 0.03 * len(
        homogeneous_ids - selected_ids
    )


def test_homogenized_series_preserves_every_station_month(spark, odd_dir):
    readings_pdf = read_valid_observations(odd_dir, ["station_id", "obs_date"])
    monthly_groups = readings_pdf.groupby(
        [readings_pdf.obs_date.dt.year, readings_pdf.obs_date.dt.month, "station_id"]
    ).mean_temp
    series_df = network.homogenize_station_series(spark, odd_dir)
    expected = [(*keys, len(values), values.mean()) for keys, values in monthly_groups]
    assert_same_rows(
        series_df.select("year", "month", "inventoryId", "n", "avg"), expected
    )
    assert series_df.where("adjusted_avg IS NULL OR isnan(adjusted_avg)").isEmpty()
