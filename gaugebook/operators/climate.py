"""Climate normals, anomalies and network-wide series. All use monthly means, so at most one row per station-month."""

from pyspark.sql import DataFrame

from gaugebook.functions.geo import HAS_VALID_COORDINATES
from gaugebook.functions.moments import sample_stdev
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.readings import STATION_MONTH, STATION_YEAR

MIN_YEARS_FOR_NORMAL = 3
CELL_DEGREES = 5

_CALENDAR_MONTH_WINDOW = "PARTITION BY inventoryId, month"


def compute_normals(monthly_means: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of monthly means across years, per station and calendar month."""
    return aggregate(
        monthly_means,
        ["inventoryId", "month"],
        n_years="int(count(*))",
        normal="avg(avg)",
        stdev=sample_stdev("avg"),
    ).where(f"n_years >= {MIN_YEARS_FOR_NORMAL}")


def compute_anomalies(monthly_means: DataFrame) -> DataFrame:
    """Compute each monthly mean's departure from its normal and its year-over-year change."""
    all_years_window = f"OVER ({_CALENDAR_MONTH_WINDOW})"
    lag_window = f"OVER ({_CALENDAR_MONTH_WINDOW} ORDER BY year)"
    return monthly_means.selectExpr(
        *STATION_MONTH,
        "avg",
        f"if(count(*) {all_years_window} >= {MIN_YEARS_FOR_NORMAL}, avg - avg(avg) {all_years_window}, NULL) AS anomaly",
        f"if(lag(year) {lag_window} = year - 1L, avg - lag(avg) {lag_window}, NULL) AS year_change",
    )


def impute_yearly_means(monthly_means: DataFrame) -> DataFrame:
    """Compute yearly means, imputing a missing month as its normal plus the mean anomaly of the year's other months.

    Only stations with normals for all twelve calendar months are included. ``plain_avg`` averages the observed months.
    """
    month_window = f"OVER ({_CALENDAR_MONTH_WINDOW})"
    station_window = "OVER (PARTITION BY inventoryId)"
    with_normals = (
        monthly_means.repartition("inventoryId")
        .selectExpr(
            "*",
            f"count(*) {month_window} AS n_years",
            f"avg(avg) {month_window} AS normal",
        )
        .where(f"n_years >= {MIN_YEARS_FOR_NORMAL}")
        .selectExpr(
            "*",
            f"bit_count(bit_or(shiftleft(1, month)) {station_window}) AS n_normals",
            f"sum(normal / n_years) {station_window} / 12 AS annual_normal",
        )
    )
    return aggregate(
        with_normals.where("n_normals = 12"),
        STATION_YEAR,
        n_months="int(count(*))",
        plain_avg="avg(avg)",
        filled_avg="max(annual_normal) + avg(avg - normal)",
    )


def compute_country_stats(monthly_means: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the mean and stdev of station means per country and month. Unknown stations share a null country."""
    return aggregate(
        monthly_means.join(
            stations.selectExpr("station_id AS inventoryId", "country"),
            "inventoryId",
            "left",
        ),
        ["country", "year", "month"],
        n_stations="count(*)",
        n_rows="sum(n)",
        avg="avg(avg)",
        stdev=sample_stdev("avg"),
    )


def compute_area_weighted_index(
    monthly_means: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute one anomaly per month by averaging stations within grid cells and weighting the cells by area."""
    station_cells = stations.where(HAS_VALID_COORDINATES).selectExpr(
        "station_id AS inventoryId",
        f"least(floor(latitude / {CELL_DEGREES}), {90 // CELL_DEGREES - 1}) AS band",
        f"floor(if(longitude = 180, -180, longitude) / {CELL_DEGREES}) AS sector",
    )
    gridded = (
        compute_anomalies(monthly_means)
        .where("anomaly IS NOT NULL")
        .join(station_cells, "inventoryId")
    )
    area_weight = f"cos(radians((band + 0.5D) * {CELL_DEGREES}))"
    return aggregate(
        aggregate(
            gridded,
            ["year", "month", "band", "sector"],
            n_stations="count(*)",
            anomaly="avg(anomaly)",
        ),
        ["year", "month"],
        n_stations="sum(n_stations)",
        n_cells="count(*)",
        anomaly=f"sum({area_weight} * anomaly) / sum({area_weight})",
    )
