"""Valid readings of a single metric, the input to most statistics.

A *reading* has a station (``inventoryId``), a time and a physically plausible ``value``. Rows are not deduplicated.
The archive's year and month columns can be null or inconsistent with its date, so each time grain has its own view.
"""

from pyspark.sql import DataFrame

from gaugebook.functions.validity import plausible
from gaugebook.operators.grouping import aggregate

STATION_YEAR = ("year", "inventoryId")
STATION_MONTH = ("year", "month", "inventoryId")
# Station-month keys derived from the observation date.
STATION_MONTH_FROM_DATE = (
    "year(obs_date) AS year",
    "month(obs_date) AS month",
    "inventoryId",
)

HAS_STATION_YEAR = "station_id IS NOT NULL AND obs_year IS NOT NULL"
HAS_STATION_MONTH = f"{HAS_STATION_YEAR} AND obs_month BETWEEN 1 AND 12"
HAS_STATION_DAY = "station_id IS NOT NULL AND obs_date IS NOT NULL"


def select_with_year(observations: DataFrame, metric: str) -> DataFrame:
    """Select readings with a non-null ``year``."""
    return _select_readings(observations, metric, HAS_STATION_YEAR, "obs_year AS year")


def select_with_month(
    observations: DataFrame, metric: str, *extra_columns: str
) -> DataFrame:
    """Select readings with a non-null ``year`` and a ``month`` from 1 to 12."""
    return _select_readings(
        observations,
        metric,
        HAS_STATION_MONTH,
        "obs_year AS year",
        "obs_month AS month",
        *extra_columns,
    )


def select_with_date(
    observations: DataFrame, metric: str, *extra_columns: str
) -> DataFrame:
    """Select readings with a non-null ``obs_date``."""
    return _select_readings(
        observations, metric, HAS_STATION_DAY, "obs_date", *extra_columns
    )


def compute_monthly_means(observations: DataFrame, metric: str) -> DataFrame:
    """Compute ``n`` and ``avg`` per station-month. At most 12 rows per station-year remain, limiting downstream skew."""
    return aggregate(
        select_with_month(observations, metric),
        STATION_MONTH,
        n="count(*)",
        avg="avg(value)",
    )


def _select_readings(
    observations: DataFrame, metric: str, key_predicate: str, *columns: str
) -> DataFrame:
    valid_df = observations.where(f"{key_predicate} AND {plausible(metric)}")
    return valid_df.selectExpr(
        "station_id AS inventoryId", *columns, f"{metric} AS value"
    )
