"""Summarize the provider's inventory, compare its versions and reconcile it with the archive."""

from pyspark.sql import DataFrame

from gaugebook.operators.grouping import aggregate
from gaugebook.operators.readings import HAS_STATION_MONTH, STATION_YEAR
from gaugebook.schemas import MONTH_COUNTS

_KEYS = ["inventoryId", "year"]


def compute_yearly_totals(inventory: DataFrame) -> DataFrame:
    """Count the inventory rows and sum their monthly report counts per station-year."""
    total_expr = " + ".join(f"coalesce({column}, 0L)" for column in MONTH_COUNTS)
    return aggregate(
        _select_inventory_entries(inventory),
        _KEYS,
        n_entries="count(*)",
        reports=f"sum({total_expr})",
    )


def changes(old_inventory: DataFrame, new_inventory: DataFrame) -> DataFrame:
    """Return the station-years that were added, were removed or have a different total in ``new_inventory``."""
    old_totals = compute_yearly_totals(old_inventory).selectExpr(
        *_KEYS, "reports AS old_reports"
    )
    new_totals = compute_yearly_totals(new_inventory).selectExpr(
        *_KEYS, "reports AS new_reports"
    )
    change_expr = "CASE WHEN old_reports IS NULL THEN 'added' WHEN new_reports IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        old_totals.join(new_totals, _KEYS, "full")
        .where("NOT old_reports <=> new_reports")
        .selectExpr(*_KEYS, f"{change_expr} AS change", "old_reports", "new_reports")
    )


def join_yearly_means_with_inventory(
    readings: DataFrame, inventory: DataFrame, stations: DataFrame
) -> DataFrame:
    """Join yearly means with station metadata and inventory totals. Each side has one row per join key."""
    return (
        aggregate(readings, STATION_YEAR, n="count(*)", avg="avg(value)")
        .join(compute_yearly_totals(inventory), _KEYS, "left")
        .join(
            stations.selectExpr("station_id AS inventoryId", "station_name", "country"),
            "inventoryId",
            "left",
        )
        .select(
            *STATION_YEAR, "station_name", "country", "n", "avg", "n_entries", "reports"
        )
        .fillna({"n_entries": 0})
    )


def compute_coverage(inventory: DataFrame) -> DataFrame:
    """Summarize each station's years and months with reports and its longest run of years with all twelve months."""
    month_bitmask = " + ".join(
        f"if({column} > 0, {1 << i}, 0)" for i, column in enumerate(MONTH_COUNTS)
    )
    window = "OVER (PARTITION BY inventoryId ORDER BY year)"
    continues_run = f"lag(n_months) {window} = 12 AND lag(year) {window} = year - 1L"
    station_years = (
        aggregate(
            _select_inventory_entries(inventory),
            _KEYS,
            n_months=f"bit_count(bit_or({month_bitmask}))",
        )
        .where("n_months > 0")
        .selectExpr("*", f"if({continues_run}, NULL, year) AS run_start")
        .selectExpr(
            "*",
            f"if(n_months = 12, year - max(run_start) {window} + 1, 0) AS run_length",
        )
    )
    return aggregate(
        station_years,
        ["inventoryId"],
        first_year="min(year)",
        last_year="max(year)",
        n_years="int(count(*))",
        n_months="int(sum(n_months))",
        longest_full_run="max(run_length)",
    )


def reconcile(inventory: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the station-months found only in the inventory or only in the archive, using a single shuffle."""
    listed = (
        _select_inventory_entries(inventory)
        .selectExpr(
            *_KEYS, f"posexplode(array({', '.join(MONTH_COUNTS)})) AS (place, reports)"
        )
        .where("reports > 0")
        .selectExpr(*_KEYS, "place + 1 AS month", "reports", "0 AS n_rows")
    )
    loaded = observations.where(HAS_STATION_MONTH).selectExpr(
        "station_id AS inventoryId",
        "obs_year AS year",
        "obs_month AS month",
        "0 AS reports",
        "1 AS n_rows",
    )
    return aggregate(
        listed.unionByName(loaded),
        [*_KEYS, "month"],
        finding="if(sum(n_rows) = 0, 'not_loaded', 'not_listed')",
        reports="sum(reports)",
        n_rows="sum(n_rows)",
    ).where("reports = 0 OR n_rows = 0")


def _select_inventory_entries(inventory: DataFrame) -> DataFrame:
    valid_entries = inventory.where("station_id IS NOT NULL AND inv_year IS NOT NULL")
    return valid_entries.selectExpr(
        "station_id AS inventoryId", "inv_year AS year", *MONTH_COUNTS
    )
