"""Jobs that compare stations with their neighbours and link them to the previous IDs of the same site."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.operators import homogenization, neighbors, readings, sites
from gaugebook.operators.regression import fit_yearly_trends
from gaugebook.scratch import checkpoint
from gaugebook.sources.tables import read_observations, read_table
from gaugebook.sources.target import TargetLike, open_target


def neighbor_comparison(
    spark: SparkSession,
    data_dir: str,
    metric: str = "mean_temp",
    n_neighbors: int = 5,
    max_distance_m: int = 50_000,
) -> DataFrame:
    """Compare each station's monthly means with those of its nearest neighbours to detect sensor bias."""
    neighbor_pairs = checkpoint(
        neighbors.find_nearest_stations(
            read_table(spark, data_dir, "stations"), n_neighbors, max_distance_m
        )
    )
    return neighbors.compare_monthly_means(
        neighbor_pairs,
        readings.compute_monthly_means(read_observations(spark, data_dir), metric),
    )


def linked_site_averages(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
) -> DataFrame:
    """Write the station-to-site mapping to ``sites`` and compute each site's yearly means across its station IDs."""
    site_mapping = sites.link_sites(read_table(spark, data_dir, "stations"))
    saved_mapping = open_target(spark, target).table("sites").replace(site_mapping)
    return sites.compute_yearly_site_means(
        readings.select_with_year(read_observations(spark, data_dir), metric),
        saved_mapping,
    )


def homogenize_station_series(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
    n_neighbors: int = 8,
    max_distance_m: int = 100_000,
    min_step: float = 1.0,
) -> DataFrame:
    """Detect and correct changepoints in each station's monthly means caused by relocations and sensor changes.

    Changepoints are written to ``series_steps`` and the adjusted series to ``homogenized_series``, which includes every
    station-month: ``step`` is set in the first month after a level shift, and ``adjusted_avg`` is the mean adjusted to
    the station's latest level. A station's ``status`` is ``corrected``, ``no_step_found``, or ``untested`` if it has
    fewer than two neighbours or too few overlapping days to detect a shift of three times ``min_step``. Untested series
    are left unchanged.
    """
    target = open_target(spark, target)
    neighbor_pairs = checkpoint(
        neighbors.find_nearest_stations(
            read_table(spark, data_dir, "stations"), n_neighbors, max_distance_m
        )
    )
    station_months = checkpoint(
        homogenization.aggregate_station_months(
            readings.select_with_date(read_observations(spark, data_dir), metric)
        )
    )
    detection_results = checkpoint(
        homogenization.detect_changepoints(station_months, neighbor_pairs, min_step)
    )
    target.table(f"series_steps/{metric}").replace(
        detection_results.where("status IS NULL").drop("status")
    )
    return target.table(f"homogenized_series/{metric}").replace(
        homogenization.adjust_for_changepoints(station_months, detection_results)
    )


def homogenized_trends(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
) -> DataFrame:
    """Fit each station's yearly trend before and after homogenization to show how much of it is due to level shifts.

    ``status`` comes from ``homogenize_station_series``. Untested stations are not adjusted, so their slopes are equal.
    """
    series = homogenize_station_series(spark, data_dir, target, metric)
    raw_trends = fit_yearly_trends(series).selectExpr(
        "inventoryId", "n_years", "slope AS raw_slope"
    )
    adjusted_trends = fit_yearly_trends(series, "adjusted_avg").selectExpr(
        "inventoryId", "slope AS adjusted_slope", "slope_error"
    )
    return raw_trends.join(adjusted_trends, "inventoryId").join(
        series.select("inventoryId", "status").distinct(), "inventoryId"
    )
