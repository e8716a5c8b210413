"""Jobs that compute station climate normals and country-level and network-wide time series."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.operators import climate
from gaugebook.operators.readings import compute_monthly_means
from gaugebook.operators.year_effects import fit_year_effects
from gaugebook.sources.tables import read_observations, read_table
from gaugebook.sources.target import TargetLike, open_target


def monthly_normals(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
) -> DataFrame:
    """Write the long-term mean and interannual standard deviation per station and calendar month to ``normals``."""
    normals_df = climate.compute_normals(
        compute_monthly_means(read_observations(spark, data_dir), metric)
    )
    return open_target(spark, target).table(f"normals/{metric}").replace(normals_df)


def monthly_anomalies(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Compute each monthly mean's anomaly from the station's normal and its year-over-year change."""
    return climate.compute_anomalies(
        compute_monthly_means(read_observations(spark, data_dir), metric)
    )


def filled_yearly_averages(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Estimate each station's yearly means, imputing missing months to avoid seasonal bias."""
    return climate.impute_yearly_means(
        compute_monthly_means(read_observations(spark, data_dir), metric)
    )


def country_monthly_stats(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Aggregate station means into monthly country means, weighting all stations equally."""
    means_df = compute_monthly_means(read_observations(spark, data_dir), metric)
    return climate.compute_country_stats(
        means_df, read_table(spark, data_dir, "stations")
    )


def global_anomaly_index(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Compute a global monthly anomaly series, area-weighted so that dense networks do not dominate."""
    means_df = compute_monthly_means(read_observations(spark, data_dir), metric)
    return climate.compute_area_weighted_index(
        means_df, read_table(spark, data_dir, "stations")
    )


def station_and_year_effects(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Estimate a network-wide yearly series, adjusted for station openings, closures and seasonal gaps."""
    return fit_year_effects(
        compute_monthly_means(read_observations(spark, data_dir), metric)
    )
