"""Data quality jobs that report or remove issues that would distort the archive's statistics."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.operators import quality, readings, robust
from gaugebook.operators.grouping import aggregate
from gaugebook.sources.tables import read_metric_specs, read_observations
from gaugebook.sources.target import TargetLike, open_target


def profile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, sentinel, out-of-range and valid values per metric and year."""
    return quality.profile(
        read_observations(spark, data_dir), read_metric_specs(spark, data_dir)
    )


def validate_observations(
    spark: SparkSession, data_dir: str, target: TargetLike = None
) -> DataFrame:
    """Split the archive into clean and quarantined rows, and count the validation outcomes per station.

    A single pass writes the ``verdict=clean`` and ``verdict=quarantined`` partitions of ``validated_observations``.
    """
    validated_rows = quality.validate(
        read_observations(spark, data_dir), read_metric_specs(spark, data_dir)
    )
    rows_with_verdict = validated_rows.selectExpr(
        "*", "if(outcome = 'ok', 'clean', 'quarantined') AS verdict"
    )
    saved_rows = (
        open_target(spark, target)
        .table("validated_observations")
        .replace(rows_with_verdict, partition_by=["verdict"])
    )
    return aggregate(
        saved_rows, ["station_id AS inventoryId", "outcome"], n_rows="count(*)"
    )


def repeated_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate station-days that would be double-counted, distinguishing exact duplicates from conflicts."""
    return quality.find_duplicate_station_days(read_observations(spark, data_dir))


def reporting_gaps(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp", min_days: int = 30
) -> DataFrame:
    """Find long gaps in each station's time series, which bias its yearly mean towards the remaining seasons."""
    return quality.gaps(
        readings.select_with_date(read_observations(spark, data_dir), metric), min_days
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_days: int = 5
) -> DataFrame:
    """Find runs of consecutive days with a constant sensor value, which deflate a station's standard deviations."""
    return quality.find_constant_runs(
        read_observations(spark, data_dir), read_metric_specs(spark, data_dir), min_days
    )


def daily_outliers(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Find daily values more than three standard deviations from the station's mean for that calendar month."""
    metric_readings = readings.select_with_date(
        read_observations(spark, data_dir), metric
    )
    outliers = quality.find_outliers(
        metric_readings, quality.baselines(metric_readings)
    )
    return aggregate(
        outliers,
        ["inventoryId", "obs_date", f"value AS {metric}"],
        n_rows="count(*)",
        z="max(z)",
    )


def sigma_clipped_stats(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Compute mean and standard deviation per station and calendar month, sigma clipping until no outliers remain."""
    return robust.sigma_clipped_stats(
        readings.select_with_date(read_observations(spark, data_dir), metric)
    )
