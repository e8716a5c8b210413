"""Jobs that compute means, standard deviations and quantiles of the archive per station and period."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.operators import periods, readings
from gaugebook.operators.quantiles import compute_exact_quantiles
from gaugebook.schemas import COLLECTION_BY_STATISTIC
from gaugebook.scratch import checkpoint
from gaugebook.sources.tables import read_metric_specs, read_observations
from gaugebook.sources.target import TargetLike, open_target

# (metric, statistic, grain) for each run. The last entry repeats the first: a rerun appends its rows again.
STANDARD_RUNS = (
    ("mean_temp", "avg", "year"),
    ("mean_temp", "avg", "month"),
    ("mean_temp", "stdev", "year"),
    ("mean_temp", "stdev", "month"),
    ("precipitation", "avg", "year"),
    ("mean_temp", "avg", "year"),
)


def append_to_collections(
    spark: SparkSession, data_dir: str, target: TargetLike = None
) -> DataFrame:
    """Append the ``STANDARD_RUNS`` results to the ``averages`` and ``stdev`` collections and return the union of both.

    Rows are tagged with their run, grain and metric. The archive is read once: every run is aggregated from the same
    monthly moments.
    """
    target = open_target(spark, target)
    metrics = {metric: metric for metric, _, _ in STANDARD_RUNS}
    monthly_moments = checkpoint(
        periods.compute_monthly_moments(read_observations(spark, data_dir), metrics)
    )
    for run, (metric, statistic, grain) in enumerate(STANDARD_RUNS, 1):
        results = periods.compute_statistic_from_moments(
            monthly_moments, metric, statistic, grain
        )
        target.save_results(
            COLLECTION_BY_STATISTIC[statistic],
            results,
            run=run,
            grain=grain,
            metric=metric,
        )
    averages, stdevs = (
        target.collection(name)
        .read()
        .withColumnRenamed(statistic, "value")
        .selectExpr(
            "run",
            f"'{name}' AS collection",
            "grain",
            "metric",
            *readings.STATION_MONTH,
            "value",
        )
        for statistic, name in COLLECTION_BY_STATISTIC.items()
    )
    return averages.unionByName(stdevs)


def all_metrics_by_month(
    spark: SparkSession, data_dir: str, target: TargetLike = None
) -> DataFrame:
    """Write the monthly mean and standard deviation of all metrics to ``monthly_metrics``, partitioned by metric."""
    stats = periods.all_metrics_by_month(
        read_observations(spark, data_dir), read_metric_specs(spark, data_dir)
    )
    return (
        open_target(spark, target)
        .table("monthly_metrics")
        .replace(stats, partition_by=["metric"])
    )


def period_summary(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Roll up count, mean and standard deviation by station-month, station-year, station, year and overall."""
    return periods.compute_rollup_stats(
        readings.select_with_month(read_observations(spark, data_dir), metric)
    )


def monthly_average_matrix(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Pivot each station-year's monthly means into twelve columns, with the annual mean for complete years."""
    return periods.pivot_monthly_means(
        readings.compute_monthly_means(read_observations(spark, data_dir), metric)
    )


def clean_monthly_stats(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
) -> DataFrame:
    """Compute monthly means and standard deviations, counting each day once and flagging months with too few days.

    Overwrites the metric's previous result in ``clean_monthly_stats``.
    """
    stats = periods.compute_monthly_stats_from_daily_means(
        readings.select_with_date(read_observations(spark, data_dir), metric)
    )
    return (
        open_target(spark, target).table(f"clean_monthly_stats/{metric}").replace(stats)
    )


def weighted_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature means and standard deviations, weighting each day by its hourly reading count."""
    temperatures = readings.select_with_month(
        read_observations(spark, data_dir), "mean_temp", "temp_count"
    )
    return periods.weighted_monthly_stats(temperatures, "temp_count")


def moving_stats_30_days(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Compute each station's mean and standard deviation over a trailing 30-day window for each day it reported."""
    return periods.compute_rolling_stats(
        readings.select_with_date(read_observations(spark, data_dir), metric), n_days=30
    )


def top_stations_by_year(
    spark: SparkSession,
    data_dir: str,
    metric: str = "mean_temp",
    top: int = 10,
    min_rows: int = 100,
) -> DataFrame:
    """Return each year's top stations, ranked separately by mean and by standard deviation."""
    return periods.get_top_stations(
        readings.select_with_year(read_observations(spark, data_dir), metric),
        top,
        min_rows,
    )


def station_year_quartiles(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Compute the exact median and quartiles per station and year.

    These are more robust to outliers than the mean and standard deviation.
    """
    metric_readings = readings.select_with_year(
        read_observations(spark, data_dir), metric
    )
    return compute_exact_quantiles(
        metric_readings, readings.STATION_YEAR, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
