"""Cheap approximate statistics for previewing the whole archive before running an exact job."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions.moments import sample_stdev
from gaugebook.functions.validity import plausible
from gaugebook.operators import readings, sketches
from gaugebook.operators.grouping import aggregate
from gaugebook.schemas import METRICS
from gaugebook.sources.tables import read_observations
from gaugebook.sources.target import TargetLike, open_target


def approx_monthly_quantiles(
    spark: SparkSession,
    data_dir: str,
    metric: str = "mean_temp",
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each month's 5th, 50th and 95th percentiles across all stations without sorting the archive."""
    metric_readings = readings.select_with_month(
        read_observations(spark, data_dir), metric
    )
    return sketches.estimate_monthly_quantiles(
        metric_readings, {"p05": 0.05, "p50": 0.5, "p95": 0.95}, rank_error
    )


def approx_station_counts(
    spark: SparkSession, data_dir: str, target: TargetLike = None
) -> DataFrame:
    """Write ``station_sketches`` and use them to estimate distinct station counts per month, per year and overall."""
    monthly_sketches = sketches.build_monthly_station_sketches(
        read_observations(spark, data_dir)
    )
    return sketches.estimate_station_counts(
        open_target(spark, target).table("station_sketches").replace(monthly_sketches)
    )


def approx_aux_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many groups a least-squares job would produce for each candidate aux column."""
    return sketches.estimate_aux_group_counts(
        read_observations(spark, data_dir), METRICS
    )


def sampled_yearly_average(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
    fraction: float = 0.1,
    seed: int = 0,
    min_rows: int = 200,
) -> DataFrame:
    """Estimate yearly means across all stations, with standard errors, from a random sample saved to ``sample``."""
    observations = read_observations(spark, data_dir)
    valid_observations = observations.where(
        f"{readings.HAS_STATION_YEAR} AND {plausible(metric)}"
    )
    sample = (
        open_target(spark, target)
        .table(f"sample/{metric}")
        .replace(sketches.sample_rows(valid_observations, fraction, seed))
    )
    estimates = aggregate(
        readings.select_with_year(sample, metric),
        ["year"],
        n_sampled="count(*)",
        avg="avg(value)",
        std_error=f"{sample_stdev('value')} / sqrt(count(*))",
    )
    yearly_counts = aggregate(
        valid_observations, ["obs_year AS year"], n_rows="count(*)"
    ).where(f"n_rows >= {min_rows:d}")
    return yearly_counts.join(estimates, "year", "left").fillna({"n_sampled": 0})
