"""Least-squares jobs over the archive. ``metric`` is the label column and ``aux`` is the predictor column."""

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from gaugebook.operators import readings, regression, robust
from gaugebook.operators.periods import sort_by_period
from gaugebook.scratch import checkpoint, checkpoint_and_measure
from gaugebook.sources.tables import read_metric_specs, read_observations, read_table
from gaugebook.sources.target import Target, TargetLike, open_target

log = logging.getLogger(__name__)


def aux_mean_features(
    spark: SparkSession,
    data_dir: str,
    metric: str = "mean_temp",
    aux: str = "mean_dewpoint",
) -> DataFrame:
    """Average the metric per station, year and aux value, and assemble the aux value into a feature vector.

    The vector is returned as the array column ``predicted_avg``. Groups with a null or NaN aux value are dropped.
    """
    sorted_means = sort_by_period(
        regression.compute_aux_means(read_observations(spark, data_dir), metric, aux),
        aux,
    )
    group_means, counts = checkpoint_and_measure(
        sorted_means, n_left_out=f"count_if(NOT {regression.is_valid_feature(aux)})"
    )
    log.info("%d groups have no number in %s", counts.n_left_out, aux)
    features = regression.build_aux_features(group_means, aux)
    return features.withColumn("predicted_avg", vector_to_array("predicted_avg"))


def least_squares_fit(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
    aux: str = "mean_dewpoint",
) -> DataFrame:
    """Fit a regression line to each station's means per year and aux value, and write the fits to ``fitted_lines``."""
    points = regression.aggregate_mean_points(
        regression.extract_daily_points(read_observations(spark, data_dir), metric, aux)
    )
    return (
        open_target(spark, target)
        .table(f"fitted_lines/{metric}/{aux}")
        .replace(regression.fit_station_lines(points))
    )


def predicted_averages(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
    aux: str = "mean_dewpoint",
) -> DataFrame:
    """Predict group means from aux values with a per-station regression and append them to ``predicted_averages``."""
    points = regression.aggregate_mean_points(
        regression.extract_daily_points(read_observations(spark, data_dir), metric, aux)
    )
    predictions = save_predictions(
        open_target(spark, target),
        checkpoint(points),
        "predicted_averages",
        metric,
        aux,
    )
    return predictions.withColumnRenamed("aux_value", aux)


def save_predictions(
    target: Target, points: DataFrame, job: str, metric: str, aux: str
) -> DataFrame:
    """Score points with a per-station regression, then append and return the predictions sorted by year.

    ``points`` is read twice.
    """
    predictions = regression.predict(points).withColumnsRenamed(
        {"x": "aux_value", "y": "avg"}
    )
    sorted_predictions, counts = checkpoint_and_measure(
        sort_by_period(predictions, "aux_value"), n="count(*)"
    )
    target.save_results(
        "predicted_averages",
        sorted_predictions,
        job=job,
        grain="year",
        metric=metric,
        aux_column=aux,
    )
    log.info("Saved %d predictions of %s from %s", counts.n, metric, aux)
    return sorted_predictions


def least_squares_backtest(
    spark: SparkSession,
    data_dir: str,
    metric: str = "mean_temp",
    aux: str = "mean_dewpoint",
) -> DataFrame:
    """Evaluate each station's regression against a mean baseline using leave-one-year-out cross-validation."""
    return regression.backtest(
        regression.extract_daily_points(read_observations(spark, data_dir), metric, aux)
    )


def robust_line_fit(
    spark: SparkSession,
    data_dir: str,
    metric: str = "mean_temp",
    aux: str = "mean_dewpoint",
    threshold: float = 5.0,
    min_rows: int = 30,
) -> DataFrame:
    """Fit a regression line per station with Huber loss to limit the influence of outliers."""
    points = regression.extract_daily_points(
        read_observations(spark, data_dir), metric, aux
    )
    return robust.fit_huber_lines(points, threshold, min_rows)


def best_aux_column(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Find the aux column that best predicts the metric for each station."""
    return regression.find_best_predictors(
        read_observations(spark, data_dir), read_metric_specs(spark, data_dir), metric
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise metric correlations over the whole archive to guide the choice of aux columns."""
    return regression.compute_correlations(
        read_observations(spark, data_dir), read_metric_specs(spark, data_dir)
    )


def yearly_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
) -> DataFrame:
    """Fit a trend to each station's complete years and append next year's forecast mean to ``predicted_averages``."""
    trends = checkpoint(
        regression.fit_yearly_trends(
            readings.compute_monthly_means(read_observations(spark, data_dir), metric)
        )
    )
    forecasts = trends.selectExpr("next_year AS year", "inventoryId", "predicted_avg")
    open_target(spark, target).save_results(
        "predicted_averages",
        forecasts,
        job="yearly_trend_forecast",
        grain="year",
        metric=metric,
    )
    return trends


def least_squares_by_location(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Regress monthly means on station latitude and elevation, fitting one model per month across stations."""
    monthly_means = readings.compute_monthly_means(
        read_observations(spark, data_dir), metric
    )
    return regression.fit_location_models(
        monthly_means, read_table(spark, data_dir, "stations")
    )


def seasonal_cycle_fit(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Fit a sinusoid to each station's annual cycle. Its intercept estimates the mean without bias from data gaps."""
    return regression.fit_seasonal_cycles(
        readings.select_with_date(read_observations(spark, data_dir), metric)
    )
