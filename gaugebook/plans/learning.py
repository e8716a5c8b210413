"""Jobs that train a single model on the whole archive."""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions.quoting import literal
from gaugebook.functions.validity import plausible
from gaugebook.operators import clustering, models, readings
from gaugebook.operators.forecasting import forecast_latest_year
from gaugebook.operators.grouping import aggregate
from gaugebook.scratch import checkpoint_and_measure
from gaugebook.sources.tables import read_observations, read_table
from gaugebook.sources.target import Target, TargetLike, open_target

log = logging.getLogger(__name__)


def save_model(target: Target, name: str, model: PipelineModel) -> None:
    """Save a model as the latest version of ``models/<name>``."""
    with target.table(f"models/{name}").new_batch("replace") as batch:
        model.save(batch.folder)


def load_model(target: Target, name: str) -> PipelineModel:
    """Load the latest model version written by ``save_model``."""
    versions = target.table(f"models/{name}").current_batches()
    if not versions:
        raise ValueError(f"There is no model {name!r} in {target.folder}")
    return PipelineModel.load(versions[-1].folder)


def multi_feature_least_squares(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
    features: Sequence[str] = (
        "mean_dewpoint",
        "max_temp",
        "min_temp",
        "mean_windspeed",
    ),
) -> DataFrame:
    """Fit and save a linear regression of a metric on several feature columns, and return its coefficients.

    If the training data has no unique least-squares solution, the result is empty and no model is saved.
    """
    observations = read_observations(spark, data_dir)
    training_stats = models.inspect_training_set(observations, metric, features)
    log.info(
        "Fitting %s on %d rows; %d lack a possible value and are left out",
        metric,
        training_stats.n_used,
        training_stats.n_left_out,
    )
    if not training_stats.determines_fit:
        return spark.createDataFrame(
            [], "term string, coefficient double, n bigint, rmse double"
        )
    model = models.fit_linear_model(
        observations.where(models.all_plausible([metric, *features])), metric, features
    )
    save_model(open_target(spark, target), f"least_squares/{metric}", model)
    terms = [
        f"{literal(term)}, {literal(coefficient)}"
        for term, coefficient in models.coefficients(model).items()
    ]
    return spark.sql(
        f"SELECT stack({len(terms)}, {', '.join(terms)}) AS (term, coefficient), {training_stats.n_used}L AS n, "
        f"{literal(model.stages[-1].summary.rootMeanSquaredError)} AS rmse"
    )


def score_feed_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
    features: Sequence[str] = ("mean_dewpoint", "max_temp", "min_temp"),
    keep_model: bool = False,
) -> DataFrame:
    """Train a linear model of a metric on the archive, save it, and score the feed with the saved model.

    With ``keep_model``, skip reading the archive and reuse the model that an earlier run saved for these features.
    """
    target = open_target(spark, target)
    name = f"feed_scoring/{metric}/{'-'.join(features)}"
    if not keep_model:
        training = read_observations(spark, data_dir).where(
            models.all_plausible([metric, *features])
        )
        if training.isEmpty():
            return spark.createDataFrame(
                [], "message_id bigint, actual double, predicted double"
            )
        save_model(target, name, models.fit_linear_model(training, metric, features))

    messages = (
        read_table(spark, data_dir, "observation_feed")
        .where(f"NOT withdrawn AND {models.all_plausible(features)}")
        .selectExpr(
            "message_id",
            f"if({plausible(metric)}, {metric}, NULL) AS actual",
            *features,
        )
        .dropDuplicates(["message_id"])
    )
    predictions = load_model(target, name).transform(messages)
    saved_predictions = target.table(f"feed_scores/{metric}").replace(
        predictions.select("message_id", "actual", "predicted")
    )
    error_stats = saved_predictions.selectExpr(
        _rmse("predicted"), "count(actual)"
    ).first()
    log.info("The root mean squared error is %s on %d labelled messages", *error_stats)
    return saved_predictions


def forecast_monthly_averages(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
) -> DataFrame:
    """Forecast the latest year's monthly means from prior years and append them to ``predicted_averages``."""
    forecasts = forecast_latest_year(
        readings.compute_monthly_means(read_observations(spark, data_dir), metric)
    )
    forecasts, rmse = checkpoint_and_measure(
        forecasts, forecast=_rmse("predicted_avg"), baseline=_rmse("baseline")
    )
    open_target(spark, target).save_results(
        "predicted_averages",
        forecasts.withColumnRenamed("actual", "avg"),
        job="forecast_monthly_averages",
        grain="month",
        metric=metric,
    )
    log.info(
        "Root mean squared error: %s for the forecast, %s for the baseline",
        rmse.forecast,
        rmse.baseline,
    )
    return forecasts


def station_climate_groups(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
    n_groups: int = 5,
) -> DataFrame:
    """Cluster stations by the level and seasonal variation of their monthly means, using k-means.

    The cluster centroids are written to ``climate_centres``.
    """
    features = clustering.build_climate_features(
        readings.select_with_month(read_observations(spark, data_dir), metric)
    )
    assignments = clustering.k_means(features, n_groups).drop("features")
    centroids = aggregate(
        assignments,
        ["climate_group"],
        n_stations="count(*)",
        level="avg(level)",
        swing="avg(swing)",
    )
    open_target(spark, target).table(f"climate_centres/{metric}").replace(centroids)
    return assignments


def _rmse(prediction_col: str) -> str:
    return f"sqrt(avg(pow({prediction_col} - actual, 2)))"
