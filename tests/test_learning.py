"""Test that ML models match their reference baselines and train without data leakage."""

import logging
from datetime import date

import numpy as np
import pytest

from gaugebook.plans import learning
from tests.odd_tables import make_message, make_observation
from tests.support import (
    append_to_table,
    assert_same_rows,
    least_squares,
    get_log_args,
    monthly_mean_temperatures,
    read_pandas,
    rmse,
    read_valid_observations,
)

TEMPERATURE_COLUMNS = ["mean_dewpoint", "max_temp", "min_temp"]


def test_linear_model_matches_least_squares_and_is_saved(spark, data_dir, target):
    features = [*TEMPERATURE_COLUMNS, "mean_windspeed"]
    train_pdf = read_valid_observations(data_dir, [], ["mean_temp", *features])
    weights, error = least_squares(
        [train_pdf[name] for name in features], train_pdf.mean_temp
    )
    terms = zip(["intercept", *features], weights, strict=True)
    result_df = learning.multi_feature_least_squares(spark, data_dir, target)
    assert_same_rows(
        result_df,
        [(term, weight, len(train_pdf), error) for term, weight in terms],
        1e-7,
    )
    saved_model = learning.load_model(target, "least_squares/mean_temp").stages[-1]
    assert [saved_model.intercept, *saved_model.coefficients] == pytest.approx(
        weights, abs=1e-7
    )


@pytest.mark.parametrize(
    "min_temp", [lambda i: 7.1, lambda i: 0.3 * i - 2], ids=["constant", "dependent"]
)
def test_linear_model_is_empty_for_collinear_features(
    spark, tmp_path, target, min_temp
):
    rows = [
        {
            "mean_temp": i % 7,
            "mean_dewpoint": i % 5,
            "max_temp": i,
            "min_temp": min_temp(i),
            "mean_windspeed": i % 3,
        }
        for i in range(50)
    ]
    append_to_table(tmp_path, "observations", rows)
    assert learning.multi_feature_least_squares(spark, str(tmp_path), target).isEmpty()
    with pytest.raises(ValueError, match="no model"):
        learning.load_model(target, "least_squares/mean_temp")


def test_saved_model_scores_every_message_with_features(spark, data_dir):
    train_pdf = read_valid_observations(
        data_dir, [], ["mean_temp", *TEMPERATURE_COLUMNS]
    )
    weights, _ = least_squares(
        [train_pdf[name] for name in TEMPERATURE_COLUMNS], train_pdf.mean_temp
    )
    feed_pdf = read_pandas(data_dir, "observation_feed").drop_duplicates("message_id")
    feed_pdf = feed_pdf[
        ~feed_pdf.withdrawn
        & feed_pdf[TEMPERATURE_COLUMNS]
        .apply(lambda column: column.between(-130, 140))
        .all(axis=1)
    ]
    labels = [value if -130 <= value <= 140 else None for value in feed_pdf.mean_temp]
    assert None in labels
    expected = zip(
        feed_pdf.message_id,
        labels,
        weights[0] + feed_pdf[TEMPERATURE_COLUMNS] @ weights[1:],
        strict=True,
    )
    assert_same_rows(
        learning.score_feed_with_saved_model(spark, data_dir), expected, 1e-7
    )


def test_reused_model_scores_later_feed_without_archive(spark, tmp_path, target):
    features = dict.fromkeys(TEMPERATURE_COLUMNS, 1.0)
    append_to_table(
        tmp_path / "first",
        "observations",
        [features | {"mean_temp": value} for value in (4.0, 6.0)],
    )
    for i, input_dir in enumerate([tmp_path / "first", tmp_path / "later"]):
        append_to_table(
            input_dir,
            "observation_feed",
            [make_message(i, "2025-01-02", "A", "2025-01-01", 3.0, **features)],
        )
        scores_df = learning.score_feed_with_saved_model(
            spark, str(input_dir), target, keep_model=i > 0
        )
        assert_same_rows(scores_df, [(i, 3.0, 5.0)], 1e-6)


def test_forecast_matches_baseline_on_holdout_year(spark, data_dir, target, caplog):
    means_pdf = monthly_mean_temperatures(data_dir)
    is_holdout = means_pdf.obs_year == means_pdf.obs_year.max()
    baseline_pdf = (
        means_pdf[~is_holdout]
        .groupby(["station_id", "obs_month"])
        .mean_temp.agg(n="count", baseline="mean")
    )
    expected_pdf = means_pdf[is_holdout].merge(
        baseline_pdf.query("n >= 3").reset_index()
    )
    with caplog.at_level(logging.INFO, "gaugebook"):
        forecasts_df = learning.forecast_monthly_averages(spark, data_dir, target)
    columns = ["obs_year", "obs_month", "station_id", "mean_temp", "baseline"]
    assert_same_rows(
        forecasts_df.drop("predicted_avg"),
        expected_pdf[columns].itertuples(index=False),
    )
    actual, baseline, predicted = np.array(
        forecasts_df.select("actual", "baseline", "predicted_avg").collect()
    ).T
    assert rmse(predicted, actual) <= 1.05 * rmse(baseline, actual)
    assert rmse(predicted, baseline) > 0
    assert get_log_args(caplog, "for the baseline") == pytest.approx(
        (rmse(predicted, actual), rmse(baseline, actual))
    )
    assert target.collection("predicted_averages").read().count() == len(expected_pdf)


def test_forecast_trains_with_only_four_years_of_data(spark, sample_dir, tmp_path):
    recent_df = spark.read.parquet(f"{sample_dir}/observations.parquet").where(
        "obs_year BETWEEN 2021 AND 2024"
    )
    recent_df.write.parquet(str(tmp_path / "observations.parquet"))
    forecasts_df = learning.forecast_monthly_averages(spark, str(tmp_path))
    actual, baseline, predicted = np.array(
        forecasts_df.select("actual", "baseline", "predicted_avg").collect()
    ).T
    assert (predicted != baseline).all()
    assert rmse(predicted, actual) <= 1.1 * rmse(baseline, actual)


def test_forecast_has_no_leakage_from_holdout_year(spark, odd_dir, tmp_path):
    perturbed_df = spark.read.parquet(f"{odd_dir}/observations.parquet").selectExpr(
        "* EXCEPT (mean_temp)",
        "if(obs_year = 2023 AND abs(mean_temp) < 130, -mean_temp, mean_temp) AS mean_temp",
    )
    perturbed_df.write.parquet(str(tmp_path / "observations.parquet"))
    before_df, after_df = (
        learning.forecast_monthly_averages(spark, input_dir)
        for input_dir in (odd_dir, str(tmp_path))
    )
    assert {row.year for row in before_df.collect()} == {2023}
    assert_same_rows(after_df.drop("actual"), before_df.drop("actual").collect())


def test_climate_clusters_converge_and_beat_quantile_bins(spark, data_dir, target):
    readings_pdf = read_valid_observations(
        data_dir, ["station_id", "obs_year", "obs_month"]
    )
    monthly_pdf = (
        readings_pdf.groupby(["station_id", "obs_month"])
        .mean_temp.mean()
        .unstack()
        .dropna()
    )
    result_df = learning.station_climate_groups(spark, data_dir, target)
    features = zip(
        monthly_pdf.index,
        monthly_pdf.mean(axis=1),
        monthly_pdf.std(axis=1),
        strict=True,
    )
    assert_same_rows(result_df.drop("climate_group"), features)

    stations_pdf = result_df.toPandas().sort_values(["level", "inventoryId"])
    points = stations_pdf[["level", "swing"]].to_numpy()
    centroids_pdf = stations_pdf.groupby("climate_group")[["level", "swing"]].mean()
    assert list(centroids_pdf.index) == [1, 2, 3, 4, 5]
    cost = (
        (points - centroids_pdf.loc[stations_pdf.climate_group].to_numpy()) ** 2
    ).sum()
    assert ((points[:, None] - centroids_pdf.to_numpy()) ** 2).sum(axis=2).min(
        axis=1
    ).sum() >= 0.99 * cost
    assert cost <= sum(
        ((bin_points - bin_points.mean(axis=0)) ** 2).sum()
        for bin_points in np.array_split(points, 5)
    )
    assert_same_rows(
        target.table("climate_centres/mean_temp").read().drop("n_stations"),
        centroids_pdf.itertuples(),
    )


@pytest.mark.parametrize(
    "levels", [[1], [1, 1, 1, 1, 1, 1, 2, 9], [1] * 20 + [2, 3, 4, 5]]
)
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, levels):
    rows = [
        make_observation(
            f"station {i}", date(2020, month, 1), mean_temp=level + month / 10
        )
        for i, level in enumerate(levels)
        for month in range(1, 13)
    ]
    append_to_table(tmp_path, "observations", rows)
    cluster_ids = {
        row.climate_group
        for row in learning.station_climate_groups(spark, str(tmp_path)).collect()
    }
    assert cluster_ids == set(range(1, len(set(levels)) + 1))
