"""Forecast each station's monthly means one year ahead."""

import numpy as np
from pyspark.sql import DataFrame

from gaugebook.functions.quoting import literal
from gaugebook.operators.climate import MIN_YEARS_FOR_NORMAL
from gaugebook.operators.readings import STATION_MONTH
from gaugebook.scratch import checkpoint_and_measure

# Number of observed days at which a monthly mean has weight 0.5. The weight approaches 1 with more days.
HALF_WEIGHT_DAYS = 3
# Ridge regularization strength, as an equivalent number of rows. Shrinks the forecast towards the baseline.
RIDGE_ROWS = 100

_FEATURES = ("thin_month_bias", "last_departure", "last_year_departure")


def forecast_latest_year(monthly_means: DataFrame) -> DataFrame:
    """Forecast the latest year's monthly means from earlier years only, and return them with the ``actual`` means.

    The ``baseline`` is the unweighted mean of the same month in earlier years. A ridge regression predicts each month's
    departure from its baseline using three features available a year earlier: the baseline's bias from sparsely
    observed months, the most recent departure of the same month, and the station's departure over the previous year.
    It is trained on every earlier month that has prior history; with less data, forecasts stay closer to the baseline.
    """
    history, metrics = checkpoint_and_measure(
        _with_features(monthly_means), year="coalesce(max(year), 0)"
    )
    weights = _fit_ridge_weights(
        history.where(f"n_earlier > 0 AND year < {metrics.year}")
    )
    departure_expr = " + ".join(
        f"{literal(weight)} * {name}"
        for weight, name in zip(weights, _FEATURES, strict=True)
    )
    test_df = history.where(
        f"n_earlier >= {MIN_YEARS_FOR_NORMAL} AND year = {metrics.year}"
    )
    return test_df.selectExpr(
        *STATION_MONTH,
        "avg AS actual",
        "baseline",
        f"baseline + {departure_expr} AS predicted_avg",
    )


def _fit_ridge_weights(train_df: DataFrame) -> np.ndarray:
    """Solve the normal equations, computing their sums in a single pass. An all-zero feature gets zero weight."""
    sum_exprs = [
        f"coalesce(sum({a} * {b}), 0D)"
        for a in _FEATURES
        for b in (*_FEATURES, "departure")
    ]
    n_rows, *product_sums = train_df.selectExpr(
        "greatest(count(*), 1)", *sum_exprs
    ).first()
    xtx, xty = np.hsplit(
        np.reshape(product_sums, (len(_FEATURES), -1)), [len(_FEATURES)]
    )
    penalty = np.diag(RIDGE_ROWS * xtx.diagonal() / n_rows + 1e-6)
    return np.linalg.solve(xtx + penalty, xty).ravel()


def _with_features(monthly_means: DataFrame) -> DataFrame:
    history_window = "OVER (PARTITION BY inventoryId, month ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    last_year_window = "OVER (PARTITION BY inventoryId ORDER BY bigint(year) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    weight = f"(n / (n + {HALF_WEIGHT_DAYS}))"
    return (
        monthly_means.repartition("inventoryId")
        .selectExpr(
            "*",
            f"count(*) {history_window} AS n_earlier",
            f"avg(avg) {history_window} AS baseline",
            f"sum({weight} * avg) {history_window} / sum({weight}) {history_window} AS weighted_baseline",
            f"last(avg) {history_window} AS last_avg",
        )
        .selectExpr(
            *STATION_MONTH,
            "avg",
            "n_earlier",
            "baseline",
            "avg - baseline AS departure",
            "weighted_baseline - baseline AS thin_month_bias",
            "last_avg - baseline AS last_departure",
            f"coalesce(sum({weight} * (avg - baseline)) {last_year_window} / 12, 0D) AS last_year_departure",
        )
    )
