"""Statistics and regression fits that are robust to outliers."""

import numpy as np
from pyspark.sql import DataFrame

from gaugebook.functions.validity import OUTLIER_DEVIATIONS, OUTLIER_SLACK
from gaugebook.operators.iteration import Columns, IterativeEstimator, iterate_groups

_MIN_DAMPING = 1e-6
_MIN_LOSS_IMPROVEMENT = 1e-13


def sigma_clipped_stats(readings: DataFrame) -> DataFrame:
    """Compute mean and standard deviation per station and calendar month, removing outliers until none remain."""
    values = readings.selectExpr("inventoryId", "month(obs_date) AS month", "value")
    return iterate_groups(
        values, ["inventoryId", "month"], _sigma_clipping()
    ).selectExpr(
        "inventoryId",
        "month",
        "bigint(n_kept) AS n_kept",
        "bigint(n - n_kept) AS n_removed",
        "int(n_rounds) AS n_rounds",
        "avg",
        "if(n_kept > 1, stdev, NULL) AS stdev",
    )


def fit_huber_lines(points: DataFrame, threshold: float, min_rows: int) -> DataFrame:
    """Fit a linear regression of ``y`` on ``x`` per station by minimizing the mean Huber loss.

    The loss is quadratic for residuals up to ``threshold`` and linear beyond it.
    """
    if not threshold > 0:
        raise ValueError("The threshold must be positive")
    fits = iterate_groups(
        points.select("inventoryId", "x", "y"),
        ["inventoryId"],
        _huber_descent(threshold, min_rows),
    )
    return fits.where("fitted = 1").selectExpr(
        "inventoryId",
        "bigint(n) AS n",
        "slope",
        "level - slope * centre AS intercept",
        "loss",
    )


def _sigma_clipping() -> IterativeEstimator:
    """Build a sigma-clipping estimator. Removal is permanent, so inliers lie between two bounds that only tighten."""

    def compute_terms(points: Columns, state: Columns) -> list[np.ndarray]:
        is_inlier = (points["value"] >= state["low"]) & (
            points["value"] <= state["high"]
        )
        deviation = is_inlier * (points["value"] - state["avg"])
        return [is_inlier, deviation, deviation**2]

    def update_state(state: Columns, sums: np.ndarray) -> Columns:
        n_inliers, sum_deviations, sum_squares = sums
        avg = state["avg"] + sum_deviations / n_inliers
        stdev = np.sqrt(
            np.maximum(sum_squares - sum_deviations**2 / n_inliers, 0)
            / np.maximum(n_inliers - 1, 1)
        )
        max_deviation = OUTLIER_DEVIATIONS * stdev + OUTLIER_SLACK
        any_removed = n_inliers < state["n_kept"]
        return {
            "n_kept": n_inliers,
            "n_rounds": state["n_rounds"] + any_removed,
            "avg": avg,
            "stdev": stdev,
            "low": np.maximum(state["low"], avg - max_deviation),
            "high": np.minimum(state["high"], avg + max_deviation),
            "done": np.isfinite(state["low"]) & ~any_removed,
        }

    initial_state = {
        "n": "sum(weight)",
        "n_kept": "sum(weight)",
        "n_rounds": "0",
        "avg": "sum(weight * value) / sum(weight)",
        "stdev": "0",
        "low": "'-inf'",
        "high": "'inf'",
        "done": "0",
    }
    return IterativeEstimator(initial_state, 3, compute_terms, update_state)


def _huber_descent(threshold: float, min_rows: int) -> IterativeEstimator:
    """Build a damped Newton estimator for the convex Huber loss, initialized with the least-squares fit.

    The state holds the best line so far, ``level + slope * (x - centre)``, and a candidate step. Points beyond the
    threshold have zero curvature, so they are assigned ``damping`` times their iteratively reweighted least squares
    (IRLS) weight, which guarantees a descent direction. A step that lowers the loss is accepted and reduces the
    damping; otherwise the step size is reduced.
    """

    def compute_terms(points: Columns, state: Columns) -> list[np.ndarray]:
        x = points["x"] - state["centre"]
        residual = (
            points["y"]
            - (state["level"] + state["level_move"])
            - (state["slope"] + state["slope_move"]) * x
        )
        score = np.clip(residual, -threshold, threshold)
        abs_residual = np.abs(residual)
        curvature = np.where(
            abs_residual <= threshold,
            1,
            state["damping"] * threshold / np.maximum(abs_residual, threshold),
        )
        return [
            score * (residual - score / 2),
            score,
            score * x,
            curvature,
            curvature * x,
            curvature * x**2,
        ]

    def update_state(state: Columns, sums: np.ndarray) -> Columns:
        loss, score, score_x, hess, hess_x, hess_xx = sums / state["n"]
        improved = loss < state["loss"]
        determinant = np.maximum(
            hess * hess_xx - hess_x**2, np.finfo(float).eps * hess * hess_xx
        )
        level_step = (hess_xx * score - hess_x * score_x) / determinant
        slope_step = (hess * score_x - hess_x * score) / determinant
        # The loss is convex, so the first-order estimate is an upper bound on a step's improvement.
        max_improvement = np.where(
            improved, score * level_step + score_x * slope_step, state["gain"] / 4
        )
        return {
            "level": state["level"] + improved * state["level_move"],
            "slope": state["slope"] + improved * state["slope_move"],
            "loss": np.minimum(loss, state["loss"]),
            "level_move": np.where(improved, level_step, state["level_move"] / 4),
            "slope_move": np.where(improved, slope_step, state["slope_move"] / 4),
            "gain": max_improvement,
            "damping": np.clip(
                state["damping"] * np.where(improved, 0.1, 4), _MIN_DAMPING, 1
            ),
            "done": ~(max_improvement > _MIN_LOSS_IMPROVEMENT),
        }

    can_fit = f"sum(weight) >= {min_rows:d} AND min(x) < max(x)"
    initial_state = {
        "n": "sum(weight)",
        "fitted": can_fit,
        "centre": "avg(x)",
        "level": "avg(y)",
        "slope": "coalesce(regr_slope(y, x), 0)",
        "loss": "'inf'",
        "level_move": "0",
        "slope_move": "0",
        "gain": "0",
        "damping": "0.1",
        "done": f"NOT ({can_fit})",
    }
    return IterativeEstimator(initial_state, 6, compute_terms, update_state)
