"""Detect and correct changepoints caused by station relocations and sensor replacements.

Nearby stations have similar weather, so their same-day difference is nearly constant, and a mean shift in it indicates
a change at one of them. A shift is attributed to a station only if it appears in its difference series with several
neighbours, as in the pairwise comparison of Menne and Williams (2009).
"""

import sys
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from gaugebook.operators.grouping import aggregate, once
from gaugebook.operators.neighbors import join_neighbor_months
from gaugebook.operators.readings import STATION_MONTH, STATION_MONTH_FROM_DATE
from gaugebook.operators.skew import repartition_by_key

MIN_SEGMENT_MONTHS = 6
# Minimum z-score of a shift, after leaving out the neighbour that supports it most strongly.
MIN_SCORE = 4.0
# A series counts as tested only if a shift of this multiple of ``min_step`` would be detectable in it.
TESTED_STEP_RATIO = 3

_NAN = "float('NaN')"
_SPIKE_ERRORS = 5
_MIN_NOISE = 0.1
_MAD_TO_STDEV = 1.4826
_STEP_SCHEMA = "inventoryId string, year int, month int, step double, score double, n_neighbors int, status string"


def aggregate_station_months(readings: DataFrame) -> DataFrame:
    """Compute each station-month's count ``n``, mean ``avg`` and ``days`` struct (day count and daily means).

    Missing days are NaN, as is a 32nd sentinel element. NaN sorts last, so the first NaN in a sorted array marks the
    end of its values.
    """
    daily_means_expr = (
        f"transform(sequence(1, 32), day -> coalesce(by_day[day], {_NAN}))"
    )
    daily_stats = aggregate(
        readings, ["inventoryId", "obs_date"], n="count(*)", value="avg(value)"
    )
    return aggregate(
        daily_stats,
        STATION_MONTH_FROM_DATE,
        n="sum(n)",
        avg="sum(n * value) / sum(n)",
        by_day="map_from_entries(collect_list(struct(day(obs_date), float(value))))",
    ).selectExpr(
        "* EXCEPT (by_day)",
        f"struct(size(by_day) AS n, {daily_means_expr} AS means) AS days",
    )


def detect_changepoints(
    station_months: DataFrame, pairs: DataFrame, min_step: float
) -> DataFrame:
    """Return one row per changepoint: the first month at the new level, the shift, its score and the neighbour count.

    Each station that shares a day with a neighbour also gets one row in which only its ``status`` is set.

    Spark aggregates each pair of neighbours to its median daily difference per month. The pandas function then
    processes one station at a time, with at most one row per neighbour and month.
    """
    sorted_diffs_expr = f"sort_array(zip_with(own.means, other.means, (a, b) -> coalesce(a - b, {_NAN})))"
    differences = (
        join_neighbor_months(
            pairs.select("inventoryId", "neighbor_id"), station_months, "days"
        )
        .selectExpr(
            "* EXCEPT (own, other)", "own.n AS n_own", once(sorted_diffs_expr, "daily")
        )
        .selectExpr("*", f"int(array_position(daily, {_NAN})) - 1 AS n_shared")
        .where("n_shared > 0")
        .selectExpr(
            "inventoryId",
            "neighbor_id",
            "year * 12 + month - 1 AS period",
            "n_own",
            "n_shared",
            "(daily[(n_shared - 1) DIV 2] + daily[n_shared DIV 2]) / 2 AS difference",
        )
    )

    def detect_for_station(station_pdf: pd.DataFrame) -> pd.DataFrame:
        changepoints, is_tested = _detect_station_changepoints(station_pdf, min_step)
        status = (
            "corrected"
            if changepoints
            else "no_step_found" if is_tested else "untested"
        )
        station_id = station_pdf["inventoryId"].iat[0]
        return pd.DataFrame(
            [
                *((station_id, *row, None) for row in changepoints),
                (station_id, *[None] * 5, status),
            ],
            dtype=object,
        )

    # Pickle the functions by value so the job can run on executors that do not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (
        repartition_by_key(differences, "inventoryId")
        .groupBy("inventoryId")
        .applyInPandas(detect_for_station, _STEP_SCHEMA)
    )


def adjust_for_changepoints(
    station_months: DataFrame, changepoints: DataFrame
) -> DataFrame:
    """Adjust each month by the sum of all later shifts, aligning the whole series with its most recent level."""
    window_spec = "PARTITION BY inventoryId ORDER BY year DESC, month DESC"
    later_months_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    statuses = changepoints.where("status IS NOT NULL").select("inventoryId", "status")
    return (
        station_months.join(
            changepoints.where("status IS NULL"), list(STATION_MONTH), "left"
        )
        .selectExpr(
            *STATION_MONTH,
            "n",
            "avg",
            "step",
            f"coalesce(sum(step) {later_months_window}, 0D) AS adjustment",
        )
        .join(statuses, "inventoryId", "left")
        .selectExpr(
            *STATION_MONTH,
            "n",
            "avg",
            "step",
            "adjustment",
            "avg + adjustment AS adjusted_avg",
            "coalesce(status, 'untested') AS status",
        )
    )


def _detect_station_changepoints(
    station_pdf: pd.DataFrame, min_step: float
) -> tuple[list[tuple], bool]:
    """Find changepoints by binary segmentation, then estimate each shift from its two adjacent segments.

    Also return whether the series counts as tested, i.e. synthetic shifts across its middle half are all detected.
    """
    periods, period_idx = np.unique(station_pdf["period"], return_inverse=True)
    neighbors, neighbor_idx = np.unique(station_pdf["neighbor_id"], return_inverse=True)
    if len(neighbors) < 2 or len(periods) < 2 * MIN_SEGMENT_MONTHS:
        return [], False
    differences, n_shared, n_own = np.zeros((3, len(neighbors), len(periods)))
    for matrix, name in (
        (differences, "difference"),
        (n_shared, "n_shared"),
        (n_own, "n_own"),
    ):
        matrix[neighbor_idx, period_idx] = station_pdf[name]
    weights, noise = _weights(differences, n_shared)
    station_weights = _median_precision(n_own.max(axis=0, keepdims=True)) / noise**2

    scores, segments = {}, [(0, len(periods))]
    while segments:
        start, end = segments.pop()
        if split := _find_best_split(
            differences[:, start:end],
            weights[:, start:end],
            station_weights[:, start:end],
            min_step,
        ):
            scores[start + split[0]] = split[1]
            segments += [(start, start + split[0]), (start + split[0], end)]

    changepoints = []
    for (start, split), (_, end) in pairwise(
        pairwise([0, *sorted(scores), len(periods)])
    ):
        shifts, precision = _estimate_mean_shifts_at(
            split - start, differences[:, start:end], weights[:, start:end], min_step
        )
        if not precision.any():
            continue
        # The median is robust to a neighbour's own changepoint, and square-root weights keep a single data-rich
        # neighbour from dominating. Two thirds of the neighbours' weight must support the shift.
        low, shift, high = np.quantile(
            shifts,
            [1 / 3, 1 / 2, 2 / 3],
            weights=np.sqrt(precision),
            method="inverted_cdf",
        )
        if max(low, -high) >= min_step / 2:
            changepoints.append(
                (
                    periods[split] // 12,
                    periods[split] % 12 + 1,
                    shift,
                    scores[split],
                    np.count_nonzero(precision),
                )
            )
    positions = np.broadcast_to(np.linspace(0, 1, len(periods)), weights.shape)
    synthetic_series = (
        TESTED_STEP_RATIO * min_step * (positions > fraction)
        for fraction in (0.25, 0.5, 0.75)
    )
    return changepoints, all(
        _find_best_split(series, weights, station_weights, min_step)
        for series in synthetic_series
    )


def _median_precision(n_days: np.ndarray) -> np.ndarray:
    """Return the precision (inverse variance) of a median over ``n_days``, relative to that of a single day."""
    return np.where(n_days > 0, (n_days + 0.5) / 1.5, 0)


def _weights(differences: np.ndarray, n_shared: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the inverse variance of each monthly difference (zero for spikes) and the noise of a daily difference.

    Noise is estimated from month-to-month changes and spikes from a rolling median; both are robust to mean shifts.
    """
    weights = _median_precision(n_shared)
    series = [
        (values[precision > 0], precision[precision > 0])
        for values, precision in zip(differences, weights, strict=True)
    ]
    deltas = [
        np.abs(np.diff(values)) / np.sqrt(1 / precision[1:] + 1 / precision[:-1])
        for values, precision in series
    ]
    noise = max(_MAD_TO_STDEV * np.median(np.concatenate([[0], *deltas])), _MIN_NOISE)
    for pair_weights, (values, precision), pair_deltas in zip(
        weights, series, deltas, strict=True
    ):
        variance = max(noise, _MAD_TO_STDEV * np.median([0, *pair_deltas])) ** 2
        rolling_median = np.median(
            np.lib.stride_tricks.sliding_window_view(
                np.pad(values, 2, mode="reflect"), 5
            ),
            axis=1,
        )
        pair_weights[pair_weights > 0] = np.where(
            (values - rolling_median) ** 2 <= _SPIKE_ERRORS**2 * variance,
            precision / variance,
            0,
        )
    return weights, noise


def _estimate_mean_shifts(
    differences: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean shift (after minus before) and its inverse variance for each neighbour and split point."""
    terms = np.stack([weights, weights * differences])
    weight_before, sum_before = terms.cumsum(axis=2)[:, :, :-1]
    weight_after, sum_after = terms[:, :, ::-1].cumsum(axis=2)[:, :, -2::-1]
    with np.errstate(invalid="ignore"):
        shifts = sum_after / weight_after - sum_before / weight_before
        precision = weight_before * weight_after / (weight_before + weight_after)
    return np.nan_to_num(shifts), np.nan_to_num(precision)


def _estimate_mean_shifts_at(
    split: int, differences: np.ndarray, weights: np.ndarray, min_step: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each neighbour's mean shift after ``split`` months, and the inverse variance from its untruncated series.

    Each side is truncated at the strongest other changepoint in the pair's series, which belongs to the neighbour.
    Otherwise, neighbours that shifted in the same direction at different times would appear to confirm one changepoint.
    """
    local_weights = weights.copy()
    for side in (np.s_[:, split:], np.s_[:, split - 1 :: -1]):
        shifts, precision = _estimate_mean_shifts(differences[side], weights[side])
        scores = np.abs(shifts) * np.sqrt(precision) * (np.abs(shifts) >= min_step)
        is_past_changepoint = np.arange(scores.shape[1] + 1) > scores.argmax(
            axis=1, keepdims=True
        )
        local_weights[side][
            is_past_changepoint & (scores.max(axis=1, keepdims=True) >= MIN_SCORE)
        ] = 0
    return (
        _estimate_mean_shifts(differences, local_weights)[0][:, split - 1],
        _estimate_mean_shifts(differences, weights)[1][:, split - 1],
    )


def _find_best_split(
    differences: np.ndarray,
    weights: np.ndarray,
    station_weights: np.ndarray,
    min_step: float,
) -> tuple[int, float] | None:
    """Return the month offset and score of the segment's strongest shift, or None if no shift is significant."""
    shifts, precision = _estimate_mean_shifts(differences, weights)
    _, station_precision = _estimate_mean_shifts(station_weights, station_weights)

    def pool_shifts(
        weighted_sum: np.ndarray, weight: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Half of a difference's variance comes from the station itself and does not shrink with more neighbours.
        weight = np.maximum(weight, 1e-9)
        return weighted_sum / weight, weighted_sum / weight / np.sqrt(
            1 / weight + 0.5 / station_precision[0]
        )

    weighted_shifts = shifts * precision
    pooled_shift, z = pool_shifts(weighted_shifts.sum(axis=0), precision.sum(axis=0))
    _, z_leave_one_out = pool_shifts(
        weighted_shifts.sum(axis=0) - weighted_shifts, precision.sum(axis=0) - precision
    )
    score = (np.sign(z) * z_leave_one_out).min(axis=0)
    n_before = np.arange(1, differences.shape[1])
    n_shorter_side = np.minimum(n_before, n_before[::-1])
    is_significant = (
        (score >= MIN_SCORE)
        & (np.abs(pooled_shift) >= min_step)
        & (n_shorter_side >= MIN_SEGMENT_MONTHS)
    )
    if not is_significant.any():
        return None
    best_idx = np.argmax(np.abs(z) * is_significant)
    return int(n_before[best_idx]), float(score[best_idx])
