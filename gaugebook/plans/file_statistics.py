"""Jobs that compute statistics for a given column directly from station CSV files.

The jobs read the files, directories or globs in ``paths``, defaulting to the ``observation_files`` table. The input is
not cleaned: duplicate lines and paths are counted again, sentinels such as 9999.9 are treated as values, and null keys
form groups. Paths that do not start with ``scheme`` and files with an unexpected header are skipped and recorded in the
``skipped_files`` table. With ``any_layout``, columns are resolved by name from each file's header, so any metric can be
used, and only the monthly jobs require a ``Month`` column.

``station`` is only used to label the run in the log; it does not filter the input.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from gaugebook.functions.validity import measured, plausible
from gaugebook.operators.grouping import aggregate, to_select_exprs
from gaugebook.operators.periods import GRAINS, sort_by_period, compute_period_statistic
from gaugebook.operators.readings import HAS_STATION_YEAR
from gaugebook.operators.regression import compute_aux_means
from gaugebook.plans.least_squares import save_predictions
from gaugebook.schemas import COLLECTION_BY_STATISTIC, MEASUREMENTS
from gaugebook.scratch import checkpoint_and_measure, attach_observation, pin_partitions
from gaugebook.sources import station_csv
from gaugebook.sources.delivery import DeliveredFiles
from gaugebook.sources.station_csv import (
    DEFAULT_SCHEME,
    MONTH_KEYS,
    SKIP_COLUMNS,
    YEAR_KEYS,
)
from gaugebook.sources.target import Target, TargetLike, open_target

log = logging.getLogger(__name__)

_SKIP_COUNTS = {
    "n_dropped": "count_if(skip_reason = 'other_scheme')",
    "n_unreadable": "count_if(skip_reason != 'other_scheme')",
}


def average_by_year(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    station: str | None = None,
    metric: str = "Mean_Temp",
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
    any_layout: bool = False,
) -> DataFrame:
    """Compute a CSV column's mean per station and year, and append it to ``averages``."""
    raw_df = _open_files(DeliveredFiles(spark, data_dir, paths, scheme))
    return _save_statistic(
        raw_df, open_target(spark, target), station, metric, "avg", "year", any_layout
    )


def average_by_month(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    station: str | None = None,
    metric: str = "Precipitation",
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
    any_layout: bool = False,
) -> DataFrame:
    """Compute a CSV column's mean per station, year and month, and append it to ``averages``."""
    raw_df = _open_files(DeliveredFiles(spark, data_dir, paths, scheme))
    return _save_statistic(
        raw_df, open_target(spark, target), station, metric, "avg", "month", any_layout
    )


def stdev_by_year(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    station: str | None = None,
    metric: str = "Mean_Temp",
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
    any_layout: bool = False,
) -> DataFrame:
    """Compute a CSV column's sample standard deviation per station and year, and append it to ``stdev``."""
    raw_df = _open_files(DeliveredFiles(spark, data_dir, paths, scheme))
    return _save_statistic(
        raw_df, open_target(spark, target), station, metric, "stdev", "year", any_layout
    )


def stdev_by_month(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    station: str | None = None,
    metric: str = "Mean_Windspeed",
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
    any_layout: bool = False,
) -> DataFrame:
    """Compute a CSV column's sample standard deviation per station, year and month, and append it to ``stdev``."""
    raw_df = _open_files(DeliveredFiles(spark, data_dir, paths, scheme))
    return _save_statistic(
        raw_df,
        open_target(spark, target),
        station,
        metric,
        "stdev",
        "month",
        any_layout,
    )


def least_squares_group_count(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    station: str | None = None,
    metric: str = "Mean_Temp",
    aux: str = "Mean_Dewpoint",
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
    any_layout: bool = False,
) -> DataFrame:
    """Count the (year, station, aux value) groups in CSV files that a least-squares fit would use as data points."""
    raw_df = _open_files(DeliveredFiles(spark, data_dir, paths, scheme))
    groups_df = compute_aux_means(
        _read_rows(raw_df, {"value": metric, "aux": aux}, any_layout),
        "value",
        "aux",
        SKIP_COLUMNS,
    )
    counts_df, run_metrics = _compute_and_report(
        aggregate(groups_df, SKIP_COLUMNS, n_groups="count(*)"),
        open_target(spark, target),
        n_groups="coalesce(sum(if(skip_reason IS NULL, n_groups, 0)), 0)",
    )
    log.info(
        "Predicting %s from %s (station %s) takes %d groups",
        metric,
        aux,
        station,
        run_metrics.n_groups,
    )
    return counts_df.selectExpr("coalesce(sum(n_groups), 0) AS n_groups")


def predicted_averages_from_files(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    metric: str = "Mean_Temp",
    aux: str = "Mean_Dewpoint",
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
    any_layout: bool = False,
) -> DataFrame:
    """Fit a linear regression per station on CSV group means, and append the predictions to ``predicted_averages``.

    One sentinel would distort the fit, so unlike the other jobs, this one drops implausible values and null keys.
    """
    target = open_target(spark, target)
    raw_df = _open_files(DeliveredFiles(spark, data_dir, paths, scheme))
    is_valid = (
        f"{HAS_STATION_YEAR} AND {measured('value', metric)} AND {measured('x', aux)}"
    )
    rows_df = _read_rows(raw_df, {"value": metric, "x": aux}, any_layout).where(
        f"skip_reason IS NOT NULL OR {is_valid}"
    )
    groups_df, _ = _compute_and_report(
        compute_aux_means(rows_df, "value", "x", SKIP_COLUMNS), target
    )
    points_df = groups_df.withColumnRenamed("avg", "y")
    return save_predictions(
        target, points_df, "predicted_averages_from_files", metric.lower(), aux.lower()
    )


def read_files_by_header(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
) -> DataFrame:
    """Compute monthly means of plausible temperatures and pressures from CSV files with different schemas."""
    column_mapping = {"mean_temp": "Mean_Temp", "mean_pressure": "Mean_Pressure"}
    means_df = aggregate(
        station_csv.parse_rows_by_header(
            DeliveredFiles(spark, data_dir, paths, scheme).open(count_repeats=True),
            column_mapping,
        ),
        [*to_select_exprs(GRAINS["month"]), *SKIP_COLUMNS],
        n_rows="count(*)",
        avg_temp=f"avg(mean_temp) FILTER (WHERE {plausible('mean_temp')})",
        avg_pressure=f"avg(mean_pressure) FILTER (WHERE {plausible('mean_pressure')})",
    )
    results_df, _ = _compute_and_report(means_df, open_target(spark, target))
    return results_df


def _save_statistic(
    raw_df: DataFrame,
    target: Target,
    station: str | None,
    metric: str,
    statistic: str,
    grain: str,
    any_layout: bool,
) -> DataFrame:
    """Compute a statistic at the given grain and append it sorted by period. It is computed and written only once."""
    log.info(
        "Computing the %s of %s by %s (station %s)", statistic, metric, grain, station
    )
    rows_df = _read_rows(
        raw_df,
        {"value": metric},
        any_layout,
        MONTH_KEYS if grain == "month" else YEAR_KEYS,
    )
    groups_df = pin_partitions(
        sort_by_period(
            compute_period_statistic(rows_df, "value", statistic, grain, SKIP_COLUMNS),
            "skipped_path",
        )
    )
    observed_df, skip_counts = attach_observation(groups_df, **_SKIP_COUNTS)
    results_df, _ = station_csv.split_skipped_files(observed_df)
    target.save_results(
        COLLECTION_BY_STATISTIC[statistic],
        results_df,
        grain=grain,
        metric=metric.lower(),
    )
    return _report_skipped(groups_df, target, Row(**skip_counts.get))


def _open_files(files: DeliveredFiles) -> DataFrame:
    if files.paths is None and files.listing().isEmpty():
        raise ValueError("No input path is left: no file has the accepted scheme")
    return files.open(count_repeats=True)


def _read_rows(
    raw_df: DataFrame,
    column_mapping: Mapping[str, str],
    any_layout: bool,
    keys: Sequence[str] = YEAR_KEYS,
) -> DataFrame:
    """Parse the metric as ``value`` and any other mapped column, which may be the month, under its alias."""
    if any_layout:
        station_csv.require_header_columns(raw_df, column_mapping.values())
        return station_csv.parse_rows_by_header(raw_df, column_mapping, keys)
    resolved_columns = {
        alias: station_csv.resolve_numeric_column(
            name, MEASUREMENTS if alias == "value" else (*MEASUREMENTS, "obs_month")
        )
        for alias, name in column_mapping.items()
    }
    return station_csv.parse_rows_by_position(raw_df, resolved_columns)


def _compute_and_report(
    groups_df: DataFrame, target: Target, **metric_exprs: str
) -> tuple[DataFrame, Row]:
    """Materialise an aggregation whose keys include ``SKIP_COLUMNS``; return its results and the run metrics."""
    groups_df, run_metrics = checkpoint_and_measure(
        groups_df, **_SKIP_COUNTS, **metric_exprs
    )
    return _report_skipped(groups_df, target, run_metrics), run_metrics


def _report_skipped(
    groups_df: DataFrame, target: Target, run_metrics: Row
) -> DataFrame:
    """Append the rows that represent skipped files to ``skipped_files``, and return the remaining rows."""
    results_df, skipped_df = station_csv.split_skipped_files(groups_df)
    if run_metrics.n_dropped or run_metrics.n_unreadable:
        skipped_table = target.table("skipped_files")
        skipped_table.append(skipped_df)
        message = "Dropped %d paths of another scheme and skipped %d files with another header; see %s"
        log.warning(
            message, run_metrics.n_dropped, run_metrics.n_unreadable, skipped_table.path
        )
    return results_df
