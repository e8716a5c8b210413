"""Means and standard deviations per station and calendar period."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.moments import (
    describe,
    stats_from_moments,
    stats_from_pooling_sums,
    moments,
    pooled_stats,
    pooling_sums,
    repeated_value_moments,
    sample_stdev,
)
from gaugebook.functions.quoting import identifier, literal
from gaugebook.functions.validity import MetricSpec
from gaugebook.operators.grouping import aggregate, get_top_k_per_key, to_select_exprs
from gaugebook.operators.readings import (
    STATION_MONTH,
    STATION_MONTH_FROM_DATE,
    STATION_YEAR,
)
from gaugebook.operators.skew import distinct_by_group
from gaugebook.schemas import MONTHS

# The output key columns for each grain, mapped to their source observation columns.
GRAINS = {
    "year": {"year": "obs_year", "inventoryId": "station_id"},
    "month": {"year": "obs_year", "month": "obs_month", "inventoryId": "station_id"},
}
STATISTICS = {"avg": "avg({})".format, "stdev": sample_stdev}

_SUMMARY_LEVELS = {
    "station_month": ("inventoryId", "year", "month"),
    "station_year": ("inventoryId", "year"),
    "station": ("inventoryId",),
    "year": ("year",),
    "all": (),
}


def compute_period_statistic(
    observations: DataFrame,
    metric: str,
    statistic: str,
    grain: str,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Compute one of the ``STATISTICS`` for any column per station and period.

    Values are not cleaned, and null keys form their own groups.
    """
    keys = [*to_select_exprs(GRAINS[grain]), *also_by]
    return aggregate(
        observations, keys, **{statistic: STATISTICS[statistic](identifier(metric))}
    )


def sort_by_period(df: DataFrame, *other_keys: str) -> DataFrame:
    """Sort by year, month (if present) and then the remaining keys, so that one year can span many partitions."""
    return df.orderBy(*(key for key in STATION_MONTH if key in df.columns), *other_keys)


def compute_monthly_moments(
    observations: DataFrame,
    metric_exprs: Mapping[str, str],
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``moments`` of several expressions per station-month, as rows of ``metric`` and ``part``.

    All metrics share one aggregation and are unpivoted afterwards, so the input is neither rescanned nor exploded.
    """
    moment_exprs = {
        f"{metric}_part": moments(expr) for metric, expr in metric_exprs.items()
    }
    stack_args = ", ".join(
        f"{literal(metric)}, {identifier(column)}"
        for metric, column in zip(metric_exprs, moment_exprs, strict=True)
    )
    return aggregate(
        observations, [*to_select_exprs(GRAINS["month"]), *also_by], **moment_exprs
    ).selectExpr(
        *STATION_MONTH,
        *also_by,
        f"stack({len(moment_exprs)}, {stack_args}) AS (metric, part)",
    )


def compute_statistic_from_moments(
    monthly_moments: DataFrame, metric: str, statistic: str, grain: str
) -> DataFrame:
    """Derive the ``compute_period_statistic`` result from ``compute_monthly_moments`` without rescanning raw rows."""
    metric_moments = monthly_moments.where(f"metric = {literal(metric)}")
    if grain == "month":
        return metric_moments.selectExpr(
            *GRAINS[grain], f"{stats_from_moments('part')[statistic]} AS {statistic}"
        )
    return aggregate(
        metric_moments, GRAINS[grain], **{statistic: pooled_stats("part")[statistic]}
    )


def all_metrics_by_month(
    observations: DataFrame, specs: Sequence[MetricSpec]
) -> DataFrame:
    """Compute the count, mean and standard deviation of each metric's valid values per station-month."""
    monthly_moments = compute_monthly_moments(
        observations, {spec.metric: spec.valid_value for spec in specs}
    )
    return monthly_moments.where("part.n > 0").selectExpr(
        "metric", *STATION_MONTH, *to_select_exprs(stats_from_moments("part"))
    )


def compute_rollup_stats(readings: DataFrame) -> DataFrame:
    """Compute the count, mean and standard deviation at five rollup levels by pooling station-month moments."""
    monthly_moments = aggregate(readings, STATION_MONTH, part=moments("value"))
    keys = _SUMMARY_LEVELS["station_month"]
    when_clauses = " ".join(
        f"WHEN {' AND '.join(f'{key} IS NOT NULL' for key in level_keys) or 'true'} THEN '{level}'"
        for level, level_keys in _SUMMARY_LEVELS.items()
    )
    return (
        monthly_moments.groupingSets(list(_SUMMARY_LEVELS.values()), *keys)
        .agg(*map(F.expr, to_select_exprs(pooled_stats("part"))))
        .where("n > 0")
        .selectExpr(f"CASE {when_clauses} END AS level", "*")
    )


def weighted_monthly_stats(readings: DataFrame, weight: str) -> DataFrame:
    """Compute the monthly mean and standard deviation, using ``weight`` as each reading's frequency weight."""
    weighted = readings.where(f"{weight} > 0").selectExpr(
        "*", f"{repeated_value_moments('value', weight)} AS part"
    )
    stats = pooled_stats("part")
    return aggregate(
        weighted,
        STATION_MONTH,
        n="count(*)",
        n_readings=stats["n"],
        avg=stats["avg"],
        stdev=stats["stdev"],
    )


def compute_monthly_stats_from_daily_means(
    readings: DataFrame, min_coverage_percent: int = 80
) -> DataFrame:
    """Compute the monthly mean and standard deviation, counting each day once as the mean of its distinct values."""
    distinct_values = distinct_by_group(
        readings.selectExpr(*STATION_MONTH_FROM_DATE, "obs_date", "value"),
        STATION_MONTH,
    )
    daily_means = aggregate(
        distinct_values, [*STATION_MONTH, "obs_date"], value="avg(value)"
    )
    return aggregate(
        daily_means,
        STATION_MONTH,
        n_days="int(count(*))",
        avg="avg(value)",
        stdev=sample_stdev("value"),
        complete=f"100 * count(*) >= {min_coverage_percent:d} * day(last_day(max(obs_date)))",
    )


def compute_rolling_stats(readings: DataFrame, n_days: int) -> DataFrame:
    """Compute the count, mean and standard deviation over the ``n_days`` ending on each reporting day.

    Readings are pre-aggregated, so the window runs over one row per station-day.
    """
    window = (
        f"OVER (PARTITION BY inventoryId ORDER BY day RANGE {n_days - 1:d} PRECEDING)"
    )
    sums = {
        name: f"{sum_expr} {window}" for name, sum_expr in pooling_sums("part").items()
    }
    stats = stats_from_pooling_sums({name: name for name in sums})
    return (
        aggregate(
            readings,
            ["inventoryId", "unix_date(obs_date) AS day"],
            part=moments("value"),
        )
        .selectExpr("inventoryId", "day", *to_select_exprs(sums))
        .selectExpr(
            "inventoryId",
            "date_from_unix_date(day) AS obs_date",
            *to_select_exprs(stats),
        )
    )


def pivot_monthly_means(monthly_means: DataFrame) -> DataFrame:
    """Pivot to one row per station-year with its twelve monthly means, plus the annual mean if none is missing."""
    return aggregate(
        monthly_means,
        ["inventoryId", "year"],
        **{
            f"avg_{name}": f"max(if(month = {number}, avg, NULL))"
            for number, name in enumerate(MONTHS, 1)
        },
        n_months="int(count(*))",
        annual="if(count(*) = 12, avg(avg), NULL)",
    )


def compute_yearly_stats(readings: DataFrame) -> DataFrame:
    """Compute the count, mean and standard deviation per station-year."""
    return aggregate(readings, STATION_YEAR, **describe("value"))


def get_top_stations(readings: DataFrame, k: int, min_rows: int) -> DataFrame:
    """Return each year's top ``k`` stations by mean and top ``k`` by standard deviation.

    Statistics are compared at nine decimal places so that floating-point summation order cannot break ties.
    """
    unpivoted_stats = (
        compute_yearly_stats(readings)
        .where(f"n >= {min_rows:d}")
        .selectExpr(
            "year",
            "inventoryId",
            "n",
            "stack(2, 'avg', avg, 'stdev', stdev) AS (measure, value)",
        )
    )
    ranked = get_top_k_per_key(
        unpivoted_stats, ["year", "measure"], "round(value, 9) DESC, inventoryId", k
    )
    return ranked.select("year", "measure", "rank", "inventoryId", "n", "value")


def station_documents(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per station with its name and ``series``, an array of yearly statistics in ascending order."""
    series_expr = "sort_array(collect_list(struct(year, n, avg, stdev)))"
    return (
        aggregate(compute_yearly_stats(readings), ["inventoryId"], series=series_expr)
        .join(
            stations.selectExpr("station_id AS inventoryId", "station_name"),
            "inventoryId",
            "left",
        )
        .select("inventoryId", "station_name", "series")
    )
