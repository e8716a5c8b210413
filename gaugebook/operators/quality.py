"""Data quality checks for invalid values, duplicates, constant runs, reporting gaps and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugebook.functions.moments import describe
from gaugebook.functions.quoting import literal, literals
from gaugebook.functions.validity import MetricSpec, is_outlier, plausible
from gaugebook.operators.grouping import aggregate, to_select_exprs
from gaugebook.operators.readings import HAS_STATION_DAY
from gaugebook.operators.skew import LookupTable
from gaugebook.schemas import OBSERVATION_COLUMNS

MIN_BASELINE_ROWS = 30

_VALUE_CLASSES = ("n_null", "n_nan", "n_marker", "n_out_of_range", "n_valid")


def profile(observations: DataFrame, specs: Sequence[MetricSpec]) -> DataFrame:
    """Count null, NaN, sentinel, out-of-range and valid values per metric and year, and summarize the valid ones."""

    def build_profile_expr(metric: str) -> str:
        counts = [
            f"count_if({metric}_class = {i}) AS {name}"
            for i, name in enumerate(_VALUE_CLASSES)
        ]
        valid = (
            f"if({metric}_class = {_VALUE_CLASSES.index('n_valid')}, {metric}, NULL)"
        )
        return f"struct({', '.join(counts)}, min({valid}) AS min_value, max({valid}) AS max_value, avg({valid}) AS avg)"

    class_exprs = {f"{spec.metric}_class": f"""CASE
            WHEN {spec.metric} IS NULL THEN 0
            WHEN isnan({spec.metric}) THEN 1
            WHEN {spec.is_marker} THEN 2
            WHEN NOT {spec.is_valid} THEN 3
            ELSE 4
        END""" for spec in specs}
    classified = observations.selectExpr("*", *to_select_exprs(class_exprs))
    stack_args = ", ".join(f"{literal(spec.metric)}, {spec.metric}" for spec in specs)
    return (
        aggregate(
            classified,
            ["obs_year AS year"],
            **{spec.metric: build_profile_expr(spec.metric) for spec in specs},
        )
        .selectExpr("year", f"stack({len(specs)}, {stack_args}) AS (metric, tally)")
        .select("metric", "year", "tally.*")
    )


def validate(observations: DataFrame, specs: Sequence[MetricSpec]) -> DataFrame:
    """Add an ``outcome`` to every row. Sentinels and NaN become null in ``ok`` rows; other rows are unchanged."""
    cleaned_exprs = {column: column for column in OBSERVATION_COLUMNS} | {
        spec.metric: spec.reported_value for spec in specs
    }
    is_out_of_range = " OR ".join(
        f"{spec.reported_value} IS NOT NULL AND NOT {spec.is_valid}" for spec in specs
    )
    outcome_expr = f"""CASE
        WHEN station_id IS NULL OR obs_date IS NULL OR obs_year IS NULL OR obs_month IS NULL THEN 'no_key'
        WHEN obs_year != year(obs_date) OR obs_month != month(obs_date) THEN 'period_mismatch'
        WHEN {is_out_of_range} THEN 'out_of_range'
        WHEN {cleaned_exprs["min_temp"]} > {cleaned_exprs["max_temp"]} THEN 'min_above_max'
        ELSE 'ok'
    END"""
    output_exprs = {
        column: f"if(outcome = 'ok', {expr}, {column})"
        for column, expr in cleaned_exprs.items()
    }
    return observations.selectExpr("*", f"{outcome_expr} AS outcome").selectExpr(
        *to_select_exprs(output_exprs), "outcome"
    )


def find_duplicate_station_days(observations: DataFrame) -> DataFrame:
    """Return the station-days that have multiple rows, with their total and distinct row counts."""
    temperature = f"if({plausible('mean_temp')}, mean_temp, NULL)"
    return aggregate(
        aggregate(
            observations.where(HAS_STATION_DAY), OBSERVATION_COLUMNS, copies="count(*)"
        ),
        ["station_id AS inventoryId", "obs_date"],
        n_rows="sum(copies)",
        n_versions="count(*)",
        lowest_temp=f"min({temperature})",
        highest_temp=f"max({temperature})",
    ).where("n_rows > 1")


def gaps(readings: DataFrame, min_days: int) -> DataFrame:
    """Find gaps of at least ``min_days`` missing days between consecutive reports of a station.

    No such gap fits inside a bucket of ``min_days`` days, so only each bucket's first and last dates are shuffled.
    """
    bucket_expr = f"floor(unix_date(obs_date) / {min_days:d}) AS block"
    return (
        aggregate(
            readings,
            ["inventoryId", bucket_expr],
            first_day="min(obs_date)",
            last_day="max(obs_date)",
        )
        .selectExpr(
            "*",
            "lag(last_day) OVER (PARTITION BY inventoryId ORDER BY block) AS previous_day",
        )
        .selectExpr(
            "inventoryId",
            "date_add(previous_day, 1) AS gap_start",
            "date_sub(first_day, 1) AS gap_end",
            "datediff(first_day, previous_day) - 1 AS n_days",
        )
        .where(f"n_days >= {min_days:d}")
    )


def find_constant_runs(
    observations: DataFrame, specs: Sequence[MetricSpec], min_days: int
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days on which a station reported the same valid value.

    A metric's minimum valid value is exempt, since weeks without rain or wind do occur. All metrics share one sort of
    the station-days; only the few values that match the previous day's are then grouped into runs.
    """
    if min_days < 2:
        raise ValueError("A run needs at least two days")
    constant_values = ", ".join(
        f"if(min({v}) = max({v}), min({v}), NULL)"
        for v in (spec.valid_value for spec in specs)
    )
    station_days = aggregate(
        observations.where(HAS_STATION_DAY),
        ["station_id AS inventoryId", "obs_date"],
        today=f"array({constant_values})",
    )
    window = "OVER (PARTITION BY inventoryId ORDER BY obs_date)"
    # Gaps and islands: the date minus the row number is constant within a run.
    run_id_expr = "unix_date(obs_date) - row_number() OVER (PARTITION BY inventoryId, place ORDER BY obs_date)"
    repeated_values = (
        station_days.selectExpr(
            "*",
            f"if(lag(obs_date) {window} = obs_date - 1, lag(today) {window}, NULL) AS yesterday",
        )
        .selectExpr("*", "posexplode(today) AS (place, value)")
        .where(
            f"value = yesterday[place] AND value > array({literals(spec.min_valid for spec in specs)})[place]"
        )
        .selectExpr("*", f"{run_id_expr} AS run")
    )
    runs = aggregate(
        repeated_values,
        [
            "inventoryId",
            f"array({literals(spec.metric for spec in specs)})[place] AS metric",
            "run",
        ],
        run_start="min(obs_date) - 1",
        run_end="max(obs_date)",
        n_days="int(count(*)) + 1",
        value="min(value)",
    )
    return runs.where(f"n_days >= {min_days:d}").drop("run")


def baselines(readings: DataFrame) -> DataFrame:
    """Compute the count, mean and standard deviation per station and calendar month.

    Groups with fewer than ``MIN_BASELINE_ROWS`` readings or zero variance are dropped.
    """
    stats = aggregate(
        readings, ["inventoryId", "month(obs_date) AS month"], **describe("value")
    )
    return stats.where(f"n >= {MIN_BASELINE_ROWS} AND stdev > 0")


def find_outliers(readings: DataFrame, baseline_stats: DataFrame) -> DataFrame:
    """Return outliers relative to each station's ``baselines``, with z-score ``z``. ``readings`` may be a stream."""
    lookup = LookupTable(baseline_stats, ["inventoryId", "month"])
    return (
        lookup.join(
            readings.selectExpr("*", "month(obs_date) AS month"), sizes=lookup.rows
        )
        .where(is_outlier("value", "avg", "stdev"))
        .selectExpr(*readings.columns, "(value - avg) / stdev AS z")
    )
