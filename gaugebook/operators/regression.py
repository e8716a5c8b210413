"""Least-squares fits per station or per month. Each is an aggregation, so no group is ever collected into one task."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from gaugebook.functions.fits import (
    INTERCEPT,
    PLANE_COEFFICIENTS,
    R2,
    SLOPE,
    plane_fit_aggregates,
    linear_fit_aggregates,
)
from gaugebook.functions.quoting import identifier, literals
from gaugebook.functions.validity import MetricSpec, plausible
from gaugebook.operators.grouping import aggregate, get_top_k_per_key, to_select_exprs
from gaugebook.operators.periods import compute_period_statistic
from gaugebook.operators.readings import STATION_YEAR
from gaugebook.operators.skew import LookupTable

MIN_TREND_YEARS = 3
MIN_PAIRS_PER_PREDICTOR = 30
MIN_STATIONS_PER_MONTH = 5
MAX_COLLINEARITY_R2 = 0.9999
DAYS_PER_YEAR = 365.25

LINE = (f"{SLOPE} AS slope", f"{INTERCEPT} AS intercept")


def compute_aux_means(
    observations: DataFrame, metric: str, aux: str, also_by: Sequence[str] = ()
) -> DataFrame:
    """Average ``metric`` per station, year and ``aux`` value. The input is not cleaned, and null keys form groups."""
    if not isinstance(
        observations.selectExpr(identifier(aux)).schema[0].dataType, NumericType
    ):
        raise ValueError(f"The aux column {aux!r} is not numeric")
    return compute_period_statistic(
        observations, metric, "avg", "year", [identifier(aux), *also_by]
    )


def is_valid_feature(column: str) -> str:
    """Build a SQL predicate that checks that a feature column is neither null nor NaN."""
    return f"({identifier(column)} IS NOT NULL AND NOT isnan({identifier(column)}))"


def build_aux_features(aux_means: DataFrame, aux: str) -> DataFrame:
    """Assemble each valid aux value from ``compute_aux_means`` into the ML vector column ``predicted_avg``."""
    return VectorAssembler(inputCols=[aux], outputCol="predicted_avg").transform(
        aux_means.where(is_valid_feature(aux))
    )


def extract_daily_points(
    observations: DataFrame, metric: str, aux: str, *extra_columns: str
) -> DataFrame:
    """Return one point per row that has a station and plausible values of ``aux`` (x) and ``metric`` (y)."""
    valid_df = observations.where(
        f"station_id IS NOT NULL AND {plausible(metric)} AND {plausible(aux)}"
    )
    return valid_df.selectExpr(
        "obs_year AS year",
        "station_id AS inventoryId",
        f"{aux} AS x",
        f"{metric} AS y",
        *extra_columns,
    )


def aggregate_mean_points(points: DataFrame) -> DataFrame:
    """Average y per station, year and x."""
    return aggregate(points.where("year IS NOT NULL"), [*STATION_YEAR, "x"], y="avg(y)")


def compute_station_scatter(points: DataFrame) -> DataFrame:
    """Compute the sufficient statistics for each station's linear fit. Supports streaming input."""
    return aggregate(points, ["inventoryId"], **linear_fit_aggregates("x", "y"))


def fit_station_lines(points: DataFrame) -> DataFrame:
    """Fit a regression line per station. ``r2`` is null where y is constant up to rounding error."""
    fits = aggregate(
        points,
        ["inventoryId"],
        **linear_fit_aggregates("x", "y"),
        y_varies="max(y) - min(y) > 1e-9",
    )
    return fits.selectExpr(
        "inventoryId", "n AS n_points", *LINE, f"if(y_varies, {R2}, NULL) AS r2"
    )


def predict(points: DataFrame) -> DataFrame:
    """Add ``predicted_avg``, each point's fitted value from its station's regression line."""
    models = LookupTable(
        compute_station_scatter(points).selectExpr("inventoryId", "n", *LINE),
        ["inventoryId"],
    )
    return models.join(points, sizes=models.rows).selectExpr(
        *points.columns, "intercept + slope * x AS predicted_avg"
    )


def update_station_fits(previous_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Merge two ``compute_station_scatter`` results and refit the lines for the stations in ``new_stats``.

    ``n_new``, in both ``previous_stats`` and the result, counts the incrementally added points.
    """
    joined = new_stats.join(
        previous_stats.selectExpr("inventoryId", "struct(*) AS old"),
        "inventoryId",
        "left",
    ).selectExpr(
        "*",
        "coalesce(old.n, 0) AS n_old",
        "n_old / (n + n_old) AS share",
        "coalesce(old.mean_x - mean_x, 0) AS dx",
        "coalesce(old.mean_y - mean_y, 0) AS dy",
    )
    merge_exprs = {
        "n": "n + n_old",
        "n_new": "n + coalesce(old.n_new, 0)",
        "mean_x": "mean_x + share * dx",
        "mean_y": "mean_y + share * dy",
        "sxx": "sxx + coalesce(old.sxx, 0) + n * share * dx * dx",
        "sxy": "sxy + coalesce(old.sxy, 0) + n * share * dx * dy",
        "syy": "syy + coalesce(old.syy, 0) + n * share * dy * dy",
        "min_x": "least(min_x, old.min_x)",
        "max_x": "greatest(max_x, old.max_x)",
    }
    return joined.selectExpr("inventoryId", *to_select_exprs(merge_exprs)).selectExpr(
        "*", *LINE
    )


def backtest(points: DataFrame) -> DataFrame:
    """Run leave-one-year-out cross-validation per station, scoring the linear fit and a training-mean baseline.

    The ``linear_fit_aggregates`` per station-year give both the training fit and the held-out error, so the input is
    scanned once. After that, even the largest station has only one small row per year.
    """

    def training_sum_expr(term: str) -> str:
        return f"aggregate(others, 0D, (total, other) -> total + {term})"

    yearly_stats = aggregate(
        points.where("year IS NOT NULL"),
        STATION_YEAR,
        **linear_fit_aggregates("x", "y"),
    )
    return (
        yearly_stats.selectExpr(
            "*", "collect_list(struct(*)) OVER (PARTITION BY inventoryId) AS years"
        )
        .selectExpr("*", "filter(years, other -> other.year != year) AS others")
        .where("array_min(others.min_x) < array_max(others.max_x)")
        .selectExpr(
            "*",
            f"bigint({training_sum_expr('other.n')}) AS n_train",
            f"{training_sum_expr('other.n * other.mean_x')} / n_train AS train_x",
            f"{training_sum_expr('other.n * other.mean_y')} / n_train AS train_y",
        )
        .selectExpr(
            "*",
            f"{training_sum_expr('other.sxx + other.n * pow(other.mean_x - train_x, 2)')} AS train_sxx",
            f"{training_sum_expr('other.sxy + other.n * (other.mean_x - train_x) * (other.mean_y - train_y)')} AS train_sxy",
            "try_divide(train_sxy, train_sxx) AS slope",
            "mean_y - train_y - slope * (mean_x - train_x) AS bias",
        )
        .selectExpr(
            "inventoryId",
            "year",
            "n_train",
            "n AS n_test",
            "sqrt(greatest(syy - 2 * slope * sxy + slope * slope * sxx, 0D) / n + bias * bias) AS rmse",
            "sqrt(syy / n + pow(mean_y - train_y, 2)) AS baseline_rmse",
        )
    )


def fit_yearly_trends(monthly_means: DataFrame, value: str = "avg") -> DataFrame:
    """Fit a linear trend per station to the means of its complete years and forecast the following year."""
    yearly_means = aggregate(
        monthly_means, STATION_YEAR, n_months="count(*)", y=f"avg({value})"
    ).where("n_months = 12")
    return (
        aggregate(yearly_means, ["inventoryId"], **linear_fit_aggregates("year", "y"))
        .where(f"n >= {MIN_TREND_YEARS}")
        .selectExpr(
            "inventoryId",
            "int(n) AS n_years",
            f"{SLOPE} AS slope",
            "sqrt(greatest(syy - slope * sxy, 0D) / (n - 2) / sxx) AS slope_error",
            "max_x + 1 AS next_year",
            "mean_y + slope * (next_year - mean_x) AS predicted_avg",
        )
    )


def fit_location_models(monthly_means: DataFrame, stations: DataFrame) -> DataFrame:
    """Regress the station means on absolute latitude and elevation, per month."""
    locations = stations.where(
        "latitude BETWEEN -90 AND 90 AND elevation BETWEEN -500 AND 9000"
    ).selectExpr(
        "station_id AS inventoryId",
        "abs(latitude) AS degrees",
        "elevation / 1000 AS km",
    )
    return (
        aggregate(
            monthly_means.join(locations, "inventoryId"),
            ["year", "month"],
            **plane_fit_aggregates("degrees", "km", "avg"),
            both_vary="min(degrees) < max(degrees) AND min(km) < max(km)",
        )
        .where(
            f"n >= {MIN_STATIONS_PER_MONTH} AND both_vary AND uv * uv <= {MAX_COLLINEARITY_R2}D * uu * vv"
        )
        .selectExpr("*", *PLANE_COEFFICIENTS)
        .selectExpr(
            "year",
            "month",
            "n AS n_stations",
            "intercept",
            "weight_u AS per_degree",
            "weight_v AS per_km",
            "rmse",
        )
    )


def fit_seasonal_cycles(readings: DataFrame) -> DataFrame:
    """Fit an annual sinusoid for each station that has readings in all twelve calendar months."""
    angle = f"2 * pi() * datediff(obs_date, DATE '2000-01-01') / {DAYS_PER_YEAR}D"
    return (
        aggregate(
            readings.selectExpr("*", f"cos({angle}) AS u", f"sin({angle}) AS v"),
            ["inventoryId"],
            **plane_fit_aggregates("u", "v", "value"),
            n_months="bit_count(bit_or(shiftleft(1, month(obs_date))))",
        )
        .where("n_months = 12")
        .selectExpr("*", *PLANE_COEFFICIENTS)
        .selectExpr(
            "inventoryId",
            "n",
            "intercept AS level",
            "weight_u AS cos_weight",
            "weight_v AS sin_weight",
            "hypot(weight_u, weight_v) AS amplitude",
            "rmse",
        )
    )


def find_best_predictors(
    observations: DataFrame, specs: Sequence[MetricSpec], metric: str
) -> DataFrame:
    """Return, per station, the other metric most strongly correlated with ``metric`` and its linear fit."""
    target = next((spec for spec in specs if spec.metric == metric), None)
    if target is None:
        raise ValueError(f"metric_specs does not describe {metric!r}")
    candidates = {spec.metric: spec.valid_value for spec in specs if spec != target}
    points = (
        observations.where(f"station_id IS NOT NULL AND {target.is_valid}")
        .selectExpr(
            "station_id AS inventoryId",
            f"{metric} AS y",
            f"posexplode(array({', '.join(candidates.values())})) AS (candidate, x)",
        )
        .where("x IS NOT NULL")
    )
    fits = (
        aggregate(
            points,
            ["inventoryId", "candidate"],
            **linear_fit_aggregates("x", "y"),
            y_varies="min(y) < max(y)",
        )
        .where(f"n >= {MIN_PAIRS_PER_PREDICTOR} AND min_x < max_x AND y_varies")
        .selectExpr(
            "inventoryId",
            f"array({literals(candidates)})[candidate] AS aux_column",
            "n",
            f"{R2} AS r2",
            *LINE,
        )
    )
    return get_top_k_per_key(
        fits, ["inventoryId"], "round(r2, 9) DESC, aux_column", 1
    ).drop("rank")


def compute_correlations(
    observations: DataFrame, specs: Sequence[MetricSpec]
) -> DataFrame:
    """Compute the Pearson correlation of each pair of metrics over the rows where both are valid, in one pass.

    Pairs are generated map-side, and each task shuffles one row per pair. Separate aggregate columns for each pair
    would be too wide for Spark's code generation and many times slower.
    """
    specs = sorted(specs, key=lambda spec: spec.metric)
    names = f"array({literals(spec.metric for spec in specs)})"
    pairs = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(len(specs)), 2)
    )
    # A null placeholder row ensures that pairs that never co-occur still appear in the result.
    placeholder_df = observations.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL AS valid"
    )
    points = (
        observations.selectExpr(
            f"array({', '.join(spec.valid_value for spec in specs)}) AS valid"
        )
        .union(placeholder_df)
        .selectExpr("valid", f"inline(array({pairs}))")
        .selectExpr(
            "a",
            "b",
            "nvl2(valid[b], valid[a], NULL) AS x",
            "nvl2(valid[a], valid[b], NULL) AS y",
        )
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return aggregate(
        points,
        ["a", "b"],
        n="count(x)",
        correlation=f"if(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL)",
    ).selectExpr(
        f"{names}[a] AS metric_a", f"{names}[b] AS metric_b", "n", "correlation"
    )
