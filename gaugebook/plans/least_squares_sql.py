"""DuckDB reference queries for the ``least_squares`` jobs that can be expressed in SQL, with default arguments."""

from gaugebook.plans.shared_sql import METRIC_VALUES, MONTHLY_MEANS

_DAILY_POINTS = """
    daily AS (
        SELECT station_id AS inventoryId, obs_year AS year, mean_dewpoint AS x, mean_temp AS y FROM observations
        WHERE station_id IS NOT NULL AND obs_year IS NOT NULL
            AND mean_temp BETWEEN -130 AND 140 AND mean_dewpoint BETWEEN -130 AND 140
    )"""

_MEAN_POINTS = f"""{_DAILY_POINTS},
    points AS (SELECT inventoryId, year, x, avg(y) AS y FROM daily GROUP BY ALL)"""

AUX_MEAN_FEATURES = """
    SELECT obs_year AS year, station_id AS inventoryId, mean_dewpoint, avg(mean_temp) AS avg,
        [mean_dewpoint] AS predicted_avg
    FROM observations WHERE NOT isnan(mean_dewpoint) GROUP BY obs_year, station_id, mean_dewpoint
"""

LEAST_SQUARES_FIT = f"""
    WITH {_MEAN_POINTS}
    SELECT inventoryId, count(*) AS n_points,
        CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
        CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
        CASE WHEN count(DISTINCT x) > 1 AND max(y) - min(y) > 1e-9 THEN regr_r2(y, x) END AS r2
    FROM points GROUP BY ALL
"""

PREDICTED_AVERAGES = f"""
    WITH {_MEAN_POINTS}
    SELECT year, inventoryId, x AS mean_dewpoint, y AS avg, intercept + slope * x AS predicted_avg
    FROM points JOIN ({LEAST_SQUARES_FIT}) USING (inventoryId)
"""

LEAST_SQUARES_BACKTEST = f"""
    WITH {_DAILY_POINTS},
    fits AS (
        SELECT inventoryId, held_out.year, count(*) AS n_train, avg(y) AS mean,
            regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
        FROM (SELECT DISTINCT inventoryId, year FROM daily) held_out JOIN daily USING (inventoryId)
        WHERE daily.year <> held_out.year
        GROUP BY ALL HAVING count(DISTINCT x) > 1
    )
    SELECT inventoryId, year, n_train, count(*) AS n_test,
        sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse, sqrt(avg((y - mean) ** 2)) AS baseline_rmse
    FROM daily JOIN fits USING (inventoryId, year) GROUP BY ALL
"""

BEST_AUX_COLUMN = f"""
    WITH {METRIC_VALUES}
    SELECT y.station_id AS inventoryId, x.metric AS aux_column, count(*) AS n, corr(y.value, x.value) ** 2 AS r2,
        regr_slope(y.value, x.value) AS slope, regr_intercept(y.value, x.value) AS intercept
    FROM metric_values y JOIN metric_values x USING (row_id)
    WHERE y.metric = 'mean_temp' AND x.metric <> 'mean_temp' AND x.is_valid AND y.is_valid AND y.station_id IS NOT NULL
    GROUP BY y.station_id, x.metric
    HAVING count(*) >= 30 AND count(DISTINCT x.value) > 1 AND count(DISTINCT y.value) > 1
    QUALIFY row_number() OVER (PARTITION BY y.station_id ORDER BY round(r2, 9) DESC, x.metric) = 1
"""

METRIC_CORRELATIONS = f"""
    WITH {METRIC_VALUES},
    pairs AS (
        SELECT a.metric AS metric_a, b.metric AS metric_b,
            CASE WHEN a.is_valid AND b.is_valid THEN a.value END AS x,
            CASE WHEN a.is_valid AND b.is_valid THEN b.value END AS y
        FROM metric_values a JOIN metric_values b USING (row_id) WHERE a.metric < b.metric
    )
    SELECT metric_a, metric_b, count(x) AS n,
        CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
    FROM pairs GROUP BY ALL
"""

YEARLY_TREND_FORECAST = f"""
    WITH {MONTHLY_MEANS},
    complete AS (SELECT inventoryId, year, avg(mean) AS y FROM monthly GROUP BY ALL HAVING count(*) = 12),
    fits AS (
        SELECT inventoryId, regr_slope(y, year) AS slope, regr_intercept(y, year) AS intercept
        FROM complete GROUP BY ALL HAVING count(*) >= 3
    )
    SELECT inventoryId, count(*)::INTEGER AS n_years, slope,
        sqrt(sum((y - intercept - slope * year) ** 2) / (count(*) - 2) / regr_sxx(y, year)) AS slope_error,
        max(year) + 1 AS next_year, intercept + slope * next_year AS predicted_avg
    FROM complete JOIN fits USING (inventoryId) GROUP BY inventoryId, slope, intercept
"""
