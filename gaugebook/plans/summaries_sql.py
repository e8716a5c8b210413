"""DuckDB SQL equivalents of the jobs in ``summaries``, using their default arguments."""

from gaugebook.plans.shared_sql import (
    DAY_READINGS,
    METRIC_VALUES,
    MONTH_READINGS,
    MONTHLY_MEANS,
    YEAR_READINGS,
    stdev,
)
from gaugebook.schemas import MONTHS

APPEND_TO_COLLECTIONS = " UNION ALL ".join(
    f"""
    SELECT {run} AS run, '{collection}' AS collection, '{grain}' AS grain, '{metric}' AS metric, obs_year AS year,
        {"obs_month" if grain == "month" else "NULL::INTEGER"} AS month, station_id AS inventoryId,
        {stdev(metric) if collection == "stdev" else f"avg({metric})"} AS value
    FROM observations GROUP BY ALL
    """
    for run, collection, grain, metric in [
        (1, "averages", "year", "mean_temp"),
        (2, "averages", "month", "mean_temp"),
        (3, "stdev", "year", "mean_temp"),
        (4, "stdev", "month", "mean_temp"),
        (5, "averages", "year", "precipitation"),
        (6, "averages", "year", "mean_temp"),
    ]
)

ALL_METRICS_BY_MONTH = f"""
    WITH {METRIC_VALUES}
    SELECT metric, obs_year AS year, obs_month AS month, station_id AS inventoryId,
        count(*) AS n, avg(value) AS avg, stddev_samp(value) AS stdev
    FROM metric_values WHERE is_valid GROUP BY ALL
"""

PERIOD_SUMMARY = f"""
    WITH {MONTH_READINGS}
    SELECT
        CASE grouping(inventoryId, year, month)
            WHEN 0 THEN 'station_month' WHEN 1 THEN 'station_year' WHEN 3 THEN 'station' WHEN 5 THEN 'year' ELSE 'all'
        END AS level,
        inventoryId, year, month, count(*) AS n, avg(value) AS avg, stddev_samp(value) AS stdev
    FROM readings
    GROUP BY GROUPING SETS ((inventoryId, year, month), (inventoryId, year), (inventoryId), (year), ())
    HAVING count(*) > 0
"""

MONTHLY_AVERAGE_MATRIX = f"""
    WITH {MONTHLY_MEANS}
    SELECT inventoryId, year,
        {", ".join(f"max(mean) FILTER (WHERE month = {i}) AS avg_{name}" for i, name in enumerate(MONTHS, 1))},
        count(*)::INTEGER AS n_months, CASE WHEN count(*) = 12 THEN avg(mean) END AS annual
    FROM monthly GROUP BY ALL
"""

CLEAN_MONTHLY_STATS = f"""
    WITH {DAY_READINGS}
    SELECT year(obs_date)::INTEGER AS year, month, inventoryId, count(*)::INTEGER AS n_days,
        avg(mean) AS avg, stddev_samp(mean) AS stdev, count(*) >= 0.8 * max(day(last_day(obs_date))) AS complete
    FROM (SELECT inventoryId, obs_date, month, avg(DISTINCT value) AS mean FROM readings GROUP BY ALL)
    GROUP BY ALL
"""

WEIGHTED_MONTHLY_STATS = f"""
    WITH {MONTH_READINGS}
    SELECT year, month, inventoryId, count(*) FILTER (WHERE copy = 0) AS n, count(*) AS n_readings,
        avg(value) AS avg, stddev_samp(value) AS stdev
    FROM (SELECT *, unnest(range(temp_count)) AS copy FROM readings WHERE temp_count > 0)
    GROUP BY ALL
"""

MOVING_STATS_30_DAYS = f"""
    WITH {DAY_READINGS}
    SELECT DISTINCT ON (inventoryId, obs_date) inventoryId, obs_date,
        count(*) OVER recent AS n, avg(value) OVER recent AS avg, stddev_samp(value) OVER recent AS stdev
    FROM readings
    WINDOW recent AS (PARTITION BY inventoryId ORDER BY obs_date RANGE INTERVAL 29 DAYS PRECEDING)
"""

TOP_STATIONS_BY_YEAR = f"""
    WITH {YEAR_READINGS},
    entries AS (
        SELECT year, inventoryId, count(*) AS n,
            unnest(['avg', 'stdev']) AS measure, unnest([avg(value), stddev_samp(value)]) AS statistic
        FROM readings GROUP BY year, inventoryId HAVING count(*) >= 100
    )
    SELECT year, measure,
        (row_number() OVER (PARTITION BY year, measure ORDER BY round(statistic, 9) DESC, inventoryId))::INTEGER
            AS rank,
        inventoryId, n, statistic AS value
    FROM entries QUALIFY rank <= 10
"""

STATION_YEAR_QUARTILES = f"""
    WITH {YEAR_READINGS}
    SELECT year, inventoryId, count(*) AS n,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM readings GROUP BY ALL
"""
