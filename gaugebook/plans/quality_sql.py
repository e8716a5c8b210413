"""DuckDB reference queries for the ``quality`` jobs with default arguments."""

from gaugebook.plans.shared_sql import DAY_READINGS, METRIC_VALUES
from gaugebook.schemas import METRICS

PROFILE_METRICS = f"""
    WITH {METRIC_VALUES},
    classified AS (
        SELECT *, CASE
            WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan' WHEN value = missing_marker THEN 'marker'
            WHEN NOT is_valid THEN 'out_of_range' ELSE 'valid'
        END AS kind
        FROM metric_values
    )
    SELECT metric, obs_year AS year,
        count(*) FILTER (WHERE kind = 'null') AS n_null,
        count(*) FILTER (WHERE kind = 'nan') AS n_nan,
        count(*) FILTER (WHERE kind = 'marker') AS n_marker,
        count(*) FILTER (WHERE kind = 'out_of_range') AS n_out_of_range,
        count(*) FILTER (WHERE kind = 'valid') AS n_valid,
        min(value) FILTER (WHERE kind = 'valid') AS min_value,
        max(value) FILTER (WHERE kind = 'valid') AS max_value,
        avg(value) FILTER (WHERE kind = 'valid') AS avg
    FROM classified GROUP BY ALL
"""

VALIDATE_OBSERVATIONS = f"""
    WITH reported AS (
        SELECT *, CASE WHEN NOT isnan(raw) AND raw <> missing_marker THEN raw END AS value
        FROM (
            SELECT *, unnest({list(METRICS)}) AS metric, unnest([{", ".join(METRICS)}]) AS raw
            FROM (SELECT *, row_number() OVER () AS row_id FROM observations)
        )
        JOIN metric_specs USING (metric)
    ),
    judged AS (
        SELECT station_id, CASE
            WHEN station_id IS NULL OR obs_date IS NULL OR obs_year IS NULL OR obs_month IS NULL THEN 'no_key'
            WHEN obs_year <> year(obs_date) OR obs_month <> month(obs_date) THEN 'period_mismatch'
            WHEN bool_or(value < min_valid OR value > max_valid) THEN 'out_of_range'
            WHEN max(value) FILTER (WHERE metric = 'min_temp') > max(value) FILTER (WHERE metric = 'max_temp')
                THEN 'min_above_max'
            ELSE 'ok'
        END AS outcome
        FROM reported GROUP BY row_id, station_id, obs_date, obs_year, obs_month
    )
    SELECT station_id AS inventoryId, outcome, count(*) AS n_rows FROM judged GROUP BY ALL
"""

REPEATED_STATION_DAYS = """
    SELECT station_id AS inventoryId, obs_date, count(*) AS n_rows, count(DISTINCT observations) AS n_versions,
        min(mean_temp) FILTER (WHERE mean_temp BETWEEN -130 AND 140) AS lowest_temp,
        max(mean_temp) FILTER (WHERE mean_temp BETWEEN -130 AND 140) AS highest_temp
    FROM observations WHERE station_id IS NOT NULL AND obs_date IS NOT NULL
    GROUP BY station_id, obs_date HAVING count(*) > 1
"""

REPORTING_GAPS = f"""
    WITH {DAY_READINGS}
    SELECT inventoryId, obs_date + 1 AS gap_start, next_date - 1 AS gap_end,
        (next_date - obs_date - 1)::INTEGER AS n_days
    FROM (SELECT *, lead(obs_date) OVER (PARTITION BY inventoryId ORDER BY obs_date) AS next_date FROM readings)
    WHERE n_days >= 30
"""

STUCK_SENSOR_RUNS = f"""
    WITH {METRIC_VALUES},
    days AS (
        SELECT station_id AS inventoryId, metric, obs_date, min(value) AS day_value FROM metric_values
        WHERE is_valid AND station_id IS NOT NULL AND obs_date IS NOT NULL
        GROUP BY station_id, metric, obs_date, min_valid HAVING count(DISTINCT value) = 1 AND min(value) > min_valid
    ),
    compared AS (
        SELECT *, (lag(obs_date) OVER own = obs_date - 1 AND lag(day_value) OVER own = day_value) IS TRUE AS repeats
        FROM days WINDOW own AS (PARTITION BY inventoryId, metric ORDER BY obs_date)
    ),
    started AS (
        SELECT *, max(obs_date) FILTER (WHERE NOT repeats) OVER own AS run_start
        FROM compared WINDOW own AS (PARTITION BY inventoryId, metric ORDER BY obs_date)
    )
    SELECT inventoryId, metric, run_start, max(obs_date) AS run_end, count(*)::INTEGER AS n_days, day_value AS value
    FROM started GROUP BY ALL HAVING count(*) >= 5
"""

DAILY_OUTLIERS = f"""
    WITH {DAY_READINGS},
    baselines AS (
        SELECT inventoryId, month, avg(value) AS mean, stddev_samp(value) AS stdev
        FROM readings GROUP BY ALL HAVING count(*) >= 30
    )
    SELECT inventoryId, obs_date, value AS mean_temp, count(*) AS n_rows, (value - mean) / stdev AS z
    FROM readings JOIN baselines USING (inventoryId, month)
    WHERE abs(value - mean) > 3 * stdev + 1e-6 GROUP BY ALL
"""

SIGMA_CLIPPED_STATS = f"""
    WITH RECURSIVE {DAY_READINGS},
    remaining AS (
        SELECT inventoryId, month, value, 0 AS n_rounds FROM readings
        UNION ALL
        SELECT inventoryId, month, value, n_rounds + 1
        FROM (
            SELECT *, abs(value - avg(value) OVER own) > 3 * stddev_samp(value) OVER own + 1e-6 AS is_outlier
            FROM remaining WINDOW own AS (PARTITION BY inventoryId, month)
        )
        QUALIFY bool_or(is_outlier) OVER (PARTITION BY inventoryId, month) AND NOT is_outlier
    )
    SELECT inventoryId, month, count(*) AS n_kept, max(count(*)) OVER own - count(*) AS n_removed, n_rounds,
        avg(value) AS avg, stddev_samp(value) AS stdev
    FROM remaining GROUP BY inventoryId, month, n_rounds
    WINDOW own AS (PARTITION BY inventoryId, month)
    QUALIFY n_rounds = max(n_rounds) OVER own
"""
