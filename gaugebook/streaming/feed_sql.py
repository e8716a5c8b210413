"""DuckDB reference queries for the output of the ``feed`` jobs once all messages have arrived."""

from gaugebook.plans.shared_sql import DAY_READINGS, OBSERVATION_LIST, LATEST_MESSAGES

STREAM_LATEST_STATION_DAYS = f"""
    WITH {LATEST_MESSAGES}
    SELECT {OBSERVATION_LIST}, message_id FROM winners WHERE NOT withdrawn
"""

STREAM_MONTHLY_STATS = f"""
    WITH {LATEST_MESSAGES}
    SELECT year(obs_date)::INTEGER AS year, month(obs_date)::INTEGER AS month, station_id AS inventoryId,
        count(*) AS n, avg(mean_temp) AS avg, stddev_samp(mean_temp) AS stdev
    FROM winners WHERE NOT withdrawn AND mean_temp BETWEEN -130 AND 140 GROUP BY ALL
"""

STREAM_CLOSED_MONTHS = """
    WITH on_time AS (
        SELECT *, date_trunc('month', obs_date) + INTERVAL 1 MONTH + INTERVAL 7 DAYS AS closes_at
        FROM observation_feed WHERE station_id IS NOT NULL AND received_at < closes_at
        QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY message_id DESC) = 1
    )
    SELECT year(obs_date)::INTEGER AS year, month(obs_date)::INTEGER AS month, station_id AS inventoryId,
        count(*) AS n, avg(mean_temp) AS avg
    FROM on_time
    WHERE NOT withdrawn AND mean_temp BETWEEN -130 AND 140
        AND closes_at <= (SELECT max(received_at) FROM observation_feed)
    GROUP BY ALL
"""

STREAM_OUTLIER_ALERTS = f"""
    WITH {DAY_READINGS},
    baselines AS (
        SELECT inventoryId, month, avg(value) AS mean, stddev_samp(value) AS stdev
        FROM readings GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT value) > 1
    )
    SELECT DISTINCT message_id, inventoryId, obs_date, mean_temp, (mean_temp - mean) / stdev AS z
    FROM observation_feed JOIN baselines ON station_id = inventoryId AND month(obs_date) = month
    WHERE NOT withdrawn AND mean_temp BETWEEN -130 AND 140 AND abs(mean_temp - mean) > 3 * stdev + 1e-6
"""

STREAM_LEAST_SQUARES = """
    WITH points AS (
        SELECT NULL::BIGINT AS message_id, station_id, mean_dewpoint AS x, mean_temp AS y FROM observations
        UNION ALL
        SELECT DISTINCT message_id, station_id, mean_dewpoint, mean_temp FROM observation_feed WHERE NOT withdrawn
    )
    SELECT station_id AS inventoryId, count(*) AS n, count(message_id) AS n_new,
        CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
        CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
    FROM points WHERE station_id IS NOT NULL AND x BETWEEN -130 AND 140 AND y BETWEEN -130 AND 140 GROUP BY ALL
"""

STREAM_FEED_DELAYS = """
    WITH messages AS (
        SELECT message_id, withdrawn, received_at::DATE AS arrival_date, received_at::DATE - obs_date AS delay,
            count(*) AS copies
        FROM observation_feed GROUP BY ALL
    )
    SELECT arrival_date, sum(copies)::BIGINT AS n_deliveries, count(*) AS n_messages,
        count(*) FILTER (WHERE withdrawn) AS n_withdrawn, count(*) FILTER (WHERE delay > 7) AS n_late,
        avg(delay) AS avg_delay, max(delay)::INTEGER AS max_delay
    FROM messages GROUP BY ALL
"""
