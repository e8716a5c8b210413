"""DuckDB reference queries for the ``archive_updates`` jobs run against a new target."""

from gaugebook.plans.shared_sql import VALIDATED_ROWS, OBSERVATION_LIST, LATEST_MESSAGES

_INCOMING_ROWS = f"""{VALIDATED_ROWS},
    delivered AS (
        SELECT station_id, obs_year, mean_temp, file_path FROM checked_rows WHERE reason IS NULL
        QUALIFY rank() OVER (PARTITION BY station_id, obs_year ORDER BY modified_at DESC, file_path DESC) = 1
    )"""
_MEAN = "avg(mean_temp) FILTER (WHERE mean_temp BETWEEN -130 AND 140)"

DELIVERY_CHANGES = f"""
    WITH {_INCOMING_ROWS},
    archived AS (SELECT station_id, obs_year, count(*) AS n, {_MEAN} AS old_avg FROM observations GROUP BY ALL)
    SELECT obs_year AS year, station_id AS inventoryId, file_path, coalesce(n, 0) AS old_rows, count(*) AS new_rows,
        old_avg, {_MEAN} AS new_avg
    FROM delivered LEFT JOIN archived USING (station_id, obs_year) GROUP BY ALL
"""

REPLACE_STATION_YEARS = f"""
    WITH {_INCOMING_ROWS},
    archive AS (
        SELECT station_id, obs_year, mean_temp, NULL AS file_path
        FROM observations ANTI JOIN delivered USING (station_id, obs_year)
        UNION ALL FROM delivered
    )
    SELECT obs_year AS year, station_id AS inventoryId, file_path, count(*) AS n_rows, {_MEAN} AS avg
    FROM archive GROUP BY ALL
"""

MERGE_FEED_INTO_ARCHIVE = f"""
    WITH {LATEST_MESSAGES}
    SELECT {OBSERVATION_LIST}, NULL::BIGINT AS message_id
    FROM observations ANTI JOIN winners USING (station_id, obs_date)
    UNION ALL
    SELECT {OBSERVATION_LIST}, message_id FROM winners WHERE NOT withdrawn
"""

REFRESH_MONTHLY_RESULTS = f"""
    WITH merged AS ({MERGE_FEED_INTO_ARCHIVE}),
    results AS (
        SELECT year(obs_date)::INTEGER AS year, month(obs_date)::INTEGER AS month, station_id AS inventoryId,
            count(*) AS n, avg(mean_temp) AS avg, stddev_samp(mean_temp) AS stdev
        FROM merged WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND mean_temp BETWEEN -130 AND 140
        GROUP BY ALL
    )
    SELECT *, EXISTS (
        FROM observation_feed
        WHERE station_id = inventoryId AND year(obs_date) = results.year AND month(obs_date) = results.month
    ) AS refreshed
    FROM results
"""
