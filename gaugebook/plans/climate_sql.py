"""DuckDB reference queries for the ``climate`` jobs with default arguments, where expressible in SQL."""

from gaugebook.plans.shared_sql import MONTHLY_MEANS

MONTHLY_NORMALS = f"""
    WITH {MONTHLY_MEANS}
    SELECT inventoryId, month, count(*)::INTEGER AS n_years, avg(mean) AS normal, stddev_samp(mean) AS stdev
    FROM monthly GROUP BY ALL HAVING count(*) >= 3
"""

MONTHLY_ANOMALIES = f"""
    WITH {MONTHLY_MEANS},
    shifted AS (SELECT inventoryId, year + 1 AS year, month, mean AS mean_before FROM monthly)
    SELECT year, month, inventoryId, mean AS avg, mean - normal AS anomaly, mean - mean_before AS year_change
    FROM monthly
    LEFT JOIN ({MONTHLY_NORMALS}) USING (inventoryId, month)
    LEFT JOIN shifted USING (inventoryId, year, month)
"""

FILLED_YEARLY_AVERAGES = f"""
    WITH annual AS (
        SELECT inventoryId, avg(normal) AS annual_normal FROM ({MONTHLY_NORMALS}) GROUP BY ALL HAVING count(*) = 12
    )
    SELECT year, inventoryId, count(*)::INTEGER AS n_months, avg(avg) AS plain_avg,
        avg(annual_normal + anomaly) AS filled_avg
    FROM ({MONTHLY_ANOMALIES}) JOIN annual USING (inventoryId) GROUP BY ALL
"""

COUNTRY_MONTHLY_STATS = f"""
    WITH {MONTHLY_MEANS}
    SELECT country, year, month, count(*) AS n_stations, sum(n)::BIGINT AS n_rows,
        avg(mean) AS avg, stddev_samp(mean) AS stdev
    FROM monthly LEFT JOIN stations ON station_id = inventoryId GROUP BY ALL
"""

GLOBAL_ANOMALY_INDEX = f"""
    WITH cells AS (
        SELECT year, month,
            CASE WHEN latitude = 90 THEN 85 ELSE 5 * floor(latitude / 5) END AS south,
            CASE WHEN longitude = 180 THEN -180 ELSE 5 * floor(longitude / 5) END AS west,
            count(*) AS n, avg(anomaly) AS value
        FROM ({MONTHLY_ANOMALIES}) JOIN stations ON station_id = inventoryId
        WHERE anomaly IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        GROUP BY ALL
    )
    SELECT year, month, sum(n)::BIGINT AS n_stations, count(*) AS n_cells,
        sum(value * cos(radians(south + 2.5))) / sum(cos(radians(south + 2.5))) AS anomaly
    FROM cells GROUP BY ALL
"""
