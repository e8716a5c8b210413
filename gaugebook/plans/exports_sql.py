"""DuckDB reference queries for the ``exports`` jobs with default arguments."""

from gaugebook.plans.shared_sql import YEAR_READINGS

EXPORT_SORTED_MONTHLY_REPORT = """
    SELECT obs_year AS year, obs_month AS month, station_id AS inventoryId, avg(mean_temp) AS avg,
        row_number() OVER (ORDER BY obs_year NULLS FIRST, obs_month NULLS FIRST, station_id NULLS FIRST) AS position
    FROM observations GROUP BY obs_year, obs_month, station_id
"""

EXPORT_STATION_DOCUMENTS = f"""
    WITH {YEAR_READINGS}
    SELECT inventoryId, station_name, (row_number() OVER (PARTITION BY inventoryId ORDER BY year))::INTEGER AS item_no,
        year, count(*) AS n, avg(value) AS avg, stddev_samp(value) AS stdev
    FROM readings LEFT JOIN stations ON station_id = inventoryId
    GROUP BY inventoryId, station_name, year
"""
