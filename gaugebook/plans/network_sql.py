"""DuckDB reference query for ``network.linked_site_averages`` with default arguments."""

from gaugebook.plans.shared_sql import YEAR_READINGS

LINKED_SITE_AVERAGES = f"""
    WITH RECURSIVE {YEAR_READINGS},
    links AS (
        SELECT unnest([station_id, previous_id]) AS here, unnest([previous_id, station_id]) AS there
        FROM stations WHERE previous_id IS NOT NULL
    ),
    reached AS (
        SELECT here, here AS origin FROM links
        UNION
        SELECT there, origin FROM reached JOIN links USING (here) WHERE origin < there
    ),
    sites AS (SELECT here AS inventoryId, min(origin) AS least_id FROM reached GROUP BY ALL)
    SELECT coalesce(least_id, inventoryId) AS site_id, year, count(DISTINCT inventoryId)::INTEGER AS n_stations,
        count(*) AS n, avg(value) AS avg
    FROM readings LEFT JOIN sites USING (inventoryId) GROUP BY ALL
"""
