"""DuckDB reference queries for the ``inventory`` jobs with default arguments."""

from gaugebook.plans.shared_sql import (
    INVENTORY_MONTHS,
    LINE_END,
    YEAR_READINGS,
    split_csv_line,
    integer,
)
from gaugebook.schemas import MONTH_COUNTS

_TOTAL_REPORTS = f"coalesce(sum(list_sum([{', '.join(MONTH_COUNTS)}])), 0)::BIGINT"

INVENTORY_IMPORT = f"""
    SELECT c[1] AS station_id, c[2] AS station_name,
        {", ".join(f"{integer(f'c[{index}]')} AS {name}" for index, name in enumerate(("inv_year", *MONTH_COUNTS), 3))}
    FROM (
        SELECT {split_csv_line("line")} AS c
        FROM (SELECT unnest(string_split_regex(file_text, {LINE_END})[2:]) AS line FROM inventory_files)
        WHERE line <> ''
    )
"""

INVENTORY_CHANGES = f"""
    WITH before AS (SELECT station_id, inv_year, {_TOTAL_REPORTS} AS old_reports FROM inventory GROUP BY ALL),
    after AS (SELECT station_id, inv_year, {_TOTAL_REPORTS} AS new_reports FROM ({INVENTORY_IMPORT}) GROUP BY ALL)
    SELECT station_id AS inventoryId, inv_year AS year,
        CASE WHEN old_reports IS NULL THEN 'added' WHEN new_reports IS NULL THEN 'removed' ELSE 'changed' END AS change,
        old_reports, new_reports
    FROM before FULL JOIN after USING (station_id, inv_year)
    WHERE station_id IS NOT NULL AND inv_year IS NOT NULL AND old_reports IS DISTINCT FROM new_reports
"""

AVERAGES_WITH_INVENTORY = f"""
    WITH {YEAR_READINGS},
    entries AS (
        SELECT station_id AS inventoryId, inv_year AS year, count(*) AS n_entries, {_TOTAL_REPORTS} AS reports
        FROM inventory GROUP BY ALL
    )
    SELECT year, inventoryId, station_name, country, count(*) AS n, avg(value) AS avg,
        coalesce(n_entries, 0) AS n_entries, reports
    FROM readings LEFT JOIN entries USING (inventoryId, year) LEFT JOIN stations ON station_id = inventoryId
    GROUP BY ALL
"""

INVENTORY_STATION_COVERAGE = f"""
    WITH {INVENTORY_MONTHS},
    covered AS (
        SELECT inventoryId, year, count(DISTINCT month) AS n FROM inventory_months WHERE reports > 0 GROUP BY ALL
    ),
    full_years AS (
        SELECT inventoryId, year - row_number() OVER (PARTITION BY inventoryId ORDER BY year) AS run
        FROM covered WHERE n = 12
    ),
    longest AS (
        SELECT inventoryId, max(n) AS longest
        FROM (SELECT inventoryId, run, count(*) AS n FROM full_years GROUP BY ALL) GROUP BY ALL
    )
    SELECT inventoryId, min(year) AS first_year, max(year) AS last_year, count(*)::INTEGER AS n_years,
        sum(n)::INTEGER AS n_months, coalesce(max(longest), 0)::INTEGER AS longest_full_run
    FROM covered LEFT JOIN longest USING (inventoryId) GROUP BY ALL
"""

INVENTORY_RECONCILIATION = f"""
    WITH {INVENTORY_MONTHS},
    listed AS (
        SELECT inventoryId, year, month, sum(reports)::BIGINT AS listed
        FROM inventory_months WHERE reports > 0 GROUP BY ALL
    ),
    loaded AS (
        SELECT station_id AS inventoryId, obs_year AS year, obs_month AS month, count(*) AS loaded FROM observations
        WHERE station_id IS NOT NULL AND obs_year IS NOT NULL AND obs_month BETWEEN 1 AND 12 GROUP BY ALL
    )
    SELECT inventoryId, year, month, CASE WHEN loaded IS NULL THEN 'not_loaded' ELSE 'not_listed' END AS finding,
        coalesce(listed, 0) AS reports, coalesce(loaded, 0) AS n_rows
    FROM listed FULL JOIN loaded USING (inventoryId, year, month) WHERE listed IS NULL OR loaded IS NULL
"""
