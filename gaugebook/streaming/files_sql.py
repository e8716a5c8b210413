"""DuckDB reference queries for the output of the ``files`` jobs once all files have arrived."""

from gaugebook.plans.shared_sql import CSV_ROWS, stdev
from gaugebook.plans.word_counts_sql import WORD_COUNT

STREAM_FILES_YEARLY_STATS = f"""
    WITH {CSV_ROWS}
    SELECT obs_year AS year, station_id AS inventoryId, count(mean_temp) AS n, avg(mean_temp) AS avg,
        {stdev("mean_temp")} AS stdev
    FROM csv_rows GROUP BY ALL
"""

STREAM_WORD_COUNT = WORD_COUNT
