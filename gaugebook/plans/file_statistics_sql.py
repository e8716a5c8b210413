"""DuckDB reference queries for the ``file_statistics`` jobs with default arguments."""

from gaugebook.plans.shared_sql import (
    CSV_ROWS,
    LINE_END,
    split_csv_line,
    integer,
    stdev,
)

AVERAGE_BY_YEAR = f"""
    WITH {CSV_ROWS}
    SELECT obs_year AS year, station_id AS inventoryId, avg(mean_temp) AS avg FROM csv_rows GROUP BY ALL
"""

AVERAGE_BY_MONTH = f"""
    WITH {CSV_ROWS}
    SELECT obs_year AS year, obs_month AS month, station_id AS inventoryId, avg(precipitation) AS avg
    FROM csv_rows GROUP BY ALL
"""

STDEV_BY_YEAR = f"""
    WITH {CSV_ROWS}
    SELECT obs_year AS year, station_id AS inventoryId, {stdev("mean_temp")} AS stdev FROM csv_rows GROUP BY ALL
"""

STDEV_BY_MONTH = f"""
    WITH {CSV_ROWS}
    SELECT obs_year AS year, obs_month AS month, station_id AS inventoryId, {stdev("mean_windspeed")} AS stdev
    FROM csv_rows GROUP BY ALL
"""

LEAST_SQUARES_GROUP_COUNT = f"""
    WITH {CSV_ROWS}
    SELECT count(*) AS n_groups FROM (SELECT DISTINCT obs_year, station_id, mean_dewpoint FROM csv_rows)
"""

PREDICTED_AVERAGES_FROM_FILES = f"""
    WITH {CSV_ROWS},
    points AS (
        SELECT obs_year AS year, station_id AS inventoryId, mean_dewpoint AS x, avg(mean_temp) AS y FROM csv_rows
        WHERE station_id IS NOT NULL AND obs_year IS NOT NULL
            AND mean_temp BETWEEN -130 AND 140 AND mean_dewpoint BETWEEN -130 AND 140
        GROUP BY ALL
    ),
    fits AS (
        SELECT inventoryId, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
        FROM points GROUP BY ALL HAVING count(DISTINCT x) > 1
    )
    SELECT year, inventoryId, x AS aux_value, y AS avg, intercept + slope * x AS predicted_avg
    FROM points LEFT JOIN fits USING (inventoryId)
"""

_ROWS_BY_HEADER = f"""
    files AS (
        SELECT string_split_regex(file_text, {LINE_END}) AS lines, {split_csv_line("lower(lines[1])")} AS header
        FROM observation_files WHERE starts_with(file_path, 's3a') AND list_has_all(header, ['id', 'year', 'month'])
    ),
    named_rows AS (
        SELECT header, c,
            {integer("c[list_position(header, 'year')]")} AS year,
            {integer("c[list_position(header, 'month')]")} AS month,
            c[list_position(header, 'id')] AS inventoryId
        FROM (
            SELECT header, {split_csv_line("line")} AS c
            FROM (SELECT header, unnest(lines[2:]) AS line FROM files) WHERE line <> ''
        )
    )"""

READ_FILES_BY_HEADER = f"""
    WITH {_ROWS_BY_HEADER}
    SELECT year, month, inventoryId, count(*) AS n_rows,
        avg(temperature) FILTER (WHERE temperature BETWEEN -130 AND 140) AS avg_temp,
        avg(pressure) FILTER (WHERE pressure BETWEEN 850 AND 1100) AS avg_pressure
    FROM (
        SELECT *, try_cast(c[list_position(header, 'mean_temp')] AS DOUBLE) AS temperature,
            try_cast(c[list_position(header, 'mean_pressure')] AS DOUBLE) AS pressure
        FROM named_rows
    )
    GROUP BY ALL
"""
