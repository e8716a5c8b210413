"""CTEs and SQL expressions shared by the DuckDB reference queries."""

from gaugebook.schemas import (
    METRICS,
    MONTH_COUNTS,
    OBSERVATION_COLUMNS,
    STANDARD_HEADER,
)

OBSERVATION_LIST = ", ".join(OBSERVATION_COLUMNS)
LINE_END = r"'\r\n|\r|\n'"


def split_csv_line(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields, with null for empty fields."""
    return f"""[
        nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ]"""


def integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INTEGER) END"


def parse_iso_date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({expr} AS DATE) END"


def stdev(expr: str) -> str:
    """Return SQL for a sample standard deviation that allows NaN and infinity, which DuckDB's built-in rejects."""
    return f"""CASE
        WHEN count({expr}) < 2 THEN NULL
        WHEN NOT bool_and(isfinite({expr})) THEN 'NaN'::DOUBLE
        ELSE stddev_samp({expr}) FILTER (WHERE isfinite({expr}))
    END"""


def words(table: str, text_col: str, extra_cols: str = "") -> str:
    """Build the ``words`` CTE, with one row per word in ``text_col``.

    ``extra_cols`` is an optional select list of columns to pass through, and must end in a comma.
    """
    return rf"""
    text_lines AS (
        SELECT {extra_cols} unnest(string_split_regex(regexp_replace({text_col}, '(\r\n|\r|\n)$', ''), {LINE_END})) AS line
        FROM {table} WHERE {text_col} <> ''
    ),
    words AS (
        SELECT {extra_cols} unnest(string_split(rtrim(line, ' '), ' ')) AS word
        FROM text_lines WHERE NOT regexp_full_match(line, ' +')
    )"""


CSV_LINES = f"""
    standard_files AS (
        SELECT file_path, modified_at, string_split_regex(file_text, {LINE_END}) AS lines
        FROM observation_files WHERE starts_with(file_path, 's3a') AND lines[1] = '{STANDARD_HEADER}'
    ),
    csv_lines AS (
        SELECT *, {split_csv_line("line")} AS c
        FROM (
            SELECT file_path, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM standard_files
        )
        WHERE line_no > 1 AND line <> ''
    )"""

CSV_ROWS = f"""{CSV_LINES},
    csv_rows AS (
        SELECT *, c[1] AS station_id, {parse_iso_date("c[2]")} AS obs_date,
            {integer("c[3]")} AS obs_year, {integer("c[4]")} AS obs_month,
            {", ".join(f"try_cast(c[{index}] AS DOUBLE) AS {metric}" for index, metric in enumerate(METRICS, 5))},
            {integer("c[12]")} AS temp_count
        FROM csv_lines
    )"""

VALIDATED_ROWS = f"""{CSV_ROWS},
    checked_rows AS (
        SELECT *, CASE
            WHEN len(c) <> 12 THEN 'cell_count'
            WHEN station_id IS NULL THEN 'no_id'
            WHEN obs_date IS NULL THEN 'bad_date'
            WHEN obs_year IS DISTINCT FROM year(obs_date) OR obs_month IS DISTINCT FROM month(obs_date)
                THEN 'bad_period'
            WHEN len([x FOR x IN c[5:11] IF NOT regexp_full_match(x, ' *[+-]?[0-9]+([.][0-9]+)? *')]) > 0
                OR (c[12] IS NOT NULL AND temp_count IS NULL) THEN 'bad_number'
        END AS reason
        FROM csv_rows
    )"""

YEAR_READINGS = """
    readings AS (
        SELECT station_id AS inventoryId, obs_year AS year, mean_temp AS value FROM observations
        WHERE station_id IS NOT NULL AND obs_year IS NOT NULL AND mean_temp BETWEEN -130 AND 140
    )"""

MONTH_READINGS = """
    readings AS (
        SELECT station_id AS inventoryId, obs_year AS year, obs_month AS month, mean_temp AS value, temp_count
        FROM observations
        WHERE station_id IS NOT NULL AND obs_year IS NOT NULL AND obs_month BETWEEN 1 AND 12
            AND mean_temp BETWEEN -130 AND 140
    )"""

DAY_READINGS = """
    readings AS (
        SELECT station_id AS inventoryId, obs_date, month(obs_date)::INTEGER AS month, mean_temp AS value
        FROM observations
        WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND mean_temp BETWEEN -130 AND 140
    )"""

MONTHLY_MEANS = f"""{MONTH_READINGS},
    monthly AS (SELECT inventoryId, year, month, count(*) AS n, avg(value) AS mean FROM readings GROUP BY ALL)"""

LATEST_MESSAGES = """
    winners AS (
        SELECT * FROM observation_feed WHERE station_id IS NOT NULL AND obs_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY message_id DESC) = 1
    )"""

METRIC_VALUES = f"""
    metric_values AS (
        SELECT *, value BETWEEN min_valid AND max_valid AS is_valid
        FROM (
            SELECT row_id, station_id, obs_date, obs_year, obs_month,
                unnest({list(METRICS)}) AS metric, unnest([{", ".join(METRICS)}]) AS value
            FROM (SELECT *, row_number() OVER () AS row_id FROM observations)
        )
        JOIN metric_specs USING (metric)
    )"""

INVENTORY_MONTHS = f"""
    inventory_months AS (
        SELECT station_id AS inventoryId, inv_year AS year,
            unnest(range(1, 13))::INTEGER AS month, unnest([{", ".join(MONTH_COUNTS)}]) AS reports
        FROM inventory WHERE station_id IS NOT NULL AND inv_year IS NOT NULL
    )"""
