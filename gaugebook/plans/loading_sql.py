"""DuckDB reference queries for the ``loading`` jobs with default arguments."""

from gaugebook.plans.shared_sql import (
    VALIDATED_ROWS,
    CSV_LINES,
    LINE_END,
    OBSERVATION_LIST,
    parse_iso_date,
)
from gaugebook.schemas import STANDARD_HEADER

_NAMES = STANDARD_HEADER.split(",")
_LOWER_NAMES = STANDARD_HEADER.lower().split(",")

CHECK_FILE_HEADERS = f"""
    WITH files AS (
        SELECT *, string_split_regex(file_text, {LINE_END}) AS lines, string_split(lower(lines[1]), ',') AS header
        FROM observation_files
    )
    SELECT file_path,
        CASE
            WHEN file_text = '' THEN 'empty'
            WHEN lines[1] = '{STANDARD_HEADER}' THEN 'standard'
            WHEN NOT list_has_all(header, ['id', 'year', 'month']) THEN 'no_header'
            WHEN list_sort(header) = {sorted(_LOWER_NAMES)} THEN 'same_columns'
            ELSE 'drifted'
        END AS status,
        coalesce(array_to_string([x FOR x IN {_NAMES} IF NOT list_contains(header, lower(x))], ','), '')
            AS missing_columns,
        CASE WHEN file_text = '' THEN 0 ELSE len(header) - len(list_intersect(header, {_LOWER_NAMES})) END::INTEGER
            AS n_extra,
        len([x FOR x IN lines[2:] IF x <> '']) AS n_lines
    FROM files
"""

INFER_COLUMN_TYPES = f"""
    WITH {CSV_LINES},
    cells AS (
        SELECT file_path, unnest({_NAMES}) AS column_name, trim(unnest(c[1:12]), ' ') AS cell
        FROM standard_files LEFT JOIN csv_lines USING (file_path)
    ),
    kinds AS (
        SELECT *, regexp_full_match(cell, '[+-]?[0-9]+') AS is_integer, {parse_iso_date("cell")} AS as_date,
            regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') AS is_number
        FROM cells
    )
    SELECT file_path, column_name,
        CASE
            WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(is_integer) THEN 'integer'
            WHEN bool_and(is_number) THEN 'double'
            WHEN count(as_date) = count(cell) THEN 'date'
            ELSE 'string'
        END AS inferred_type,
        count(cell) AS n_values, count(*) FILTER (WHERE NOT is_number) AS n_not_numeric
    FROM kinds GROUP BY ALL
"""

FIND_RESENT_FILES = f"""
    WITH files AS (
        SELECT *, string_split_regex(file_text, {LINE_END}) AS lines,
            rtrim(array_to_string(lines, chr(10)), chr(10)) AS content,
            len([x FOR x IN lines[2:] IF x <> '']) AS n_lines
        FROM observation_files WHERE starts_with(file_path, 's3a')
    )
    SELECT file_path, first(file_path) OVER (PARTITION BY content ORDER BY modified_at, file_path) AS original_path,
        n_lines
    FROM files WHERE n_lines > 0 QUALIFY file_path <> original_path
"""

LOAD_OBSERVATION_FILES = f"""
    WITH {VALIDATED_ROWS}
    SELECT file_path, {OBSERVATION_LIST} FROM checked_rows WHERE reason IS NULL
"""

QUARANTINE_OBSERVATION_LINES = f"""
    WITH {VALIDATED_ROWS}
    SELECT file_path, line_no::INTEGER AS line_no, reason, line AS raw_line FROM checked_rows WHERE reason IS NOT NULL
"""

LOAD_NEW_FILES = f"""
    WITH {VALIDATED_ROWS}
    SELECT file_path, 1 AS run, count(line) - count(reason) AS n_loaded, count(reason) AS n_quarantined
    FROM standard_files LEFT JOIN checked_rows USING (file_path)
    GROUP BY file_path
"""

RESUME_FILE_LOAD = f"""
    SELECT file_path, CASE WHEN modified_at < TIMESTAMP '2025-02-01' THEN 1 ELSE 3 END AS run, n_loaded, n_quarantined
    FROM ({LOAD_NEW_FILES}) JOIN observation_files USING (file_path)
"""
