"""DuckDB reference queries for the ``backlog`` jobs with default arguments."""

from gaugebook.plans.shared_sql import CSV_ROWS, METRIC_VALUES, stdev
from gaugebook.schemas import MEASUREMENTS

_PERIOD_JOBS = (
    "'average_by_year', 'average_by_month', 'stdev_by_year', 'stdev_by_month'"
)
_MEASUREMENTS = list(MEASUREMENTS)

_VALIDATED_REQUESTS = f"""
    kept AS (
        SELECT * FROM (SELECT request_id, unnest(input_paths) AS file_path FROM job_requests)
        WHERE starts_with(file_path, 's3a')
    ),
    counted AS (
        SELECT request_id, count(kept.file_path) AS n_kept, n_kept - count(observation_files.file_path) AS n_missing
        FROM job_requests
        LEFT JOIN kept USING (request_id)
        LEFT JOIN observation_files ON kept.file_path = observation_files.file_path
        GROUP BY request_id
    ),
    checked AS (
        SELECT *, CASE
            WHEN job_name IS NULL OR job_name NOT IN ({_PERIOD_JOBS}, 'least_squares') THEN 'unknown_job'
            WHEN metric_column IS NULL OR (job_name = 'least_squares' AND aux_column IS NULL) THEN 'missing_argument'
            WHEN n_kept = 0 THEN 'no_input'
            WHEN n_missing > 0 THEN 'path_not_found'
            WHEN NOT list_contains({_MEASUREMENTS}, lower(metric_column)) THEN 'bad_column'
            WHEN job_name = 'least_squares' AND NOT list_contains({_MEASUREMENTS + ["month"]}, lower(aux_column))
                THEN 'bad_column'
            ELSE 'ok'
        END AS outcome
        FROM job_requests JOIN counted USING (request_id)
    )"""

CHECK_JOB_REQUESTS = f"""
    WITH {_VALIDATED_REQUESTS}
    SELECT request_id, outcome, n_kept::INTEGER AS n_kept,
        (coalesce(len(input_paths), 0) - n_kept)::INTEGER AS n_dropped, n_missing::INTEGER AS n_missing
    FROM checked
"""

RUN_JOB_REQUESTS = f"""
    WITH {_VALIDATED_REQUESTS}, {CSV_ROWS},
    inputs AS (
        SELECT request_id, job_name, obs_year AS year, station_id AS inventoryId,
            CASE WHEN job_name LIKE '%month' THEN obs_month END AS month,
            try_cast(c[4 + list_position({_MEASUREMENTS}, lower(metric_column))] AS DOUBLE) AS x
        FROM checked JOIN kept USING (request_id) JOIN csv_rows USING (file_path)
        WHERE outcome = 'ok' AND job_name IN ({_PERIOD_JOBS})
    )
    SELECT request_id, year, month, inventoryId,
        CASE WHEN job_name LIKE 'average%' THEN avg(x) ELSE {stdev("x")} END AS value
    FROM inputs GROUP BY request_id, job_name, year, month, inventoryId
"""

REQUESTED_STATION_STATS = f"""
    WITH {METRIC_VALUES}
    SELECT request_id, obs_year AS year, CASE WHEN job_name LIKE '%month' THEN obs_month END AS month, count(*) AS n,
        CASE WHEN job_name LIKE 'average%' THEN avg(v.value) ELSE stddev_samp(v.value) END AS value
    FROM job_requests JOIN metric_values v ON station_id = inventory_id AND lower(header_name) = lower(metric_column)
    WHERE is_valid AND job_name IN ({_PERIOD_JOBS})
    GROUP BY request_id, job_name, year, month
"""
