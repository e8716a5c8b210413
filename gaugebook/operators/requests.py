"""Validate and process a backlog of job requests with joins, instead of launching one job per request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugebook.functions.moments import pooled_stats
from gaugebook.functions.quoting import literal, literals
from gaugebook.functions.validity import MetricSpec
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.periods import compute_monthly_moments
from gaugebook.operators.skew import LookupTable, salted_join
from gaugebook.schemas import HEADER_NAMES, MEASUREMENTS
from gaugebook.sources.delivery import DeliveredFiles
from gaugebook.sources.station_csv import parse_rows_by_position, standard_files

PERIOD_JOBS = ("average_by_year", "average_by_month", "stdev_by_year", "stdev_by_month")
IS_PERIOD_JOB = f"(job_name IN ({literals(PERIOD_JOBS)})) IS TRUE"

_STATISTIC_AND_GRAIN = (
    "if(startswith(job_name, 'average'), 'avg', 'stdev') AS statistic",
    "substring_index(job_name, '_', -1) AS grain",
)


def validate_requests(requests: DataFrame, files: DeliveredFiles) -> DataFrame:
    """Add each request's counts of kept, dropped and missing paths, and its ``outcome``: an error code or ``ok``."""
    metrics = [HEADER_NAMES[column].lower() for column in MEASUREMENTS]
    supported_paths = f"filter(coalesce(input_paths, array()), path -> startswith(path, {literal(files.scheme)}))"
    with_paths = requests.selectExpr(
        "*",
        f"transform({supported_paths}, path -> {files.as_file_path('path')}) AS kept_paths",
    )
    requested_files = with_paths.selectExpr(
        "request_id", "explode(kept_paths) AS file_path"
    )
    missing_files = salted_join(requested_files, files.listing(), ["file_path"], "anti")
    is_regression = "job_name <=> 'least_squares'"
    outcome = f"""CASE
        WHEN NOT ({IS_PERIOD_JOB} OR {is_regression}) THEN 'unknown_job'
        WHEN metric_column IS NULL OR {is_regression} AND aux_column IS NULL THEN 'missing_argument'
        WHEN n_kept = 0 THEN 'no_input'
        WHEN n_missing > 0 THEN 'path_not_found'
        WHEN lower(metric_column) NOT IN ({literals(metrics)}) THEN 'bad_column'
        WHEN {is_regression} AND lower(aux_column) NOT IN ({literals([*metrics, "month"])}) THEN 'bad_column'
        ELSE 'ok'
    END"""
    return with_paths.join(
        aggregate(missing_files, ["request_id"], n_absent="count(*)"),
        "request_id",
        "left",
    ).selectExpr(
        "* EXCEPT (n_absent)",
        "size(kept_paths) AS n_kept",
        "coalesce(array_size(input_paths), 0) - n_kept AS n_dropped",
        "int(coalesce(n_absent, 0)) AS n_missing",
        f"{outcome} AS outcome",
    )


def compute_stats_from_files(
    valid_requests: DataFrame, files: DeliveredFiles
) -> DataFrame:
    """Compute ``value`` for each validated mean or standard deviation request from its input files.

    Each file is parsed once, however many requests reference it, and is aggregated to monthly moments before the join.
    """
    requested_files = valid_requests.selectExpr(
        "request_id",
        *_STATISTIC_AND_GRAIN,
        "lower(metric_column) AS metric",
        "explode(kept_paths) AS file_path",
    )
    delivery = standard_files(
        files.only(LookupTable(requested_files.select("file_path").distinct())).open()
    )
    columns = {column: column for column in MEASUREMENTS}
    moments = compute_monthly_moments(
        parse_rows_by_position(delivery, columns), columns, also_by=["file_path"]
    )
    return _merge_moments_by_request(
        salted_join(requested_files, moments, ["file_path", "metric"])
    ).drop("n")


def compute_stats_from_archive(
    requests: DataFrame, observations: DataFrame, specs: Sequence[MetricSpec]
) -> DataFrame:
    """Compute each requested mean or standard deviation from the valid values of the request's station."""
    metric_cases = " ".join(
        f"WHEN {literal(spec.header_name.lower())} THEN {literal(spec.metric)}"
        for spec in specs
    )
    period_requests = requests.where(IS_PERIOD_JOB).selectExpr(
        "request_id",
        "inventory_id AS inventoryId",
        *_STATISTIC_AND_GRAIN,
        f"CASE lower(metric_column) {metric_cases} END AS metric",
    )
    stations = LookupTable(
        period_requests.selectExpr("inventoryId AS station_id").distinct()
    )
    moments = compute_monthly_moments(
        stations.join(observations, "semi"),
        {spec.metric: spec.valid_value for spec in specs},
    )
    results = _merge_moments_by_request(
        salted_join(
            period_requests, moments.where("part.n > 0"), ["inventoryId", "metric"]
        )
    )
    return results.select("request_id", "year", "month", "n", "value")


def _merge_moments_by_request(request_moments: DataFrame) -> DataFrame:
    """Merge the monthly moments joined to each request into the requested statistic at the requested grain."""
    keys = [
        "request_id",
        "statistic",
        "grain",
        "metric",
        "year",
        "if(grain = 'month', month, NULL) AS month",
    ]
    stats = pooled_stats("part")
    value = f"if(statistic = 'avg', {stats['avg']}, {stats['stdev']})"
    return aggregate(request_moments, [*keys, "inventoryId"], n=stats["n"], value=value)
