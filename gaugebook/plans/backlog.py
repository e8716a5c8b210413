"""Jobs that process the ``job_requests`` table, where each row requests one run of a statistics job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugebook.operators import requests
from gaugebook.schemas import COLLECTION_BY_STATISTIC
from gaugebook.scratch import checkpoint
from gaugebook.sources.delivery import DeliveredFiles
from gaugebook.sources.station_csv import DEFAULT_SCHEME
from gaugebook.sources.tables import read_metric_specs, read_observations, read_table
from gaugebook.sources.target import TargetLike, open_target


def check_job_requests(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
) -> DataFrame:
    """Validate each request's job name, columns and paths, and write invalid requests to ``refused_requests``.

    Each requested path must be a file under ``paths`` or, if ``paths`` is omitted, in the ``observation_files`` table.
    """
    files = DeliveredFiles(spark, data_dir, paths, scheme)
    validated_df = checkpoint(
        requests.validate_requests(read_table(spark, data_dir, "job_requests"), files)
    )
    open_target(spark, target).table("refused_requests").replace(
        validated_df.where("outcome != 'ok'").drop("kept_paths")
    )
    return validated_df.select(
        "request_id", "outcome", "n_kept", "n_dropped", "n_missing"
    )


def run_job_requests(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
) -> DataFrame:
    """Run all mean and standard deviation requests in one batch, each on its own files, and append to both collections.

    Invalid requests and requests for other jobs are recorded in ``requests_not_run`` and do not fail the batch.
    """
    target = open_target(spark, target)
    files = DeliveredFiles(spark, data_dir, paths, scheme)
    requests_df = read_table(spark, data_dir, "job_requests")
    validated_df = checkpoint(requests.validate_requests(requests_df, files))
    is_runnable = f"outcome = 'ok' AND {requests.IS_PERIOD_JOB}"
    target.table("requests_not_run").append(
        validated_df.where(f"NOT ({is_runnable})").selectExpr(
            "request_id",
            "job_name",
            "if(outcome = 'ok', 'other_job', outcome) AS reason",
        )
    )
    stats_df = checkpoint(
        requests.compute_stats_from_files(validated_df.where(is_runnable), files)
    )
    for statistic, collection in COLLECTION_BY_STATISTIC.items():
        results_df = (
            stats_df.where(f"statistic = '{statistic}'")
            .drop("statistic")
            .withColumnRenamed("value", statistic)
        )
        target.save_results(collection, results_df)
    return stats_df.select("request_id", "year", "month", "inventoryId", "value")


def requested_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all requested means and standard deviations from the archive, each for the requested station only."""
    requests_df = read_table(spark, data_dir, "job_requests")
    return requests.compute_stats_from_archive(
        requests_df,
        read_observations(spark, data_dir),
        read_metric_specs(spark, data_dir),
    )
