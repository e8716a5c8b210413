"""Jobs that apply redelivered files and feed messages to the archive and its derived results.

The archive is stored in the target. It is seeded from the ``observations`` table in ``data_dir``, or starts empty if
there is no ``data_dir``. Pass the target as the ``data_dir`` of any other job to analyse the updated archive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions.moments import describe
from gaugebook.operators import readings, updates
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.readings import STATION_MONTH, STATION_MONTH_FROM_DATE
from gaugebook.operators.skew import LookupTable
from gaugebook.schemas import OBSERVATION_COLUMNS
from gaugebook.scratch import checkpoint
from gaugebook.sources.archive import Archive
from gaugebook.sources.delivery import DeliveredFiles
from gaugebook.sources.station_csv import DEFAULT_SCHEME, validate_lines
from gaugebook.sources.tables import read_observations, read_table
from gaugebook.sources.target import Target, TargetLike, open_target


def delivery_changes(
    spark: SparkSession,
    data_dir: str,
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
) -> DataFrame:
    """Preview archive changes per delivered station-year, to catch a truncated file before it replaces a full year."""
    lines_df = validate_lines(DeliveredFiles(spark, data_dir, paths, scheme).open())
    return updates.delivery_changes(
        lines_df.where("verdict = 'loaded'"), read_observations(spark, data_dir)
    )


def replace_station_years(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
) -> DataFrame:
    """Overwrite each delivered station-year in the archive with its latest file, and return an archive summary."""
    keys = updates.STATION_YEAR_KEYS
    archive = _open_archive(data_dir, open_target(spark, target))
    lines_df = validate_lines(DeliveredFiles(spark, data_dir, paths, scheme).open())
    valid_df = checkpoint(
        lines_df.where("verdict = 'loaded'").select(
            "file_path", "modified_at", *OBSERVATION_COLUMNS
        )
    )
    latest_files = LookupTable(
        updates.get_latest_files(valid_df).select(*keys, "file_path")
    )
    archive.replace(latest_files.join(valid_df, "semi"), keys)
    return (
        aggregate(archive.read(), keys, **updates.YEARLY_AGGREGATES)
        .join(latest_files.rows, keys, "left")
        .selectExpr(
            "obs_year AS year",
            "station_id AS inventoryId",
            "file_path",
            "n_rows",
            "avg",
        )
    )


def merge_feed_into_archive(
    spark: SparkSession, data_dir: str, target: TargetLike = None
) -> DataFrame:
    """Merge the feed's station-day inserts, updates and deletes into the archive, and return the archive.

    Messages without a station-day key go to ``rejected_messages``. Replaying merged messages causes no rewrites.
    """
    target = open_target(spark, target)
    archive = _open_archive(data_dir, target)
    feed_df = read_table(spark, data_dir, "observation_feed")
    rejected_df = updates.rejected_messages(feed_df).distinct()
    target.keyed_table("rejected_messages", ["message_id"]).upsert(rejected_df)
    archive.merge(
        checkpoint(updates.filter_newer_messages(feed_df, archive.merged_messages()))
    )
    return archive.read()


def refresh_monthly_results(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
) -> DataFrame:
    """Refresh stored monthly means and standard deviations, recomputing only the months affected by the feed.

    The first run computes all months from the archive. The feed must contain every message not yet in the archive.
    """
    observations_df = read_observations(spark, data_dir)
    initial_stats_df = aggregate(
        readings.select_with_date(observations_df, metric),
        STATION_MONTH_FROM_DATE,
        **describe("value"),
        refreshed="false",
    )
    results_table = open_target(spark, target).keyed_table(
        f"monthly_results/{metric}", STATION_MONTH
    )
    if not results_table.exists():
        results_table.upsert(initial_stats_df)
    latest_messages_df = checkpoint(
        updates.get_latest_messages(read_table(spark, data_dir, "observation_feed"))
    )
    updated_stats_df = updates.recompute_affected_monthly_stats(
        observations_df, latest_messages_df, metric
    )
    results_table.upsert(
        updated_stats_df.selectExpr("*", "true AS refreshed"), delete_where="n = 0"
    )
    return results_table.read()


def _open_archive(data_dir: str | None, target: Target) -> Archive:
    archive = Archive(target.spark, target.folder)
    if archive.exists() or not data_dir:
        return archive
    return Archive(
        target.spark,
        target.folder,
        seed=read_table(target.spark, data_dir, "observations"),
    )
