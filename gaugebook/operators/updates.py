"""Resolve redelivered files and feed messages to their latest versions."""

from pyspark.sql import DataFrame

from gaugebook.functions.moments import moments, pooled_stats, repeated_value_moments
from gaugebook.functions.validity import plausible
from gaugebook.operators import readings
from gaugebook.operators.grouping import aggregate, get_latest_per_key
from gaugebook.operators.readings import (
    HAS_STATION_DAY,
    STATION_MONTH,
    STATION_MONTH_FROM_DATE,
)
from gaugebook.operators.skew import LookupTable
from gaugebook.schemas import OBSERVATION_COLUMNS

STATION_DAY_KEYS = ["station_id", "obs_date"]
STATION_YEAR_KEYS = ["station_id", "obs_year"]
MESSAGE_COLUMNS = (*OBSERVATION_COLUMNS, "message_id", "withdrawn")

# Station-year aggregates included in update reports.
YEARLY_AGGREGATES = {
    "n_rows": "count(*)",
    "avg": f"avg(mean_temp) FILTER (WHERE {plausible('mean_temp')})",
}


def get_latest_files(lines: DataFrame) -> DataFrame:
    """Return the most recently modified ``file_path`` per station-year, with its ``YEARLY_AGGREGATES``.

    Ties are broken by taking the greatest path.
    """
    file_stats = aggregate(
        lines, [*STATION_YEAR_KEYS, "modified_at", "file_path"], **YEARLY_AGGREGATES
    )
    return get_latest_per_key(
        file_stats, STATION_YEAR_KEYS, "struct(modified_at, file_path)"
    ).drop("modified_at")


def delivery_changes(lines: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare the ``YEARLY_AGGREGATES`` of each station-year's latest file with those of the rows it would replace."""
    latest_files = LookupTable(get_latest_files(lines), STATION_YEAR_KEYS)
    old_aggregates = {f"old_{name}": expr for name, expr in YEARLY_AGGREGATES.items()}
    replaced_df = latest_files.join(
        observations.select(*STATION_YEAR_KEYS, "mean_temp"), "semi"
    )
    archived_stats = aggregate(replaced_df, STATION_YEAR_KEYS, **old_aggregates)
    return latest_files.rows.join(archived_stats, STATION_YEAR_KEYS, "left").selectExpr(
        "obs_year AS year",
        "station_id AS inventoryId",
        "file_path",
        "coalesce(old_n_rows, 0) AS old_rows",
        "n_rows AS new_rows",
        "old_avg",
        "avg AS new_avg",
    )


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Return the messages with a null station id or date."""
    return feed.where(f"NOT ({HAS_STATION_DAY})")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message per station-day, even if it is a withdrawal. Supports streaming input."""
    messages = feed.where(HAS_STATION_DAY).select(*MESSAGE_COLUMNS)
    return get_latest_per_key(messages, STATION_DAY_KEYS, "message_id").select(
        *MESSAGE_COLUMNS
    )


def filter_newer_messages(feed: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the latest message per station-day if it is newer than any already merged for that key."""
    return (
        get_latest_messages(feed)
        .join(
            merged.selectExpr(*STATION_DAY_KEYS, "message_id AS merged_id"),
            STATION_DAY_KEYS,
            "left",
        )
        .where("merged_id IS NULL OR message_id > merged_id")
        .drop("merged_id")
    )


def recompute_affected_monthly_stats(
    observations: DataFrame, latest_messages: DataFrame, metric: str
) -> DataFrame:
    """Apply ``latest_messages`` and recompute count, mean and standard deviation for the affected station-months only.

    A month with no valid rows left has ``n`` = 0. The archive is aggregated to station-days before joining the messages.
    """
    updated_days = latest_messages.selectExpr("station_id AS inventoryId", "obs_date")
    affected_months = LookupTable(
        updated_days.selectExpr(*STATION_MONTH_FROM_DATE).distinct()
    )
    archived = readings.select_with_date(observations, metric).selectExpr(
        *STATION_MONTH_FROM_DATE, "obs_date", "value"
    )
    unchanged_moments = (
        aggregate(
            affected_months.join(archived, "semi"),
            [*STATION_MONTH, "obs_date"],
            part=moments("value"),
        )
        .join(updated_days, ["inventoryId", "obs_date"], "anti")
        .drop("obs_date")
    )
    upserted_moments = readings.select_with_date(
        latest_messages.where("NOT withdrawn"), metric
    ).selectExpr(*STATION_MONTH_FROM_DATE, f"{repeated_value_moments('value')} AS part")
    stats = aggregate(
        unchanged_moments.unionByName(upserted_moments),
        STATION_MONTH,
        **pooled_stats("part"),
    )
    return affected_months.rows.join(stats, list(STATION_MONTH), "left").fillna(
        {"n": 0}
    )
