"""Streaming aggregations of feed messages. All use map-side partial aggregation and keep little state per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugebook.functions.validity import plausible
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.readings import HAS_STATION_DAY, STATION_MONTH

GRACE_PERIOD_DAYS = 7

_ARRIVAL_DATE = "date(received_at)"
_CLOSING_DATE = f"date_add(last_day(obs_date), {GRACE_PERIOD_DAYS + 1})"


def compute_monthly_stats(feed_df: DataFrame, metric: str) -> DataFrame:
    """Compute the count, mean and standard deviation of the latest daily values per station-month.

    ``n`` is 0 once all values have been retracted.
    """
    return _aggregate_latest_daily_values(feed_df.where(HAS_STATION_DAY), metric, [])


def compute_closed_monthly_means(feed_df: DataFrame, metric: str) -> DataFrame:
    """Emit each station-month's count and mean once, when the watermark passes the month's closing date.

    Each message opens a session window from its arrival date to its month's closing date. The sessions of a
    station-month overlap and merge, and Spark emits and evicts the merged session when the watermark reaches its end.
    Late messages and those with a missing key get an empty session, which Spark drops only after they have advanced
    the watermark.
    """
    gap_hours = (
        f"if({HAS_STATION_DAY}, 24 * datediff({_CLOSING_DATE}, {_ARRIVAL_DATE}), 0)"
    )
    events_df = feed_df.selectExpr(
        "*", f"timestamp_seconds(86400L * unix_date({_ARRIVAL_DATE})) AS arrival_day"
    )
    window_expr = f"session_window(arrival_day, make_interval(0, 0, 0, 0, {gap_hours}))"
    stats_df = _aggregate_latest_daily_values(
        events_df.withWatermark("arrival_day", "0 seconds"), metric, [window_expr]
    )
    return stats_df.where("n > 0").drop("stdev")


def filter_late_messages(feed_df: DataFrame) -> DataFrame:
    """Return the messages that arrived after their month closed."""
    return feed_df.where(f"{HAS_STATION_DAY} AND {_ARRIVAL_DATE} >= {_CLOSING_DATE}")


def count_deliveries(df: DataFrame) -> DataFrame:
    """Return distinct rows with a running ``n_deliveries`` count, and ``is_new`` if first seen in this micro-batch.

    Streaming ``dropDuplicates`` would shuffle all copies of a message to one task; an aggregation combines them
    map-side. ``current_timestamp()`` is constant within a micro-batch and keeps its value when the batch is replayed.
    """
    timestamped_df = df.selectExpr("*", "current_timestamp() AS batch_time")
    return aggregate(
        timestamped_df,
        df.columns,
        n_deliveries="count(*)",
        is_new="min(batch_time) = max(batch_time)",
    )


def filter_first_deliveries(counts_df: DataFrame) -> DataFrame:
    """Return the rows first seen in this micro-batch of ``count_deliveries``."""
    return counts_df.where("is_new").drop("n_deliveries", "is_new")


def count_arrivals(feed_df: DataFrame) -> DataFrame:
    """Apply ``count_deliveries`` per message, with a subtotal row (null ``message_id``) for each arrival date."""
    message_expr = (
        f"struct(message_id, withdrawn, datediff({_ARRIVAL_DATE}, obs_date) AS delay)"
    )
    return count_deliveries(
        feed_df.selectExpr(
            f"{_ARRIVAL_DATE} AS arrival_date", f"inline(array({message_expr}, NULL))"
        )
    )


def update_daily_delay_stats(
    arrivals_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Merge a ``count_arrivals`` micro-batch with the stats in ``existing_df``, returning only the affected dates."""
    partial_stats_df = arrivals_df.where("is_new OR message_id IS NULL").selectExpr(
        "arrival_date",
        "n_deliveries",
        "int(message_id IS NOT NULL) AS n_messages",
        "int(withdrawn IS TRUE) AS n_withdrawn",
        f"int((delay > {GRACE_PERIOD_DAYS}) IS TRUE) AS n_late",
        "delay AS max_delay",
        "delay AS total_delay",
        "int(delay IS NOT NULL) AS n_dated",
        "true AS changed",
    )
    if existing_df is not None:
        partial_stats_df = partial_stats_df.unionByName(
            existing_df, allowMissingColumns=True
        )
    daily_stats_df = aggregate(
        partial_stats_df,
        ["arrival_date"],
        n_deliveries="max(n_deliveries)",
        **{
            name: f"sum({name})"
            for name in (
                "n_messages",
                "n_withdrawn",
                "n_late",
                "total_delay",
                "n_dated",
            )
        },
        avg_delay="try_divide(sum(total_delay), sum(n_dated))",
        max_delay="max(max_delay)",
        changed="any(changed)",
    )
    return daily_stats_df.where("changed").drop("changed")


def _aggregate_latest_daily_values(
    messages_df: DataFrame, metric: str, extra_keys: Sequence[str]
) -> DataFrame:
    """Aggregate the latest value of each day per station-month.

    The state has 31 slots, each holding one day's highest message id and that message's value. A correction overwrites
    its slot and a withdrawal nulls it, so nothing has to be subtracted from a running sum.
    """
    daily_values_df = messages_df.selectExpr(
        "*",
        "day(obs_date) AS day",
        f"if(NOT withdrawn AND {plausible(metric)}, {metric}, NULL) AS value",
    )
    slot_exprs = ", ".join(
        f"max_by(value, if(day = {day}, message_id, NULL))" for day in range(1, 32)
    )
    group_keys = [
        "year(obs_date) AS year",
        "month(obs_date) AS month",
        "station_id AS inventoryId",
        *extra_keys,
    ]
    sum_of_squares = (
        "aggregate(days, 0D, (total, value) -> total + pow(value - avg, 2))"
    )
    return (
        aggregate(
            daily_values_df, group_keys, days=f"array_compact(array({slot_exprs}))"
        )
        .selectExpr(
            "*",
            "bigint(size(days)) AS n",
            "try_divide(aggregate(days, 0D, (total, value) -> total + value), n) AS avg",
        )
        .selectExpr(
            *STATION_MONTH,
            "n",
            "avg",
            f"if(n > 1, sqrt({sum_of_squares} / (n - 1)), NULL) AS stdev",
        )
    )
