"""Streaming jobs over the messages that arrive as Parquet files in the ``observation_feed`` table.

For each station-day, the message with the highest id takes precedence regardless of arrival order. See
``StreamingJob`` for ``every`` and ``files_per_batch``.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions.quoting import literal
from gaugebook.operators import quality, readings, regression, updates
from gaugebook.operators.readings import STATION_MONTH
from gaugebook.operators.skew import LookupTable
from gaugebook.scratch import checkpoint
from gaugebook.sources.tables import read_observations
from gaugebook.sources.target import TargetLike
from gaugebook.streaming import feed_state
from gaugebook.streaming.runner import StreamingJob


def stream_latest_station_days(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest version of each station-day, and write messages with a missing key to ``rejected``.

    A withdrawal deletes the row from the table but remains in the state, so an older message cannot reinsert it.
    """
    job = StreamingJob(spark, target, "live_station_days", every, files_per_batch)
    feed_df = job.read_table(data_dir, "observation_feed")
    results_table = job.upsert(
        updates.get_latest_messages(feed_df),
        updates.STATION_DAY_KEYS,
        delete_where="withdrawn",
    )
    job.append("rejected", updates.rejected_messages(feed_df))
    job.run()
    return results_table.read().drop("withdrawn")


def stream_monthly_stats(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the monthly mean and standard deviation per station, retracting values that the feed corrects."""
    job = StreamingJob(
        spark, target, f"live_monthly_stats/{metric}", every, files_per_batch
    )
    stats_df = feed_state.compute_monthly_stats(
        job.read_table(data_dir, "observation_feed"), metric
    )
    results_table = job.upsert(stats_df, STATION_MONTH, delete_where="n = 0")
    job.run()
    return results_table.read()


def stream_closed_months(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each station's final monthly mean to ``averages`` once, a week after the month ends.

    Messages arriving after that go to the ``late`` table. Files must arrive in ``received_at`` order. A month's state
    is evicted when its mean is emitted.
    """
    job = StreamingJob(
        spark, target, f"live_closed_months/{metric}", every, files_per_batch
    )
    feed_df = job.read_table(data_dir, "observation_feed")
    means_df = feed_state.compute_closed_monthly_means(feed_df, metric)
    label_exprs = (
        "'stream_closed_months' AS job",
        "'month' AS grain",
        f"{literal(metric)} AS metric",
    )
    averages = job.target.collection("averages")
    labelled_df = means_df.selectExpr(
        "*", *label_exprs, "current_timestamp() AS saved_at"
    )
    job.for_each_batch("averages", labelled_df, "append", averages, averages.append)
    job.append("late", feed_state.filter_late_messages(feed_df))
    job.run()
    return (
        averages.read()
        .where(f"job = 'stream_closed_months' AND metric = {literal(metric)}")
        .select(*means_df.columns)
    )


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append messages to ``alerts`` that are outliers relative to the station's archived mean for that month.

    Each micro-batch is joined only to the baselines of its own stations. Outliers are deduplicated against existing
    alerts after detection, so the stream is stateless.
    """
    job = StreamingJob(
        spark, target, f"live_outlier_alerts/{metric}", every, files_per_batch
    )
    archived_df = readings.select_with_date(read_observations(spark, data_dir), metric)
    baselines_df = job.fixed_at_first_start("baselines", quality.baselines(archived_df))
    messages_df = job.read_table(data_dir, "observation_feed").where("NOT withdrawn")
    values_df = readings.select_with_date(messages_df, metric, "message_id")
    alert_cols = ("message_id", "inventoryId", "obs_date", f"value AS {metric}")
    alerts_table = job.results(
        ["message_id"], like=values_df.selectExpr(*alert_cols, "0D AS z"), name="alerts"
    )

    def append_new_alerts(batch_df: DataFrame, label: str) -> None:
        batch_baselines_df = LookupTable(
            batch_df.select("inventoryId").distinct()
        ).join(baselines_df, "semi")
        outliers_df = checkpoint(
            quality.find_outliers(batch_df, batch_baselines_df)
            .selectExpr(*alert_cols, "z")
            .distinct()
        )
        alerts_table.upsert(
            outliers_df.join(alerts_table.read(only=outliers_df), "message_id", "anti"),
            label=label,
        )

    job.for_each_batch("alerts", values_df, "append", alerts_table, append_new_alerts)
    job.run()
    return alerts_table.read()


def stream_least_squares(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
    aux: str = "mean_dewpoint",
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each station's least-squares fit with new points, reading the archive only once."""
    job = StreamingJob(
        spark, target, f"live_fitted_lines/{metric}/{aux}", every, files_per_batch
    )
    fits_table = job.results(["inventoryId"])
    if not fits_table.exists():
        archived_df = regression.compute_station_scatter(
            regression.extract_daily_points(
                read_observations(spark, data_dir), metric, aux
            )
        )
        fits_table.upsert(archived_df.selectExpr("*", "0L AS n_new", *regression.LINE))

    def update_fits(counts_df: DataFrame, label: str) -> None:
        scatter_df = checkpoint(
            regression.compute_station_scatter(
                feed_state.filter_first_deliveries(counts_df)
            )
        )
        fits_table.upsert(
            regression.update_station_fits(
                fits_table.read(only=scatter_df), scatter_df
            ),
            label=label,
        )

    messages_df = job.read_table(data_dir, "observation_feed").where("NOT withdrawn")
    points_df = regression.extract_daily_points(
        messages_df, metric, aux, "message_id"
    ).drop("year")
    job.for_each_batch(
        "results",
        feed_state.count_deliveries(points_df),
        "update",
        fits_table,
        update_fits,
    )
    job.run()
    return fits_table.read().select("inventoryId", "n", "n_new", "slope", "intercept")


def stream_feed_delays(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track message counts, duplicate deliveries and delays per arrival date."""
    job = StreamingJob(spark, target, "live_feed_delays", every, files_per_batch)
    arrivals_df = feed_state.count_arrivals(
        job.read_table(data_dir, "observation_feed")
    )
    stats_table = job.results(
        ["arrival_date"], like=feed_state.update_daily_delay_stats(arrivals_df, None)
    )

    def upsert_daily_stats(batch_df: DataFrame, label: str) -> None:
        stats_table.upsert(
            feed_state.update_daily_delay_stats(batch_df, stats_table.read()),
            label=label,
        )

    job.for_each_batch(
        "results", arrivals_df, "update", stats_table, upsert_daily_stats
    )
    job.run()
    return stats_table.read().drop("total_delay", "n_dated")
