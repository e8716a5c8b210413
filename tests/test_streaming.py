"""Streaming jobs match their reference SQL regardless of micro-batch boundaries or failures during a commit."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gaugebook.catalog import JOBS
from gaugebook.schemas import STANDARD_HEADER
from gaugebook.sources import folders
from gaugebook.streaming import feed, files
from tests.odd_tables import make_message
from tests.support import (
    append_to_table,
    assert_matches_sql,
    assert_same_rows,
    get_sql_spec,
    write_files,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
FILE_TABLES = {
    "stream_files_yearly_stats": "observation_files",
    "stream_word_count": "text_files",
}


@contextmanager
def failing_commit(monkeypatch, after_marker: bool):
    """Inject an error just before or after the commit marker is written, and expect the stream to fail."""
    original_touch = folders.touch

    def failing_touch(spark, path):
        if after_marker:
            original_touch(spark, path)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(folders, "touch", failing_touch)
        yield


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, odd_dir, tmp_path, target, monkeypatch, name
):
    table = FILE_TABLES.get(name, "observation_feed")
    rows = pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist()
    if name == "stream_closed_months":
        rows.sort(key=lambda row: row["received_at"])
    batch_size = len(rows) // 3
    (tmp_path / "observations.parquet").symlink_to(
        Path(odd_dir) / "observations.parquet"
    )

    append_to_table(tmp_path, table, rows[:batch_size])
    JOBS[name](spark, str(tmp_path), target)
    append_to_table(tmp_path, table, rows[batch_size : 2 * batch_size])
    for after_marker in (False, True):
        with failing_commit(monkeypatch, after_marker):
            JOBS[name](spark, str(tmp_path), target)
    append_to_table(tmp_path, table, rows[2 * batch_size :])
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path), target), odd_dir, get_sql_spec(name)
    )


def test_tombstone_supersedes_older_messages_but_not_newer(spark, tmp_path, target):
    batches = [
        [
            make_message(5, "2025-01-02", "gone", "2025-01-01", 1.0),
            make_message(4, "2025-01-02", None, "2025-01-01", 1.0),
        ],
        [
            make_message(7, "2025-01-03", "gone", "2025-01-01", None),
            make_message(8, "2025-01-03", "back", "2025-01-01", None),
        ],
        [
            make_message(6, "2025-06-01", "gone", "2025-01-01", 2.0),
            make_message(9, "2025-06-01", "back", "2025-01-01", 3.0),
        ],
    ]
    for batch in batches:
        append_to_table(tmp_path, "observation_feed", batch)
    daily_df = feed.stream_latest_station_days(
        spark, str(tmp_path), target, files_per_batch=1
    )
    assert_same_rows(
        daily_df.select("station_id", "mean_temp", "message_id"), [("back", 3.0, 9)]
    )
    assert_same_rows(
        target.table("live_station_days/rejected").read().select("message_id"), [(4,)]
    )
    monthly_df = feed.stream_monthly_stats(
        spark, str(tmp_path), target, files_per_batch=1
    )
    assert_same_rows(monthly_df, [(2025, 1, "back", 1, 3.0, None)])


def test_closed_month_is_published_once_and_late_messages_are_recorded(
    spark, tmp_path, target
):
    def append_and_run(*messages: dict) -> list:
        append_to_table(tmp_path, "observation_feed", messages)
        return feed.stream_closed_months(spark, str(tmp_path), target).collect()

    assert (
        append_and_run(make_message(1, "2025-02-07 23:59:58", "A", "2025-01-30", 1.0))
        == []
    )
    assert (
        append_and_run(make_message(2, "2025-02-07 23:59:59", "A", "2025-01-31", 3.0))
        == []
    )
    assert append_and_run(
        make_message(3, "2025-02-08 00:00:00", "A", "2025-01-31", 9.0)
    ) == [(2025, 1, "A", 2, 2.0)]
    assert append_and_run(
        make_message(4, "2025-03-20 00:00:00", "A", "2025-01-30", None)
    ) == [(2025, 1, "A", 2, 2.0)]
    assert target.collection("averages").read().where("saved_at IS NULL").isEmpty()
    assert_same_rows(
        target.table("live_closed_months/mean_temp/late").read().select("message_id"),
        [(3,), (4,)],
    )


def test_raw_files_are_ingested_incrementally_from_inbox(spark, tmp_path, target):
    # Synthetic input: one station-year split across two files, plus a file with a non-standard header.
    batches = [
        {"a.csv": f"{STANDARD_HEADER}\nA,,2020,1,1\n", "other.csv": "two words"},
        {"late/b.csv": f"{STANDARD_HEADER}\rA,,2020,1,3"},
    ]
    for batch in batches:
        inbox = write_files(tmp_path / "inbox", batch)
        stats_df = files.stream_files_yearly_stats(
            spark, None, target, inbox=inbox, scheme="file"
        )
        counts_df = files.stream_word_count(spark, None, target, inbox=inbox)
    assert_same_rows(stats_df, [(2020, "A", 2, 2.0, 2**0.5)])
    skipped_df = target.table("live_yearly_stats/mean_temp/skipped_files").read()
    assert_same_rows(skipped_df, [(f"file:{inbox}/other.csv", "other_header")])
    assert_same_rows(
        counts_df,
        [
            (STANDARD_HEADER, 2),
            ("A,,2020,1,1", 1),
            ("A,,2020,1,3", 1),
            ("two", 1),
            ("words", 1),
        ],
    )


def test_large_inbox_file_is_read_in_splits(spark, tmp_path, target, configure):
    configure("spark.sql.files.maxPartitionBytes", "500")
    inbox = write_files(
        tmp_path / "inbox",
        {"a [1].csv": STANDARD_HEADER + "\nA,,2020,1,1\nA,,2020,1,3" * 100},
    )
    stats_df = files.stream_files_yearly_stats(
        spark, None, target, inbox=f"file://{inbox}", scheme="file://"
    )
    assert_same_rows(stats_df, [(2020, "A", 200, 2.0, (200 / 199) ** 0.5)])


@pytest.mark.parametrize(
    "chosen, state_files",
    [(None, "*.changelog"), ("HDFSBackedStateStoreProvider", "*.delta")],
)
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, tmp_path, chosen, state_files
):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    session = spark.newSession()
    if chosen:
        session.conf.set(
            conf_key, f"org.apache.spark.sql.execution.streaming.state.{chosen}"
        )
    append_to_table(tmp_path, "text_files", [("first", "a b")])
    files.stream_word_count(session, str(tmp_path), str(tmp_path / "target"))
    assert list(tmp_path.rglob(state_files))
    assert (session.conf.get(conf_key, None) is None) == (chosen is None)


def test_micro_batches_do_not_relist_previous_batches(
    spark, tmp_path, target, monkeypatch
):
    patterns, original_glob = [], folders.glob
    monkeypatch.setattr(
        folders,
        "glob",
        lambda spark, pattern: patterns.append(pattern)
        or original_glob(spark, pattern),
    )
    for i in range(6):
        append_to_table(tmp_path, "text_files", [(f"file {i}", "a")])
    assert_same_rows(
        files.stream_word_count(spark, str(tmp_path), target, files_per_batch=1),
        [("a", 6)],
    )
    assert len([pattern for pattern in patterns if "batch=*" in pattern]) == 3


def test_processing_time_trigger_reads_new_input_until_stopped(spark, tmp_path, target):
    append_to_table(tmp_path, "text_files", [("first", "a b")])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            files.stream_word_count,
            spark,
            str(tmp_path),
            target,
            every="200 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_to_table(tmp_path / "staged", "text_files", [("second", "b c")])
            (tmp_path / "text_files.parquet/later.parquet").hardlink_to(
                next(tmp_path.glob("staged/*/*.parquet"))
            )
            while sum(progress.numInputRows for progress in query.recentProgress) < 2:
                query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), [("a", 1), ("b", 2), ("c", 1)])
