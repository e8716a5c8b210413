"""Tests that archive updates are idempotent and rewrite only the affected files."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from gaugebook.catalog import JOBS
from gaugebook.plans import archive_updates, previews, summaries
from gaugebook.schemas import STANDARD_HEADER
from gaugebook.sources import archive
from tests.odd_tables import make_message, make_observation
from tests.support import (
    append_to_table,
    assert_matches_sql,
    assert_same_rows,
    get_sql_spec,
)


@pytest.mark.parametrize(
    "name",
    ["replace_station_years", "merge_feed_into_archive", "refresh_monthly_results"],
)
def test_job_is_idempotent(spark, odd_dir, target, name):
    JOBS[name](spark, odd_dir, target)
    assert_matches_sql(JOBS[name](spark, odd_dir, target), odd_dir, get_sql_spec(name))


@pytest.mark.parametrize("name", ["merge_feed_into_archive", "refresh_monthly_results"])
def test_incremental_runs_match_sql_spec(
    spark, odd_dir, tmp_path, target, monkeypatch, as_if_large, name
):
    monkeypatch.setattr(archive, "ROWS_PER_FILE", 1000)
    messages = pq.read_table(f"{odd_dir}/observation_feed.parquet").to_pylist()
    (tmp_path / "observations.parquet").symlink_to(f"{odd_dir}/observations.parquet")
    for batch in (messages[::2], messages[1::2]):
        append_to_table(tmp_path, "observation_feed", batch)
        result_df = JOBS[name](spark, str(tmp_path), target)
    assert_matches_sql(result_df, odd_dir, get_sql_spec(name))


@pytest.fixture
def merge(spark, tmp_path, target):
    """Provide a function that appends messages to the feed, merges it and returns the row count per archive file."""

    def append_and_merge(*messages: dict) -> dict[str, int]:
        append_to_table(tmp_path, "observation_feed", messages)
        archive_updates.merge_feed_into_archive(spark, str(tmp_path), target)
        return dict(
            archive.Archive(spark, target.folder)
            .read_with_files()
            .groupBy("file_name")
            .count()
            .collect()
        )

    return append_and_merge


def test_single_upsert_rewrites_one_file_despite_station_skew(
    tmp_path, merge, monkeypatch
):
    monkeypatch.setattr(archive, "ROWS_PER_FILE", 100)
    days = [date(2020, 1, 1) + timedelta(n // 5) for n in range(1500)]
    append_to_table(
        tmp_path,
        "observations",
        [make_observation("hot", day, mean_temp=1.0) for day in days],
    )
    counts_before = merge()
    counts_after = merge(make_message(1, "2025-01-01", "hot", "2020-06-01", 9.0))
    (old_file,), (new_file,) = (
        counts_before.keys() - counts_after.keys(),
        counts_after.keys() - counts_before.keys(),
    )
    assert len(counts_before) >= 12
    assert counts_after[new_file] == counts_before[old_file] - 4 < 200


def test_withdrawal_deletes_rows_with_wrong_year_and_supersedes_older_messages(
    spark, tmp_path, target, merge
):
    wrong_year_row = make_observation(
        "A", date(2020, 1, 1), mean_temp=2.0, obs_year=1999
    )
    append_to_table(
        tmp_path,
        "observations",
        [make_observation("A", date(2019, 1, 1), mean_temp=1.0), wrong_year_row],
    )
    merge()
    counts_after_withdrawal = merge(
        make_message(2, "2025-01-01", "A", "2020-01-01", None)
    )
    assert (
        merge(make_message(1, "2025-01-02", "A", "2020-01-01", 5.0))
        == counts_after_withdrawal
    )

    assert_same_rows(
        summaries.station_year_quartiles(spark, target.folder),
        [(2019, "A", 1, 1.0, 1.0, 1.0)],
    )
    sampled_df = previews.sampled_yearly_average(
        spark, target.folder, fraction=1.0, min_rows=1
    )
    assert_same_rows(sampled_df, [(2019, 1, 1, 1.0, None)])


def test_replayed_message_does_not_overwrite_later_file_delivery(
    spark, tmp_path, target, merge
):
    def read_temperatures() -> list[float]:
        return [
            row.mean_temp
            for row in archive.Archive(spark, target.folder).read().collect()
        ]

    append_to_table(tmp_path, "observations", [])
    csv_content = f"{STANDARD_HEADER}\nA,2020-01-01,2020,1,1,,,,,,,"
    append_to_table(
        tmp_path,
        "observation_files",
        [("s3a://days/a.csv", datetime(2025, 2, 1), csv_content)],
    )
    merge(make_message(5, "2025-01-01", "A", "2020-01-01", 50.0))
    assert read_temperatures() == [50.0]
    archive_updates.replace_station_years(spark, str(tmp_path), target)
    merge()
    assert read_temperatures() == [1.0]
    merge(make_message(6, "2025-03-01", "A", "2020-01-01", 60.0))
    assert read_temperatures() == [60.0]
