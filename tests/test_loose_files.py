"""Test that jobs read raw files and file tables the same way. All file content is synthetic."""

import gzip
import logging
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from gaugebook.catalog import JOBS
from gaugebook.plans import (
    backlog,
    file_statistics,
    inventory_sql,
    loading,
    word_counts,
    word_counts_sql,
)
from gaugebook.plans.inventory import inventory_import
from gaugebook.schemas import STANDARD_HEADER
from gaugebook.scratch import get_scratch_root
from gaugebook.sources.delivery import to_file_table
from tests.support import (
    append_to_table,
    assert_matches_sql,
    assert_same_rows,
    read_pandas,
    get_sql_spec,
    write_files,
)

TWO_STATIONS_CSV = f"{STANDARD_HEADER}\n007,2020-01-01,2020,1,1,,,,,,,\n007,2020-01-02,2020,1,3,,,,,,,\nB,,2019,5,4\n"


def unpack_file_table(data_dir: str, table: str, output_dir: Path) -> list[str]:
    contents = read_pandas(data_dir, table).file_text
    return [
        write_files(
            output_dir, {f"{i % 2}/{i}.txt": text for i, text in enumerate(contents)}
        )
    ]


@pytest.fixture(scope="module")
def unpacked(odd_dir, tmp_path_factory) -> Path:
    """Return a directory with the edge-case station files in ``files`` and a file table using their new paths."""
    base_dir = tmp_path_factory.mktemp("unpacked")
    rows = []
    for i, (_, modified_at, text) in enumerate(
        read_pandas(odd_dir, "observation_files").itertuples(index=False)
    ):
        relative_path = f"files/{i} a+b%20[é].csv"
        write_files(base_dir, {relative_path: text})
        os.utime(
            base_dir / relative_path, (0, modified_at.replace(tzinfo=UTC).timestamp())
        )
        rows.append((f"s3a:{base_dir}/{relative_path}", modified_at, text))
    append_to_table(base_dir, "observation_files", rows)
    return base_dir


@pytest.mark.parametrize("in_splits", [False, True])
@pytest.mark.parametrize(
    "name",
    [
        "stdev_by_month",
        "read_files_by_header",
        "check_file_headers",
        "quarantine_observation_lines",
    ],
)
def test_raw_file_results_match_sql_spec(spark, unpacked, configure, name, in_splits):
    if in_splits:
        configure("spark.sql.files.maxPartitionBytes", "2000")
        configure("spark.sql.files.openCostInBytes", "0")
    scheme_kwargs = {} if name == "check_file_headers" else {"scheme": ""}
    result_df = JOBS[name](
        spark, None, paths=[str(unpacked / "files")], **scheme_kwargs
    )
    normalized_columns = [
        f"replace({c}, 'file:', 's3a:') AS {c}" if c == "file_path" else c
        for c in result_df.columns
    ]
    assert_matches_sql(
        result_df.selectExpr(*normalized_columns), unpacked, get_sql_spec(name)
    )


def test_statistics_report_skipped_files_and_append_each_run(
    spark, tmp_path, target, caplog
):
    input_dir = write_files(
        tmp_path / "in",
        {"good.csv": "\ufeff" + TWO_STATIONS_CSV, "other.csv": "ID,Year\nC,2020\n"},
    )
    kwargs = {
        "station": "B",
        "metric": "MEAN_TEMP",
        "paths": [f"file:{input_dir}", "ftp://x/it's"],
        "scheme": "file",
    }
    yearly_df = file_statistics.average_by_year(spark, None, target, **kwargs)
    assert yearly_df.collect() == [(2019, "B", 4.0), (2020, "007", 2.0)]
    assert "Dropped 1 paths of another scheme and skipped 1 files" in caplog.text
    expected_skipped = [
        (f"file:{input_dir}/other.csv", "other_header"),
        ("ftp://x/it's", "other_scheme"),
    ]
    assert_same_rows(target.table("skipped_files").read(), expected_skipped)

    file_statistics.average_by_month(spark, None, target, **kwargs)
    stored_df = (
        target.collection("averages")
        .read()
        .where("metric = 'mean_temp'")
        .select("grain", "year", "month", "avg")
    )
    expected_yearly = [("year", 2019, None, 4.0), ("year", 2020, None, 2.0)]
    assert_same_rows(
        stored_df, [*expected_yearly, ("month", 2019, 5, 4.0), ("month", 2020, 1, 2.0)]
    )


def test_monthly_result_is_returned_and_stored_in_period_order(
    spark, odd_dir, target, as_if_large
):
    returned_rows = file_statistics.stdev_by_month(spark, odd_dir, target).collect()
    files = sorted(Path(target.path("stdev")).glob("*/*.parquet"))
    assert len(files) > 1
    for rows in (
        returned_rows,
        [row for file in files for row in spark.read.parquet(str(file)).collect()],
    ):
        periods = [(row.year or 0, row.month or 0) for row in rows]
        assert periods == sorted(periods)


def test_any_layout_supports_custom_columns(spark, tmp_path, caplog):
    contents = {
        "a.csv": "ID,Year,Month,Snow. Depth,Gust\nA,2020,1,2,1",
        "b.csv": "month,snow. depth,id,year\n1,4,A,2020",
    }
    kwargs = {
        "paths": [write_files(tmp_path, contents)],
        "scheme": "",
        "any_layout": True,
    }
    result_df = file_statistics.stdev_by_year(
        spark, None, metric="Snow. Depth", **kwargs
    )
    assert_same_rows(result_df, [(2020, "A", 2**0.5)])
    with caplog.at_level(logging.INFO, "gaugebook"):
        count_df = file_statistics.least_squares_group_count(
            spark, None, metric="Snow. Depth", aux="Gust", **kwargs
        )
    assert count_df.collect() == [(2,)]
    assert "takes 2 groups" in caplog.text
    with pytest.raises(ValueError, match="Unknown column 'Hail'"):
        file_statistics.stdev_by_year(spark, None, metric="Hail", **kwargs)


def test_invalid_arguments_fail_before_any_write(spark, odd_dir, tmp_path, target):
    with pytest.raises(ValueError, match="Unknown column 'Humidity'"):
        file_statistics.average_by_year(spark, odd_dir, target, metric="Humidity")
    with pytest.raises(ValueError, match="Unknown column 'Month'"):
        file_statistics.average_by_year(spark, odd_dir, target, metric="Month")
    with pytest.raises(ValueError, match="Unknown column 'ID'"):
        file_statistics.least_squares_group_count(spark, odd_dir, target, aux="ID")
    with pytest.raises(ValueError, match="No input path is left"):
        file_statistics.average_by_year(
            spark, None, target, paths=["S3A://upper", "/local"]
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        file_statistics.average_by_year(
            spark, None, target, paths=[str(tmp_path / "absent")], scheme=""
        )
    assert not Path(target.folder).exists()


def test_header_only_files_produce_no_groups(spark, tmp_path):
    paths = [write_files(tmp_path, {"a.csv": STANDARD_HEADER})]
    assert file_statistics.least_squares_group_count(
        spark, None, paths=paths, scheme=""
    ).collect() == [(0,)]
    assert file_statistics.average_by_year(
        spark, None, paths=paths, scheme=""
    ).isEmpty()


def test_gzip_files_are_decompressed(spark, tmp_path):
    (tmp_path / "a b.csv.gz").write_bytes(gzip.compress(TWO_STATIONS_CSV.encode()))
    result_df = file_statistics.average_by_year(
        spark, None, paths=[str(tmp_path)], scheme=""
    )
    assert result_df.collect() == [(2019, "B", 4.0), (2020, "007", 2.0)]


def test_small_and_split_files_are_validated_consistently(
    spark, tmp_path, target, configure, as_if_large
):
    configure("spark.sql.files.maxPartitionBytes", "500")
    large_csv = STANDARD_HEADER + "".join(f"\nlarge,,2021,1,{n}" for n in range(201))
    input_dir = write_files(
        tmp_path / "in",
        {"small.csv": TWO_STATIONS_CSV, "large.csv": large_csv, "empty.csv": ""},
    )
    result_df = file_statistics.average_by_year(
        spark, None, target, paths=[f"file://{input_dir}"], scheme="file://"
    )
    assert result_df.collect() == [
        (2019, "B", 4.0),
        (2020, "007", 2.0),
        (2021, "large", 100.0),
    ]
    assert_same_rows(
        target.table("skipped_files").read(),
        [(f"file:{input_dir}/empty.csv", "other_header")],
    )


@pytest.mark.parametrize("second", ["deep/a b.csv", "", "de*"])
def test_file_matched_by_two_paths_counts_twice_in_statistics(spark, tmp_path, second):
    input_dir = write_files(tmp_path, {"deep/a b.csv": TWO_STATIONS_CSV})
    paths = [f"{input_dir}/deep/a b.csv", f"{input_dir}/{second}"]
    result_df = file_statistics.stdev_by_year(spark, None, paths=paths, scheme="")
    assert_same_rows(result_df, [(2019, "B", 0.0), (2020, "007", (4 / 3) ** 0.5)])
    assert_same_rows(
        loading.check_file_headers(spark, None, paths).select("status", "n_lines"),
        [("standard", 3)],
    )


def test_statistics_do_not_copy_input_lines_to_scratch(spark, tmp_path):
    def get_scratch_bytes() -> int:
        return sum(
            file.stat().st_size
            for file in Path(get_scratch_root(spark).removeprefix("file:")).rglob(
                "part-*"
            )
        )

    lines = "".join(f"\nA,,2021,1,{n},{hash(str(n))}" for n in range(50_000))
    bytes_before = get_scratch_bytes()
    paths = [write_files(tmp_path, {"a.csv": STANDARD_HEADER + lines})]
    assert file_statistics.average_by_year(
        spark, None, paths=paths, scheme=""
    ).collect() == [(2021, "A", 24_999.5)]
    assert get_scratch_bytes() - bytes_before < len(lines) / 100


def test_only_monthly_jobs_require_month_column(spark, tmp_path):
    paths = [
        write_files(tmp_path, {"a.csv": "ID,Year,Snow,Gust\nA,2020,1,7\nA,2020,4,8"})
    ]
    kwargs = {"metric": "Snow", "paths": paths, "scheme": "", "any_layout": True}
    assert file_statistics.average_by_year(spark, None, **kwargs).collect() == [
        (2020, "A", 2.5)
    ]
    assert file_statistics.least_squares_group_count(
        spark, None, aux="Gust", **kwargs
    ).collect() == [(2,)]
    assert file_statistics.average_by_month(spark, None, **kwargs).isEmpty()


def test_job_requests_read_only_requested_files(spark, tmp_path, as_if_large):
    # The second file is deliberately corrupt, so that opening it would fail the run.
    input_dir = write_files(
        tmp_path / "in",
        {"a b.csv": TWO_STATIONS_CSV, "unasked.csv.gz": "no gzip", "empty.csv": ""},
    )
    requested_paths = [
        [f"file://{input_dir}/a b.csv", f"file:{input_dir}/empty.csv"],
        [f"file:{input_dir}/a%20b.csv"],
    ]
    request = {"job_name": "average_by_year", "metric_column": "Mean_Temp"}
    append_to_table(
        tmp_path,
        "job_requests",
        [
            request | {"request_id": n, "input_paths": requested_paths[n]}
            for n in (0, 1)
        ],
    )
    kwargs = {
        "data_dir": str(tmp_path),
        "paths": [f"file://{input_dir}"],
        "scheme": "file",
    }
    validation_df = backlog.check_job_requests(spark, **kwargs)
    assert_same_rows(
        validation_df, [(0, "ok", 2, 0, 0), (1, "path_not_found", 1, 0, 1)]
    )
    result_df = backlog.run_job_requests(spark, **kwargs)
    assert_same_rows(
        result_df, [(0, 2019, None, "B", 4.0), (0, 2020, None, "007", 2.0)]
    )


def test_backlog_without_runnable_requests_returns_no_rows(spark, tmp_path):
    paths = [write_files(tmp_path / "in", {"a.csv": TWO_STATIONS_CSV})]
    append_to_table(tmp_path, "job_requests", [{"request_id": 1, "job_name": "median"}])
    assert backlog.run_job_requests(
        spark, str(tmp_path), paths=paths, scheme=""
    ).isEmpty()


def test_file_table_and_raw_files_give_same_result(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a b.csv": "\ufeff" + TWO_STATIONS_CSV})
    to_file_table(spark.read.text(input_dir, wholetext=True)).write.parquet(
        str(tmp_path / "observation_files.parquet")
    )
    table_result_df = loading.check_file_headers(spark, str(tmp_path))
    assert_same_rows(
        table_result_df, loading.check_file_headers(spark, None, [input_dir]).collect()
    )


def test_late_arrival_does_not_reread_newer_loaded_files(spark, tmp_path, target):
    loaded_file = Path(write_files(tmp_path / "in", {"a.csv.gz": ""})) / "a.csv.gz"
    # The file is deliberately corrupted on the second run, so that rereading it would fail.
    for run, content in enumerate(
        [gzip.compress(TWO_STATIONS_CSV.encode()), b"no gzip"], 1
    ):
        loaded_file.write_bytes(content)
        write_files(loaded_file.parent, {f"late [{run}]*.csv": TWO_STATIONS_CSV})
        os.utime(loaded_file.parent / f"late [{run}]*.csv", (0, 86400))
        counts_df = loading.load_new_files(
            spark, None, target, [str(loaded_file.parent)], scheme=""
        )
    assert_same_rows(counts_df.drop("file_path"), [(1, 2, 1), (1, 2, 1), (2, 2, 1)])


def test_incremental_load_skips_already_loaded_files(spark, tmp_path, target):
    input_dir = write_files(tmp_path / "in", {"a.csv": TWO_STATIONS_CSV})
    loading.load_new_files(spark, None, target, [input_dir], scheme="")
    write_files(
        tmp_path / "in", {"a.csv": TWO_STATIONS_CSV * 2, "b.csv": TWO_STATIONS_CSV}
    )
    os.utime(f"{input_dir}/b.csv", (0, 86400))
    counts_df = loading.load_new_files(spark, None, target, [input_dir], scheme="")
    assert_same_rows(
        counts_df,
        [(f"file:{input_dir}/a.csv", 1, 2, 1), (f"file:{input_dir}/b.csv", 2, 2, 1)],
    )


def test_word_count_writes_one_line_per_word(spark, odd_dir, tmp_path, target):
    counts_df = word_counts.word_count(
        spark, None, target, unpack_file_table(odd_dir, "text_files", tmp_path / "in")
    )
    assert_matches_sql(counts_df, odd_dir, word_counts_sql.WORD_COUNT)
    lines_df = spark.read.text(target.path("word_counts"))
    assert_same_rows(
        lines_df, [(f"{word}: {count}",) for word, count in counts_df.collect()]
    )


def test_top_words_are_printed_in_rank_order(spark, tmp_path, capsys):
    word_counts.top_words_report(
        spark, None, [write_files(tmp_path, {"a.txt": "c b  a\n\n\n\nd c b c"})], top=3
    )
    assert capsys.readouterr().out == "c: 3\nb: 2\na: 1\n"


def test_inventory_import_overwrites_existing_data(spark, odd_dir, tmp_path, target):
    paths = unpack_file_table(odd_dir, "inventory_files", tmp_path / "in")
    for _ in range(2):
        assert_matches_sql(
            inventory_import(spark, odd_dir, target, paths),
            odd_dir,
            inventory_sql.INVENTORY_IMPORT,
        )
    assert_matches_sql(
        spark.read.parquet(target.path("inventory")),
        odd_dir,
        inventory_sql.INVENTORY_IMPORT,
    )


def test_inventory_import_reads_columns_from_header(spark, tmp_path, target, caplog):
    paths = [
        write_files(
            tmp_path / "in",
            {"a.csv": 'CODE,WBAN,NAME,YEAR,JAN\n007,99,"Hill, top",2011,5\n'},
        )
    ]
    strings_df = inventory_import(spark, None, target, paths, by_header=True)
    assert strings_df.first().asDict() == {
        "CODE": "007",
        "WBAN": "99",
        "NAME": "Hill, top",
        "YEAR": "2011",
        "JAN": "5",
    }
    assert inventory_import(spark, None, target, paths, infer_types=True).collect() == [
        (7, 99, "Hill, top", 2011, 5)
    ]
    assert "read by position" not in caplog.text
    inventory_import(spark, None, target, paths)
    assert "a.csv is read by position although its header is unusual" in caplog.text


def test_inventory_import_with_custom_schema(spark, tmp_path, target):
    paths = [
        write_files(
            tmp_path / "in", {"a.csv": '"CODE","YEAR"\n"007",2020\n"a ""b""",x\n'}
        )
    ]
    expected = [("007", 2020), ('a "b"', None)]
    assert_same_rows(
        inventory_import(spark, None, target, paths, "CODE string, YEAR int"), expected
    )
    with pytest.raises(Exception, match="header does not conform"):
        inventory_import(spark, None, target, paths, "YEAR int, CODE string")
    assert_same_rows(spark.read.parquet(target.path("inventory")), expected)


def test_paths_skipped_by_scheme_can_be_loaded_later(spark, tmp_path, target):
    file_rows = [
        (path, datetime(2025, 1, 1), TWO_STATIONS_CSV)
        for path in ("s3a://days/a.csv", "hdfs:///b.csv")
    ]
    append_to_table(tmp_path, "observation_files", file_rows)
    loading.load_new_files(spark, str(tmp_path), target)
    counts_df = loading.load_new_files(spark, str(tmp_path), target, scheme="hdfs")
    assert_same_rows(
        counts_df, [("s3a://days/a.csv", 1, 2, 1), ("hdfs:///b.csv", 2, 2, 1)]
    )
