"""Tests that the CLI exposes every job and forwards its options."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from gaugebook import cli
from gaugebook.catalog import JOBS
from gaugebook.schemas import STANDARD_HEADER
from gaugebook.sources.target import Target
from tests.support import assert_same_rows, write_files


def run(spark, *argv):
    args = cli.build_parser().parse_args(list(map(str, argv)))
    return args.action(spark, args)


def test_help_shows_docstring_summary_for_every_job(capsys):
    parser = cli.build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.partition("\n")[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["word_count", "--paths", "a"],
        ["reporting_gaps"],
        ["reporting_gaps", "--data-dir", "a", "--min-days", "many"],
        ["word_count", "--target", "a", "--connector-option", "no value"],
    ],
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(arguments)


def test_forwards_options_and_writes_output(spark, odd_dir, tmp_path):
    run(
        spark,
        "top_stations_by_year",
        "--data-dir",
        odd_dir,
        "--top",
        2,
        "--output",
        tmp_path / "out",
    )
    assert {
        row["rank"] for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {1, 2}


def test_writes_collections_through_connector(spark, tmp_path, capsys, monkeypatch):
    saved_collections = []
    original_save = DataFrameWriter.save

    def save_spy(writer, *args, **options):
        saved_collections.append(options.get("collection"))
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    input_dir = write_files(
        tmp_path / "in", {"a.csv": f"{STANDARD_HEADER}\n007,,2020,1,,,,,8"}
    )
    connector_options = {"path": str(tmp_path / "store")}
    command = [
        "average_by_year",
        "--paths",
        input_dir,
        "--scheme",
        "",
        "--metric",
        "Max_Temp",
        "--target",
        tmp_path,
    ]
    for _ in range(2):
        run(
            spark,
            *command,
            "--connector",
            "json",
            "--connector-option",
            f"path={connector_options['path']}",
        )
    assert saved_collections == ["averages", "averages"]
    assert "|2020|007        |8.0|" in capsys.readouterr().out
    target = Target(spark, str(tmp_path), "json", connector_options)
    assert_same_rows(
        target.collection("averages").read().select("metric", "avg"),
        [("max_temp", 8.0)] * 2,
    )
    assert connector_options["path"] not in repr(target)


def test_builds_archive_from_csv_files_only(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": f"{STANDARD_HEADER}\n007,2020-01-31,2020,1,5,,,,,,,"}
    )
    run(
        spark,
        "replace_station_years",
        "--paths",
        input_dir,
        "--scheme",
        "",
        "--target",
        tmp_path / "weather",
    )
    quartiles_df = run(
        spark, "station_year_quartiles", "--data-dir", tmp_path / "weather", "--show", 0
    )
    assert_same_rows(quartiles_df, [(2020, "007", 1, 5.0, 5.0, 5.0)])


def test_folders_command_lists_current_or_superseded_batches(spark, target, capsys):
    table = target.table("numbers")
    for write in (table.append, table.replace, table.append):
        write(spark.range(1))
    superseded_dir, *current_dirs = sorted(map(str, Path(table.path).glob("batch=*")))
    run(spark, "folders", table.path)
    assert capsys.readouterr().out.splitlines() == current_dirs
    run(spark, "folders", table.path, "--superseded")
    assert capsys.readouterr().out.splitlines() == [superseded_dir]
