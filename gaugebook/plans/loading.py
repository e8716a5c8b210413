"""Jobs that validate delivered station files and load them into a typed table.

The jobs read the files, directories or glob patterns in ``paths``, defaulting to the ``observation_files`` table. A
load parses each line once and saves the result in a single write, partitioned by ``verdict``: ``verdict=loaded`` holds
the typed table partitioned by year, ``verdict=quarantined`` the malformed lines, and ``verdict=skipped`` the files that
were not read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions.quoting import literal
from gaugebook.operators import file_checks
from gaugebook.sources.delivery import DeliveredFiles
from gaugebook.sources.resumable import LOAD_PARTITIONS, ResumableLoader
from gaugebook.sources.station_csv import (
    DEFAULT_SCHEME,
    validate_lines,
    get_loaded_rows,
    get_quarantined_lines,
)
from gaugebook.sources.target import TargetLike, open_target


def check_file_headers(
    spark: SparkSession, data_dir: str | None, paths: Sequence[str] | None = None
) -> DataFrame:
    """Compare every file's header with the standard one, before a read by position mixes up its columns."""
    return file_checks.build_header_report(
        DeliveredFiles(spark, data_dir, paths).open()
    )


def infer_column_types(
    spark: SparkSession,
    data_dir: str | None,
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
) -> DataFrame:
    """Infer column types per file to show which files would cause a numeric column to be read as a string."""
    return file_checks.column_types(
        DeliveredFiles(spark, data_dir, paths, scheme).open()
    )


def find_resent_files(
    spark: SparkSession,
    data_dir: str | None,
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
) -> DataFrame:
    """Find duplicate files delivered under another path, whose lines would be double-counted in every statistic."""
    return file_checks.find_duplicate_files(
        DeliveredFiles(spark, data_dir, paths, scheme).open()
    )


def load_observation_files(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
) -> DataFrame:
    """Validate all delivered files, overwrite the ``delivery`` table with the result, and return the typed rows."""
    validated_lines = validate_lines(
        DeliveredFiles(spark, data_dir, paths, scheme).open()
    )
    # Without rebalancing, every task would write a small file to every year partition.
    rebalanced_lines = validated_lines.hint("rebalance", *LOAD_PARTITIONS)
    return get_loaded_rows(
        open_target(spark, target)
        .table("delivery")
        .replace(rebalanced_lines, partition_by=LOAD_PARTITIONS)
    )


def quarantine_observation_lines(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
) -> DataFrame:
    """Write malformed lines with their location and rejection reason to ``line_quarantine`` for the provider to fix."""
    validated_lines = validate_lines(
        DeliveredFiles(spark, data_dir, paths, scheme).open()
    )
    return (
        open_target(spark, target)
        .table("line_quarantine")
        .replace(get_quarantined_lines(validated_lines).hint("rebalance"))
    )


def load_new_files(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
) -> DataFrame:
    """Incrementally load files not yet committed to this target, and return line counts for all files loaded so far."""
    loader = ResumableLoader(open_target(spark, target))
    loader.run(DeliveredFiles(spark, data_dir, paths, scheme))
    return loader.line_counts()


def resume_file_load(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    paths: Sequence[str] | None = None,
    scheme: str = DEFAULT_SCHEME,
    first_run_before: str = "2025-02-01",
) -> DataFrame:
    """Simulate an interrupted load over four runs to verify that it resumes without data loss on the target's storage.

    Run 1 loads the files modified before ``first_run_before``. Run 2 writes the rows of the remaining files but never
    commits them. Run 3 reloads those files, and run 4 is a no-op. Each run relies only on persisted state.
    """
    target = open_target(spark, target)
    files = DeliveredFiles(spark, data_dir, paths, scheme)
    ResumableLoader(target).run(
        files.where(f"modified_at < to_timestamp_ntz({literal(first_run_before)})")
    )
    ResumableLoader(target).write_rows(files)
    ResumableLoader(target).run(files)
    ResumableLoader(target).run(files)
    return ResumableLoader(target).line_counts()
