"""Streaming jobs that update their results as files arrive.

The jobs watch the ``inbox`` directory for individual files or, if it is not set, a table of bundled files in the data
directory. Each path is read once, so a file must be complete when it appears. See ``StreamingJob`` for ``every`` and
``files_per_batch``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugebook.functions.moments import MOMENTS_FROM_STATS, moments, pooled_stats
from gaugebook.operators.grouping import aggregate, to_select_exprs
from gaugebook.operators.periods import GRAINS
from gaugebook.operators.readings import STATION_YEAR
from gaugebook.operators.words import count_words
from gaugebook.scratch import checkpoint
from gaugebook.sources import delivery, folders, station_csv
from gaugebook.sources.target import TargetLike
from gaugebook.streaming.runner import StreamingJob

_LISTED_FILES = "path string, modificationTime timestamp, length bigint, content binary"
_YEARLY_STATS = "year int, inventoryId string, n bigint, avg double, stdev double"


def stream_files_yearly_stats(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    metric: str = "Mean_Temp",
    inbox: str | None = None,
    scheme: str = station_csv.DEFAULT_SCHEME,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a column's yearly count, mean and standard deviation per station as station CSV files arrive.

    Files with an unexpected header or scheme are recorded in ``skipped_files``. Late files are always accepted. Each
    micro-batch merges its moments with the stored results for the affected years, so the stream is stateless. For
    ``inbox`` files only the paths are streamed; their contents are read in splits, as in the batch jobs.
    """
    column = station_csv.resolve_numeric_column(metric)
    job = StreamingJob(
        spark, target, f"live_yearly_stats/{column}", every, files_per_batch
    )
    results_table = job.target.keyed_table(
        f"{job.name}/results", STATION_YEAR, StructType.fromDDL(_YEARLY_STATS)
    )
    skipped_table = job.target.table(f"{job.name}/skipped_files")

    def upsert_yearly_stats(chunks_df: DataFrame, label: str) -> None:
        parsed_df = station_csv.parse_rows_by_position(chunks_df, {"value": column})
        moments_df = aggregate(
            parsed_df,
            [*to_select_exprs(GRAINS["year"]), *station_csv.SKIP_COLUMNS],
            part=moments("value"),
        )
        new_df, skipped_df = station_csv.split_skipped_files(checkpoint(moments_df))
        if not skipped_table.has_label(label):
            skipped_table.append(skipped_df, label=label)
        existing_df = results_table.read(only=new_df).selectExpr(
            *STATION_YEAR, f"{MOMENTS_FROM_STATS} AS part"
        )
        results_table.upsert(
            aggregate(
                new_df.unionByName(existing_df), STATION_YEAR, **pooled_stats("part")
            ),
            label=label,
        )

    def process_bundled_files(files_df: DataFrame, label: str) -> None:
        upsert_yearly_stats(delivery.from_file_table(files_df, scheme), label)

    def process_inbox_files(paths_df: DataFrame, label: str) -> None:
        if paths := [folders.escape_glob(row.path) for row in paths_df.collect()]:
            upsert_yearly_stats(
                delivery.DeliveredFiles(
                    spark, None, paths, "" if inbox.startswith(scheme) else scheme
                ).open(),
                label,
            )

    if inbox:
        inbox_df = job.reader().load(
            inbox, "binaryFile", _LISTED_FILES, recursiveFileLookup=True
        )
        job.for_each_batch(
            "results",
            inbox_df.select("path"),
            "append",
            results_table,
            process_inbox_files,
        )
    else:
        job.for_each_batch(
            "results",
            job.read_table(data_dir, "observation_files"),
            "append",
            results_table,
            process_bundled_files,
        )
    job.run()
    return results_table.read()


def stream_word_count(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    inbox: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running word counts as text files arrive."""
    job = StreamingJob(spark, target, "live_word_counts", every, files_per_batch)
    if inbox:
        lines_df = job.reader().text(inbox, recursiveFileLookup=True).toDF("line")
    else:
        lines_df = delivery.split_text_lines(job.read_table(data_dir, "text_files"))
    results_table = job.upsert(count_words(lines_df), ["word"])
    job.run()
    return results_table.read()
