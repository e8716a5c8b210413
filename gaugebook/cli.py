"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from gaugebook.catalog import JOBS
from gaugebook.sources.stored import StoredTable
from gaugebook.sources.target import Target

_OPTION_HELP = {
    "paths": "files, folders or patterns to read instead of the bundle in the data folder",
    "scheme": "beginning that a path must have; '' accepts all",
    "any_layout": "find the columns by name in each file's own header",
    "by_header": "take the columns from the files' header",
    "infer_types": "take the columns from the header and their types from the cells",
    "metric": "column to summarise or predict",
    "aux": "column to predict from",
    "features": "columns to predict from",
    "station": "label of the run in the log; it filters nothing",
    "inbox": "folder to watch for loose files",
    "every": "keep running and look for input at this interval, such as '1 minute'",
    "files_per_batch": "most files in one micro-batch",
}


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugebook", description="Spark jobs for daily weather-station records."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            epilog=inspect.getdoc(sys.modules[job.__module__]),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(job_parser, job)
        job_parser.set_defaults(action=run_job, function=job)
    folders_parser = subparsers.add_parser(
        "folders", help=list_folders.__doc__, description=list_folders.__doc__
    )
    folders_parser.add_argument("table", help="folder of a table below a target")
    folders_parser.add_argument(
        "--superseded",
        action="store_true",
        help="list instead those that can be deleted",
    )
    folders_parser.set_defaults(action=list_folders)
    return parser


def list_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders that hold a stored table's current rows."""
    table = StoredTable(spark, options.table.rstrip("/"))
    if not table.exists():
        raise ValueError(f"There is no stored table in {table.path}")
    for batch in (
        table.superseded_batches() if options.superseded else table.current_batches()
    ):
        print(batch.folder)


def run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed options, and write or show its result."""
    job = options.function
    job_kwargs = {
        name: getattr(options, name)
        for name in list(inspect.signature(job).parameters)[1:]
    }
    if "target" in job_kwargs:
        job_kwargs["target"] = Target(
            spark, options.target, options.connector, dict(options.connector_option)
        )
    result_df = job(spark, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    elif options.show:
        result_df.show(options.show, truncate=False)
    return result_df


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run one job. Master, credentials and ``spark.checkpoint.dir`` come from Spark's own configuration."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gaugebook").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"gaugebook {options.job}")
    with builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate() as spark:
        options.action(spark, options)


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if name == "data_dir":
            parser.add_argument(
                "--data-dir",
                required=parameter.annotation is str,
                help="folder of the input tables",
            )
        elif name == "target":
            parser.add_argument(
                "--target",
                required=True,
                help="folder for the tables that the job stores",
            )
            parser.add_argument(
                "--connector",
                help="Spark data source for the shared collections, such as mongodb",
            )
            parser.add_argument(
                "--connector-option",
                action="append",
                default=[],
                type=_parse_key_value,
                metavar="KEY=VALUE",
            )
        else:
            help_text = _OPTION_HELP.get(name, "") + (
                "" if parameter.default is None else " (default: %(default)s)"
            )
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag,
                default=parameter.default,
                help=help_text,
                **_get_argument_kwargs(parameter.annotation),
            )
    parser.add_argument(
        "--output", help="new folder to write the returned rows to, as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print otherwise; default: 20",
    )


def _get_argument_kwargs(annotation: type) -> dict:
    if get_origin(annotation) is UnionType:
        (annotation,) = (
            member_type
            for member_type in get_args(annotation)
            if member_type is not NoneType
        )
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    return {"type": annotation}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value
