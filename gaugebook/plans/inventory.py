"""Jobs that import and analyse the provider's inventory of stations and years.

Jobs that read a new inventory snapshot use the CSV files in ``paths``, defaulting to the ``inventory_files`` table.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions.quoting import literal
from gaugebook.operators import inventory, readings
from gaugebook.schemas import INVENTORY_HEADER
from gaugebook.scratch import attach_observation
from gaugebook.sources.delivery import DeliveredFiles
from gaugebook.sources.station_csv import parse_inventory_rows
from gaugebook.sources.tables import read_observations, read_table
from gaugebook.sources.target import TargetLike, open_target

log = logging.getLogger(__name__)


def inventory_import(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    paths: Sequence[str] | None = None,
    schema: str | None = None,
    by_header: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Overwrite the ``inventory`` collection with the rows of the CSV files, and return its new contents.

    A new collection is first seeded with the inventory in ``data_dir``, so that the previous snapshot is also recorded.

    Columns are read by position, with a warning for an unexpected header. For files in ``paths`` with other columns,
    ``by_header`` takes the names from the header, which all files must share. Those columns are read as strings to keep
    leading zeros, unless ``infer_types`` or a ``schema`` matching the header, such as ``"ID string, N int"``, is set.
    """
    if schema or by_header or infer_types:
        if not paths:
            raise ValueError("Reading by the header needs the paths of the files")
        csv_options = {
            "header": True,
            "escape": '"',
            "enforceSchema": False,
            "recursiveFileLookup": True,
        }
        snapshot_df = spark.read.csv(
            list(paths), schema, inferSchema=infer_types, **csv_options
        )
        header_metrics = None
    else:
        mismatched_path_expr = (
            f"min(if(header != {literal(INVENTORY_HEADER)}, file_path, NULL))"
        )
        raw_df = DeliveredFiles(spark, data_dir, paths, bundle="inventory_files").open()
        raw_df, header_metrics = attach_observation(
            raw_df, unusual=mismatched_path_expr
        )
        snapshot_df = parse_inventory_rows(raw_df)
    collection = open_target(spark, target).collection("inventory", snapshot_df.schema)
    if data_dir and not collection.exists():
        collection.replace(read_table(spark, data_dir, "inventory"))
    collection.replace(snapshot_df)
    if header_metrics and (path := header_metrics.get.get("unusual")):
        log.warning(
            "%s is read by position although its header is unusual; consider by_header",
            path,
        )
    return collection.read()


def inventory_changes(
    spark: SparkSession, data_dir: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Preview which station-years an import would add, remove or change, without modifying the inventory."""
    snapshot_df = parse_inventory_rows(
        DeliveredFiles(spark, data_dir, paths, bundle="inventory_files").open()
    )
    return inventory.changes(read_table(spark, data_dir, "inventory"), snapshot_df)


def averages_with_inventory(
    spark: SparkSession, data_dir: str, metric: str = "mean_temp"
) -> DataFrame:
    """Join each station's yearly means with its name, country and inventory totals."""
    return inventory.join_yearly_means_with_inventory(
        readings.select_with_year(read_observations(spark, data_dir), metric),
        read_table(spark, data_dir, "inventory"),
        read_table(spark, data_dir, "stations"),
    )


def inventory_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise which years each station covers, to help select stations and years for analysis."""
    return inventory.compute_coverage(read_table(spark, data_dir, "inventory"))


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-months that are listed in the inventory but missing from the observations, or vice versa."""
    return inventory.reconcile(
        read_table(spark, data_dir, "inventory"), read_observations(spark, data_dir)
    )
