"""CSV and JSON exports for consumers outside Spark. Each job returns the data read back from its output files."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.operators import periods, readings
from gaugebook.operators.ranking import add_row_numbers
from gaugebook.sources.tables import read_observations, read_table
from gaugebook.sources.target import TargetLike, open_target

# IDs must round-trip exactly. By default Spark trims them and reads an empty ID, written as "", as null. A distinct
# nullValue preserves empty IDs; an unquoted empty field is still read as null.
_CSV_FOR_WRITING = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_FOR_READING = {
    **_CSV_FOR_WRITING,
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": "\0",
}


def export_sorted_monthly_report(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
) -> DataFrame:
    """Write the raw monthly means to ``monthly_report`` as CSV, globally sorted by period in file name order.

    The result includes each row's ``position`` across all files.
    """
    target = open_target(spark, target)
    report_name = f"monthly_report/{metric}"
    means_df = periods.compute_period_statistic(
        read_observations(spark, data_dir), metric, "avg", "month"
    )
    target.published(report_name, format="csv", **_CSV_FOR_WRITING).replace(
        periods.sort_by_period(means_df)
    )
    report_df = target.published(
        report_name, means_df.schema, "csv", **_CSV_FOR_READING
    ).read()
    return add_row_numbers(
        report_df.selectExpr("*", "_metadata.file_name"), [], ["file_name"]
    ).drop("file_name")


def export_station_documents(
    spark: SparkSession,
    data_dir: str,
    target: TargetLike = None,
    metric: str = "mean_temp",
) -> DataFrame:
    """Overwrite ``station_documents`` with one JSON document per station, containing its yearly series.

    The result has one row per element of each document's series.
    """
    readings_df = readings.select_with_year(read_observations(spark, data_dir), metric)
    documents_df = periods.station_documents(
        readings_df, read_table(spark, data_dir, "stations")
    )
    export_df = (
        open_target(spark, target)
        .published(f"station_documents/{metric}", format="json")
        .replace(documents_df)
    )
    return export_df.selectExpr(
        "inventoryId", "station_name", "posexplode(series) AS (place, item)"
    ).selectExpr("inventoryId", "station_name", "place + 1 AS item_no", "item.*")
