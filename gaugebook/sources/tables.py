"""Readers for the input tables. Each is a file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions.quoting import literals
from gaugebook.functions.validity import MetricSpec
from gaugebook.schemas import METRICS, TABLE_SCHEMAS
from gaugebook.sources.archive import Archive


def table_path(data_dir: str | None, name: str) -> str:
    if not data_dir:
        raise ValueError(f"A data folder is needed to read {name}")
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str | None, name: str) -> DataFrame:
    """Read an input table with its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive maintained by the update jobs if it exists, otherwise the ``observations`` table."""
    archive = Archive(spark, str(data_dir))
    return (
        archive.read().drop("message_id")
        if archive.exists()
        else read_table(spark, data_dir, "observations")
    )


def read_metric_specs(spark: SparkSession, data_dir: str) -> list[MetricSpec]:
    """Collect the metric specifications, sorted by name. The table must have at most one row per metric."""
    specs_df = (
        read_table(spark, data_dir, "metric_specs")
        .where(f"metric IN ({literals(METRICS)})")
        .drop("unit_name")
    )
    specs = [MetricSpec(**row.asDict()) for row in specs_df.take(len(METRICS) + 1)]
    if not specs or len({spec.metric for spec in specs}) < len(specs):
        raise ValueError(
            "metric_specs must describe at least one metric column, and none twice"
        )
    return sorted(specs, key=lambda spec: spec.metric)
