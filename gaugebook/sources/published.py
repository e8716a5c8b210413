"""Tables for external consumers, each stored as a plain directory containing exactly one version."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugebook.sources import folders


@dataclass
class PublishedTable:
    """A table whose new versions are fully staged under ``history`` before being swapped into ``path``.

    Bad input therefore leaves the current version intact. Replaced versions are kept in ``history`` for rollback.
    """

    spark: SparkSession
    path: str
    history: str
    schema: str | StructType | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        return folders.exists(self.spark, self.path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""
        version_dir = (
            f"{self.history}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )
        df.write.save(f"{version_dir}/new", self.format, **self.options)
        if self.exists():
            folders.move(self.spark, self.path, f"{version_dir}/replaced")
        folders.move(self.spark, f"{version_dir}/new", self.path)
        self.schema = df.schema
        return self.read()

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.spark.read.load(self.path, self.format, self.schema, **self.options)
