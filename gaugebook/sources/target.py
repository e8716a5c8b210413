"""Output locations for a job's tables and collections."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from gaugebook import scratch
from gaugebook.schemas import COLLECTION_SCHEMAS
from gaugebook.sources.published import PublishedTable
from gaugebook.sources.stored import KeyedTable, StoredTable


@dataclass
class ConnectorCollection:
    """A document store collection, accessed through a Spark data source that takes a ``collection`` option.

    Labelled writes record a commit marker in the target directory, so a completed write is not repeated. Atomicity of
    a write that fails partway through depends on the connector.
    """

    receipts: StoredTable
    name: str
    schema: str | StructType
    format: str
    options: Mapping[str, str]

    def exists(self) -> bool:
        return not self.read().isEmpty()

    def has_label(self, label: str) -> bool:
        return self.receipts.has_label(label)

    def append(self, df: DataFrame, *, label: str | None = None) -> None:
        with self.receipts.new_batch("append", label):
            self._write(df, "append")

    def replace(self, df: DataFrame) -> DataFrame:
        return self._write(df, "overwrite")

    def read(self) -> DataFrame:
        reader = self.receipts.spark.read.format(self.format).schema(self.schema)
        return reader.load(collection=self.name, **self.options)

    def _write(self, df: DataFrame, mode: str) -> DataFrame:
        # Materialize first, so that bad input fails the job before the store is modified.
        df = scratch.checkpoint(df)
        df.write.format(self.format).mode(mode).save(
            collection=self.name, **self.options
        )
        return df


@dataclass
class Target:
    """An output directory with one subdirectory per table. Shared collections use ``connector`` instead, if set."""

    spark: SparkSession
    folder: str
    connector: str | None = None
    connector_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def table(
        self,
        name: str,
        schema: str | StructType | None = None,
        format: str = "parquet",
        **options,
    ) -> StoredTable:
        """Return a table that supports appends and full replacement."""
        return StoredTable(self.spark, self.path(name), schema, format, options)

    def published(
        self,
        name: str,
        schema: str | StructType | None = None,
        format: str = "parquet",
        **options,
    ) -> PublishedTable:
        """Return a replace-only table whose directory external tools can read directly."""
        return PublishedTable(
            self.spark,
            self.path(name),
            self.path(f"_history/{name}"),
            schema,
            format,
            options,
        )

    def keyed_table(
        self, name: str, keys: Sequence[str], schema: StructType | None = None
    ) -> KeyedTable:
        """Return a table that supports upserts and deletes."""
        if schema is not None:
            schema = StructType([*schema, StructField("deleted", BooleanType())])
        return KeyedTable(self.table(name, schema), keys)

    def collection(
        self, name: str, schema: StructType | None = None
    ) -> StoredTable | PublishedTable | ConnectorCollection:
        """Return a shared collection. The schema defaults to its entry in ``COLLECTION_SCHEMAS``."""
        table = self.table(name, schema or COLLECTION_SCHEMAS[name])
        if self.connector:
            return ConnectorCollection(
                table, name, table.schema, self.connector, self.connector_options
            )
        return self.published(name, table.schema) if name == "inventory" else table

    def save_results(self, collection: str, df: DataFrame, **labels: str | int) -> None:
        """Append ``df`` to a collection, adding ``labels`` and a ``saved_at`` timestamp as identifying columns."""
        metadata_cols = {name: lit(value) for name, value in labels.items()} | {
            "saved_at": current_timestamp()
        }
        self.collection(collection).append(df.withColumns(metadata_cols))


type TargetLike = Target | str | None


def open_target(spark: SparkSession, target: TargetLike) -> Target:
    """Return a ``Target`` from an existing instance, a directory path, or None for a new scratch directory."""
    return (
        target
        if isinstance(target, Target)
        else Target(spark, target or scratch.new_scratch_path(spark))
    )
