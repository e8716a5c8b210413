"""Read tables as streams and write streams to stored tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from gaugebook.schemas import TABLE_SCHEMAS
from gaugebook.settings import unless_set
from gaugebook.sources.stored import KeyedTable, StoredTable
from gaugebook.sources.tables import table_path
from gaugebook.sources.target import ConnectorCollection, TargetLike, open_target

_POLL_SECONDS = 1
# Streams that accept arbitrarily late data have more state than Spark's default on-heap state store can hold.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob:
    """A group of streaming queries that run together, with checkpoints under ``<target>/<name>``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If set, the job runs until stopped. Otherwise it
    processes the available input and exits, which suits scheduled runs. ``files_per_batch`` splits a backlog into
    micro-batches. State is kept in RocksDB unless the session configures another state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: TargetLike,
        name: str,
        every: str | None,
        files_per_batch: int | None,
    ):
        self.spark = spark
        self.target = open_target(spark, target)
        self.name = name
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._files_per_batch = files_per_batch
        self._writers: dict[str, DataStreamWriter] = {}

    def reader(self) -> DataStreamReader:
        """Return a stream reader for files of any age. By default, Spark ignores those a week older than the newest."""
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self._files_per_batch)
            if self._files_per_batch
            else reader
        )

    def read_table(self, data_dir: str | None, table_name: str) -> DataFrame:
        """Read an input table as a Parquet file stream."""
        # The braces turn the path into a glob, which Spark accepts even when the table is a single file.
        return (
            self.reader()
            .schema(TABLE_SCHEMAS[table_name])
            .parquet(table_path(data_dir, "{" + table_name + "}"))
        )

    def table(self, name: str, like: DataFrame) -> StoredTable:
        """Return one of this job's output tables, with the schema of ``like``."""
        return self.target.table(f"{self.name}/{name}", like.schema)

    def results(
        self, keys: Sequence[str], like: DataFrame | None = None, name: str = "results"
    ) -> KeyedTable:
        """Return the job's keyed results table. With a schema from ``like``, it can be read before the first write."""
        return self.target.keyed_table(
            f"{self.name}/{name}", keys, None if like is None else like.schema
        )

    def fixed_at_first_start(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` on the job's first run, and reuse that snapshot on later runs."""
        table = self.table(name, df)
        return table.read() if table.exists() else table.replace(df)

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], delete_where: str = "false"
    ) -> KeyedTable:
        """Upsert the output of a streaming aggregation into the job's ``results`` table."""
        table = self.results(keys, like=changes_df)
        self.for_each_batch(
            "results",
            changes_df,
            "update",
            table,
            partial(table.upsert, delete_where=delete_where),
        )
        return table

    def append(self, name: str, df: DataFrame) -> StoredTable:
        """Append a stream to one of this job's output tables."""
        table = self.table(name, df)
        self.for_each_batch(name, df, "append", table, table.append)
        return table

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        output_mode: str,
        table: StoredTable | KeyedTable | ConnectorCollection,
        write_fn: Callable[..., object],
    ) -> None:
        """Call ``write_fn(batch_df, label=...)`` once per micro-batch, even if Spark replays it after a restart."""

        def write_once(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            label = f"{query_id}-{batch_id}"
            if table.has_label(label):
                # A replayed batch must still be executed, or its state updates are not committed.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_fn(batch_df, label=label)

        self._writers[name] = df.writeStream.outputMode(output_mode).foreachBatch(
            write_once
        )

    def run(self) -> None:
        """Run all queries concurrently. If one fails, stop the others and raise its error."""
        queries = []
        try:
            with unless_set(self.spark, _STATE_SETTINGS):
                for name, writer in self._writers.items():
                    checkpoint_path = self.target.path(
                        f"{self.name}/_checkpoints/{name}"
                    )
                    queries.append(
                        writer.trigger(**self._trigger).start(
                            checkpointLocation=checkpoint_path
                        )
                    )
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
