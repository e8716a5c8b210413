"""Copy-on-write archive of observations: an update rewrites only the files that contain affected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions.quoting import literals
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.skew import LookupTable
from gaugebook.schemas import OBSERVATION_COLUMNS, TABLE_SCHEMAS
from gaugebook.sources import folders
from gaugebook.sources.stored import StoredTable

ROWS_PER_FILE = 4_000_000

_STATION_DAY = ("station_id", "obs_date")
_FILE_ORDER = ("obs_year", *_STATION_DAY, "mean_temp")
_COLUMNS = (*OBSERVATION_COLUMNS, "message_id")
_PARTS = {
    "rows": f"{TABLE_SCHEMAS['observations']}, message_id bigint",
    "retired": "file_name string",
    "merged": "station_id string, obs_date date, message_id bigint",
}


class Archive:
    """Observations stored in size-bounded Parquet files, sorted by year, station and day.

    Each update commits one batch of up to three tables: the new data files (``rows``), the names of the files they
    supersede (``retired``), and the IDs of the applied feed messages (``merged``). These IDs are retained after their
    rows are removed, so a merged message is never reapplied, even after a delivery has overwritten its year.
    Concurrent writers are not supported.

    A new archive is initialized from the observations in ``seed``, if provided. They are written with the first
    update to avoid writing them twice.
    """

    def __init__(self, spark: SparkSession, folder: str, seed: DataFrame | None = None):
        self._spark = spark
        self._table = StoredTable(spark, f"{folder.rstrip('/')}/archive")
        self._seed = seed

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return all stored observations, with ``message_id`` set for rows that came from the feed."""
        return self.read_with_files().drop("file_name")

    def read_with_files(self) -> DataFrame:
        """Return the same rows as ``read``, plus each row's source ``file_name``. Retired files are not scanned."""
        observations_df = self._read_part("rows").selectExpr("*", "_metadata.file_name")
        retired_files = _collect_file_names(self._read_part("retired"))
        return (
            observations_df.where(f"file_name NOT IN ({literals(retired_files)})")
            if retired_files
            else observations_df
        )

    def merged_messages(self) -> DataFrame:
        """Return the highest merged ``message_id`` for each station-day changed by the feed."""
        return aggregate(
            self._read_part("merged"), _STATION_DAY, message_id="max(message_id)"
        )

    def replace(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Delete all archived observations that match ``rows`` on ``keys`` and insert ``rows``."""
        self._change(
            rows.select(*keys).distinct(),
            rows.selectExpr("*", "bigint(NULL) AS message_id"),
        )

    def merge(self, messages: DataFrame) -> None:
        """Upsert feed messages by station-day, deleting withdrawn days. Expects at most one message per station-day."""
        merged = messages.select(*_STATION_DAY, "message_id")
        self._change(
            messages.select(*_STATION_DAY),
            messages.where("withdrawn IS NOT TRUE"),
            merged,
        )

    def _change(
        self,
        delete_keys_df: DataFrame,
        inserts_df: DataFrame,
        merged: DataFrame | None = None,
    ) -> None:
        delete_lookup = LookupTable(delete_keys_df)
        affected_files = []
        if not self.exists():
            base_df = self._read_part("rows")
            base_df = (
                base_df
                if self._seed is None
                else base_df.unionByName(self._seed, allowMissingColumns=True)
            )
            min_files = self._spark.sparkContext.defaultParallelism
        elif delete_lookup.measured.n_rows:
            stored_df = self.read_with_files()
            affected_files = _collect_file_names(
                delete_lookup.join(
                    stored_df.select(*delete_lookup.keys, "file_name"), "semi"
                )
            )
            base_df = stored_df.where(
                f"file_name IN ({literals(affected_files)})"
                if affected_files
                else "false"
            )
            min_files = max(1, len(affected_files))
        else:
            return
        n_files = max(
            min_files, round((base_df.count() + inserts_df.count()) / ROWS_PER_FILE)
        )
        output_df = (
            delete_lookup.join(base_df, "anti")
            .select(*_COLUMNS)
            .union(inserts_df.select(*_COLUMNS))
        )
        with self._table.new_batch("append") as batch:
            sorted_df = output_df.repartitionByRange(
                n_files, *_FILE_ORDER
            ).sortWithinPartitions(*_FILE_ORDER)
            sorted_df.write.option("maxRecordsPerFile", 2 * ROWS_PER_FILE).parquet(
                f"{batch.folder}/rows"
            )
            if affected_files:
                retired_df = self._spark.sql(
                    f"SELECT explode(array({literals(affected_files)})) AS file_name"
                )
                retired_df.write.parquet(f"{batch.folder}/retired")
            if merged is not None:
                merged.write.parquet(f"{batch.folder}/merged")

    def _read_part(self, part: str) -> DataFrame:
        paths = (f"{batch.folder}/{part}" for batch in self._table.current_batches())
        existing_paths = [path for path in paths if folders.exists(self._spark, path)]
        return self._spark.read.schema(_PARTS[part]).parquet(*existing_paths)


def _collect_file_names(rows: DataFrame) -> list[str]:
    """Collect the distinct ``file_name`` values. The result is no larger than Spark's own listing of the archive."""
    return [row.file_name for row in rows.select("file_name").distinct().collect()]
