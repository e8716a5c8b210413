"""Append-only result tables with atomic commits, safe against failed or retried writes.

Each write goes to a new subdirectory, a *batch*, which is committed once a marker of the same name exists in
``_finished``. Readers therefore never see a partial write. Nothing is overwritten or deleted: replacing a table only
supersedes the earlier batches.
"""

import logging
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugebook.functions.quoting import identifier
from gaugebook.operators.grouping import get_latest_per_key
from gaugebook.operators.skew import LookupTable
from gaugebook.settings import unless_set
from gaugebook.sources import folders

log = logging.getLogger(__name__)

MARKERS = "_finished"
# Index directory that maps each label to the batches started under it.
LABELS = "_labels"
MAX_UNCOMPACTED_BATCHES = 32
# One open writer per partition avoids buffering and sorting a task's rows. Past this limit, Spark sorts the rest.
_PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class Batch(NamedTuple):
    """A single write to a table, stored in a directory named ``batch=<number>.<mode>.<label>``.

    The mode is ``append``, ``replace`` or ``merge``. A merge supersedes the earlier batches numbered ``label`` and up.
    """

    number: int
    mode: str
    label: str
    folder: str


@dataclass
class StoredTable:
    """A directory of batches in any file format Spark can write. The schema is inferred on read if not given."""

    spark: SparkSession
    path: str
    schema: str | StructType | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    _last_begun: int = field(default=0, init=False, repr=False)

    def current_batches(self) -> list[Batch]:
        """Return the active batches, oldest first: the latest replacement and everything appended since."""
        batches, merged_from = [], math.inf
        for batch in self._newest_first(f"{MARKERS}/batch=*"):
            if batch.number >= merged_from:
                continue
            batches.append(batch)
            if batch.mode == "replace":
                break
            if batch.mode == "merge":
                merged_from = int(batch.label)
        return batches[::-1]

    def superseded_batches(self) -> list[Batch]:
        """Return the batches, committed or not, superseded by a replacement or merge. They are safe to delete."""
        current = set(self.current_batches())
        cutoff = max(
            (batch.number for batch in current if batch.mode != "append"), default=0
        )
        return sorted(
            {batch for batch in self._newest_first("batch=*") if batch.number < cutoff}
            - current
        )

    def exists(self) -> bool:
        return self._last_number(f"{MARKERS}/batch=*") > 0

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label has been committed, so that a retry can be skipped."""
        attempts = (
            path.rpartition("/")[2]
            for path in folders.glob(self.spark, f"{self.path}/{LABELS}/{label}/*")
        )
        return any(
            folders.exists(self.spark, f"{self.path}/{MARKERS}/{name}")
            for name in attempts
        )

    @contextmanager
    def new_batch(self, mode: str, label: str | None = None) -> Iterator[Batch]:
        """Yield a batch with an unused output directory, and commit it if the block succeeds.

        Repeated appends, such as those from a stream, list the existing batches only on the first call.
        """
        if mode == "replace" or not self._last_begun:
            self._last_begun = max(
                self._last_number("batch=*"), self._last_number(f"{MARKERS}/batch=*")
            )
        self._last_begun += 1
        name = f"batch={self._last_begun:08d}.{mode}.{label or uuid.uuid4().hex}"
        if label and mode == "append":
            folders.make_dirs(self.spark, f"{self.path}/{LABELS}/{label}/{name}")
        yield self._batch(name)
        folders.touch(self.spark, f"{self.path}/{MARKERS}/{name}")
        log.info("Stored %s/%s", self.path, name)

    def write(
        self,
        rows: DataFrame,
        mode: str,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> Batch:
        """Write ``rows`` as a new batch."""
        settings = _PARTITIONED_WRITE_SETTINGS if partition_by else {}
        with self.new_batch(mode, label) as batch, unless_set(
            rows.sparkSession, settings
        ):
            rows.write.save(
                batch.folder,
                self.format,
                partitionBy=list(partition_by) or None,
                **self.options,
            )
        return batch

    def append(
        self,
        rows: DataFrame,
        *,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append ``rows`` to the table."""
        self.write(rows, "append", label, partition_by)

    def replace(
        self, rows: DataFrame, *, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and read them back. They may be derived from the table itself."""
        batch = self.write(rows, "replace", None, partition_by)
        return self.read_folders([batch.folder], rows.schema).select(
            *map(identifier, rows.columns)
        )

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.read_folders(
            [batch.folder for batch in self.current_batches()]
        ).drop("batch")

    def read_folders(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given batch or partition directories. The ``batch`` column sorts in write order."""
        reader = self.spark.read.format(self.format).options(**self.options)
        if paths:
            reader = reader.option("basePath", self.path)
        elif not (schema or self.schema):
            raise ValueError(f"There is no stored table in {self.path}")
        return reader.load(list(paths), schema=schema or self.schema)

    def _batch(self, name: str) -> Batch:
        number, mode, label = name.removeprefix("batch=").split(".", 2)
        return Batch(int(number), mode, label, f"{self.path}/{name}")

    def _newest_first(self, pattern: str) -> Iterator[Batch]:
        return (
            self._batch(path.rpartition("/")[2])
            for path in folders.glob(self.spark, f"{self.path}/{pattern}")
        )

    def _last_number(self, pattern: str) -> int:
        return next((batch.number for batch in self._newest_first(pattern)), 0)


@dataclass
class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Writes store only the changed keys, and reads return the latest version of each. When there are too many batches,
    the newest are compacted, stopping at a batch larger than all newer ones combined. This keeps reads cheap, and a
    large table is rewritten only once the changes reach roughly its own size. Assumes a single writer. An instance
    sees a snapshot of the table taken at first use, plus its own writes.
    """

    changes: StoredTable
    keys: Sequence[str]

    @cached_property
    def _batches(self) -> list[Batch]:
        return self.changes.current_batches()

    def exists(self) -> bool:
        return bool(self._batches)

    def has_label(self, label: str) -> bool:
        return self.changes.has_label(label)

    def upsert(
        self, rows: DataFrame, *, delete_where: str = "false", label: str | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching ``delete_where`` are written as tombstones."""
        changes_df = rows.selectExpr("*", f"({delete_where}) IS TRUE AS deleted")
        self.changes.schema = changes_df.schema
        self._batches.append(self.changes.write(changes_df, "append", label))
        if len(self._batches) > MAX_UNCOMPACTED_BATCHES:
            self._merge_newest()

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each non-deleted key, optionally restricted to the keys in ``only``."""
        return (
            self._newest_versions(self._batches, only)
            .where("NOT deleted")
            .drop("deleted")
        )

    def _merge_newest(self) -> None:
        sizes = [
            folders.size(self.changes.spark, batch.folder) for batch in self._batches
        ]
        start = len(sizes) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        merged_df = self._newest_versions(self._batches[start:])
        if start:
            self._batches[start:] = [
                self.changes.write(
                    merged_df, "merge", str(self._batches[start - 1].number + 1)
                )
            ]
        else:
            self._batches[:] = [
                self.changes.write(merged_df.where("NOT deleted"), "replace")
            ]

    def _newest_versions(
        self, batches: Sequence[Batch], only: DataFrame | None = None
    ) -> DataFrame:
        versions_df = self.changes.read_folders([batch.folder for batch in batches])
        if only is not None:
            # Wrap the join keys in a struct to make the join null-safe.
            key_expr = f"struct({', '.join(self.keys)}) AS _key"
            versions_df = (
                LookupTable(only.selectExpr(key_expr).distinct())
                .join(versions_df.selectExpr("*", key_expr), "semi")
                .drop("_key")
            )
        if len(batches) > 1:
            versions_df = get_latest_per_key(versions_df, self.keys, "batch").select(
                *versions_df.columns
            )
        return versions_df.drop("batch")
