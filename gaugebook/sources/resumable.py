"""Exactly-once loading of delivered files across runs that may be interrupted at any point."""

import logging

from pyspark.sql import DataFrame

from gaugebook.operators.grouping import aggregate
from gaugebook.operators.skew import LookupTable
from gaugebook.schemas import TABLE_SCHEMAS
from gaugebook.sources.delivery import DeliveredFiles
from gaugebook.sources.station_csv import validate_lines
from gaugebook.sources.target import Target

log = logging.getLogger(__name__)

LOAD_PARTITIONS = ("verdict", "obs_year")

_LINE_SCHEMA = (
    f"verdict string, file_path string, modified_at timestamp_ntz, {TABLE_SCHEMAS['observations']}, "
    "line_no int, reason string, raw_line string"
)


class ResumableLoader:
    """Incremental loader that writes the output of ``validate_lines``, then commits by marking the files as finished.

    Only committed runs are visible to readers. If a run stops before committing, its lines stay hidden and the next
    run retries its files. Each path is processed once, even if its header was invalid, so a corrected file needs a
    new path. Concurrent runs against the same target are not supported.
    """

    def __init__(self, target: Target):
        self._runs = target.table("load_runs")
        self._lines = target.table("loaded_lines", _LINE_SCHEMA)
        self._finished = target.table("finished_files", "file_path string, run int")

    def run(self, files: DeliveredFiles) -> None:
        """Load and commit any files that have not been committed yet."""
        if write_result := self.write_rows(files):
            run_id, loaded_files_df = write_result
            self._finished.append(
                loaded_files_df.selectExpr("file_path", f"{run_id} AS run"),
                label=f"run{run_id}",
            )

    def write_rows(self, files: DeliveredFiles) -> tuple[int, DataFrame] | None:
        """Write the lines of new files without committing. Return the run ID and its files, or None if none are new."""
        with self._runs.new_batch("append") as batch:
            run_id = batch.number
        new_files = LookupTable(
            files.listing().join(self._finished.read(), "file_path", "anti")
        )
        log.info("Run %d finds %d new files", run_id, new_files.measured.n_rows)
        if not new_files.measured.n_rows:
            return None
        lines_df = validate_lines(files.only(new_files).open())
        self._lines.append(
            lines_df.hint("rebalance", *LOAD_PARTITIONS),
            label=f"run{run_id}",
            partition_by=LOAD_PARTITIONS,
        )
        return run_id, new_files.rows

    def read(self) -> DataFrame:
        """Read the stored ``validate_lines`` output for all committed files."""
        committed_labels = {batch.label for batch in self._finished.current_batches()}
        committed_dirs = [
            batch.folder
            for batch in self._lines.current_batches()
            if batch.label in committed_labels
        ]
        return self._lines.read_folders(committed_dirs).drop("batch")

    def line_counts(self) -> DataFrame:
        """Return the run ID and the loaded and quarantined line counts per committed file, excluding skipped files."""
        counts_df = aggregate(
            self.read(),
            ["file_path"],
            n_loaded="count_if(verdict = 'loaded')",
            n_quarantined="count_if(verdict = 'quarantined')",
            skipped="any(verdict = 'skipped')",
        )
        files_df = self._finished.read().join(counts_df, "file_path", "left")
        return files_df.where("skipped IS NOT TRUE").drop("skipped").fillna(0)
