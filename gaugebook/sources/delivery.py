"""Read delivered text files into one DataFrame, whether they are standalone files or bundled in a table.

A *delivery* DataFrame has one row per file chunk:

- ``file_path`` and, if known, ``modified_at``;
- ``admitted``: whether the path has the URI scheme that the job accepts;
- ``header``: the first line of the file, or null if the file is empty;
- ``file_text`` and ``first_line``: the chunk's text and starting line number.

A bundled file is a single chunk. A standalone file of any size is read in splits, with one chunk per line. A first
scan records the first line and line count of each split. A second scan joins against that small table to assign
headers and line numbers, so the lines are never copied.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions import text
from gaugebook.functions.quoting import literal
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.skew import LookupTable, ensure_parallelism
from gaugebook.scratch import pin_partitions
from gaugebook.sources import folders
from gaugebook.sources.tables import read_table

_MODIFIED_AT = (
    "convert_timezone('UTC', _metadata.file_modification_time) AS modified_at"
)
_BYTE_ORDER_MARK = literal("\ufeff")


@dataclass(frozen=True)
class DeliveredFiles:
    """Input files from ``paths`` (files, directories or globs), or from the ``bundle`` table if ``paths`` is None.

    A path is admitted only if it starts with ``scheme`` as written. Reading fails if none of ``paths`` is admitted.
    """

    spark: SparkSession
    data_dir: str | None
    paths: Sequence[str] | None = None
    scheme: str = ""
    bundle: str = "observation_files"
    conditions: tuple[str, ...] = ()
    wanted: LookupTable | None = None

    def where(self, condition: str) -> "DeliveredFiles":
        """Filter files by a condition on ``modified_at``. Excluded files are never opened."""
        return replace(self, conditions=(*self.conditions, condition))

    def only(self, path_lookup: LookupTable) -> "DeliveredFiles":
        """Select the files from ``listing`` whose ``file_path`` is in the lookup. Excluded files are never opened."""
        return replace(self, wanted=path_lookup)

    def as_file_path(self, path_expr: str) -> str:
        """Return SQL that normalizes a path to the ``file_path`` format, e.g. ``file:///a`` to ``file:/a``."""
        return (
            path_expr
            if self.paths is None
            else f"regexp_replace({path_expr}, '^([^/]+:)///', '$1/')"
        )

    def listing(self) -> DataFrame:
        """Return the ``file_path`` of every admitted file without opening any of them."""
        if self.paths is None:
            return (
                self._bundled()
                .where(f"startswith(file_path, {literal(self.scheme)})")
                .select("file_path")
            )
        scan_df = self._scan("binaryFile")
        mtimes_df = scan_df.selectExpr(
            f"{_decode_file_uri('_metadata.file_path')} AS file_path", _MODIFIED_AT
        )
        return self._chosen(
            self._paths_table(_list_input_files(scan_df)).join(
                mtimes_df, "file_path", "left"
            )
        ).select("file_path")

    def open(self, count_repeats: bool = False) -> DataFrame:
        """Return the delivery DataFrame described in the module docstring.

        Files matched by multiple ``paths`` are deduplicated, or included once per match if ``count_repeats`` is set.
        """
        if self.paths is None:
            return from_file_table(
                ensure_parallelism(self._bundled(), "file_path"), self.scheme
            )
        scan_df = self._scan("text")
        files_df = self._paths_table(
            self._as_often_as_named(_list_input_files(scan_df))
            if count_repeats
            else _list_input_files(scan_df)
        )
        chunks_df, splits_df = _scan_lines(
            self._chosen(scan_df.selectExpr("value", "_metadata", _MODIFIED_AT)),
            files_df,
        )
        rejected_paths = (
            []
            if self.wanted
            else [path for path in self.paths if not path.startswith(self.scheme)]
        )
        for unread_df, admitted in (
            (files_df.join(splits_df, "file_path", "anti"), True),
            (self._paths_table(rejected_paths), False),
        ):
            default_exprs = (
                "'' AS file_text",
                "1L AS first_line",
                "cast(NULL AS timestamp_ntz) AS modified_at",
            )
            placeholder_df = self._chosen(
                unread_df.selectExpr(
                    "file_path", f"{admitted} AS admitted", *default_exprs
                )
            )
            chunks_df = chunks_df.unionByName(placeholder_df, allowMissingColumns=True)
        return chunks_df

    def _bundled(self) -> DataFrame:
        files_df = self._chosen(read_table(self.spark, self.data_dir, self.bundle))
        return self.wanted.join(files_df, "semi") if self.wanted else files_df

    def _chosen(self, files_df: DataFrame) -> DataFrame:
        return reduce(
            lambda df, condition: df.where(condition), self.conditions, files_df
        )

    def _admitted_paths(self) -> list[str]:
        admitted = [path for path in self.paths if path.startswith(self.scheme)]
        if not admitted:
            raise ValueError(
                f"No input path is left: none of the {len(self.paths)} starts with {self.scheme!r}"
            )
        return admitted

    def _scan(self, format: str) -> DataFrame:
        if self.wanted:
            # Safe to collect: these paths are a subset of the listing Spark already holds to plan a scan.
            patterns = [
                folders.escape_glob(row.file_path) for row in self.wanted.rows.collect()
            ]
        else:
            patterns = self._admitted_paths()
        return self.spark.read.load(patterns, format, recursiveFileLookup=True)

    def _as_often_as_named(self, files: list[str]) -> list[str]:
        root_counts = Counter(
            root.rstrip("/")
            for path in self._admitted_paths()
            for root in folders.glob(self.spark, path)
        )
        match_counts = {
            file: sum(
                root_counts[root]
                for root in accumulate(file.split("/"), "{}/{}".format)
            )
            for file in files
        }
        return [file for file in files for _ in range(max(1, match_counts[file]))]

    def _paths_table(self, paths: list[str]) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"file_path": pa.array(paths, pa.string())})
        )


def to_file_table(wholetext_df: DataFrame) -> DataFrame:
    """Convert the output of Spark's text source in ``wholetext`` mode to the file table schema."""
    content_expr = f"if(startswith(value, {_BYTE_ORDER_MARK}), substr(value, 2), value)"
    path_expr = _decode_file_uri("_metadata.file_path")
    return wholetext_df.selectExpr(
        f"{path_expr} AS file_path", _MODIFIED_AT, f"{content_expr} AS file_text"
    )


def from_file_table(files_df: DataFrame, scheme: str = "") -> DataFrame:
    """Build a delivery DataFrame from rows containing a ``file_path`` and the full ``file_text``."""
    return files_df.selectExpr(
        "*",
        f"startswith(file_path, {literal(scheme)}) AS admitted",
        f"if(file_text = '', NULL, {text.first_line('file_text')}) AS header",
        "1L AS first_line",
    )


def split_numbered_lines(delivery_df: DataFrame) -> DataFrame:
    """Explode a delivery into one row per ``line``, with ``line_no`` and the file columns. Empty files yield line 1."""
    return delivery_df.selectExpr(
        "* EXCEPT (file_text)",
        f"posexplode({text.split_at_line_ends('file_text')}) AS (line_offset, line)",
    ).selectExpr(
        "* EXCEPT (first_line, line_offset)", "first_line + line_offset AS line_no"
    )


def extract_data_lines(delivery_df: DataFrame) -> DataFrame:
    """Return the output of ``split_numbered_lines`` without headers or empty lines."""
    return split_numbered_lines(delivery_df).where("line_no > 1 AND line != ''")


def read_text_lines(
    spark: SparkSession, data_dir: str | None, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read one row per ``line`` from the text files in ``paths``, or the ``text_files`` table if ``paths`` is None."""
    if paths is not None:
        return spark.read.text(list(paths), recursiveFileLookup=True).toDF("line")
    return split_text_lines(
        ensure_parallelism(read_table(spark, data_dir, "text_files"), "file_path")
    )


def split_text_lines(files_df: DataFrame) -> DataFrame:
    """Split each ``file_text`` into lines, matching the behavior of Spark's text source."""
    return files_df.selectExpr(f"explode({text.split_lines('file_text')}) AS line")


def _scan_lines(scan_df: DataFrame, files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a text scan's chunks and split metadata. Chunks repeat for each matching path in ``files_df``."""
    split_key_exprs = (
        "_metadata.file_path AS location",
        "_metadata.file_block_start AS split",
    )
    lines_df = pin_partitions(
        scan_df.selectExpr(
            *split_key_exprs,
            "modified_at",
            "value AS file_text",
            "monotonically_increasing_id() AS row",
        )
    )
    # Including collect_set makes Spark use hash aggregation; min_by on a string alone would require a sort.
    splits_df = aggregate(
        lines_df,
        ["location", "split"],
        n="count(*)",
        last_row="max(row)",
        opening="min_by(file_text, row)",
        modified_at="collect_set(modified_at)[0]",
    )
    cumulative_window = (
        "OVER (PARTITION BY location ORDER BY split ROWS UNBOUNDED PRECEDING)"
    )
    split_metadata_df = splits_df.selectExpr(
        "* EXCEPT (last_row, opening)",
        f"{_decode_file_uri('location')} AS file_path",
        f"first(opening) {cumulative_window} AS header",
        f"sum(n) {cumulative_window} - last_row AS shift",
    )
    split_lookup = LookupTable(
        split_metadata_df.join(files_df, "file_path"), ["location", "split"]
    )
    chunks_df = split_lookup.join(
        lines_df.drop("modified_at"), sizes=split_lookup.rows
    ).selectExpr(
        "file_path",
        "modified_at",
        "file_text",
        "true AS admitted",
        "header",
        "row + shift AS first_line",
    )
    return chunks_df, split_lookup.rows


def _decode_file_uri(uri_expr: str) -> str:
    """Return a SQL expression that URL-decodes a Spark file URI, preserving plus signs."""
    return f"url_decode(replace({uri_expr}, '+', '%2B'))"


def _list_input_files(scan_df: DataFrame) -> list[str]:
    """Return the ``file_path`` of every input file of a scan. Empty files are listed but never scanned."""
    return [unquote(uri).replace(":///", ":/", 1) for uri in scan_df.inputFiles()]
