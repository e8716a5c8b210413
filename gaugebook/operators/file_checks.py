"""Pre-load validation of delivered CSV files."""

from pyspark.sql import DataFrame

from gaugebook.functions import cells
from gaugebook.functions.quoting import literal, literals
from gaugebook.operators.grouping import aggregate, to_select_exprs
from gaugebook.operators.skew import LookupTable
from gaugebook.schemas import HEADER_NAMES
from gaugebook.scratch import checkpoint
from gaugebook.sources.delivery import split_numbered_lines
from gaugebook.sources.station_csv import (
    HAS_STANDARD_HEADER,
    MONTH_KEYS,
    has_key_columns,
    standard_files,
    with_csv_fields,
)

# One bit flag per cell type, so the types seen in a column combine into a single bitmask.
_INTEGER, _FRACTION, _DATE, _TEXT = 1, 2, 4, 8


def build_header_report(delivery: DataFrame) -> DataFrame:
    """Report how each file's header differs from the standard header, along with its data line count."""
    expected_columns = list(HEADER_NAMES.values())
    files = aggregate(
        split_numbered_lines(delivery),
        ["file_path", "header"],
        n_lines="count_if(line_no > 1 AND line != '')",
    ).selectExpr(
        "*",
        "coalesce(split(lower(header), ','), array()) AS names",
        f"filter(array({literals(expected_columns)}), name -> NOT array_contains(names, lower(name))) AS missing",
        f"size(names) - ({len(expected_columns)} - size(missing)) AS n_extra",
    )
    status_expr = f"""CASE
        WHEN header IS NULL THEN 'empty'
        WHEN {HAS_STANDARD_HEADER} THEN 'standard'
        WHEN NOT ({has_key_columns(MONTH_KEYS)}) THEN 'no_header'
        WHEN size(missing) = 0 AND n_extra = 0 THEN 'same_columns'
        ELSE 'drifted'
    END"""
    return files.selectExpr(
        "file_path",
        f"{status_expr} AS status",
        "array_join(missing, ',') AS missing_columns",
        "n_extra",
        "n_lines",
    )


def column_types(delivery: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per standard file and column."""
    # Keep the header as a null line so that files with no data rows are still reported.
    lines = split_numbered_lines(standard_files(delivery)).selectExpr(
        "file_path", "if(line_no > 1, line, NULL) AS line"
    )
    cell_types = (
        with_csv_fields(lines, HEADER_NAMES)
        .selectExpr(
            "file_path",
            *to_select_exprs({column: f"trim({column})" for column in HEADER_NAMES}),
        )
        .selectExpr(
            "file_path",
            *to_select_exprs(
                {column: _infer_cell_type(column) for column in HEADER_NAMES}
            ),
        )
    )
    agg_exprs = {
        column: f"struct(bit_or({column}) AS kinds, count({column}) AS n, count_if({column} > {_FRACTION}) AS n_other)"
        for column in HEADER_NAMES
    }
    stack_args = ", ".join(
        f"{literal(name)}, {column}" for column, name in HEADER_NAMES.items()
    )
    inferred_type_expr = f"""CASE
        WHEN tally.n = 0 THEN 'empty'
        WHEN tally.kinds = {_INTEGER} THEN 'integer'
        WHEN tally.n_other = 0 THEN 'double'
        WHEN tally.kinds = {_DATE} THEN 'date'
        ELSE 'string'
    END"""
    return (
        aggregate(cell_types, ["file_path"], **agg_exprs)
        .selectExpr(
            "file_path",
            f"stack({len(agg_exprs)}, {stack_args}) AS (column_name, tally)",
        )
        .selectExpr(
            "file_path",
            "column_name",
            f"{inferred_type_expr} AS inferred_type",
            "tally.n AS n_values",
            "tally.n_other AS n_not_numeric",
        )
    )


def find_duplicate_files(delivery: DataFrame) -> DataFrame:
    """Return admitted files that contain data and duplicate an earlier file, given as ``original_path``.

    Files are compared by a 128-bit digest of their numbered lines, so only one small row per file is shuffled and line
    endings are ignored. Ties in modification time are broken by the smaller path.
    """
    digest_exprs = {
        "n_lines": "count_if(line_no > 1)",
        "first_half": "bit_xor(xxhash64(line_no, line))",
        "second_half": "bit_xor(xxhash64(line, line_no))",
    }
    lines = split_numbered_lines(delivery.where("admitted")).where("line != ''")
    files = checkpoint(
        aggregate(lines, ["file_path", "modified_at"], **digest_exprs).where(
            "n_lines > 0"
        )
    )
    digest_groups = aggregate(
        files,
        digest_exprs,
        n="count(*)",
        original_path="min_by(file_path, struct(modified_at, file_path))",
    )
    duplicate_digests = LookupTable(digest_groups.where("n > 1"), list(digest_exprs))
    duplicates = duplicate_digests.join(files, sizes=duplicate_digests.rows).where(
        "file_path != original_path"
    )
    return duplicates.select("file_path", "original_path", "n_lines")


def _infer_cell_type(cell: str) -> str:
    return f"""CASE
        WHEN {cell} IS NULL THEN NULL
        WHEN {cells.matches(cell, cells.INTEGER)} THEN {_INTEGER}
        WHEN {cells.matches(cell, cells.DECIMAL_WITH_EXPONENT + "|NaN")} THEN {_FRACTION}
        WHEN {cells.cast_cell(cell, "date")} IS NOT NULL THEN {_DATE}
        ELSE {_TEXT}
    END"""
