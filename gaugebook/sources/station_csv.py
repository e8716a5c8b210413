"""Parse the station and inventory CSV files in a delivery against a declared schema."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from gaugebook.functions import cells
from gaugebook.functions.quoting import literal
from gaugebook.operators.grouping import to_select_exprs, once
from gaugebook.schemas import (
    HEADER_NAMES,
    INVENTORY_COLUMNS,
    MEASUREMENTS,
    METRICS,
    OBSERVATION_COLUMNS,
    STANDARD_HEADER,
)
from gaugebook.sources.delivery import extract_data_lines, split_numbered_lines

# Station files are read from object storage; paths with any other prefix are skipped.
DEFAULT_SCHEME = "s3a"

# Each skipped file yields one placeholder row with only these two columns set. Adding them to the grouping keys lets a
# job compute its result and its skipped-file report in a single pass.
SKIP_COLUMNS = ("skipped_path", "skip_reason")

HAS_STANDARD_HEADER = f"header <=> {literal(STANDARD_HEADER)}"

YEAR_KEYS = ("station_id", "obs_year")
MONTH_KEYS = (*YEAR_KEYS, "obs_month")

# The reason a file cannot be parsed by position, or null if it can.
_POSITIONAL_SKIP_REASON = (
    f"if(admitted, if({HAS_STANDARD_HEADER}, NULL, 'other_header'), 'other_scheme')"
)


def has_key_columns(keys: Iterable[str]) -> str:
    """Return a SQL predicate checking that ``names``, the array of lowercase header names, has every key column."""
    return " AND ".join(
        f"array_contains(names, {literal(HEADER_NAMES[key].lower())})" for key in keys
    )


def resolve_numeric_column(
    header_name: str, allowed_columns: Iterable[str] = MEASUREMENTS
) -> str:
    """Resolve a standard header name to one of the allowed observation columns, ignoring case."""
    column_by_header = {
        HEADER_NAMES[column].lower(): column for column in allowed_columns
    }
    if header_name.lower() not in column_by_header:
        valid_names = ", ".join(
            HEADER_NAMES[column] for column in column_by_header.values()
        )
        raise ValueError(f"Unknown column {header_name!r}; choose from {valid_names}")
    return column_by_header[header_name.lower()]


def require_header_columns(delivery_df: DataFrame, header_names: Iterable[str]) -> None:
    """Raise ``ValueError`` unless each name appears in the header of at least one admitted file."""
    for name in header_names:
        if (
            _with_header_names(delivery_df)
            .where(f"admitted AND array_contains(names, lower({literal(name)}))")
            .isEmpty()
        ):
            raise ValueError(f"Unknown column {name!r}; no file names it in its header")


def standard_files(delivery_df: DataFrame) -> DataFrame:
    """The admitted files whose columns can be read by position."""
    return delivery_df.where(f"admitted AND {HAS_STANDARD_HEADER}")


def split_skipped_files(agg_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an aggregation whose grouping keys include ``SKIP_COLUMNS`` into results and skipped files."""
    skipped_df = agg_df.where("skip_reason IS NOT NULL").selectExpr(
        "skipped_path AS file_path", "skip_reason AS reason"
    )
    return agg_df.where("skip_reason IS NULL").drop(*SKIP_COLUMNS), skipped_df


def with_csv_fields(
    lines_df: DataFrame, names: Collection[str], only: Collection[str] | None = None
) -> DataFrame:
    """Parse each CSV ``line`` into one string column per name, flagging field count mismatches as ``misshapen``."""
    field_exprs = {
        name: expr
        for name, expr in cells.extract_named_cells(names).items()
        if only is None or name in only
    }
    split_df = lines_df.selectExpr("*", cells.split_line("line", names))
    return split_df.selectExpr(
        "* EXCEPT (quoted, plain)", *to_select_exprs(field_exprs)
    )


def parse_rows_by_position(
    delivery_df: DataFrame, value_columns: Mapping[str, str]
) -> DataFrame:
    """Parse station, year, month and the numeric ``value_columns`` (``{alias: column}``) from the standard files.

    Empty, missing and unparsable fields become null; extra fields are ignored. See ``SKIP_COLUMNS`` for other files.
    """
    lines_df = _extract_lines_and_skipped_files(delivery_df, _POSITIONAL_SKIP_REASON)
    return _cast_columns(
        with_csv_fields(
            lines_df, OBSERVATION_COLUMNS, only=[*MONTH_KEYS, *value_columns.values()]
        ),
        value_columns,
    )


def parse_rows_by_header(
    delivery_df: DataFrame,
    value_headers: Mapping[str, str],
    keys: Iterable[str] = MONTH_KEYS,
) -> DataFrame:
    """Parse files of any layout like ``parse_rows_by_position``, with ``value_headers`` as ``{alias: header name}``.

    Header matching ignores case and quotes and uses the first occurrence of a duplicate name. Missing columns are
    null. An admitted file is skipped only if it lacks one of the ``keys``.
    """
    header_by_column = {key: HEADER_NAMES[key] for key in MONTH_KEYS} | dict(
        value_headers
    )
    index_exprs = {
        f"{column}_place": f"int(array_position(names, lower({literal(name)}))) - 1"
        for column, name in header_by_column.items()
    }
    skip_reason_expr = (
        f"if(admitted, if({has_key_columns(keys)}, NULL, 'no_header'), 'other_scheme')"
    )
    parsed_df = (
        _extract_lines_and_skipped_files(
            _with_header_names(delivery_df).selectExpr(
                "*", *to_select_exprs(index_exprs)
            ),
            skip_reason_expr,
        )
        .selectExpr("*", f"{cells.split_raw_cells('line')} AS cells")
        .selectExpr(
            "*",
            *to_select_exprs(
                {
                    column: cells.unquote(f"get(cells, {column}_place)")
                    for column in header_by_column
                }
            ),
        )
    )
    return _cast_columns(parsed_df, {column: column for column in value_headers})


def validate_lines(delivery_df: DataFrame) -> DataFrame:
    """Validate every data line of the standard files and record its status in ``verdict``.

    ``loaded`` rows have the typed observation columns. ``quarantined`` rows have ``line_no``, ``reason`` and
    ``raw_line`` instead. Any other file yields one ``skipped`` row with its ``reason``.
    """
    cast_exprs = {
        column: cells.cast_cell(column, dtype)
        for column, dtype in OBSERVATION_COLUMNS.items()
    }
    valid_value_exprs = {
        name: f"if(reason IS NULL, try_cast({name} AS {dtype}), NULL)"
        for name, dtype in OBSERVATION_COLUMNS.items()
    }
    reason_expr = f"""CASE
        WHEN skip_reason IS NOT NULL THEN skip_reason
        WHEN misshapen THEN 'cell_count'
        WHEN station_id IS NULL THEN 'no_id'
        WHEN day IS NULL THEN 'bad_date'
        WHEN NOT ({cast_exprs["obs_year"]} <=> year(day) AND {cast_exprs["obs_month"]} <=> month(day)) THEN 'bad_period'
        WHEN NOT {cells.all_match(METRICS, cells.PLAIN_DECIMAL)} THEN 'bad_number'
        WHEN temp_count IS NOT NULL AND {cast_exprs["temp_count"]} IS NULL THEN 'bad_number'
    END"""
    return (
        with_csv_fields(
            _extract_lines_and_skipped_files(delivery_df, _POSITIONAL_SKIP_REASON),
            OBSERVATION_COLUMNS,
        )
        .selectExpr("*", f"{cast_exprs['obs_date']} AS day")
        .selectExpr("*", once(reason_expr, "reason"))
        .selectExpr(
            "CASE WHEN reason IS NULL THEN 'loaded' WHEN skip_reason IS NULL THEN 'quarantined' ELSE 'skipped' END"
            " AS verdict",
            "file_path",
            "modified_at",
            *to_select_exprs(valid_value_exprs),
            "if(reason IS NULL, NULL, try_cast(line_no AS int)) AS line_no",
            "reason",
            "if(reason IS NULL, NULL, coalesce(line, header)) AS raw_line",
        )
    )


def get_loaded_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid observations and their file paths from the output of ``validate_lines``."""
    return validated_df.where("verdict = 'loaded'").select(
        "file_path", *OBSERVATION_COLUMNS
    )


def get_quarantined_lines(validated_df: DataFrame) -> DataFrame:
    """Return the quarantined lines from the output of ``validate_lines``."""
    return validated_df.where("verdict = 'quarantined'").select(
        "file_path", "line_no", "reason", "raw_line"
    )


def parse_inventory_rows(delivery_df: DataFrame) -> DataFrame:
    """Parse inventory files by position. IDs and names are preserved verbatim; invalid integers become null."""
    parsed_df = with_csv_fields(extract_data_lines(delivery_df), INVENTORY_COLUMNS)
    return parsed_df.selectExpr(
        *to_select_exprs(
            {
                name: cells.cast_cell(name, dtype)
                for name, dtype in INVENTORY_COLUMNS.items()
            }
        )
    )


def _with_header_names(delivery_df: DataFrame) -> DataFrame:
    names_expr = f"transform({cells.split_raw_cells('lower(header)')}, name -> {cells.unquote('name')})"
    return delivery_df.selectExpr("*", f"{names_expr} AS names")


def _extract_lines_and_skipped_files(
    delivery_df: DataFrame, skip_reason_expr: str
) -> DataFrame:
    """Return the data lines of readable files, plus one row with a null ``line`` for each skipped file."""
    flagged_df = delivery_df.selectExpr(
        "* EXCEPT (file_text)",
        f"{skip_reason_expr} AS skip_reason",
        "if(skip_reason IS NULL, file_text, '') AS file_text",
    )
    return (
        split_numbered_lines(flagged_df)
        .where("if(skip_reason IS NULL, line_no > 1 AND line != '', line_no = 1)")
        .selectExpr(
            "* EXCEPT (line)",
            "nullif(line, '') AS line",
            "if(skip_reason IS NULL, NULL, file_path) AS skipped_path",
        )
    )


def _cast_columns(parsed_df: DataFrame, value_columns: Mapping[str, str]) -> DataFrame:
    key_exprs = {
        key: cells.cast_cell(key, OBSERVATION_COLUMNS[key]) for key in MONTH_KEYS
    }
    value_exprs = {
        alias: cells.cast_cell(column, "double")
        for alias, column in value_columns.items()
    }
    return parsed_df.selectExpr(
        "file_path", *SKIP_COLUMNS, *to_select_exprs(key_exprs | value_exprs)
    )
