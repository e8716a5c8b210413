"""Expressions that split CSV lines into cells and cast them without failing on malformed input."""

from collections.abc import Collection

from gaugebook.functions.quoting import literal

# Regex patterns that a cell must match to be parsed as each type.
INTEGER = "[+-]?[0-9]+"
PLAIN_DECIMAL = " *[+-]?[0-9]+([.][0-9]+)? *"
DECIMAL_WITH_EXPONENT = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
DOUBLE = f" *({DECIMAL_WITH_EXPONENT}|(?i:nan|[+-]?inf(inity)?)) *"
ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

_PATTERN_BY_TYPE = {"int": INTEGER, "double": DOUBLE, "date": ISO_DATE}
_CELL_AND_COMMA = '("(?:[^"]++|"")*+"|[^,]*+),'


def matches(cell: str, pattern: str) -> str:
    """Check whether the entire cell matches the pattern."""
    return f"({cell} RLIKE {literal(rf'\A(?:{pattern})\z')})"


def all_match(cells: Collection[str], pattern: str) -> str:
    """Check all non-null cells against the pattern in a single regex match. Cells must not contain line breaks."""
    return matches(
        rf"concat_ws('\n', {', '.join(cells)}, '')", rf"(?:(?:{pattern})\n)*+"
    )


def cast_cell(cell: str, data_type: str) -> str:
    """Cast the cell to ``string``, ``int``, ``double`` or ``date``, returning null if it is invalid for that type."""
    if data_type == "string":
        return cell
    return f"if({matches(cell, _PATTERN_BY_TYPE[data_type])}, try_cast({cell} AS {data_type}), NULL)"


def split_line(line: str, columns: Collection[str]) -> str:
    """Build a generator expression for the two columns that ``extract_named_cells`` reads; one of them is null.

    Only lines with quotes need Spark's CSV parser; splitting the rest on commas is twice as fast. ``inline`` ensures
    each line is parsed once, whereas a plain projection would be re-evaluated in every filter that references it.
    """
    schema = ", ".join(f"{name} string" for name in (*columns, "misshapen"))
    options = "map('escape', '\"', 'columnNameOfCorruptRecord', 'misshapen')"
    quoted = (
        f"if({_has_quote(line)}, from_csv({line}, {literal(schema)}, {options}), NULL)"
    )
    plain = f"if({_has_quote(line)}, NULL, split({line}, ','))"
    return f"inline(array(struct({quoted} AS quoted, {plain} AS plain)))"


def extract_named_cells(columns: Collection[str]) -> dict[str, str]:
    """Extract each cell from ``split_line`` output (null if empty), plus a ``misshapen`` flag for wrong cell counts."""
    exprs = {
        name: f"if(get(plain, {i}) != '', get(plain, {i}), quoted.{name})"
        for i, name in enumerate(columns)
    }
    return exprs | {
        "misshapen": f"coalesce(array_size(plain) != {len(columns)}, quoted.misshapen IS NOT NULL)"
    }


def split_raw_cells(line: str) -> str:
    """Split a line with an unknown number of columns into cells, preserving quotes."""
    quoted = f"regexp_extract_all({line} || ',', {literal(_CELL_AND_COMMA)}, 1)"
    return f"if({_has_quote(line)}, {quoted}, split({line}, ','))"


def unquote(cell: str) -> str:
    """Unquote and unescape a cell from ``split_raw_cells``, returning null if it is empty."""
    unescaped = f"""replace(substr({cell}, 2, length({cell}) - 2), '""', '"')"""
    return f"""nullif(if({cell} LIKE '"%"', {unescaped}, {cell}), '')"""


def _has_quote(line: str) -> str:
    return f"""contains({line}, '"')"""
