"""Line, word and CSV parsing match plain Python on exhaustively generated short inputs, many of them malformed."""

import csv
import io
from collections import Counter
from datetime import date
from itertools import product
from math import inf, nan

import pytest

from gaugebook.functions import cells
from gaugebook.functions.quoting import identifier, literal
from gaugebook.operators.words import count_words_by
from gaugebook.sources.station_csv import with_csv_fields
from tests.support import assert_same_rows, make_df


def split_words(text: str) -> list[str]:
    words = []
    for line in io.StringIO(text, newline=None):
        tokens = line.removesuffix("\n").split(" ")
        while line != "\n" and tokens and not tokens[-1]:
            tokens.pop()
        words += tokens
    return words


def test_word_counts_match_python_reference(spark):
    texts = [
        "".join(characters)
        for length in range(6)
        for characters in product("a \t\n\r", repeat=length)
    ]
    counts_df = count_words_by(
        make_df(spark, "number int, text string", enumerate(texts)), "number", "text"
    )
    expected = [
        (i, word, n, 1)
        for i, text in enumerate(texts)
        for word, n in Counter(split_words(text)).items()
    ]
    assert_same_rows(counts_df, expected)


def test_csv_parsing_matches_python_csv_reader(spark):
    raw_cells = [
        "",
        " ",
        " a ",
        "#",
        "\\",
        '""',
        '" "',
        '"a,b"',
        '""""',
        '"a"",""b"',
        '"a\\"',
        '","',
        "é🌡",
    ]
    lines = [
        line
        for width in range(1, 5)
        for line in map(",".join, product(raw_cells, repeat=width))
        if line
    ]
    parsed_df = with_csv_fields(
        make_df(spark, "line string", zip(lines)), ["a", "b", "c"]
    ).selectExpr(
        "*",
        f"transform({cells.split_raw_cells('line')}, cell -> {cells.unquote('cell')})",
    )
    expected = []
    for line, csv_row in zip(lines, csv.reader(lines), strict=True):
        values = [cell or None for cell in csv_row]
        expected.append((line, *[*values, None, None][:3], len(values) != 3, values))
    assert_same_rows(parsed_df, expected)


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "int",
            {"07": 7, "+3": 3, "-0": 0},
            ["2O19", "7.0", " 7", "1e2", "99999999999", "٣"],
        ),
        (
            "double",
            {" 1.5 ": 1.5, "1e2": 100.0, "NaN": nan, "-Infinity": -inf},
            ["41.5F", "1d", "0x1p3", "12,5", "."],
        ),
        (
            "date",
            {"2020-02-29": date(2020, 2, 29)},
            ["2019-02-29", "2020-1-1", "2020", "2020-01-01 00:00"],
        ),
    ],
)
def test_cast_cell_is_strict_and_returns_null_for_invalid_input(spark, kind, good, bad):
    cast_df = make_df(spark, "cell string", zip([*good, *bad])).selectExpr(
        "cell", cells.cast_cell("cell", kind)
    )
    assert_same_rows(cast_df, (good | dict.fromkeys(bad)).items())


def test_identifier_and_literal_quoting_prevents_sql_injection(spark):
    texts = [
        "it's",
        "back\\",
        "') OR true --",
        "${spark.app.name}",
        "a`b.c",
        "two\nlines",
    ]
    result_df = spark.range(1).selectExpr(
        *(f"{literal(text)} AS c{i}" for i, text in enumerate(texts))
    )
    assert list(result_df.first()) == texts
    assert result_df.selectExpr(f"1 AS {identifier('a`b.c d')}").columns == ["a`b.c d"]
