"""Helpers for building small test tables and comparing results."""

import importlib
import importlib.util
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugebook.catalog import JOBS
from gaugebook.schemas import TABLE_SCHEMAS, VALID_RANGES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "DOUBLE[]": "array<double>"}


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def append_to_table(
    data_dir: Path | str, table_name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table_name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def get_sql_spec(job_name: str) -> str | None:
    """Return the job's SQL specification from its companion ``_sql`` module, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def run_sql(data_dir: Path | str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection.sql(sql)


def read_pandas(data_dir: Path | str, table_name: str) -> pd.DataFrame:
    """Load an entire input table into pandas for computing expected results by brute force."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pandas(
        date_as_object=False
    )


def read_valid_observations(
    data_dir: Path | str, keys: Sequence[str], metrics: Sequence[str] = ("mean_temp",)
) -> pd.DataFrame:
    """Read observations with non-null keys and in-range metrics. If ``obs_month`` is a key, it must be 1-12."""
    pdf = read_pandas(data_dir, "observations").dropna(subset=list(keys))
    for metric in metrics:
        pdf = pdf[pdf[metric].between(*VALID_RANGES[metric])]
    return pdf[pdf["obs_month"].between(1, 12)] if "obs_month" in keys else pdf


def monthly_mean_temperatures(data_dir: Path | str) -> pd.DataFrame:
    """Return the average ``mean_temp`` per station, year and month."""
    keys = ["station_id", "obs_year", "obs_month"]
    means = (
        read_valid_observations(data_dir, keys)
        .groupby(keys, as_index=False)["mean_temp"]
        .mean()
    )
    return means.astype({"obs_year": int, "obs_month": int})


def write_files(output_dir: Path, contents_by_name: Mapping[str, str]) -> str:
    """Write text files, preserving line endings, and return the directory path."""
    for name, content in contents_by_name.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content.encode())
    return str(output_dir)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
):
    """Assert that rows match in any order. Floats use an absolute or relative ``tolerance``; NaN equals NaN."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected = sorted(
        (tuple(map(_to_python_value, row)) for row in expected), key=_row_sort_key
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual: DataFrame, data_dir: Path | str, sql: str, tolerance: float = 1e-9
):
    """Assert that column names, data types and rows match the result of a SQL specification."""
    expected = run_sql(data_dir, sql)
    dtypes = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(
        zip(expected.columns, dtypes, strict=True)
    ), f"{actual.dtypes} are not {dtypes}"
    assert_same_rows(actual, expected.fetchall(), tolerance)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_log_args(caplog, substring: str) -> tuple:
    """Return the arguments of the single log record whose message template contains ``substring``."""
    (record,) = (record for record in caplog.records if substring in record.msg)
    return record.args


def least_squares(predictors: Sequence, y: Sequence[float]) -> tuple[np.ndarray, float]:
    """Fit ordinary least squares and return the coefficients (intercept first) and the RMSE."""
    design_matrix = np.column_stack([np.ones(len(y)), *predictors])
    coefficients = np.linalg.lstsq(design_matrix, y)[0]
    return coefficients, rmse(design_matrix @ coefficients, y)


def rmse(predicted: Sequence[float], actual: Sequence[float]) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


def _to_python_value(value):
    return value.item() if isinstance(value, np.generic) else value


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def _row_sort_key(row: tuple) -> tuple:
    exact_keys = [
        "" if isinstance(value, float | list) else repr(value) for value in row
    ]
    float_keys = [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys
