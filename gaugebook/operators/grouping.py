"""Helpers for grouping and reshaping with SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugebook.functions.quoting import identifier


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to a list of aliased select expressions."""
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]


def once(expression: str, name: str) -> str:
    """Build a select expression evaluated once per row. Spark would inline a plain alias into every filter on it."""
    return f"explode(array({expression})) AS {name}"


def aggregate(
    rows: DataFrame, keys: Iterable[str], /, **aggregations: str
) -> DataFrame:
    """Group by key expressions, which may be aliased, and compute one named aggregate per keyword argument."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, to_select_exprs(aggregations)))


def get_latest_per_key(
    rows: DataFrame, keys: Iterable[str], order_by: str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Partial aggregation avoids skew from hot keys."""
    keys = list(keys)
    value_cols = ", ".join(
        identifier(name) for name in rows.columns if name not in keys
    )
    return aggregate(
        rows, keys, winner=f"max_by(struct({value_cols}), {order_by})"
    ).select(*keys, "winner.*")


def get_top_k_per_key(
    rows: DataFrame, keys: Iterable[str], order_by: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank``. Spark limits each partition before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS rank"
    return rows.selectExpr("*", rank_expr).where(f"rank <= {k:d}")
