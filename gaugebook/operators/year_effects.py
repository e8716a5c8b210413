"""Fixed-effects estimate of a network-wide yearly series, adjusted for changing station coverage."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugebook.operators.components import connected_components
from gaugebook.operators.grouping import aggregate
from gaugebook.scratch import checkpoint

# Convergence tolerance for the mean residual of each year.
TOLERANCE = 1e-12


def fit_year_effects(monthly_df: DataFrame) -> DataFrame:
    """Fit monthly mean = station and calendar month baseline + year effect, by least squares.

    Demeaning each *series* (one station and calendar month) eliminates the baselines. This leaves one equation per
    year, solved by the conjugate gradient method. The solver is matrix-free: each iteration is a Spark aggregation over
    the series' distinct sets of years and collects only one value per year to the driver. Effects sum to zero within
    each connected component of years, which gives the minimum-norm solution.
    """
    series_stats_df = aggregate(
        monthly_df,
        ["inventoryId", "month"],
        level="avg(avg)",
        means="sort_array(collect_list(struct(year, avg)))",
    )
    series_df = checkpoint(
        series_stats_df.selectExpr("level", "means", "means.year AS years")
    )
    edges_df = series_df.selectExpr("years[0] AS a", "explode(years) AS b")
    sums_df = aggregate(
        series_df.selectExpr("level", "inline(means)"),
        ["year"],
        n="count(*)",
        total="sum(avg)",
        rest="sum(avg - level)",
    )
    yearly_df = connected_components(edges_df).join(
        sums_df.withColumnRenamed("year", "node"), "left"
    )
    yearly_table = (
        yearly_df.selectExpr("node", "coalesce(root, node)", "n", "total", "rest")
        .toArrow()
        .sort_by("node")
    )
    years, roots, counts, totals, demeaned_sums = (
        column.to_numpy() for column in yearly_table.columns
    )

    indices_expr = f"transform(years, year -> int(array_position({_array_literal(years, 'int')}, year)) - 1) AS places"
    patterns_df = checkpoint(
        aggregate(series_df, ["years"], n="count(*)").selectExpr(
            indices_expr, "n / size(years) AS weight"
        )
    )

    def apply_normal_matrix(effects: np.ndarray) -> np.ndarray:
        level_expr = f"weight * aggregate(places, 0D, (sum, place) -> sum + {_array_literal(effects, 'double')}[place]) AS level"
        levels_df = patterns_df.selectExpr("places", level_expr).selectExpr(
            "level", "explode(places) AS place"
        )
        return (
            counts * effects
            - aggregate(levels_df, ["place"], sum="sum(level)")
            .toArrow()
            .sort_by("place")["sum"]
            .to_numpy()
        )

    effects = _solve_conjugate_gradient(apply_normal_matrix, demeaned_sums, counts)
    _, component_ids, component_sizes = np.unique(
        roots, return_inverse=True, return_counts=True
    )
    effects -= (np.bincount(component_ids, effects) / component_sizes)[component_ids]
    adjusted_means = effects + totals.sum() / max(1, counts.sum())
    result = pa.table(
        {
            "year": years,
            "n_values": counts,
            "plain_avg": totals / counts,
            "adjusted_avg": adjusted_means,
        }
    )
    return monthly_df.sparkSession.createDataFrame(result)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the symmetric positive semidefinite system ``matvec(x) = rhs``.

    ``diagonal`` approximates the diagonal of the matrix and is used as a Jacobi preconditioner.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    norm_sq = residual @ (residual / diagonal)
    while np.abs(residual / diagonal).max(initial=0) > TOLERANCE * max(
        1.0, np.abs(solution).max(initial=0)
    ):
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution


def _array_literal(values: np.ndarray, element_type: str) -> str:
    return f"from_json('{json.dumps(values.tolist())}', 'array<{element_type}>')"
