"""K-means clustering of stations by climate."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from gaugebook.functions.moments import sample_stdev
from gaugebook.functions.quoting import literal
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.ranking import add_row_numbers, sort_into_range_partitions
from gaugebook.scratch import checkpoint_and_measure

FEATURES = ("level", "swing")
# Convergence tolerance: stop when another iteration would reduce the cost by less than this fraction.
MIN_IMPROVEMENT = 0.002
# Round features so that stations with identical monthly values map to one point, regardless of summation order.
FEATURE_DECIMALS = 10


class _ClusterStats(NamedTuple):
    centre: list[float]
    cost: float
    farthest: list[float]


def build_climate_features(readings: DataFrame) -> DataFrame:
    """Compute the mean and stdev of calendar-month means, also as a vector, per station with all twelve months."""
    monthly_means = aggregate(readings, ["inventoryId", "month"], avg="avg(value)")
    return (
        aggregate(
            monthly_means,
            ["inventoryId"],
            n_months="count(*)",
            level="avg(avg)",
            swing=sample_stdev("avg"),
        )
        .where("n_months = 12")
        .selectExpr(
            "inventoryId",
            *(f"round({name}, {FEATURE_DECIMALS}) AS {name}" for name in FEATURES),
        )
        .selectExpr("*", f"array({', '.join(FEATURES)}) AS features")
    )


def k_means(stations: DataFrame, k: int) -> DataFrame:
    """Add a cluster id ``climate_group``, from 1 to ``k``, to the output of ``build_climate_features``.

    Fewer than ``k`` distinct points produce fewer clusters. Lloyd's algorithm is initialized with ``k`` equal-frequency
    bins of ``level``, so the result needs no seed and is never worse than those bins. Spark ML's KMeans does not accept
    initial centroids. Each iteration is one aggregation that returns ``k`` rows.
    """
    points, metrics = checkpoint_and_measure(stations, n="count(*)")
    if not metrics.n:
        return points.selectExpr("*", "1 AS climate_group")
    bin_size, remainder = divmod(metrics.n, k)
    bin_ends = [i * bin_size + min(i, remainder) for i in range(1, k)]
    assignment_expr = " + ".join(["1", *(f"int(position > {end})" for end in bin_ends)])
    ranked_points = add_row_numbers(
        sort_into_range_partitions(points, ["level", "inventoryId"]), [], ["slice"]
    )
    clusters = _summarize_clusters(ranked_points, assignment_expr, "position")
    is_valid_assignment = False
    while True:
        centres = [cluster.centre for cluster in clusters]
        max_cost_cluster = max(clusters, key=lambda cluster: cluster.cost)
        needs_new_cluster = len(clusters) < k and max_cost_cluster.cost > 0
        if needs_new_cluster:
            centres.append(max_cost_cluster.farthest)
        distances_expr = f"array({', '.join(map(_squared_distance, centres))})"
        nearest_expr = (
            f"int(array_position({distances_expr}, array_min({distances_expr})))"
        )
        updated_clusters = _summarize_clusters(
            points, nearest_expr, f"array_min({distances_expr})"
        )
        converged = _total_cost(updated_clusters) >= (
            1 - MIN_IMPROVEMENT
        ) * _total_cost(clusters)
        if is_valid_assignment and converged and not needs_new_cluster:
            return points.selectExpr("*", f"{assignment_expr} AS climate_group")
        # An empty cluster leaves a gap in the cluster ids, which the next iteration removes.
        assignment_expr, clusters, is_valid_assignment = (
            nearest_expr,
            updated_clusters,
            len(updated_clusters) == len(centres),
        )


def _summarize_clusters(
    points: DataFrame, assignment_expr: str, distance_expr: str
) -> list[_ClusterStats]:
    axes = [f"features[{i}]" for i in range(len(FEATURES))]
    clusters = aggregate(
        points.selectExpr(
            "features",
            f"{assignment_expr} AS climate_group",
            f"{distance_expr} AS distance",
        ),
        ["climate_group"],
        centre=f"array({', '.join(f'if(min({axis}) = max({axis}), min({axis}), avg({axis}))' for axis in axes)})",
        cost=" + ".join(
            f"if(min({axis}) = max({axis}), 0D, var_pop({axis}) * count(*))"
            for axis in axes
        ),
        farthest="max_by(features, distance)",
    )
    return sorted(_ClusterStats(*row[1:]) for row in clusters.collect())


def _squared_distance(centre: list[float]) -> str:
    return " + ".join(
        f"pow(features[{i}] - {literal(value)}, 2)" for i, value in enumerate(centre)
    )


def _total_cost(clusters: list[_ClusterStats]) -> float:
    return sum(cluster.cost for cluster in clusters)
