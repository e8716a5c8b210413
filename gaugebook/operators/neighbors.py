"""Nearest-neighbour search and comparisons between neighbouring stations.

The search is exact and uses cubic grids at multiple resolutions. Each location uses the finest grid in which its cell
contains enough stations, with a search radius bounded by those stations. Dense areas are thus searched in small cells
and sparse areas in large cells, so the number of candidates grows linearly, not quadratically, with the station count.
"""

import math

from pyspark.sql import DataFrame

from gaugebook.functions.geo import HAS_VALID_COORDINATES, arc_length, to_cartesian
from gaugebook.functions.moments import sample_stdev
from gaugebook.operators.grouping import aggregate, get_top_k_per_key, to_select_exprs
from gaugebook.operators.skew import salted_join
from gaugebook.scratch import checkpoint

_AXES = ("x", "y", "z")
_CELL = ("edge", "cell_x", "cell_y", "cell_z")
# Distances are compared in whole metres, so a station this much farther away can still tie.
_ROUNDING_TOLERANCE_M = 1.01


def find_nearest_stations(
    stations: DataFrame, k: int, max_distance_m: int
) -> DataFrame:
    """Return up to ``k`` nearest neighbours (``neighbor_id``) within ``max_distance_m`` per station (``inventoryId``).

    Ties are broken by the smaller ID.
    """
    station_coords = stations.where(HAS_VALID_COORDINATES).selectExpr(
        "station_id", *to_select_exprs(to_cartesian("latitude", "longitude"))
    )
    # Co-located stations share one search, and only the k + 1 smallest IDs at a location can be selected as neighbours.
    candidates = checkpoint(
        get_top_k_per_key(station_coords, _AXES, "station_id", k + 1)
    )
    nearest_by_location = aggregate(
        get_top_k_per_key(
            _find_neighbor_candidates(candidates, k + 1, max_distance_m),
            _AXES,
            "distance_m, neighbor_id",
            k + 1,
        ),
        _AXES,
        nearest="sort_array(collect_list(struct(distance_m, neighbor_id)))",
    )
    neighbors_expr = (
        f"slice(filter(nearest, other -> other.neighbor_id != station_id), 1, {k:d})"
    )
    return (
        salted_join(station_coords, nearest_by_location, _AXES)
        .selectExpr("station_id AS inventoryId", f"inline({neighbors_expr})")
        .select("inventoryId", "neighbor_id", "distance_m")
    )


def join_neighbor_months(
    pairs: DataFrame, station_months: DataFrame, column: str
) -> DataFrame:
    """Join each pair with both stations' ``column`` values, as ``own`` and ``other``, for every month they share."""
    neighbor_values = station_months.selectExpr(
        "inventoryId AS neighbor_id", "year", "month", f"{column} AS other"
    )
    station_values = station_months.selectExpr(
        "inventoryId", "year", "month", f"{column} AS own"
    )
    # Only neighbor_id can be skewed: a station can be the neighbour of many others but has few neighbours itself.
    return salted_join(pairs, neighbor_values, ["neighbor_id"]).join(
        station_values, ["inventoryId", "year", "month"]
    )


def compare_monthly_means(pairs: DataFrame, monthly_means: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of the differences in monthly means for each station pair."""
    keys = ["inventoryId", "neighbor_id"]
    differences = aggregate(
        join_neighbor_months(pairs.select(*keys), monthly_means, "avg"),
        keys,
        n_months="int(count(*))",
        avg_diff="avg(own - other)",
        stdev_diff=sample_stdev("own - other"),
    )
    return pairs.join(differences, keys, "left").fillna({"n_months": 0})


def _find_neighbor_candidates(
    candidates: DataFrame, k: int, max_distance_m: int
) -> DataFrame:
    """Return candidates for each location, guaranteed to include its ``k`` nearest within ``max_distance_m``."""
    # Assign each candidate to one cell per grid. Cell edges range from twice the maximum distance to under a metre.
    max_edge = 2 * (max_distance_m + 1)
    edges = ", ".join(
        f"{max_edge / 2**level}D" for level in range(math.ceil(math.log2(max_edge)) + 1)
    )
    gridded = candidates.selectExpr("*", f"explode(array({edges})) AS edge").selectExpr(
        "*", *(f"floor({axis} / edge) AS cell_{axis}" for axis in _AXES)
    )
    bounding_box = {
        f"{bound}_{axis}": f"{bound}({axis})"
        for axis in _AXES
        for bound in ("min", "max")
    }
    cells = checkpoint(
        aggregate(gridded, _CELL, n="count(*)", **bounding_box).where(
            f"n >= {k} OR edge = {max_edge}"
        )
    )

    # If a cell has enough stations, the farthest corner of their bounding box is an upper bound on the search radius.
    far_corner_distance = _length(
        f"greatest({axis} - min_{axis}, max_{axis} - {axis})" for axis in _AXES
    )
    search_radius = f"least(if(n >= {k}, {far_corner_distance} + {_ROUNDING_TOLERANCE_M}D, NULL), {max_distance_m + 1}D)"
    location_cells = salted_join(gridded.where("rank = 1"), cells, _CELL, sizes=cells)
    probes = aggregate(
        location_cells, _AXES, edge="min(edge)", reach=f"min({search_radius})"
    )
    # Probe every cell within the search radius in the location's finest qualifying grid.
    for axis in _AXES:
        cell_range = (
            f"sequence(floor(({axis} - reach) / edge), floor(({axis} + reach) / edge))"
        )
        probes = probes.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")

    targets = gridded.selectExpr(
        *_CELL,
        "station_id AS neighbor_id",
        *(f"{axis} AS other_{axis}" for axis in _AXES),
    )
    chord_length = _length(f"{axis} - other_{axis}" for axis in _AXES)
    return (
        salted_join(targets, probes, _CELL, sizes=cells)
        .where(f"{chord_length} <= reach")
        .selectExpr(
            *_AXES,
            "neighbor_id",
            f"int(floor({arc_length(chord_length)} + 0.5D)) AS distance_m",
        )
        .where(f"distance_m <= {max_distance_m:d}")
    )


def _length(components) -> str:
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
