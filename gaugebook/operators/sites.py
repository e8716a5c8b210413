"""Group the ids of renumbered stations into sites."""

from pyspark.sql import DataFrame

from gaugebook.operators.grouping import aggregate
from gaugebook.operators.readings import STATION_YEAR
from gaugebook.operators.skew import LookupTable, salted_join
from gaugebook.scratch import pin_partitions


def link_sites(stations: DataFrame) -> DataFrame:
    """Map each ``station_id`` and previous id to ``site_id``, the minimum id in its connected component.

    An id has at most one previous id, so all paths in a component end in the same cycle; an id without a previous id
    is a self-loop. Pointer jumping doubles the distance covered in each iteration, so a chain of n ids takes about
    log2(n) iterations. An id's cycle (``ring``) is resolved when its target's cycle is, or when the path segments
    before and after the target have the same minimum id: that id was visited twice, so it is the cycle's minimum.
    """
    raw_edges = stations.selectExpr(
        "stack(2, station_id, previous_id, previous_id, NULL) AS (station_id, ahead)"
    )
    edges = aggregate(
        raw_edges.where("station_id IS NOT NULL"),
        ["station_id"],
        ahead="coalesce(max(ahead), station_id)",
    )
    nodes = edges.selectExpr(
        "*",
        "station_id AS least_id",
        "if(ahead = station_id, station_id, NULL) AS ring",
    )
    while True:
        target_nodes = nodes.toDF("ahead", "far_ahead", "far_least_id", "far_ring")
        targets = LookupTable(
            target_nodes, ["ahead"], n_searching="count_if(far_ring IS NULL)"
        )
        targets.rows = pin_partitions(targets.rows)
        nodes = targets.rows.toDF(*nodes.columns)
        if not targets.measured.n_searching:
            break
        updated_nodes = targets.join(nodes.where("ring IS NULL")).selectExpr(
            "station_id",
            "far_ahead",
            "least(least_id, far_least_id)",
            "coalesce(far_ring, if(least_id = far_least_id, least_id, NULL))",
        )
        nodes = (
            nodes.where("ring IS NOT NULL")
            .union(updated_nodes)
            .hint("rebalance", "station_id")
        )
    sites = aggregate(nodes, ["ring"], site_id="min(station_id)", n="count(*)")
    return salted_join(nodes, sites, ["ring"], sizes=sites).select(
        "station_id", "site_id"
    )


def compute_yearly_site_means(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the mean per site and year. A station missing from ``sites`` is treated as its own site."""
    station_totals = aggregate(readings, STATION_YEAR, n="count(*)", total="sum(value)")
    return aggregate(
        station_totals.join(
            sites.withColumnRenamed("station_id", "inventoryId"), "inventoryId", "left"
        ),
        ["coalesce(site_id, inventoryId) AS site_id", "year"],
        n_stations="int(count(*))",
        n="sum(n)",
        avg="sum(total) / sum(n)",
    )
