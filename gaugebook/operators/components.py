"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame

from gaugebook.operators.grouping import aggregate
from gaugebook.operators.skew import LookupTable
from gaugebook.scratch import checkpoint_and_measure, pin_partitions


def connected_components(edges: DataFrame) -> LookupTable:
    """Map each non-root ``node`` to ``root``, the smallest node in its component, given edges (``a``, ``b``).

    Each iteration points every node at its smallest neighbour, compresses the paths, and contracts the remaining edges
    onto the roots. Every two iterations at least halve a component's node count. All joins handle skew from hub nodes.
    """
    roots = None
    while True:
        canonical_edges = (
            edges.where("a != b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        edges, metrics = checkpoint_and_measure(canonical_edges, n="count(*)")
        if roots and not metrics.n:
            return roots
        parents = aggregate(edges, ["a AS node"], root="min(b)")
        roots = _compress_paths(
            roots.rows.union(parents).hint("rebalance", "node") if roots else parents
        )
        for endpoint_col, other_col in ("ab", "ba"):
            with_roots = roots.join(
                edges.withColumnRenamed(endpoint_col, "node"), "left"
            )
            edges = with_roots.selectExpr(
                f"coalesce(root, node) AS {endpoint_col}", other_col
            )


def _compress_paths(parents: DataFrame) -> LookupTable:
    """Point every node of a forest at its root by pointer jumping. Each iteration doubles the distance covered."""
    pointers = parents.selectExpr("node", "root", "true AS moved")
    while True:
        lookup = LookupTable(pointers, ["node"], n_moved="count_if(moved)")
        lookup.rows = pin_partitions(lookup.rows.drop("moved"))
        if not lookup.measured.n_moved:
            return lookup
        grandparents = lookup.join(
            lookup.rows.selectExpr("node AS child", "root AS node"), "left"
        )
        pointers = grandparents.selectExpr(
            "child AS node", "coalesce(root, node) AS root", "root IS NOT NULL AS moved"
        )
