"""An M-tree for exact maximum inner product search over integer vectors (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so vectors are augmented with one dimension that gives them all the same norm, and
queries are padded with 0. The nearest neighbours by Euclidean distance then have the highest inner products.

A *page* is a tree node. Each of its entries holds a vector and its distance to the page's routing vector. Entries of
internal pages also hold a child page and the covering radius of that subtree.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PAGE_ENTRIES = 128
QUERIES_PER_SEARCH = 64
# Bounds are relaxed by this fraction of the norms involved, so floating-point error never prunes a valid result.
_TOLERANCE = 1e-6
_INT64_LIMITS = np.iinfo(np.int64)


class Page(NamedTuple):
    """The entries of a node. A leaf has no ``children``, and its radii are 0."""

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list["Page"]


class MTree:
    """A static, bulk-loaded M-tree. ``n_distances`` counts distance computations across searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_entries: int = PAGE_ENTRIES
    ):
        self._ids = ids
        self._vectors = vectors
        self._page_entries = page_entries
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._length = np.sqrt(squared_norms.max())
        self._points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self._root_router = self._most_central(np.arange(len(ids)))
        self.root = self._load(np.arange(len(ids)), self._root_router)
        self.n_distances = 0

    def top_k(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, vector id and score of each query's top ``k`` matches, excluding its own id.

        Ties go to the smaller id. Nearby queries are searched as a batch.
        """
        batches = _partition_by_proximity(
            queries.astype(np.float64), np.arange(len(queries)), QUERIES_PER_SEARCH
        )
        results = [
            self._search(query_ids[batch], queries[batch], k) for batch in batches
        ]
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _load(self, rows: np.ndarray, router: int) -> Page:
        if len(rows) <= self._page_entries:
            return Page(rows, self._distances(rows, router), np.zeros(len(rows)), [])
        n_clusters = min(
            self._page_entries, -(-3 * len(rows) // (2 * self._page_entries))
        )
        clusters = [
            rows[cluster] for cluster in _cluster(self._points[rows], n_clusters)
        ]
        subtrees = [(cluster, self._most_central(cluster)) for cluster in clusters]
        routers = np.array([child_router for _, child_router in subtrees])
        radii = np.array([self._distances(*subtree).max() for subtree in subtrees])
        return Page(
            routers,
            self._distances(routers, router),
            radii,
            [self._load(*subtree) for subtree in subtrees],
        )

    def _most_central(self, rows: np.ndarray) -> int:
        return rows[np.argmax(self._points[rows] @ self._points[rows].mean(axis=0))]

    def _distances(self, rows: np.ndarray, target_row: int) -> np.ndarray:
        return np.linalg.norm(self._points[rows] - self._points[target_row], axis=1)

    def _search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Run a best-first search, ordering pages by the lower bound on their distance to any query."""
        points = np.pad(queries.astype(np.float64), ((0, 0), (0, 1)))
        squared_norm_sums = (
            np.square(points).sum(axis=1, keepdims=True) + self._length**2
        )
        results = _TopKResults(len(queries), k)
        search_radii = np.full((len(queries), 1), np.inf)

        def products_to_distances(
            products: np.ndarray, query_indices: np.ndarray
        ) -> np.ndarray:
            return np.sqrt(
                np.maximum(squared_norm_sums[query_indices] - 2.0 * products, 0)
            )

        all_queries = np.arange(len(queries))
        root_distances = products_to_distances(
            points @ self._points[[self._root_router]].T, all_queries
        )
        frontier = [(0.0, 0, self.root, np.inf, all_queries, root_distances)]
        n_queued = 1
        while frontier:
            _, _, page, radius, active_queries, router_distances = heapq.heappop(
                frontier
            )
            # Prune entries using stored distances and the triangle inequality before reading their vectors.
            is_candidate = (
                np.abs(router_distances - page.parent_distances) - page.radii
                <= search_radii[active_queries]
            )
            is_candidate &= router_distances - radius <= search_radii[active_queries]
            active_queries = active_queries[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            rows = page.rows[entries]
            products = points[active_queries] @ self._points[rows].T
            self.n_distances += products.size
            distances = products_to_distances(products, active_queries)
            lower_bounds = distances - page.radii[entries]
            in_range = lower_bounds <= search_radii[active_queries]
            if page.children:
                for column in np.flatnonzero(in_range.any(axis=0)):
                    entry = entries[column]
                    query_mask = in_range[:, column]
                    subtree = (
                        page.children[entry],
                        page.radii[entry],
                        active_queries[query_mask],
                        distances[query_mask, column, None],
                    )
                    heapq.heappush(
                        frontier,
                        (lower_bounds[query_mask, column].min(), n_queued, *subtree),
                    )
                    n_queued += 1
            elif in_range.any():
                query_rows, columns = np.nonzero(
                    in_range & (query_ids[active_queries, None] != self._ids[rows])
                )
                scores = _compute_exact_scores(
                    queries[active_queries[query_rows]],
                    self._vectors[rows[columns]],
                    products[query_rows, columns],
                )
                results.offer(
                    active_queries[query_rows], self._ids[rows[columns]], scores
                )
                full_queries, kth_scores = results.worst_of_full()
                search_radii[full_queries] = products_to_distances(
                    kth_scores[:, None], full_queries
                ) + _TOLERANCE * np.sqrt(squared_norm_sums[full_queries])
        return query_ids[results.queries], results.ids, results.scores


class _TopKResults:
    """Running top-k results, sorted by query, descending score and id."""

    def __init__(self, n_queries: int, k: int):
        self._k, self._everyone = k, np.arange(n_queries)
        self.queries = self.ids = self.scores = self._ranks = np.empty(0, np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        queries, ids, scores = map(
            np.append, (self.queries, self.ids, self.scores), (queries, ids, scores)
        )
        order = np.lexsort((ids, ~scores, queries))
        ranks = (
            np.arange(len(order))
            - np.searchsorted(queries[order], self._everyone)[queries[order]]
        )
        top_indices, self._ranks = order[ranks < self._k], ranks[ranks < self._k]
        self.queries, self.ids, self.scores = (
            queries[top_indices],
            ids[top_indices],
            scores[top_indices],
        )

    def worst_of_full(self) -> tuple[np.ndarray, np.ndarray]:
        """Return queries with k results and their k-th scores. Skip scores clamped from below, which are invalid bounds."""
        is_kth = (self._ranks == self._k - 1) & (self.scores > _INT64_LIMITS.min)
        return self.queries[is_kth], self.scores[is_kth]


def _compute_exact_scores(
    queries: np.ndarray, vectors: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Compute row-wise integer inner products, clamped to the int64 range."""
    scores = np.einsum("ij,ij->i", queries, vectors)
    return np.where(
        np.abs(estimates) < 2.0**63,
        scores,
        np.where(estimates > 0, _INT64_LIMITS.max, _INT64_LIMITS.min),
    )


def _cluster(points: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Cluster equal-norm points around evenly sampled seeds. Fall back to an even split if one cluster dominates."""
    seeds = points[np.linspace(0, len(points) - 1, n_clusters).astype(int)]
    assignments = np.argmax(points @ seeds.T, axis=1)
    sizes = np.bincount(assignments)
    if sizes.max() > 0.9 * len(points):
        return np.array_split(np.argsort(assignments, kind="stable"), n_clusters)
    return np.split(
        np.argsort(assignments, kind="stable"), np.cumsum(sizes[sizes > 0])[:-1]
    )


def _partition_by_proximity(
    points: np.ndarray, rows: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Bisect rows along the axis from their centroid to the farthest point until no group exceeds ``max_size``."""
    if len(rows) <= max_size:
        yield rows
        return
    centred = points[rows] - points[rows].mean(axis=0)
    projections = centred @ centred[np.argmax(np.square(centred).sum(axis=1))]
    for half in np.array_split(rows[np.argsort(projections)], 2):
        yield from _partition_by_proximity(points, half, max_size)
