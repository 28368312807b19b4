"""Vantage-point trees: a per-shard index, and a top-level router that maps vectors to shards.

Based on Yianilos, "Data structures and algorithms for nearest neighbor search in general metric
spaces", 1993. The inner product is not a metric, so vectors are scaled into the unit ball and lifted
onto the unit sphere with an extra coordinate, where a larger inner product means a shorter distance.

A shard's tree is stored implicitly in its row order. Each node is a contiguous range of rows: the first
half lies within the node's radius of its vantage point, and the second half lies outside. The vantage
point and radius are stored at the index of the second half's first row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = -1

# Tolerances that exceed the rounding error of inner products and distances between unit vectors.
_PRODUCT_SLACK, _DISTANCE_SLACK = 1e-12, 1e-5


class VantageTree(NamedTuple):
    """Vectors in tree order, with the vantage point's row index and the radius for each split."""

    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, leaf_size: int
    ) -> tuple[VantageTree, np.ndarray]:
        """Build the tree and return it with each row's original index in ``vectors``."""
        points = _lift_to_unit_sphere(vectors, euclidean_norms(vectors).max())
        order = np.arange(len(vectors))
        vantages = np.full(len(order), LEAF)
        radii = np.zeros(len(order))
        nodes = [(0, len(order))]
        for low, high in nodes:
            if high - low > leaf_size:
                rows, middle = order[low:high], (low + high) // 2
                vantages[middle], radii[middle], order[low:high] = _split(points, rows)
                nodes += [(low, middle), (middle, high)]
        vantage_positions = np.where(
            vantages == LEAF, LEAF, np.argsort(order)[vantages]
        )
        return cls(vectors[order], vantage_positions, radii), order

    def search(
        self,
        queries: np.ndarray,
        k: int,
        pruning_factor: float | np.ndarray,
        eligible: np.ndarray,
        lower_bound: float | np.ndarray = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and row indices for each query's top ``k`` ``eligible`` rows, including ties.

        By the triangle inequality, the far side of a split is at least as far away as its boundary. It
        is pruned if ``pruning_factor`` times that distance exceeds the current k-th best distance.
        Rows below ``lower_bound`` (see :func:`projection_lower_bounds`) are excluded. Both
        ``pruning_factor`` and ``lower_bound`` accept a scalar or one value per query.
        """
        scale = euclidean_norms(self.vectors).max()
        factors = np.broadcast_to(pruning_factor, len(queries))
        points = _lift_to_unit_sphere(self.vectors, scale)
        unit_queries = _normalize_queries(queries)
        top_k = (
            np.zeros((len(unit_queries), k))
            + _bound_to_inner_product(lower_bound, scale)[..., None]
        )
        initial_leaves = np.full(len(unit_queries), LEAF)
        candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

        def scan_leaf(low: int, high: int, active: np.ndarray) -> None:
            rows = low + np.flatnonzero(eligible[low:high])
            products = unit_queries[active] @ points[rows].T
            improves = (
                products.max(axis=1, initial=-np.inf)
                >= top_k[active, 0] - _PRODUCT_SLACK
            )
            active = active[improves]
            products = products[improves]
            top_k[active] = np.partition(
                np.hstack((top_k[active], products)), -k, axis=1
            )[:, -k:]
            query_idx, row_idx = np.nonzero(
                products >= top_k[active, :1] - _PRODUCT_SLACK
            )
            candidates.append(
                (active[query_idx], rows[row_idx], products[query_idx, row_idx])
            )

        def traverse(
            low: int, high: int, active: np.ndarray, near_side_only: bool
        ) -> None:
            middle = (low + high) // 2
            if middle == low or self.vantages[middle] == LEAF:
                scan_leaf(low, high, active[initial_leaves[active] != low])
                if near_side_only:
                    initial_leaves[active] = low
                return
            margin = (
                _inner_product_to_distance(
                    unit_queries[active] @ points[self.vantages[middle]]
                )
                - self.radii[middle]
            )
            for start, end, is_near in (
                (low, middle, margin < 0),
                (middle, high, margin >= 0),
            ):
                may_cross = _may_cross_boundary(
                    margin, factors[active], top_k[active, 0]
                )
                child_active = active[
                    is_near if near_side_only else is_near | may_cross
                ]
                if len(child_active):
                    traverse(start, end, child_active, near_side_only)

        # Scan each query's own leaf first, so the full traversal starts with a distance bound for pruning.
        for near_side_only in (True, False):
            traverse(0, len(points), np.arange(len(unit_queries)), near_side_only)
        query_indices, rows, products = map(np.concatenate, zip(*candidates))
        is_top_k = products >= top_k[query_indices, 0] - _PRODUCT_SLACK
        return query_indices[is_top_k], rows[is_top_k]


class Router(NamedTuple):
    """The top levels of a tree over all vectors, with norms at most ``scale``. Its leaves are *regions*.

    Splits are stored in level order, so the children of split ``i`` are ``2i + 1`` and ``2i + 2``.
    """

    scale: float
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, scale: float, depth: int) -> Router:
        """Fit median splits on ``sample``. An unrepresentative sample affects balance but not recall."""
        points = _lift_to_unit_sphere(sample, scale)
        nodes = [np.arange(len(sample))]
        vantages = np.zeros(2**depth - 1, np.int64)
        radii = np.zeros(2**depth - 1)
        for node in range(len(radii)):
            vantages[node], radii[node], rows = _split(points, nodes[node])
            nodes += np.split(rows, [len(rows) // 2])
        return cls(scale, points[vantages], radii)

    @property
    def depth(self) -> int:
        return len(self.radii).bit_length()

    def regions(self, vectors: np.ndarray) -> np.ndarray:
        """Return the region that stores each vector."""
        return self._descend(_lift_to_unit_sphere(vectors, self.scale))

    def homes(self, queries: np.ndarray) -> np.ndarray:
        """Return the region to search first for each query."""
        return self._descend(_normalize_queries(queries))

    def in_reach(
        self, queries: np.ndarray, pruning_factor: np.ndarray, lower_bound: np.ndarray
    ) -> np.ndarray:
        """Return a per-query mask of the regions :meth:`VantageTree.search` would visit given ``lower_bound``."""
        unit_queries = _normalize_queries(queries)
        min_product = _bound_to_inner_product(lower_bound, self.scale)[:, None]
        is_reachable = np.ones((len(unit_queries), 1), bool)
        for level in range(self.depth):
            splits = slice(2**level - 1, 2 ** (level + 1) - 1)
            margin = (
                _inner_product_to_distance(unit_queries @ self.vantages[splits].T)
                - self.radii[splits]
            )
            may_cross = _may_cross_boundary(
                margin, pruning_factor[:, None], min_product
            )
            child_masks = [
                is_reachable & (is_near | may_cross)
                for is_near in (margin < 0, margin >= 0)
            ]
            is_reachable = np.stack(child_masks, axis=2).reshape(len(unit_queries), -1)
        return is_reachable

    def _descend(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            distances = _inner_product_to_distance(
                (points * self.vantages[nodes]).sum(axis=1)
            )
            nodes = 2 * nodes + 1 + (distances >= self.radii[nodes])
        return nodes - len(self.radii)


def euclidean_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, avoiding underflow and overflow from squaring the components."""
    return np.minimum(np.hypot.reduce(vectors, axis=1, initial=0), np.finfo(float).max)


def projection_lower_bounds(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_indices: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """For each (query, row) pair, return the minimum projection onto the query needed to tie with that row."""
    projections = sum(
        q[query_indices] * v[rows]
        for q, v in zip(_normalize_queries(queries).T, vectors.T)
    )
    return projections - _PRODUCT_SLACK * euclidean_norms(vectors)[rows]


def _split(points: np.ndarray, rows: np.ndarray) -> tuple[int, float, np.ndarray]:
    """Return a vantage point from ``rows``, the median distance to it, and the rows sorted by distance."""
    # A peripheral vantage point gives a wide spread of distances, which makes pruning effective.
    vantage = rows[np.argmin(points[rows] @ points[rows].mean(axis=0))]
    distances = _inner_product_to_distance(points[rows] @ points[vantage])
    by_distance = np.argsort(distances, kind="stable")
    return vantage, distances[by_distance[len(rows) // 2]], rows[by_distance]


def _may_cross_boundary(
    margin: np.ndarray, pruning_factor: np.ndarray, min_product: np.ndarray
) -> np.ndarray:
    return pruning_factor * (
        np.abs(margin) - _DISTANCE_SLACK
    ) <= _inner_product_to_distance(min_product)


def _bound_to_inner_product(
    lower_bound: float | np.ndarray, scale: float
) -> np.ndarray:
    """Convert a projection bound to an inner product on the sphere; above 1 if it exceeds every norm."""
    with np.errstate(over="ignore"):
        return np.divide(lower_bound, scale)


def _lift_to_unit_sphere(vectors: np.ndarray, scale: float) -> np.ndarray:
    scaled = vectors / scale
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0)))
    )


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    scaled = np.pad(
        queries / np.abs(queries).max(axis=1, keepdims=True), ((0, 0), (0, 1))
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _inner_product_to_distance(products: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(2 - 2 * products, 0))
