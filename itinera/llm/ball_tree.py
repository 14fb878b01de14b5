"""Exact maximum inner-product search in one shard of integer vectors (Ram and Gray, 2012)."""

import heapq
from itertools import count

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
_LEAF_ROWS = 128
# Well above the floating-point error that can accumulate in a bound.
_BOUND_TOLERANCE = 1e-9


class TopKResults:
    """The running top-k scores and ids for each query, sorted by descending score and then ascending id.

    Every entry is initialised to a lower bound from other shards, which is not marked as ``found``.
    """

    def __init__(self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray):
        self.scores, self.ids = (
            np.repeat(values[:, None], k, axis=1)
            for values in (threshold_scores, threshold_ids)
        )
        self.found = np.zeros(self.scores.shape, bool)

    def beaten_by(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        """Check whether each candidate score and id outranks its query's current kth result."""
        kth_scores = self.scores[query_indices, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[query_indices, -1])
        )

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top k. ``query_indices`` gives the query of each candidate."""
        updated_queries = np.unique(query_indices)
        k = self.scores.shape[1]
        group_keys = np.append(np.repeat(updated_queries, k), query_indices)
        scores = np.append(self.scores[updated_queries], scores)
        ids = np.append(self.ids[updated_queries], ids)
        found = np.append(
            self.found[updated_queries], np.ones(len(query_indices), bool)
        )
        order = np.lexsort((ids, ~scores, group_keys))
        top_k = order[
            np.searchsorted(group_keys[order], updated_queries)[:, None] + np.arange(k)
        ]
        (
            self.scores[updated_queries],
            self.ids[updated_queries],
            self.found[updated_queries],
        ) = (scores[top_k], ids[top_k], found[top_k])


class BallTreeNode:
    """A bounding ball of vectors, split recursively along the direction of greatest spread down to the leaf size."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        self.centre = points.mean(axis=0)
        self.first_id = ids.min()
        distances = np.linalg.norm(points - self.centre, axis=1)
        self.max_norm = np.linalg.norm(self.centre) + distances.max()
        self.radius = distances.max() + _BOUND_TOLERANCE * self.max_norm
        self.halves: list[BallTreeNode] = []
        if len(ids) <= _LEAF_ROWS:
            self.ids, self.vectors = ids, vectors
        else:
            pivot = points[distances.argmax()]
            split_axis = points[np.linalg.norm(points - pivot, axis=1).argmax()] - pivot
            order = np.lexsort((ids, points @ split_axis))
            self.halves = [
                BallTreeNode(ids[indices], vectors[indices])
                for indices in np.array_split(order, 2)
            ]

    def products(self, queries: np.ndarray, max_query_norm: float) -> np.ndarray:
        """Compute exact inner products of queries and leaf vectors, using float64 unless it could lose precision."""
        if max_query_norm * self.max_norm < 2**52:
            return (
                queries.astype(np.float64) @ self.vectors.T.astype(np.float64)
            ).astype(np.int64)
        return (
            (queries.astype(object) @ self.vectors.T.astype(object))
            .clip(LOWEST, HIGHEST)
            .astype(np.int64)
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKResults
    ) -> int:
        """Update ``top_k`` from this tree, excluding self-matches, and return the number of inner products computed.

        Uses best-first branch and bound: nodes are visited in order of highest upper bound, and each is
        pruned for the queries whose current kth result it cannot beat.
        """
        points = queries.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        tiebreaker = count()
        n_products = 0
        frontier = [
            (
                0.0,
                next(tiebreaker),
                self,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while frontier:
            _, _, node, active_queries, bounds = heapq.heappop(frontier)
            active_queries = active_queries[
                top_k.beaten_by(active_queries, bounds, node.first_id)
            ]
            if not len(active_queries):
                continue
            for child in node.halves:
                bounds = np.floor(
                    points[active_queries] @ child.centre
                    + norms[active_queries] * child.radius
                ).clip(LOWEST)
                heapq.heappush(
                    frontier,
                    (-bounds.max(), next(tiebreaker), child, active_queries, bounds),
                )
            if not node.halves:
                scores = node.products(
                    queries[active_queries], norms[active_queries].max()
                )
                is_candidate = top_k.beaten_by(
                    active_queries[:, None], scores, node.ids
                ) & (query_ids[active_queries, None] != node.ids)
                rows, columns = np.nonzero(is_candidate)
                top_k.admit(
                    active_queries[rows], scores[rows, columns], node.ids[columns]
                )
                n_products += scores.size
        return n_products
