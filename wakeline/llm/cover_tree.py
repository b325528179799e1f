"""Cover trees over a block of vectors, and dual-tree maximum inner product search (MIPS).

See Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014).
"""

import numpy as np

# The covering radius shrinks by this factor at each level.
BASE = 1.3

# Nodes with at most this many vectors are scored with one matrix product instead of being split further.
LEAF_SIZE = 128

# Limit the fan-out: in high dimensions vectors are nearly equidistant, so each would become a child of the root.
MAX_CHILDREN = 32

# Maximum target number of data vectors to score before pruning the remaining leaves against the updated scores.
_SCORING_BATCH_SIZE = 4_096

NO_SCORE = np.iinfo(np.int64).min


class CoverTree:
    """A tree of nested balls, each centred on one of its vectors. Node 0 is the root.

    A node's first child shares its centre, and its children's centres are more than ``radius / BASE`` apart. Radii
    come from actual distances, not from the level. Each node's ``members`` are row indices in ascending order.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        points = vectors.astype(np.float64)
        self.members = [np.arange(len(points))]
        self.children = []
        centres = [0]
        radii = [np.linalg.norm(points - points[0], axis=1).max()]
        # Build breadth-first: the loop also visits the nodes appended during iteration.
        for members, centre, radius in zip(self.members, centres, radii):
            first_child = len(centres)
            if len(members) > LEAF_SIZE and radius > 0:
                centre_indices, assignments, distances = greedy_net(
                    points[members], members.searchsorted(centre), radius / BASE
                )
                for cluster, centre_index in enumerate(centre_indices):
                    self.members.append(members[assignments == cluster])
                    centres.append(members[centre_index])
                    radii.append(distances[assignments == cluster].max())
            self.children.append(range(first_child, len(centres)))
        self.centres = points[centres]
        self.radii = np.array(radii)
        self.sizes = np.array([len(members) for members in self.members])
        self.is_leaf = np.array([not children for children in self.children])


def greedy_net(
    points: np.ndarray, start_index: int, radius: float, max_centres: int = MAX_CHILDREN
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Select up to ``max_centres`` centres by farthest-first traversal, until every point is within ``radius`` of one.

    Returns the centres' row indices, each point's nearest-centre assignment, and its distance to that centre.
    """
    centre_indices = [start_index]
    assignments = np.zeros(len(points), np.int64)
    distances = np.linalg.norm(points - points[start_index], axis=1)
    while len(centre_indices) < max_centres and distances.max() > radius:
        centre_indices.append(int(distances.argmax()))
        new_distances = np.linalg.norm(points - points[centre_indices[-1]], axis=1)
        assignments[new_distances < distances] = len(centre_indices) - 1
        distances = np.minimum(distances, new_distances)
    return centre_indices, assignments, distances


def inner_product_bounds(
    centre: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product between vectors in one ball and in each of the others.

    If ``centre`` is a matrix, each row defines a separate ball and produces one row of bounds.
    """
    norm = np.linalg.norm(centre, axis=-1, keepdims=True)
    norms = np.linalg.norm(centres, axis=1)
    # Add a small tolerance for floating-point error so that ties are never pruned.
    margin = (norm + radius) * (norms + radii) * (1 + 1e-9) - norm * norms
    centre_products = centre @ centres.T
    return tuple(
        np.clip(bound, float(NO_SCORE), -float(NO_SCORE))
        for bound in (centre_products - margin, centre_products + margin)
    )


class DualTreeSearch:
    """Find the top ``k`` data rows for each query, breaking ties by lowest row index. Data rows must be sorted by id.

    A query never matches its own id, and matches scoring below its entry in ``min_scores`` may be omitted.

    Attributes:
        scores: One row of scores per query, in descending order, padded with ``NO_SCORE``.
        rows: The data row indices corresponding to ``scores``.
        scored: The number of pairs that were scored rather than pruned.
    """

    def __init__(
        self,
        query_tree: CoverTree,
        query_ids: np.ndarray,
        min_scores: np.ndarray,
        data_tree: CoverTree,
        ids: np.ndarray,
        k: int,
    ):
        self._queries = query_tree
        self._query_ids = query_ids
        self._floors = min_scores
        self._data, self._ids, self._k = data_tree, ids, k
        self.scores = np.full((len(query_ids), k), NO_SCORE)
        self.rows = np.zeros_like(self.scores)
        self.scored = 0
        stack = [(0, np.array([0]))]
        while stack:
            query_node, frontier = stack.pop()
            frontier = self._refined(query_node, frontier)
            stack += [(child, frontier) for child in query_tree.children[query_node]]
            if query_tree.is_leaf[query_node]:
                self._score_leaves(query_node, frontier)

    def _refined(self, query_node: int, frontier: np.ndarray) -> np.ndarray:
        """Prune and expand the frontier until each data node is a leaf or has a smaller radius than the query node.

        If the query node is a leaf, expand until only data leaves remain.
        """
        query_tree, data_tree = self._queries, self._data
        while True:
            frontier = self._survivors(query_node, frontier)
            expand_mask = ~data_tree.is_leaf[frontier] & (
                query_tree.is_leaf[query_node]
                | (data_tree.radii[frontier] >= query_tree.radii[query_node])
            )
            if not expand_mask.any():
                return frontier
            frontier = np.concatenate(
                [
                    frontier[~expand_mask],
                    *(data_tree.children[node] for node in frontier[expand_mask]),
                ]
            )

    def _survivors(self, query_node: int, frontier: np.ndarray) -> np.ndarray:
        """Return the data nodes that could reach the query node's lowest k-th score, by descending upper bound."""
        query_ball = (
            self._queries.centres[query_node],
            self._queries.radii[query_node],
        )
        centres = self._data.centres[frontier]
        threshold = self._to_beat(self._queries.members[query_node]).min()
        if len(frontier) > self._k:
            # The centres are data rows too. One may be a self-match, so use the (k + 1)-th largest lower bound.
            threshold = max(
                threshold,
                np.sort(inner_product_bounds(*query_ball, centres, 0.0)[0])[
                    -self._k - 1
                ],
            )
        upper_bounds = inner_product_bounds(
            *query_ball, centres, self._data.radii[frontier]
        )[1]
        return frontier[
            np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds >= threshold)]
        ]

    def _to_beat(self, query_rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[query_rows, -1], self._floors[query_rows]).astype(
            np.float64
        )

    def _score_leaves(self, query_node: int, leaves: np.ndarray) -> None:
        """Score leaves best-first in batches of increasing size, so that early matches prune the remaining leaves."""
        data_tree = self._data
        query_rows = self._queries.members[query_node]
        batch_size = LEAF_SIZE
        while len(leaves):
            # A zero-radius leaf holds duplicate vectors, so only its first k + 1 rows can reach the top k.
            sizes = np.where(
                data_tree.radii[leaves] > 0,
                data_tree.sizes[leaves],
                np.minimum(data_tree.sizes[leaves], self._k + 1),
            )
            leaf_count = sizes.cumsum().searchsorted(batch_size) + 1
            data_rows = np.sort(
                np.concatenate(
                    [
                        data_tree.members[leaf][:size]
                        for leaf, size in zip(leaves[:leaf_count], sizes)
                    ]
                )
            )
            # At the last level of the query tree, treat each query as a zero-radius ball.
            leaf_balls = (
                data_tree.centres[leaves[:leaf_count]],
                data_tree.radii[leaves[:leaf_count]],
            )
            upper_bounds = inner_product_bounds(
                self._queries.vectors[query_rows], 0.0, *leaf_balls
            )[1].max(axis=1)
            active_queries = query_rows[upper_bounds >= self._to_beat(query_rows)]
            for start in range(0, len(active_queries), LEAF_SIZE):
                self._score(active_queries[start : start + LEAF_SIZE], data_rows)
            leaves, batch_size = self._survivors(query_node, leaves[leaf_count:]), min(
                2 * batch_size, _SCORING_BATCH_SIZE
            )

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        scores = _inner_products(
            self._queries.vectors[query_rows], self._data.vectors[data_rows]
        )
        scores[self._query_ids[query_rows, None] == self._ids[data_rows]] = NO_SCORE
        self.scored += scores.size
        # Only entries that reach both the query's current k-th score and this batch's k-th score need sorting.
        kth_index = max(len(data_rows) - self._k, 0)
        thresholds = np.maximum(
            np.partition(scores, kth_index, axis=1)[:, kth_index],
            self.scores[query_rows, -1],
        )
        query_indices, data_indices = np.nonzero(scores >= thresholds[:, None])
        candidate_queries = np.concatenate(
            [query_indices, np.repeat(np.arange(len(query_rows)), self._k)]
        )
        candidate_scores = np.concatenate(
            [scores[query_indices, data_indices], self.scores[query_rows].ravel()]
        )
        candidate_rows = np.concatenate(
            [data_rows[data_indices], self.rows[query_rows].ravel()]
        )
        order = np.lexsort((candidate_rows, ~candidate_scores, candidate_queries))
        top_k = order[
            candidate_queries[order].searchsorted(np.arange(len(query_rows)))[:, None]
            + np.arange(self._k)
        ]
        self.scores[query_rows], self.rows[query_rows] = (
            candidate_scores[top_k],
            candidate_rows[top_k],
        )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer vectors, clipped to int64. Uses float64 when no rounding can occur."""
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    if (
        np.linalg.norm(left_float, axis=1).max()
        * np.linalg.norm(right_float, axis=1).max()
        < 2.0**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, NO_SCORE + 1, -1 - NO_SCORE
    ).astype(np.int64)
