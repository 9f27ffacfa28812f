"""Exact maximum inner product search by dual traversal of two cover trees (Curtin and Ram, 2014).

If queries lie within r of a centre p, and candidates within s of a centre c, then no inner product
between them exceeds p.c + r|c| + s|p| + rs. A pair of nodes is pruned when that bound is below the
worst k-th score among the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF_SIZE = 256
BASE = 2.0
MAX_CHILDREN = 8

NO_SCORE = np.iinfo(np.int64).min + 1


@dataclass
class Node:
    """A cover tree node whose ``points`` lie within ``radius`` of one of them, the ``centre``."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)
    worst_kth: float = -np.inf


def build_tree(vectors: np.ndarray, leaf_size: int = LEAF_SIZE) -> Node:
    """Build a cover tree top down.

    A node shares its centre with its first child (nesting). The farthest point is added as a new
    centre until the child radius has shrunk by a factor of ``BASE`` (covering), so centres are at
    least that radius apart (separation). If that would need too many children, as it does in high
    dimensions, the level's scale is the radius reached with ``MAX_CHILDREN``.
    """
    vectors = vectors.astype(np.float64)

    def compute_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.linalg.norm(vectors[points] - centre, axis=1)

    all_points = np.arange(len(vectors))
    root = Node(vectors[0], compute_distances(all_points, vectors[0]).max(), all_points)
    stack = [root]
    while stack:
        node = stack.pop()
        if len(node.points) <= leaf_size:
            continue
        if node.radius == 0:
            parts = np.array_split(node.points, -(-len(node.points) // leaf_size))
            node.children = [Node(node.centre, 0.0, part) for part in parts]
            continue
        centres = [node.centre]
        min_distances = compute_distances(node.points, node.centre)
        assignments = np.zeros(len(node.points), int)
        while len(centres) < MAX_CHILDREN and min_distances.max() > node.radius / BASE:
            centres.append(vectors[node.points[min_distances.argmax()]])
            new_distances = compute_distances(node.points, centres[-1])
            assignments[new_distances < min_distances] = len(centres) - 1
            min_distances = np.minimum(min_distances, new_distances)
        for idx, centre in enumerate(centres):
            mask = assignments == idx
            node.children.append(
                Node(centre, min_distances[mask].max(), node.points[mask])
            )
        stack += node.children
    return root


def score_upper_bound(queries: Node, candidates: Node) -> float:
    """Return an upper bound on inner products between two nodes, with a margin for rounding."""
    p = np.linalg.norm(queries.centre)
    c = np.linalg.norm(candidates.centre)
    max_norm_product = (p + queries.radius) * (c + candidates.radius)
    return queries.centre @ candidates.centre + max_norm_product * (1 + 1e-9) - p * c


class DualTreeSearch:
    """Finds the top-k ``scores`` and ``ids`` for each integer query vector, excluding self-matches.

    Ties are broken by the smaller id. Unfilled slots hold ``NO_SCORE``.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_scored = 0

    def run(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        """Search by expanding the larger node of each unpruned pair, best candidate bound first."""
        # Floating point is faster, and exact as long as every partial sum is below 2 ** 53.
        max_norms = (
            np.linalg.norm(matrix, axis=1).max() for matrix in (self._queries, vectors)
        )
        exact_dtype = np.float64 if np.prod(list(max_norms)) < 2**52 else np.int64
        queries = self._queries.astype(exact_dtype)
        candidates = vectors.astype(exact_dtype)
        stack = [(build_tree(queries, leaf_size), build_tree(candidates, leaf_size))]
        while stack:
            query_node, node = stack.pop()
            if node is None:
                query_node.worst_kth = min(
                    child.worst_kth for child in query_node.children
                )
            elif score_upper_bound(query_node, node) < query_node.worst_kth:
                continue
            elif node.children and (
                node.radius > query_node.radius or not query_node.children
            ):
                children = sorted(
                    node.children,
                    key=lambda child: score_upper_bound(query_node, child),
                )
                stack += [(query_node, child) for child in children]
            elif query_node.children:
                stack += [
                    (query_node, None),
                    *((child, node) for child in query_node.children),
                ]
            else:
                scores = queries[query_node.points] @ candidates[node.points].T
                self._keep_best(
                    query_node.points, ids[node.points], scores.astype(np.int64)
                )
                query_node.worst_kth = self.scores[query_node.points, -1].min()
                self.n_scored += scores.size

    def _keep_best(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_eligible = (scores >= self.scores[rows, -1:]) & (
            ids != self._query_ids[rows, None]
        )
        row_idx, col_idx = np.nonzero(is_eligible)
        changed = rows[np.unique(row_idx)]
        query_rows = np.concatenate([rows[row_idx], np.repeat(changed, self._k)])
        all_scores = np.concatenate([scores[is_eligible], self.scores[changed].ravel()])
        all_ids = np.concatenate([ids[col_idx], self.ids[changed].ravel()])
        order = np.lexsort((all_ids, -all_scores, query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], changed)[:, None] + np.arange(self._k)
        ]
        self.scores[changed], self.ids[changed] = all_scores[top_k], all_ids[top_k]
