"""Tests for cover trees and exact top-k search against a brute-force reference."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tasteloom.llm.cover_tree import NO_SCORE, DualTreeSearch, build_tree
from tasteloom.llm.vector_search import quantize, top_inner_products
from tests.support import assert_rows, make_df

entries = st.integers(-3, 3) | st.sampled_from([2**29 + 1, -(2**29)])
matrices = arrays(np.int64, st.tuples(st.integers(1, 60), st.just(3)), elements=entries)


def brute_force_top_k(query_id, query, candidates, k):
    """Return the top k (ID, score) pairs by inner product, excluding the query's own ID."""
    scored = [
        (vec_id, sum(a * b for a, b in zip(query, v)))
        for vec_id, v in candidates
        if vec_id != query_id
    ]
    return sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:k]


@settings(deadline=None)
@given(matrices)
def test_tree_satisfies_nesting_covering_and_separation_invariants(vectors):
    queue = [build_tree(vectors, leaf_size=2)]
    for node in queue:
        assert (
            np.linalg.norm(vectors[node.points] - node.centre, axis=1).max()
            <= node.radius
        )
        if node.children:
            assert sorted(p for child in node.children for p in child.points) == sorted(
                node.points
            )
            assert (node.children[0].centre == node.centre).all()
            max_child_radius = max(child.radius for child in node.children)
            distances = (
                np.linalg.norm(a.centre - b.centre)
                for a, b in combinations(node.children, 2)
            )
            assert min(distances) >= max_child_radius
        queue += node.children


@settings(deadline=None)
@given(matrices, st.integers(1, 6))
def test_search_matches_brute_force_with_ties_and_large_scores(vectors, k):
    ids = np.arange(len(vectors))[::-1]
    search = DualTreeSearch(ids[::2], vectors[::2], k)
    search.run(ids, vectors, leaf_size=3)
    candidates = list(zip(ids.tolist(), vectors.tolist()))
    for query, neighbor_ids, scores in zip(candidates[::2], search.ids, search.scores):
        neighbors = [
            (vec_id, score)
            for vec_id, score in zip(neighbor_ids, scores)
            if score != NO_SCORE
        ]
        assert neighbors == brute_force_top_k(*query, candidates, k)


def test_most_pairs_of_clustered_vectors_are_pruned():
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 100, (30, 8))
    vectors = centres[rng.integers(30, size=3000)] + rng.normal(0, 3, (3000, 8))
    vectors = vectors.astype(np.int64)
    ids = np.arange(3000)
    search = DualTreeSearch(ids[:600], vectors[:600], 5)
    search.run(ids, vectors, leaf_size=32)
    assert search.n_scored < 0.3 * 600 * 3000


def test_blockwise_search_returns_exact_top_k_and_excludes_invalid_rows(spark):
    vectors = np.random.default_rng(1).normal(0, 0.2, (300, 6)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [*enumerate(vectors.tolist()), (310, []), (320, [5.0]), (330, [0.0] * 6)]
    rows += [(340, [1.0] * 9)] * 30
    invalid_rows = [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (430, [-math.inf]),
        (None, [9.0]),
    ]
    embeddings_df = make_df(
        spark,
        [*rows, *invalid_rows, (440, [1e30])],
        "vec_id bigint, embedding array<float>",
    )
    quantized_df = quantize(
        embeddings_df.selectExpr("*", "1 AS vector", "2 AS score", "3 AS tile")
    )
    result_df = top_inner_products(
        quantized_df.filter("vec_id % 10 = 0"), quantized_df, 7, 25, leaf_size=4
    )

    candidates = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
    ]
    top_k = {
        vec_id: brute_force_top_k(vec_id, vector, candidates, 7)
        for vec_id, vector in candidates
        if vec_id % 10 == 0
    }
    assert_rows(
        result_df,
        [
            (vec_id, rank, *hit)
            for vec_id in top_k
            for rank, hit in enumerate(top_k[vec_id], 1)
        ],
    )
