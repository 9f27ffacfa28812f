"""Test exact and approximate top-k search against a brute-force reference."""

from __future__ import annotations

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tasteloom.functions.arrow import from_matrix
from tasteloom.operators import search
from tasteloom.operators.search import (
    EUCLIDEAN,
    INNER_PRODUCT,
    TileSizes,
    explode_matches,
    top_k,
)
from tasteloom.plans import scoring
from tests.properties import check_approximate_lists
from tests.support import assert_rows, data_folder, make_df, load

parametrize_metrics = pytest.mark.parametrize(
    "metric", [INNER_PRODUCT, EUCLIDEAN], ids=["dot", "dist"]
)


def brute_force_top_k(queries, items, k, metric, excluded_pairs=()):
    """Return the exact top-k as (query, pos, item, cost) tuples, using row indices as ids."""
    rows = []
    for query_id, query in enumerate(queries):
        if metric is INNER_PRODUCT:
            costs = -np.cumsum(items * query, axis=1)[:, -1]
        else:
            costs = np.sqrt(np.cumsum((items - query) ** 2, axis=1)[:, -1])
        order = np.argsort(costs, kind="stable").tolist()
        ranked = [item for item in order if (query_id, item) not in excluded_pairs]
        rows += [
            (query_id, pos, item, costs[item])
            for pos, item in enumerate(ranked[:k], start=1)
        ]
    return rows


def create_vector_dataframes(spark, queries, items):
    return (
        make_df(
            spark, enumerate(vectors.tolist()), f"{id_col} bigint, vector array<double>"
        )
        for id_col, vectors in (("query_id", queries), ("item_id", items))
    )


VECTOR_ELEMENTS = st.sampled_from([0.0, 1.0, -1.0, 0.1, 0.1 + 1e-12, 1e6]) | st.floats(
    -4, 4, width=32
)


@parametrize_metrics
@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    queries=arrays(
        float, st.tuples(st.integers(1, 5), st.just(3)), elements=VECTOR_ELEMENTS
    ),
    items=arrays(
        float, st.tuples(st.integers(1, 40), st.just(3)), elements=VECTOR_ELEMENTS
    ),
    hidden=st.sets(st.tuples(st.integers(0, 4), st.integers(0, 45)), max_size=60),
    k=st.integers(1, 8),
)
def test_tile_search_is_exact_despite_estimates_and_early_stopping(
    metric, queries, items, hidden, k
):
    masks = [
        [item for query, item in hidden if query == row] for row in range(len(queries))
    ]
    query_table = pa.table(
        {
            "block": [0] * len(queries),
            "query_id": range(len(queries)),
            "vector": queries.tolist(),
            "hidden": pa.array(masks, pa.list_(pa.int64())),
        }
    )
    item_table = pa.table({"item_id": range(len(items)), "vector": items.tolist()})
    with mock.patch.object(search, "ITEMS_PER_STRIP", 6):
        result = search._search_tile(query_table, item_table, metric, k)
    actual = [
        (row["query_id"], pos, match["item_id"], match["cost"])
        for row in result.to_pylist()
        for pos, match in enumerate(row["matches"], start=1)
    ]
    assert actual == brute_force_top_k(queries, items, k, metric, hidden)


def make_random_tile(n_queries, n_items):
    """Build random query and item tables for one tile, where every query probes all eight cells."""
    rng = np.random.default_rng(3)
    queries = {
        "block": np.zeros(n_queries, int),
        "query_id": np.arange(n_queries),
        "vector": from_matrix(rng.normal(size=(n_queries, 20))),
        "hidden": from_matrix(np.empty((n_queries, 0), int)),
        "cells": from_matrix(np.tile(np.arange(8), (n_queries, 1))),
    }
    ids = np.arange(n_items)
    vectors = from_matrix(rng.normal(size=(n_items, 20)))
    return pa.table(queries), pa.table(
        {"item_id": ids, "vector": vectors, "cell": ids % 8}
    )


def measure_peak_memory(work, *args):
    tracemalloc.start()
    try:
        work(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@parametrize_metrics
def test_tile_search_peak_memory_is_bounded(metric):
    queries, items = make_random_tile(10, 100_000)
    assert (
        measure_peak_memory(search._search_tile, queries, items, metric, 5)
        < 2.2 * items["vector"].nbytes
    )


@parametrize_metrics
def test_top_k_merges_results_across_many_item_blocks(spark, monkeypatch, metric):
    monkeypatch.setattr(search, "MERGE_FAN_IN", 3)
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(30, 7))
    items = rng.normal(size=(300, 7))
    items[::3] = items[0]
    queries[1] = 0
    excluded_pairs = {(0, item) for item in range(300)} | {
        (2, item) for item in range(4, 300)
    }
    excluded_pairs |= {
        tuple(pair) for pair in rng.integers([35, 320], size=(900, 2)).tolist()
    }
    masks = make_df(
        spark,
        [*excluded_pairs, *excluded_pairs, (3, None)],
        "query_id bigint, item_id bigint",
    )
    sizes = TileSizes(min_queries=5, max_queries=10, max_items=40)
    result = top_k(
        *create_vector_dataframes(spark, queries, items), 20, metric, masks, sizes
    )
    assert_rows(
        explode_matches(result),
        brute_force_top_k(queries, items, 20, metric, excluded_pairs),
    )


@parametrize_metrics
def test_top_k_prunes_blocks_that_cannot_improve_results(spark, metric):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(10, 5)) * 4.0 ** np.arange(10)[:, None]
    queries, items = (
        centroids[np.arange(n) % 10] + rng.normal(0, 0.1, (n, 5)) for n in (40, 600)
    )
    items[1::4] *= -1
    vector_dfs = create_vector_dataframes(spark, queries, items)
    with mock.patch.object(search, "search_blocks", wraps=search.search_blocks) as spy:
        result = top_k(*vector_dfs, 5, metric, sizes=TileSizes(max_items=60))
    assert_rows(explode_matches(result), brute_force_top_k(queries, items, 5, metric))
    first_pass_counts, second_pass_counts = (
        call.args[2] for call in spy.call_args_list
    )
    assert (
        first_pass_counts.sum() == 40
        and second_pass_counts.sum() < 40 * len(second_pass_counts) / 4
    )


@parametrize_metrics
def test_later_blocks_return_only_candidates_that_can_enter_top_k(spark, metric):
    rng = np.random.default_rng(4)
    queries = rng.normal(size=(20, 12))
    items = rng.normal(size=(400, 12))
    vector_dfs = create_vector_dataframes(spark, queries, items)
    with mock.patch.object(search, "merge_lists", wraps=search.merge_lists) as spy:
        result = top_k(*vector_dfs, 10, metric, sizes=TileSizes(max_items=50))
    assert_rows(explode_matches(result), brute_force_top_k(queries, items, 10, metric))
    assert spy.call_args.args[0].selectExpr("avg(size(matches))").first()[0] < 8


def test_approx_recommend_reports_scored_fraction(spark, tmp_path):
    data = data_folder("sf0.1")
    check_approximate_lists(
        scoring.approx_recommend(spark, data, str(tmp_path)).toPandas(), data
    )
    assert 0 < load(tmp_path, "search_report").scored_share.item() < 0.5


def test_approx_recommend_returns_all_items_when_k_exceeds_catalog_size(spark, awkward):
    result = scoring.approx_recommend(spark, awkward, k=500).toPandas()
    check_approximate_lists(result, awkward, k=500)


def test_tile_search_loads_all_items_and_batches_queries(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng = np.random.default_rng(6)
    queries = rng.normal(size=(2000, 3))
    items = rng.normal(size=(70, 3))
    original_search_blocks = search.search_blocks

    def checked_search_blocks(probes, blocks, query_counts, search_tile, sizes):
        def search_batch(query_batch, tile_items):
            assert len(query_batch) <= 16 and len(tile_items) == 70
            return search_tile(query_batch, tile_items)

        return original_search_blocks(probes, blocks, query_counts, search_batch, sizes)

    monkeypatch.setattr(search, "search_blocks", checked_search_blocks)
    vector_dfs = create_vector_dataframes(spark, queries, items)
    result = top_k(*vector_dfs, 2, INNER_PRODUCT, sizes=TileSizes(max_queries=50))
    assert_rows(
        explode_matches(result), brute_force_top_k(queries, items, 2, INNER_PRODUCT)
    )


def test_long_histories_are_masked_in_batches():
    queries, items = make_random_tile(128, 20_000)
    excluded_items = from_matrix(np.tile(np.arange(3, 20_000), (128, 1)))
    queries = queries.drop_columns("hidden").append_column("hidden", excluded_items)
    assert (
        measure_peak_memory(search._search_tile, queries, items, INNER_PRODUCT, 5)
        < excluded_items.nbytes
    )
    match_lists = search._search_tile(queries, items, INNER_PRODUCT, 5)[
        "matches"
    ].to_pylist()
    assert [
        sorted(match["item_id"] for match in matches) for matches in match_lists
    ] == [[0, 1, 2]] * 128
