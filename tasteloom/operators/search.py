"""Exact top-k search of item vectors for every query vector.

The catalog is partitioned into blocks, each with a bounding ball: by norm for inner products, and
by spatial region for distances. A query searches its most promising block first, and is then routed
only to blocks that could still improve its top k. Blocks are replicated in proportion to their
query counts. Scores are computed within a tile, one strip (batch of items) at a time, and only the
top k per query are emitted. Neither table is broadcast, so both may be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteloom.functions.arrow import (
    list_lengths,
    flatten_list_values,
    search_sorted_ids,
    lengths_to_offsets,
    iter_batch_ranges,
    to_lists,
    to_matrix,
    to_numpy,
)
from tasteloom.functions.vectors import array_literal
from tasteloom.operators.cells import BoundingBalls, balls_by_length, balls_by_region
from tasteloom.operators.skew import join_dimension
from tasteloom.operators.tiles import (
    repartition_for_replication,
    stream_tiles,
    tile_count,
)
from tasteloom.session import materialize_and_clean_shuffles, release_materialized

MATCHES_SCHEMA = (
    "block int, query_id bigint, matches array<struct<cost: double, item_id: bigint>>"
)

# Relative tolerance that widens block-level bounds to allow for floating-point rounding.
ROUNDING_TOLERANCE = 1e-9

QUERIES_PER_CHUNK = 128
EXCLUSIONS_PER_CHUNK = 2**17
ITEMS_PER_STRIP = 2048
MERGE_FAN_IN = 64

# Queries with a cost threshold return fewer matches, so more of them can share a block replica.
BOUNDED_QUERIES_PER_SLOT = 4


@dataclass(frozen=True)
class Metric:
    """A cost function between a query and an item, where lower is better.

    ``lift`` transforms both sides into vectors whose dot product ranks a query's items by cost, so
    one matrix product compares whole blocks. The exact cost is ``finish`` applied to the sum of
    ``term`` over the dimensions. ``bound`` returns a lower bound on the cost for each query and
    bounding ball. ``by_length`` partitions the catalog by norm, which suits metrics that favour
    vectors with large norms.
    """

    lift: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    term: Callable[[np.ndarray, np.ndarray], np.ndarray]
    finish: Callable[[np.ndarray], np.ndarray]
    by_length: bool
    bound: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _inner_product_lower_bound(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    return -queries @ centres.T - np.outer(
        np.linalg.norm(queries, axis=1), radii * (1 + ROUNDING_TOLERANCE)
    )


def _distance_lower_bound(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    distances = np.linalg.norm(queries[:, None] - centres, axis=2)
    return distances * (1 - ROUNDING_TOLERANCE) - radii * (1 + ROUNDING_TOLERANCE)


INNER_PRODUCT = Metric(
    lift=lambda queries, items: (-queries, items),
    term=np.multiply,
    finish=np.negative,
    by_length=True,
    bound=_inner_product_lower_bound,
)
EUCLIDEAN = Metric(
    lift=lambda queries, items: (
        np.column_stack([-2 * queries, np.ones(len(queries))]),
        np.column_stack([items, np.square(items).sum(axis=1)]),
    ),
    term=lambda query, item: np.square(query - item),
    finish=np.sqrt,
    by_length=False,
    bound=_distance_lower_bound,
)


@dataclass(frozen=True)
class TileSizes:
    """Limits on the number of queries and items per tile."""

    min_queries: int = 128
    max_queries: int = 20_000
    max_items: int = 250_000


def _iter_vector_batches(table: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and float64 vectors for each batch of a table."""
    for start in range(0, len(table), ITEMS_PER_STRIP):
        batch_slice = slice(start, start + ITEMS_PER_STRIP)
        yield batch_slice, to_matrix(table["vector"][batch_slice]).astype(np.float64)


class Tile:
    """The vectors of one tile, stored exactly and as float32 approximations with norm at most 1.

    ``item_order`` holds the indices of the rows of ``items`` to use. Vectors are converted into
    preallocated arrays one batch at a time to avoid an extra copy of the whole block.
    """

    def __init__(
        self, queries: pa.Table, items: pa.Table, item_order: np.ndarray, metric: Metric
    ) -> None:
        empty = to_matrix(items["vector"][:1])[:0]
        rank = empty.shape[1]
        lifted_rank = metric.lift(empty, empty)[1].shape[1]
        self.metric = metric
        self.item_ids = to_numpy(items["item_id"])[item_order]
        self.slack = 2 * (lifted_rank + 2) * float(np.finfo(np.float32).eps)

        self._queries = np.empty((len(queries), lifted_rank), np.float32)
        self._query_dims = np.empty((rank, len(queries)))
        for rows, vectors in _iter_vector_batches(queries):
            lifted = metric.lift(vectors, empty)[0]
            norms = np.linalg.norm(lifted, axis=1, keepdims=True)
            self._queries[rows] = lifted / np.where(norms, norms, 1)
            self._query_dims[:, rows] = vectors.T

        lifted_batches = (
            metric.lift(empty, vectors)[1] for _, vectors in _iter_vector_batches(items)
        )
        norms = np.concatenate(
            [np.linalg.norm(lifted, axis=1) for lifted in lifted_batches]
        )
        max_norm = norms.max() or 1.0
        self.item_norms = norms[item_order] / max_norm
        self._items = np.empty((len(item_order), lifted_rank), np.float32)
        self._item_dims = np.empty((rank, len(item_order)), empty.dtype)
        positions = np.full(len(items), -1)
        positions[item_order] = np.arange(len(item_order))
        for rows, vectors in _iter_vector_batches(items):
            is_selected = positions[rows] >= 0
            target_indices, vectors = positions[rows][is_selected], vectors[is_selected]
            self._items[target_indices] = metric.lift(empty, vectors)[1] / max_norm
            self._item_dims[:, target_indices] = vectors.T

    def estimates(self, queries: np.ndarray, items: slice) -> np.ndarray:
        """Return a matrix that ranks each query's items by cost, accurate to ``slack / 2``."""
        return self._queries[queries] @ self._items[items].T

    def costs(self, queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return exact pair costs. Dimensions are summed in order, so equal vectors tie exactly."""
        total = np.zeros(len(queries))
        for query_dim, item_dim in zip(self._query_dims, self._item_dims):
            total += self.metric.term(query_dim[queries], item_dim[items])
        return self.metric.finish(total)


class TopKAccumulator:
    """Track the running top-k items for each query in a chunk of a tile's queries.

    Estimates are used only for pruning, and only when the gap exceeds their error bound. The
    remaining candidates are ranked by exact cost.
    """

    def __init__(self, tile: Tile, queries: range, k: int) -> None:
        self.tile = tile
        self.first_query = queries.start
        self.k = k
        self.bounds = np.full(len(queries), np.inf, np.float32)
        self._keep(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
        )

    def offer(
        self, query_rows: np.ndarray, items: slice, hidden: tuple | None = None
    ) -> None:
        """Add candidates from ``items`` for ``query_rows``; ``hidden`` indexes pairs to exclude."""
        estimates = self.tile.estimates(self.first_query + query_rows, items)
        if hidden is not None:
            estimates[hidden] = np.inf
        unbounded = np.isinf(self.bounds[query_rows])
        if estimates.shape[1] >= self.k and unbounded.any():
            kth = np.partition(estimates[unbounded], self.k - 1, axis=1)[:, self.k - 1]
            self.bounds[query_rows[unbounded]] = kth + self.tile.slack
        flat_indices = np.flatnonzero(estimates < self.bounds[query_rows, None])
        row, column = np.divmod(flat_indices, estimates.shape[1])
        self._parts.append(
            (query_rows[row], items.start + column, estimates.ravel()[flat_indices])
        )
        self._n_candidates += len(flat_indices)
        if self._n_candidates > 3 * self.k * len(self.bounds):
            self._cut_by_estimate()
            if self._n_candidates > 2 * self.k * len(self.bounds):
                self.settle()

    def _keep(
        self, query_rows: np.ndarray, items: np.ndarray, estimates: np.ndarray
    ) -> None:
        self._parts = [(query_rows, items, estimates)]
        self._n_candidates = len(query_rows)

    def _cut_by_estimate(self) -> None:
        """Prune candidates whose estimate is at least ``slack`` above their query's k-th best."""
        query_rows, items, estimates = (
            np.concatenate(column) for column in zip(*self._parts)
        )
        counts = np.bincount(query_rows, minlength=len(self.bounds))
        full_rows = np.flatnonzero(counts >= self.k)
        # Estimates lie in [-1, 1], so a per-query offset lets one sort order by (query, estimate).
        kth = (
            np.sort(4.0 * query_rows + estimates)[
                lengths_to_offsets(counts)[full_rows] + self.k - 1
            ]
            - 4.0 * full_rows
        )
        self.bounds[full_rows] = kth + self.tile.slack
        within_bound = estimates < self.bounds[query_rows]
        self._keep(
            query_rows[within_bound], items[within_bound], estimates[within_bound]
        )

    def settle(self, max_costs: np.ndarray | None = None) -> pa.ListArray:
        """Reduce each query's candidates to its exact top k; return those within ``max_costs``."""
        self._cut_by_estimate()
        ((query_rows, items, estimates),) = self._parts
        costs = self.tile.costs(self.first_query + query_rows, items)
        ids = self.tile.item_ids[items]
        order = np.lexsort((ids, costs, query_rows))
        counts = np.bincount(query_rows, minlength=len(self.bounds))
        selected = order[
            np.arange(len(order)) - lengths_to_offsets(counts)[query_rows[order]]
            < self.k
        ]
        self._keep(query_rows[selected], items[selected], estimates[selected])
        if max_costs is not None:
            selected = selected[
                costs[selected] <= max_costs[self.first_query + query_rows[selected]]
            ]
        matches = pa.StructArray.from_arrays(
            [costs[selected], ids[selected]], ["cost", "item_id"]
        )
        return to_lists(
            matches, np.bincount(query_rows[selected], minlength=len(self.bounds))
        )


def query_chunks(n_queries: int, size: int = QUERIES_PER_CHUNK) -> Iterable[range]:
    """Split query indices into chunks whose scores for one item strip fit in the CPU cache."""
    return (
        range(start, min(start + size, n_queries))
        for start in range(0, n_queries, size)
    )


def with_matches(queries: pa.Table, matches: list[pa.ListArray]) -> pa.Table:
    """Build a tile's result table from its per-chunk matches; empty if there are no chunks."""
    match_type = pa.list_(pa.struct([("cost", pa.float64()), ("item_id", pa.int64())]))
    lists = pa.chunked_array(matches, match_type)
    return queries.select(["block", "query_id"])[: len(lists)].append_column(
        "matches", lists
    )


def _order_by_norm_desc(items: pa.Table, max_copies: int) -> np.ndarray:
    """Return item indices by descending norm, capping runs of equal vectors at ``max_copies``."""
    squared_norms = np.concatenate(
        [np.square(vectors).sum(axis=1) for _, vectors in _iter_vector_batches(items)]
    )
    order = np.lexsort((to_numpy(items["item_id"]), -squared_norms))
    positions = np.arange(len(order))
    is_run_start = positions == 0
    for dim in range(len(items["vector"][0])):
        values = to_numpy(pc.list_element(items["vector"], dim))[order]
        is_run_start[1:] |= values[1:] != values[:-1]
    duplicate_rank = positions - np.maximum.accumulate(positions * is_run_start)
    return order[duplicate_rank < max_copies]


def _search_tile(
    queries: pa.Table, items: pa.Table, metric: Metric, k: int
) -> pa.Table:
    """Scan items by descending norm, stopping a query once no remaining item can enter its top k.

    The optional ``bar`` column is a cost threshold: the query already has k matches at or below
    that cost from another block, so matches above it are dropped.
    """
    if not queries.num_rows or not items.num_rows:
        return with_matches(queries, [])
    n_excluded = list_lengths(queries["hidden"])
    item_order = _order_by_norm_desc(items, k + n_excluded.max())
    tile = Tile(queries, items, item_order, metric)
    lower_bounds = -np.maximum.accumulate(tile.item_norms[::-1])[::-1] - tile.slack
    id_order = np.argsort(tile.item_ids)
    sorted_ids = tile.item_ids[id_order]
    max_costs = (
        to_numpy(queries["bar"].fill_null(np.inf))
        if "bar" in queries.column_names
        else None
    )

    matches = []
    for chunk in iter_batch_ranges(n_excluded, EXCLUSIONS_PER_CHUNK, QUERIES_PER_CHUNK):
        exclusions = queries["hidden"].slice(chunk.start, len(chunk))
        positions, is_in_tile = search_sorted_ids(
            sorted_ids, flatten_list_values(exclusions)
        )
        excluded_rows = np.repeat(np.arange(len(chunk)), list_lengths(exclusions))[
            is_in_tile
        ]
        excluded_strips, excluded_columns = np.divmod(
            id_order[positions[is_in_tile]], ITEMS_PER_STRIP
        )

        accumulator = TopKAccumulator(tile, chunk, k)
        for strip, start in enumerate(range(0, len(sorted_ids), ITEMS_PER_STRIP)):
            is_active = accumulator.bounds > lower_bounds[start]
            active_rows = np.flatnonzero(is_active)
            if not len(active_rows):
                break
            mask = (excluded_strips == strip) & is_active[excluded_rows]
            excluded_pairs = (
                np.searchsorted(active_rows, excluded_rows[mask]),
                excluded_columns[mask],
            )
            accumulator.offer(
                active_rows, slice(start, start + ITEMS_PER_STRIP), excluded_pairs
            )
        matches.append(accumulator.settle(max_costs))
    return with_matches(queries, matches)


def count_rows_per_block(visits: DataFrame, n_blocks: int) -> np.ndarray:
    """Return an array of row counts indexed by ``block``."""
    counts = visits.groupBy("block").count().toArrow()
    rows_per_block = np.zeros(n_blocks, np.int64)
    rows_per_block[to_numpy(counts["block"])] = to_numpy(counts["count"])
    return rows_per_block


def search_blocks(
    visits: DataFrame,
    items: DataFrame,
    visitors: np.ndarray,
    search_tile: Callable[[pa.Table, pa.Table], pa.Table],
    sizes: TileSizes,
) -> DataFrame:
    """Co-locate queries and items by ``block``, and return the matches for each query-block pair.

    ``visits`` has one row per pair, and ``visitors`` holds the query count per block. Tiles are
    allocated in proportion to that count, so a block with no queries is never shuffled. A tile's
    queries are passed to ``search_tile`` one batch at a time.
    """
    total_queries = max(1, int(visitors.sum()))
    target_tiles = tile_count(
        visits.sparkSession, total_queries, sizes.min_queries, sizes.max_queries
    )
    tile_offsets = lengths_to_offsets(-(-visitors * target_tiles // total_queries))
    offsets_col = array_literal(tile_offsets).cast("array<int>")
    n_tiles = max(1, int(tile_offsets[-1]))
    start = offsets_col[F.col("block")]
    stop = offsets_col[F.col("block") + 1]
    query_tile = start + F.pmod(F.xxhash64("query_id"), stop - start).cast("int")
    active_items = repartition_for_replication(
        items.filter(stop > start), "item_id", int(np.diff(tile_offsets).max())
    )
    return stream_tiles(
        visits.withColumn("tile", query_tile),
        active_items.withColumn("tile", F.explode(F.sequence(start, stop - 1))),
        n_tiles,
        search_tile,
        MATCHES_SCHEMA,
    )


def merge_lists(lists: DataFrame, n_blocks: int, k: int) -> DataFrame:
    """Merge each query's per-block top-k lists, using tree aggregation to bound group sizes."""
    top_matches = F.slice(
        F.sort_array(F.flatten(F.collect_list("matches"))), 1, k
    ).alias("matches")
    while n_blocks > 1:
        n_blocks = math.ceil(n_blocks / MERGE_FAN_IN)
        parent_block = F.floor(F.col("block") / MERGE_FAN_IN).alias("block")
        lists = lists.groupBy("query_id", parent_block).agg(top_matches)
    return lists.select("query_id", "matches")


def _route_queries(
    queries: DataFrame,
    balls: BoundingBalls,
    metric: Metric,
    max_cost: Column | None = None,
) -> DataFrame:
    """Assign each query to its most promising ``block``.

    If ``max_cost`` is given, assign it instead to every other block whose lower bound does not
    exceed that cost.
    """
    centres = balls.centres
    radii = balls.radii
    is_first_pass = max_cost is None

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in query_chunks(batch.num_rows):
                query_batch = batch.slice(chunk.start, len(chunk))
                vectors = to_matrix(query_batch["vector"]).astype(np.float64)
                best_blocks = metric.bound(vectors, centres, 0).argmin(axis=1)
                is_selected = np.arange(len(radii)) == best_blocks[:, None]
                if not is_first_pass:
                    max_costs = to_numpy(query_batch["bar"].fill_null(np.inf))[:, None]
                    is_selected = ~is_selected & (
                        metric.bound(vectors, centres, radii) <= max_costs
                    )
                query_rows, blocks = np.nonzero(is_selected)
                yield query_batch.take(query_rows).append_column(
                    "block", pa.array(blocks, pa.int32())
                )

    bounded_queries = queries.select(
        "query_id", "vector", F.lit(max_cost).cast("double").alias("bar")
    )
    return materialize_and_clean_shuffles(
        bounded_queries.mapInArrow(
            assign_blocks, f"{bounded_queries.schema.toDDL()}, block int"
        )
    )


def top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: Metric,
    hidden: DataFrame | None = None,
    sizes: TileSizes = TileSizes(),
) -> DataFrame:
    """Return each query's ``k`` lowest-cost items as ``matches``, breaking ties by lowest item id.

    ``queries`` has query_id and vector, ``items`` has item_id and vector. The (query_id, item_id)
    pairs in ``hidden`` are excluded before ranking, so a query gets fewer than k matches only if
    too few eligible items exist. A tile receives only the exclusions for its own block.
    """

    def search(
        visits: DataFrame,
        block_items: DataFrame,
        visitors: np.ndarray,
        sizes: TileSizes = sizes,
    ) -> DataFrame:
        if hidden is None:
            visits = visits.withColumn("hidden", F.array().cast("array<bigint>"))
        else:
            excluded_pairs = join_dimension(
                hidden, block_items.select("item_id", "block"), "item_id"
            )
            exclusions = excluded_pairs.groupBy("query_id", "block").agg(
                F.collect_set("item_id").alias("hidden")
            )
            visits = visits.join(exclusions, ["query_id", "block"], "left")
        return search_blocks(
            visits,
            block_items,
            visitors,
            partial(_search_tile, metric=metric, k=k),
            sizes,
        )

    items = items.select("item_id", "vector")
    n_blocks = math.ceil(items.count() / sizes.max_items)
    if n_blocks <= 1:
        routed_queries, block_items = (
            df.withColumn("block", F.lit(0)) for df in (queries, items)
        )
        return search(routed_queries, block_items, np.array([queries.count()])).drop(
            "block"
        )

    partition_items = balls_by_length if metric.by_length else balls_by_region
    balls = partition_items(items, n_blocks, sizes.max_items)
    n_blocks = len(balls.radii)
    routed_queries = _route_queries(queries, balls, metric)
    first_pass = materialize_and_clean_shuffles(
        search(
            routed_queries, balls.items, count_rows_per_block(routed_queries, n_blocks)
        )
    )
    release_materialized(routed_queries)
    max_costs = first_pass.select(
        "query_id", F.get("matches", k - 1)["cost"].alias("bar")
    )
    routed_queries = _route_queries(
        queries.join(max_costs, "query_id"), balls, metric, F.col("bar")
    )
    second_pass_sizes = replace(
        sizes, max_queries=sizes.max_queries * BOUNDED_QUERIES_PER_SLOT
    )
    second_pass = search(
        routed_queries,
        balls.items,
        count_rows_per_block(routed_queries, n_blocks),
        second_pass_sizes,
    )
    return merge_lists(first_pass.union(second_pass), n_blocks, k)


def explode_matches(lists: DataFrame) -> DataFrame:
    """Return one row per match with query_id, 1-based ``pos``, item_id and cost."""
    exploded = lists.select("query_id", F.posexplode("matches").alias("place", "match"))
    return exploded.selectExpr(
        "query_id", "place + 1 AS pos", "match.item_id", "match.cost"
    )
