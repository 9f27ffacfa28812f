"""Cluster vectors into cells to limit a search or layout computation to nearby vectors.

Runs a few iterations of k-means. MLlib's implementation computes one distance at a time, so with
thousands of centroids it would take longer than the search the cells are meant to speed up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteloom.functions.arrow import (
    from_matrix,
    lengths_to_offsets,
    sum_rows_by_group,
    to_matrix,
    to_numpy,
)
from tasteloom.functions.hashing import DEFAULT_SEED
from tasteloom.functions.vectors import (
    array_literal,
    squared_distance,
    vector_from_expr,
)
from tasteloom.operators.skew import number_by_range
from tasteloom.session import materialize

KMEANS_ITERATIONS = 4
MATMUL_BATCH_SIZE = 256


class CellPartitioning(NamedTuple):
    """Items labelled with a ``cell``, and the centroid and size of each cell."""

    items: DataFrame
    centres: np.ndarray
    sizes: np.ndarray


class BoundingBalls(NamedTuple):
    """Items labelled with a ``block``, and the bounding ball of each block's vectors."""

    items: DataFrame
    centres: np.ndarray
    radii: np.ndarray


def _assign_cells(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    # Append -||c||^2 / 2 to each centroid c so that one matrix product ranks them by distance.
    augmented_centres = np.vstack(
        [centres.T, -np.square(centres).sum(axis=1) / 2]
    ).astype(np.float32)
    for batch in batches:
        vectors = np.column_stack(
            [to_matrix(batch["vector"]), np.ones(len(batch))]
        ).astype("f4")
        chunks = np.split(
            vectors, range(MATMUL_BATCH_SIZE, len(vectors), MATMUL_BATCH_SIZE)
        )
        nearest_cells = [(chunk @ augmented_centres).argmax(axis=1) for chunk in chunks]
        yield batch.append_column(
            "cell", pa.array(np.concatenate(nearest_cells), pa.int32())
        )


def _sum_vectors_by_cell(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the count and sum of a partition's vectors, with one row per non-empty cell."""
    sizes = np.zeros(len(centres), np.int64)
    sums = np.zeros(centres.shape)
    for batch in _assign_cells(batches, centres):
        cell_ids = to_numpy(batch["cell"])
        sizes += np.bincount(cell_ids, minlength=len(centres))
        sums += sum_rows_by_group(cell_ids, to_matrix(batch["vector"]), len(centres))
    non_empty = np.flatnonzero(sizes)
    columns = {
        "cell": non_empty,
        "size": sizes[non_empty],
        "total": from_matrix(sums[non_empty]),
    }
    yield pa.record_batch(columns)


def partition_into_cells(
    items: DataFrame, n_cells: int, seed: int = DEFAULT_SEED
) -> CellPartitioning:
    """Cluster a non-empty DataFrame of (item_id, vector) into at most ``n_cells`` cells."""
    initial_centres = (
        items.orderBy(F.xxhash64("item_id", F.lit(seed))).limit(n_cells).toArrow()
    )
    centres = np.unique(to_matrix(initial_centres["vector"]).astype(np.float64), axis=0)
    mean = vector_from_expr("sum(total[{dim}]) / sum(size)", centres.shape[1]).alias(
        "mean"
    )
    for _ in range(KMEANS_ITERATIONS):
        partial_sums = items.select("vector").mapInArrow(
            partial(_sum_vectors_by_cell, centres=centres),
            "cell bigint, size bigint, total array<double>",
        )
        centres = to_matrix(
            partial_sums.groupBy("cell").agg(mean).toArrow().sort_by("cell")["mean"]
        )

    schema = f"{items.schema.toDDL()}, cell int"
    labelled = materialize(
        items.mapInArrow(partial(_assign_cells, centres=centres), schema)
    )
    counts = labelled.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(centres), np.int64)
    sizes[to_numpy(counts["cell"])] = to_numpy(counts["count"])
    return CellPartitioning(labelled, centres, sizes)


def partition_into_regions(
    items: DataFrame, n_cells: int, max_items: int, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, int]:
    """Assign items to a ``region`` by cell, splitting cells larger than ``max_items`` by hash.

    Returns the labelled items and the number of regions.
    """
    cells = partition_into_cells(items, n_cells, seed)
    region_offsets = lengths_to_offsets(np.ceil(cells.sizes / max_items))
    offsets_col = array_literal(region_offsets).cast("array<int>")
    start = offsets_col[F.col("cell")]
    stop = offsets_col[F.col("cell") + 1]
    region = start + F.pmod(F.xxhash64("item_id"), stop - start).cast("int")
    return cells.items.withColumn("region", region).drop("cell"), int(
        region_offsets[-1]
    )


def _build_bounding_balls(items: DataFrame, centres: np.ndarray) -> BoundingBalls:
    squared_radius = F.max(
        squared_distance("vector", array_literal(centres)[F.col("block")])
    )
    radii = (
        items.groupBy("block")
        .agg(F.sqrt(squared_radius).alias("radius"))
        .toArrow()
        .sort_by("block")
    )
    return BoundingBalls(items, centres, to_numpy(radii["radius"]))


def balls_by_length(items: DataFrame, n_blocks: int, max_items: int) -> BoundingBalls:
    """Build nested bounding balls around the origin, with the largest L2 norms in block 0."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    sort_order = [F.desc("length"), "item_id"]
    ranked = number_by_range(
        items.withColumn("length", squared_norm), [], sort_order, "place"
    )
    blocks = ranked.selectExpr(
        "item_id", "vector", f"int((place - 1) div {max_items}) AS block"
    )
    return _build_bounding_balls(
        blocks, np.zeros((n_blocks, len(items.first()["vector"])))
    )


def balls_by_region(items: DataFrame, n_blocks: int, max_items: int) -> BoundingBalls:
    """Build roughly ``n_blocks`` or more bounding balls around k-means region centroids."""
    labelled, _ = partition_into_regions(items, n_blocks, max_items)
    mean = vector_from_expr("avg(vector[{dim}])", len(items.first()["vector"])).alias(
        "mean"
    )
    regions = labelled.groupBy("region").agg(mean).toArrow().sort_by("region")
    region_to_block = np.cumsum(np.bincount(to_numpy(regions["region"]))) - 1
    block = (
        array_literal(region_to_block)
        .cast("array<int>")[F.col("region")]
        .alias("block")
    )
    return _build_bounding_balls(
        labelled.select("item_id", "vector", block), to_matrix(regions["mean"])
    )
