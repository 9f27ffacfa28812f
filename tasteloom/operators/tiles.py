"""Tiles: bounded-size groups of rows that Spark shuffles together and NumPy processes one by one.

Matrix operations are far faster on a block than row by row. Operators assign each row an integer
``tile`` and derive the number of tiles from the data size, so a tile always fits in one task.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasteloom.functions.arrow import (
    list_lengths,
    iter_batch_ranges,
    to_matrix,
    to_numpy,
)
from tasteloom.session import cached, shuffle_partition_count

TASKS_PER_CORE = 8
NOMINAL_CORES = 64
COPIES_PER_TASK = 64

# Iterative jobs shuffle rows as binary payloads, so Spark sorts and converts a single value for
# thousands of vectors.
PAYLOAD_SCHEMA = "tile int, parcel binary"
PAYLOAD_BYTES = 2**21
COPIES_PER_BATCH = 2**18


def tile_count(
    spark: SparkSession, total_size: int, min_size: int, max_size: int
) -> int:
    """Return a tile count that keeps tiles within ``max_size``.

    Smaller tiles, down to about ``min_size``, are used if cores would otherwise be idle.
    """
    parallel_tiles = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / min_size)
    )
    return max(1, parallel_tiles, math.ceil(total_size / max_size))


def model_tile_count(total_size: int, min_size: int, max_size: int) -> int:
    """Like :func:`tile_count`, but independent of cluster size, for when tiling affects results."""
    return max(
        1,
        min(NOMINAL_CORES, math.ceil(total_size / min_size)),
        math.ceil(total_size / max_size),
    )


def hash_block(n_blocks: int, *keys: str | Column) -> Column:
    """Hash keys evenly into blocks 0 to ``n_blocks - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_blocks)).cast("int")


def _task_count(df: DataFrame, n_tiles: int) -> int:
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    return min(n_tiles, max(shuffle_partition_count(spark), TASKS_PER_CORE * n_cores))


def repartition_by_tile(df: DataFrame, n_tiles: int) -> DataFrame:
    """Repartition by ``tile``, assigning tiles to partitions round-robin to balance tasks."""
    return df.repartitionById(_task_count(df, n_tiles), "tile")


def cached_tiles(df: DataFrame, n_tiles: int) -> AbstractContextManager[DataFrame]:
    """Partition, sort and cache rows by tile, so iterations shuffle only the data that changes."""
    return cached(repartition_by_tile(df, n_tiles).sortWithinPartitions("tile"))


def repartition_for_replication(df: DataFrame, key: str, n_copies: int) -> DataFrame:
    """Spread a small table over more partitions before its rows are copied ``n_copies`` times."""
    if n_copies <= COPIES_PER_TASK:
        return df
    return df.repartition(_task_count(df, n_copies), key)


def _freeze_gc() -> None:
    # Workers run GC after every task. Freezing imported objects halves the cost of a short task.
    if not gc.get_freeze_count():
        gc.freeze()


def _run_tile(
    work: Callable[..., pa.Table], schema: pa.Schema, *inputs: pa.Table
) -> pa.Table:
    _freeze_gc()
    return work(*inputs).cast(schema)


def map_tiles(
    df: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``work`` to each tile of a DataFrame partitioned by :func:`repartition_by_tile`."""
    output_schema = StructType.fromDDL(schema)
    process_tile = partial(_run_tile, work, to_arrow_schema(output_schema))
    return df.groupBy("tile").applyInArrow(
        lambda tile: process_tile(tile), output_schema
    )


def cogroup_tiles(
    left: DataFrame,
    right: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like :func:`map_tiles`, but for two DataFrames cogrouped by tile."""
    output_schema = StructType.fromDDL(schema)
    process_tile = partial(_run_tile, work, to_arrow_schema(output_schema))
    # Re-alias the right side's columns; Spark would prune them if both sides shared a source.
    cogrouped = left.groupBy("tile").cogroup(right.toDF(*right.columns).groupBy("tile"))
    return cogrouped.applyInArrow(
        lambda left_tile, right_tile: process_tile(left_tile, right_tile), output_schema
    )


def _release_unused_memory() -> None:
    # The Arrow and NumPy allocators retain freed memory, making it unavailable to each other and
    # to other workers.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _process_tile_batches(
    batches: Iterator[pa.RecordBatch], work: Callable[[pa.Table, pa.Table], pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Buffer each tile's ``held`` rows and apply ``work`` to each batch of its ``passing`` rows.

    The input must be sorted by tile, with each tile's ``held`` rows first.
    """
    current_tile, buffered = None, []
    for batch in batches:
        tile_ids = to_numpy(batch["tile"])
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(tile_ids, prepend=-1)), len(tile_ids)]
        ):
            if tile_ids[start] != current_tile:
                current_tile, buffered = tile_ids[start], []
                _release_unused_memory()
            stream_start = stop - batch["held"][start:stop].null_count
            if stream_start > start or not buffered:
                buffered.append(
                    pa.Table.from_struct_array(batch["held"][start:stream_start])
                )
            if stream_start < stop:
                streamed = pa.Table.from_struct_array(
                    batch["passing"][stream_start:stop]
                )
                yield from work(streamed, pa.concat_tables(buffered)).to_batches()
    buffered.clear()
    _release_unused_memory()


def stream_tiles(
    streamed: DataFrame,
    buffered: DataFrame,
    n_tiles: int,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``work`` with each batch of a tile's ``streamed`` rows and all of its ``buffered`` rows.

    A worker holds only one streamed batch and its result at a time, regardless of how many
    streamed rows the tile has.
    """
    output_schema = StructType.fromDDL(schema)
    process_tile = partial(_run_tile, work, to_arrow_schema(output_schema))
    combined = buffered.select(
        "tile", F.struct(*buffered.columns).alias("held")
    ).unionByName(
        streamed.select("tile", F.struct(*streamed.columns).alias("passing")),
        allowMissingColumns=True,
    )
    sorted_df = repartition_by_tile(combined, n_tiles).sortWithinPartitions(
        "tile", F.col("held").isNull()
    )
    return sorted_df.mapInArrow(
        partial(_process_tile_batches, work=process_tile), output_schema
    )


def _serialize_payload(table: pa.Table) -> pa.Array:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def pack_payloads(
    table: pa.Table,
    tile_ids: np.ndarray,
    row_indices: np.ndarray | None = None,
    **extra_columns: np.ndarray,
) -> pa.Table:
    """Serialize rows into binary payloads grouped by destination tile.

    ``tile_ids`` gives the destination of each row, or of each entry of ``row_indices`` if given.
    ``extra_columns`` are appended to the rows and have one value per entry of ``tile_ids``.
    """
    table = table.combine_chunks()
    order = np.argsort(tile_ids, kind="stable")
    max_rows = max(1, PAYLOAD_BYTES * len(table) // max(1, table.nbytes))
    tile_starts = np.flatnonzero(np.diff(tile_ids[order], prepend=-1))
    payload_tiles, payloads = [], []
    for start, stop in pairwise([*tile_starts, len(order)]):
        for chunk in np.split(
            order[start:stop], range(max_rows, stop - start, max_rows)
        ):
            payload_table = table.take(
                chunk if row_indices is None else row_indices[chunk]
            )
            for name, values in extra_columns.items():
                payload_table = payload_table.append_column(
                    name, pa.array(values[chunk])
                )
            payload_tiles.append(tile_ids[chunk[0]])
            payloads.append(_serialize_payload(payload_table))
    return pa.table(
        {
            "tile": pa.array(payload_tiles, pa.int32()),
            "parcel": pa.chunked_array(payloads, pa.binary()),
        }
    )


def iter_payload_tables(payloads: pa.Table) -> Iterator[pa.Table]:
    """Deserialize each payload into an Arrow table without copying."""
    return (
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in payloads["parcel"]
    )


def unpack_payloads(payloads: pa.Table) -> pa.Table:
    """Deserialize one or more payloads into a single Arrow table."""
    return pa.concat_tables(iter_payload_tables(payloads))


def pack_batches(
    df: DataFrame, pack_fn: Callable[[pa.Table], pa.Table], tiles_col: str | None = None
) -> DataFrame:
    """Convert each batch of ``df`` into payloads using ``pack_fn``.

    If given, ``tiles_col`` names the column listing each row's destination tiles. Batches are then
    split to limit the row copies packed at once, so worker memory does not grow with the number
    of tiles.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_gc()
        for batch in batches:
            n_copies = (
                list_lengths(batch[tiles_col]) if tiles_col else np.zeros(len(batch))
            )
            for chunk in iter_batch_ranges(n_copies, COPIES_PER_BATCH):
                yield from pack_fn(
                    pa.table(batch.slice(chunk.start, len(chunk)))
                ).to_batches()

    return df.mapInArrow(pack_partition, PAYLOAD_SCHEMA)


def gram_matrix(vectors: DataFrame, vector_col: str, n_dims: int) -> np.ndarray:
    """Sum the outer products of all vectors. Each task emits one small matrix of partial sums."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_dims, n_dims))
        for batch in batches:
            block = to_matrix(batch[vector_col]).astype(np.float64)
            total += block.T @ block
        yield pa.record_batch({"entry": np.arange(total.size), "part": total.ravel()})

    partial_sums = vectors.select(vector_col).mapInArrow(
        compute_partial_sums, "entry long, part double"
    )
    sums = (
        partial_sums.groupBy("entry")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("entry")
    )
    if sums.num_rows == 0:
        return np.zeros((n_dims, n_dims))
    return sums["total"].to_numpy().reshape(n_dims, n_dims)
