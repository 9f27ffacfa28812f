"""Exact top-k search by integer inner product, for a given set of queries against all rows.

Queries and candidates are partitioned into blocks of bounded size. Each task indexes one block of
each in cover trees and emits only k rows per query, from which Spark selects the global top k.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteloom.functions.arrow import to_numpy
from tasteloom.llm.cover_tree import LEAF_SIZE, NO_SCORE, DualTreeSearch
from tasteloom.llm.ragged import RaggedArray
from tasteloom.operators.skew import top_per_group
from tasteloom.operators.tiles import (
    cogroup_tiles,
    hash_block,
    tile_count,
    repartition_by_tile,
)
from tasteloom.session import materialize

QUANTIZATION_SCALE = 64
MIN_BLOCK_ROWS = 2**12
BLOCK_ROWS = 2**15


def quantize(embeddings: DataFrame, scale: int = QUANTIZATION_SCALE) -> DataFrame:
    """Quantize each ``embedding`` value x to floor(scale * x); return ``vec_id`` and ``vector``.

    Drops rows with a null id or vector, or with a null or non-finite component. Also drops vectors
    with a scaled norm of 2 ** 31 or more, whose inner products could overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    )
    vector = F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return the top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs come from :func:`quantize`. Ties go to the smaller id, and a query never matches its
    own id. Queries are deduplicated by id, keeping the smallest vector; duplicate candidate rows
    are ranked separately. Shorter vectors are zero-padded.
    """
    spark = candidates.sparkSession
    queries = materialize(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    candidates = materialize(candidates.groupBy("vec_id", "vector").count())
    n_query_blocks = tile_count(spark, queries.count(), block_rows, block_rows)
    n_candidate_blocks = tile_count(
        spark, candidates.count(), MIN_BLOCK_ROWS, block_rows
    )
    n_tiles = n_query_blocks * n_candidate_blocks

    def replicate_to_tiles(
        df: DataFrame,
        n_blocks: int,
        block_stride: int,
        n_replicas: int,
        replica_stride: int,
    ) -> DataFrame:
        first_tile = hash_block(n_blocks, "vec_id", "vector") * block_stride
        tiles = F.sequence(
            first_tile,
            first_tile + (n_replicas - 1) * replica_stride,
            F.lit(replica_stride),
        )
        return repartition_by_tile(df.withColumn("tile", F.explode(tiles)), n_tiles)

    tile_matches = cogroup_tiles(
        replicate_to_tiles(
            queries, n_query_blocks, n_candidate_blocks, n_candidate_blocks, 1
        ),
        replicate_to_tiles(
            candidates, n_candidate_blocks, 1, n_query_blocks, n_candidate_blocks
        ),
        partial(_search_tile, k, leaf_size),
        "query_id long, vec_id long, score long",
    )
    top_k = top_per_group(tile_matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("pos").alias("rank"), "vec_id", "score")


def _to_padded_matrix(vectors: RaggedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    return matrix


def _search_tile(
    k: int, leaf_size: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
        )
    # A top-k result can contain at most k duplicates of a row.
    n_copies = np.minimum(to_numpy(candidates["count"]), k)
    candidates = candidates.take(np.repeat(np.arange(len(candidates)), n_copies))
    query_vectors, candidate_vectors = (
        RaggedArray.from_lists(side["vector"]) for side in (queries, candidates)
    )
    width = max(query_vectors.lengths.max(), candidate_vectors.lengths.max())
    query_ids = to_numpy(queries["vec_id"])
    search = DualTreeSearch(query_ids, _to_padded_matrix(query_vectors, width), k)
    search.run(
        to_numpy(candidates["vec_id"]),
        _to_padded_matrix(candidate_vectors, width),
        leaf_size,
    )
    has_score = search.scores != NO_SCORE
    match_query_ids = np.repeat(query_ids, has_score.sum(axis=1))
    return pa.table(
        {
            "query_id": match_query_ids,
            "vec_id": search.ids[has_score],
            "score": search.scores[has_score],
        }
    )
