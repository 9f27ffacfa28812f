"""Compute the document frequency of every shingle in each document, using four-byte shingle keys.

Documents are hash-partitioned into blocks. Each block pre-aggregates its shingle counts and emits
one packed row of 32-bit keys per bucket. Each bucket sums the partial counts and returns only keys
that occur more than once. A shingle that appears in every document therefore costs one entry per
block, and no task has to collect the documents that contain it.

Two shingles can collide on bucket and key, which inflates both counts. Counts are never
underestimated and are consistent across blocks, so they are safe for ordering and pruning shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasteloom.functions.arrow import search_sorted_ids, to_numpy
from tasteloom.llm.corpus import (
    DOCUMENT_KEY,
    Columns,
    select_keyed_texts,
    slice_batches,
)
from tasteloom.llm.ragged import RaggedArray
from tasteloom.operators.tiles import (
    cogroup_tiles,
    hash_block,
    map_tiles,
    tile_count,
    repartition_by_tile,
)

Shingler = Callable[[RaggedArray], RaggedArray]
DocFrequencyLookup = Callable[[np.ndarray], np.ndarray]

MIN_BLOCK_BYTES = 2**19
BLOCK_BYTES = 2**23
ROW_BYTES = 64


def map_with_doc_frequencies(
    docs: DataFrame,
    shingle_sets: Shingler,
    work: Callable[[RaggedArray, DocFrequencyLookup], tuple[np.ndarray, Columns]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Call ``work`` with each batch of texts and a document frequency lookup for their shingles.

    ``shingle_sets`` returns the distinct shingle hashes of each text. ``work`` returns the source
    text index of each output row, and the columns in ``schema``; the result prepends the
    ``DOCUMENT_KEY`` to those columns. Rows with a null id are ignored, and duplicate rows are
    counted once.
    """
    texts = select_keyed_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    n_blocks = tile_count(docs.sparkSession, total_bytes, MIN_BLOCK_BYTES, block_bytes)
    deduplicated = texts.mapInArrow(
        lambda batches: map(_deduplicate_rows, batches), texts.schema
    )
    blocks = repartition_by_tile(
        deduplicated.withColumn("tile", hash_block(n_blocks, *DOCUMENT_KEY)), n_blocks
    )
    partial_counts = map_tiles(
        blocks,
        partial(_count_block, shingle_sets, n_blocks),
        "tile int, block int, keys binary, counts binary",
    )
    total_counts = map_tiles(
        repartition_by_tile(partial_counts, n_blocks),
        _count_bucket,
        "tile int, bucket int, keys binary, totals binary",
    )
    schema = f"doc_id long, text_key long, {schema}"
    process_block = partial(
        _process_block, work, n_blocks, to_arrow_schema(StructType.fromDDL(schema))
    )
    return cogroup_tiles(
        blocks, repartition_by_tile(total_counts, n_blocks), process_block, schema
    )


def _deduplicate_rows(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
    """Deduplicate rows by document key. Also applied before the shuffle to avoid skewed blocks."""
    keys = np.stack([to_numpy(rows[name]) for name in DOCUMENT_KEY], axis=1)
    first_indices = np.unique(keys, axis=0, return_index=True)[1]
    return rows if len(first_indices) == len(rows) else rows.take(first_indices)


def _to_bucketed_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack the bucket id into the upper 32 bits and the key within the bucket into the lower 32."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32 << 32) | (
        hashes & np.uint64(2**32 - 1)
    )


def _count_block(shingle_sets: Shingler, n_buckets: int, block: pa.Table) -> pa.Table:
    batches = slice_batches(_deduplicate_rows(block).to_batches())
    batch_keys = [
        _to_bucketed_keys(shingle_sets(texts).values, n_buckets) for _, texts in batches
    ]
    bucketed_keys, counts = np.unique(np.concatenate(batch_keys), return_counts=True)
    bounds = np.searchsorted(
        bucketed_keys, np.arange(n_buckets + 1, dtype=np.uint64) << 32
    )
    buckets = np.flatnonzero(np.diff(bounds))
    offsets = np.append(bounds[buckets], len(bucketed_keys))
    return pa.table(
        {
            "tile": buckets,
            "block": np.full(len(buckets), block["tile"][0].as_py()),
            "keys": RaggedArray(bucketed_keys.astype(np.uint32), offsets).to_binary(),
            "counts": RaggedArray(counts.astype(np.uint32), offsets).to_binary(),
        }
    )


def _count_bucket(bucket: pa.Table) -> pa.Table:
    keys, counts = (
        RaggedArray.from_binary(bucket[name], np.uint32) for name in ("keys", "counts")
    )
    _, key_indices = np.unique(keys.values, return_inverse=True)
    totals = np.bincount(key_indices, counts.values).astype(np.int64)[key_indices]
    shared_keys = keys.where(totals > 1)
    columns = {
        "tile": bucket["block"],
        "bucket": bucket["tile"],
        "keys": shared_keys.to_binary(),
        "totals": RaggedArray(totals[totals > 1], shared_keys.offsets).to_binary(),
    }
    return pa.table(columns).filter(shared_keys.lengths > 0)


def _process_block(
    work: Callable,
    n_buckets: int,
    schema: pa.Schema,
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    answers = answers.sort_by("bucket")
    keys = RaggedArray.from_binary(answers["keys"], np.uint32)
    shared_keys = (
        to_numpy(answers["bucket"]).astype(np.uint64)[keys.owners] << 32 | keys.values
    )
    totals = RaggedArray.from_binary(answers["totals"], np.int64).values

    def lookup_doc_frequencies(hashes: np.ndarray) -> np.ndarray:
        if not len(shared_keys):
            return np.ones(len(hashes), np.int64)
        positions, is_shared = search_sorted_ids(
            shared_keys, _to_bucketed_keys(hashes, n_buckets)
        )
        return np.where(is_shared, totals[positions], 1)

    def generate_batches() -> Iterator[pa.RecordBatch]:
        for batch, texts in slice_batches(_deduplicate_rows(block).to_batches()):
            text_indices, columns = work(texts, lookup_doc_frequencies)
            keyed_columns = {
                name: batch[name].take(text_indices) for name in DOCUMENT_KEY
            } | columns
            yield pa.RecordBatch.from_pydict(keyed_columns, schema)

    return pa.Table.from_batches(generate_batches(), schema)
