"""Word vectors from random indexing (Kanerva et al., 2000), and pooled document features.

Each word has a fixed sparse index vector with a few +1 and -1 entries, derived from its hash. Its
word vector is the sum of its neighbours' index vectors across the corpus, so words with similar
contexts get similar vectors. Runs of symbols count as words, and case is preserved. Words are
hashed into a fixed number of rows, which bounds the table size regardless of corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tasteloom.llm.corpus import Columns, map_batches, slice_batches, select_texts
from tasteloom.llm.ragged import RaggedArray
from tasteloom.llm.words import WORDS_AND_SYMBOLS, find_words
from tasteloom.operators.tiles import repartition_by_tile

N_ROWS = 2**15
DIMENSIONS = 64
NONZEROS = 4
N_SUMMARY_FEATURES = 4
ROWS_PER_TILE = 64


def fit_word_vectors(
    docs: DataFrame, n_rows: int = N_ROWS, dimensions: int = DIMENSIONS
) -> np.ndarray:
    """Sum context vectors over all texts and return a matrix of unit-norm or all-zero rows.

    Each task emits one table of integer partial sums, so the result is independent of partitioning.
    """
    n_tiles = -(-n_rows // ROWS_PER_TILE)
    schema = "tile int, sums binary"
    table = np.zeros((n_tiles, ROWS_PER_TILE, dimensions), np.float32)
    partial_sums = map_batches(
        select_texts(docs).select("text"), partial(_sum_contexts, table.shape), schema
    )
    for tile, sums in map_batches(
        repartition_by_tile(partial_sums, n_tiles), _merge_partial_sums, schema
    ).collect():
        table[tile] = np.frombuffer(sums, np.int64).reshape(ROWS_PER_TILE, dimensions)
    vectors = table.reshape(-1, dimensions)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_word_vectors(vectors: np.ndarray, texts: RaggedArray) -> np.ndarray:
    """Mean-pool each text's word vectors and append summary features.

    The summary features are the norm of the mean (near 1 if all words are similar), the log word
    count, the log ratio of words to distinct words, and the fraction of vectors that repeat one of
    the previous two. A text with no words produces all zeros.
    """
    words = _hash_words(texts)
    pooled = np.zeros((len(texts), vectors.shape[1] + N_SUMMARY_FEATURES), np.float32)
    for features, rows in zip(
        pooled, RaggedArray(_rows(words.values, len(vectors)), words.offsets)
    ):
        if n_words := len(rows):
            unique_rows, counts = np.unique(rows, return_counts=True)
            mean = features[:-N_SUMMARY_FEATURES] = (counts / n_words).astype(
                np.float32
            ) @ vectors[unique_rows]
            n_repeats = np.count_nonzero(
                (rows[2:] == rows[1:-1]) | (rows[2:] == rows[:-2])
            )
            log_counts = np.log([n_words, n_words / len(unique_rows)])
            features[-N_SUMMARY_FEATURES:] = (
                np.sqrt(mean @ mean),
                *log_counts,
                n_repeats / n_words,
            )
    return pooled


def _hash_words(texts: RaggedArray) -> RaggedArray:
    return find_words(texts, WORDS_AND_SYMBOLS, fold_case=False).hashes


def _rows(hashes: np.ndarray, n_rows: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_rows) >> 32).astype(np.int32)


def _sum_contexts(
    shape: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    n_tiles, dimensions = shape[0], shape[-1]
    sums = np.zeros(np.prod(shape), np.int64)
    for _, texts in slice_batches(batches):
        words = _hash_words(texts)
        bigram_starts = np.flatnonzero(np.diff(words.owners) == 0)
        bigrams = words.values[bigram_starts], words.values[bigram_starts + 1]
        # Left and right neighbours use different bytes of their hash for the index vector.
        for side, (targets, neighbours) in enumerate([bigrams, bigrams[::-1]]):
            row_offsets = (
                _rows(targets, n_tiles * ROWS_PER_TILE).astype(np.int64) * dimensions
            )
            hash_bytes = neighbours.view(np.uint8).reshape(-1, 8)[:, side * NONZEROS :]
            for i in range(NONZEROS):
                column_indices = hash_bytes[:, i].astype(np.int64) * dimensions >> 8
                np.add.at(sums, row_offsets + column_indices, (-1) ** i)
    tiles = sums.reshape(n_tiles, -1)
    nonzero_tiles = np.flatnonzero(tiles.any(axis=1))
    yield {
        "tile": nonzero_tiles,
        "sums": [tiles[tile].tobytes() for tile in nonzero_tiles],
    }


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(int)
    for batch in batches:
        partial_sums = RaggedArray.from_binary(batch["sums"], np.int64)
        for tile, sums in zip(batch["tile"].to_pylist(), partial_sums):
            totals[tile] = totals[tile] + sums
    yield {"tile": list(totals), "sums": [sums.tobytes() for sums in totals.values()]}
