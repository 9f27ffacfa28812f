"""Vectorized helpers for task functions: Arrow/NumPy conversion, lookups and grouped sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_numpy(column: ArrowColumn) -> np.ndarray:
    """Convert a flat Arrow column to a one-dimensional NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def flatten_list_values(column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return to_numpy(pc.list_flatten(column))


def list_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return to_numpy(pc.list_value_length(column).fill_null(0)).astype(np.int64)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_list_values(column).reshape(len(column), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def iter_batch_ranges(
    lengths: np.ndarray, limit: int, max_rows: int | None = None
) -> Iterator[range]:
    """Yield row ranges whose ``lengths`` sum to at most ``limit``.

    A row that exceeds the limit gets its own range.
    """
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        n_rows = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1 - start
        )
        stop = start + max(1, min(n_rows, max_rows or n_rows))
        yield range(start, stop)
        start = stop


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_fixed_lists(matrix: np.ndarray) -> pa.FixedSizeListArray:
    """Convert ``matrix`` to an Arrow fixed-size list array.

    Unlike :func:`from_matrix`, this lets Arrow take whole rows instead of individual elements.
    """
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def search_sorted_ids(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``ids`` in the non-empty ``sorted_ids``, returning indices and a mask of matches."""
    indices = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    return indices, sorted_ids[indices] == ids


def sum_rows_by_group(
    groups: np.ndarray, rows: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the rows of a matrix by group index."""
    n_cols = rows.shape[1]
    flat_indices = (
        groups[:, None].astype(np.int64) * n_cols + np.arange(n_cols)
    ).ravel()
    return np.bincount(flat_indices, rows.ravel(), n_groups * n_cols).reshape(
        n_groups, n_cols
    )
