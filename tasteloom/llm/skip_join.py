"""Set similarity join within a single tile, with set-relation skipping (Wang et al., 2017).

Each set is represented by its size and its tokens in global order. Tokens unique to one set sort
first and are omitted, so token positions are computed backwards from the set size.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from tasteloom.functions.arrow import lengths_to_offsets
from tasteloom.llm.ragged import RaggedArray, concat_ranges


def _ceil_multiply(values: np.ndarray | int, factor: Fraction) -> np.ndarray | int:
    return -(-values * factor.numerator // factor.denominator)


def min_required_overlap(
    size: int, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
    return _ceil_multiply(size + sizes, threshold / (1 + threshold))


def compute_prefix_lengths(
    n_tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return prefix lengths, in stored tokens, such that any similar set shares a prefix token."""
    return np.maximum(n_tokens - _ceil_multiply(sizes, threshold) + 1, 0) * (sizes > 0)


def build_inverted_index(rows: RaggedArray, n_values: int) -> RaggedArray:
    """Map each value to the indices of the rows that contain it."""
    postings = rows.owners[np.argsort(rows.values, kind="stable")]
    return RaggedArray(
        postings, lengths_to_offsets(np.bincount(rows.values, minlength=n_values))
    )


class SkipIndex:
    """Inverted index of prefix tokens, with postings blocked by set size and sorted by position.

    All sets in a block require the same overlap with a probe set. Once an entry's position is too
    late in its set to reach that overlap, the rest of the block cannot either and is skipped.
    """

    def __init__(
        self,
        tokens: RaggedArray,
        sizes: np.ndarray,
        indexed_rows: np.ndarray,
        threshold: Fraction,
    ) -> None:
        self._tokens = tokens
        self._sizes = sizes
        self._threshold = threshold
        self._prefixes = compute_prefix_lengths(tokens.lengths, sizes, threshold)
        self._radix = int(sizes.max()) + 1
        entries = concat_ranges(
            tokens.offsets[indexed_rows], self._prefixes[indexed_rows]
        )
        set_ids = np.repeat(indexed_rows, self._prefixes[indexed_rows])
        positions = sizes[set_ids] - (tokens.offsets[set_ids + 1] - entries)
        block_keys = tokens.values[entries] * self._radix + sizes[set_ids]
        self._blocks, block_ids = np.unique(block_keys, return_inverse=True)
        sort_keys = block_ids * self._radix + positions
        order = np.argsort(sort_keys)
        self._places = sort_keys[order]
        self._sets = set_ids[order]

    def probe(self, row: int) -> np.ndarray:
        """Return indexed sets that pass the prefix, size and position filters, with duplicates."""
        size = int(self._sizes[row])
        tokens = self._tokens[row]
        radix = self._radix
        base_keys = tokens[: self._prefixes[row]] * radix
        max_size = min(size // self._threshold, radix - 1)
        first_blocks = np.searchsorted(
            self._blocks, base_keys + _ceil_multiply(size, self._threshold)
        )
        n_blocks = (
            np.searchsorted(self._blocks, base_keys + max_size, "right") - first_blocks
        )
        blocks = concat_ranges(first_blocks, n_blocks)
        set_sizes = self._blocks[blocks] % radix
        min_overlap = min_required_overlap(size, set_sizes, self._threshold)
        can_match = (
            np.repeat(len(tokens) - np.arange(len(base_keys)), n_blocks) >= min_overlap
        )
        blocks = blocks[can_match]
        max_positions = (set_sizes - min_overlap)[can_match]
        starts = np.searchsorted(self._places, blocks * radix)
        stops = np.searchsorted(self._places, blocks * radix + max_positions, "right")
        return self._sets[concat_ranges(starts, stops - starts)]


class IncrementalOverlaps:
    """Computes exact overlaps, reusing results from an earlier, highly similar set when possible.

    If R is the anchor A with some tokens added and some removed, its overlap with any S is that of
    A, plus the added tokens in S, minus the removed ones. Only those tokens' postings are read.
    """

    def __init__(self, tokens: RaggedArray, n_values: int) -> None:
        self._tokens = tokens
        self._holders = build_inverted_index(tokens, n_values)
        self._anchor = tokens.values[:0]
        self._in_anchor = np.zeros(n_values, bool)
        self._anchor_overlaps = np.full(len(tokens), -1)
        self.n_anchors = 0

    def between(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the number of tokens that set ``row`` shares with each of ``candidates``."""
        row_tokens = self._tokens[row]
        added = row_tokens[~self._in_anchor[row_tokens]]
        n_removed = len(self._anchor) - len(row_tokens) + len(added)
        if 2 * (len(added) + n_removed) > len(row_tokens):
            self._move_anchor(row_tokens)
            return self._with_anchor(candidates)
        removed = np.setdiff1d(self._anchor, row_tokens, assume_unique=True)
        return (
            self._with_anchor(candidates)
            + (self._hits(added) - self._hits(removed))[candidates]
        )

    def _move_anchor(self, tokens: np.ndarray) -> None:
        self._in_anchor[self._anchor] = False
        self._in_anchor[tokens] = True
        self._anchor = tokens
        self._anchor_overlaps.fill(-1)
        self.n_anchors += 1

    def _with_anchor(self, candidates: np.ndarray) -> np.ndarray:
        uncached = candidates[self._anchor_overlaps[candidates] < 0]
        if len(uncached):
            tokens = self._tokens.take(uncached)
            is_shared = self._in_anchor[tokens.values]
            self._anchor_overlaps[uncached] = np.add.reduceat(
                is_shared, tokens.offsets[:-1], dtype=int
            )
        return self._anchor_overlaps[candidates]

    def _hits(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._holders.take(tokens).values, minlength=len(self._tokens)
        )
