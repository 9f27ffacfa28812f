"""Byte-pair encoding (BPE) as a dynamic program over prefixes, linear in the length of a piece.

Token ids are assigned in creation order: the 256 bytes, then one per merge. Removing the last token
of an encoding leaves the encoding of a shorter prefix, so it is enough to store the last token of
each prefix. That token starts as the prefix's last byte and is extended by merging to the left. As
merges are applied, its left neighbour moves up the chain of right children of the preceding
prefix's last token. It merges with the earliest of these candidates whose merge ranks before the
merge that creates the candidate's parent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tasteloom.functions.arrow import lengths_to_offsets
from tasteloom.llm.ragged import RaggedArray

N_BYTES = 256

# Minimum number of active pieces for vectorization to be worth its overhead.
FEWEST_IN_STEP = 48


@dataclass(frozen=True)
class MergeTable:
    """BPE lookup tables: each token's byte length and right child, and the merge pairs by rank."""

    sizes: np.ndarray
    rights: np.ndarray
    pairs: pd.Index

    @classmethod
    def of(cls, pairs: list[tuple[int, int]]) -> MergeTable:
        """Build the tables from the (left, right) token ids of each merge."""
        sizes = [1] * N_BYTES
        for left, right in pairs:
            sizes.append(sizes[left] + sizes[right])
        lefts, rights = np.array(pairs, np.int64).reshape(-1, 2).T
        all_rights = np.concatenate([np.arange(N_BYTES), rights])
        return cls(np.array(sizes), all_rights, pd.Index(lefts * len(sizes) + rights))

    def prefixes(self, pieces: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token and the token count for every prefix of each piece."""
        last_tokens = pieces.values.astype(np.int64)
        counts = np.ones(len(pieces.values), np.int32)
        multibyte = np.flatnonzero(pieces.lengths > 1)
        starts = pieces.offsets[multibyte]
        stops = pieces.offsets[multibyte + 1]
        prefix_ids, depth = last_tokens[starts], 1
        while len(starts) >= FEWEST_IN_STEP:
            # Deduplicate prefixes so that each is computed only once.
            ends = starts + depth
            prefix_ids, unique_prefixes = pd.factorize(
                prefix_ids * N_BYTES + last_tokens[ends]
            )
            unique_ends = np.empty(len(unique_prefixes), np.int64)
            unique_ends[prefix_ids] = ends
            tokens = self._grow(last_tokens, unique_ends, depth + 1)
            sizes = self.sizes[tokens]
            prev_counts = np.where(sizes <= depth, counts[unique_ends - sizes], 0)
            last_tokens[ends], counts[ends] = (
                tokens[prefix_ids],
                prev_counts[prefix_ids] + 1,
            )
            active = np.flatnonzero(ends + 1 < stops)
            starts = starts[active]
            stops = stops[active]
            prefix_ids = prefix_ids[active]
            depth += 1
        if len(starts):
            self._finish_singly(last_tokens, counts, starts, stops, depth)
        return last_tokens, counts

    def _grow(
        self, last_tokens: np.ndarray, ends: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the last token of each ``length``-byte prefix ending at an index in ``ends``."""
        tokens = last_tokens[ends]
        active = np.arange(len(ends))
        while len(active):
            right = tokens[active]
            merged = self._first_merge(
                last_tokens[ends[active] - self.sizes[right]], right
            )
            tokens[active] = merged
            active = active[(merged != right) & (self.sizes[merged] < length)]
        return tokens

    def _first_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ``right`` with the earliest eligible suffix token of ``left``, if there is one."""
        merged, rows = right.copy(), np.arange(len(right))
        parent = np.full(len(right), len(self.sizes))
        while len(rows):
            candidate = self.pairs.get_indexer(left * len(self.sizes) + right) + N_BYTES
            eligible = np.flatnonzero((candidate >= N_BYTES) & (candidate < parent))
            merged[rows[eligible]] = candidate[eligible]
            active = np.flatnonzero((left > right) & (left >= N_BYTES))
            rows = rows[active]
            right = right[active]
            parent = left[active]
            left = self.rights[parent]
        return merged

    def _finish_singly(
        self,
        last_tokens: np.ndarray,
        counts: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        depth: int,
    ) -> None:
        """Finish the recurrence with a scalar loop for the few remaining long pieces."""
        sizes = self.sizes.tolist()
        rights = self.rights.tolist()
        n_tokens = len(self.sizes)
        merges = dict(zip(self.pairs.tolist(), range(N_BYTES, n_tokens)))
        for start, stop in zip(starts, stops):
            tokens = last_tokens[start:stop].tolist()
            totals = [0, *counts[start : start + depth].tolist()]
            for end in range(depth, stop - start):
                right, merged = None, tokens[end]
                while merged != right and sizes[merged] <= end:
                    left = tokens[end - sizes[merged]]
                    right = merged
                    parent = n_tokens
                    while parent > right and parent >= N_BYTES:
                        if (
                            candidate := merges.get(left * n_tokens + right, n_tokens)
                        ) < parent:
                            merged = candidate
                        left, parent = rights[left], left
                tokens[end] = merged
                totals.append(totals[end + 1 - sizes[merged]] + 1)
            last_tokens[start:stop], counts[start:stop] = tokens, totals[1:]

    def encode(self, pieces: RaggedArray) -> RaggedArray:
        """Return the token ids of each piece by backtracking through the last-token table."""
        last_tokens, counts = self.prefixes(pieces)
        nonempty = np.flatnonzero(pieces.lengths)
        ends = pieces.offsets[nonempty + 1] - 1
        lengths = np.zeros(len(pieces), np.int64)
        lengths[nonempty] = counts[ends]
        offsets = lengths_to_offsets(lengths)
        tokens = np.empty(offsets[-1], np.int64)
        output_starts = offsets[nonempty]
        while len(ends):
            token, index = last_tokens[ends], counts[ends] - 1
            tokens[output_starts + index] = token
            ends = (ends - self.sizes[token])[index > 0]
            output_starts = output_starts[index > 0]
        return RaggedArray(tokens, offsets)
