"""Prune pairs of word sequences that cannot share a passage, vectorized over many seeds.

A passage's rarest seed lies in a span of seeds that are at least as frequent and whose gaps fit the
edit budget. Only those seeds are probed, so a boilerplate line alone produces no candidate pairs.
Candidates are then filtered by lower bounds on edit distance. Hash collisions only add candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tasteloom.functions.arrow import lengths_to_offsets, iter_batch_ranges
from tasteloom.llm.chaining import EDIT_COST
from tasteloom.llm.ragged import RaggedArray, concat_ranges
from tasteloom.llm.words import mix64, hash_shingles

# Above this many sources per occurrence of its seed, a target is cheaper to search with bitsets.
MAX_SCREENED_SOURCES = 128
# Seeds are grouped into frequency tiers whose boundaries are powers of this value.
RARITY_STEP = 4

_ENTRIES_PER_BATCH = 2**17
_PAIRS_PER_BATCH = 256
_HASH_TABLE_SIZE = 2**13


@dataclass(frozen=True)
class Excerpts:
    """The ``words`` around a seed's positions ``at`` to ``last``, sorted by cell and document id.

    Each target is compared with the sources in the same cell that have a smaller id.
    """

    cells: np.ndarray
    doc_ids: np.ndarray
    words: RaggedArray
    at: np.ndarray
    last: np.ndarray
    is_source: np.ndarray
    is_target: np.ndarray


def find_span_ends(
    row_ids: np.ndarray,
    positions: np.ndarray,
    width: int,
    min_edits: np.ndarray | int = 0,
) -> np.ndarray:
    """For each seed, return the index of the last seed in its row reachable within the edit budget.

    One edit breaks at most ``width`` seeds. ``min_edits`` is an additional lower bound on the edits
    in the gap before each seed.
    """
    steps = np.diff(positions, prepend=0)
    is_first = np.diff(row_ids, prepend=-1) > 0
    gains = steps - (EDIT_COST + 1) * np.maximum(
        (steps + width - 2) // width, min_edits
    )
    scores = np.cumsum(
        np.where(is_first, -2 * (positions.max(initial=0) + width), gains)
    )
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
    return np.searchsorted(-suffix_max, width - scores, "right") - 1


def in_candidate_spans(ends: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return whether each seed lies between a flagged start and that start's entry in ``ends``."""
    return np.maximum.accumulate(np.where(is_start, ends, -1)) >= np.arange(len(ends))


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Return whether each row differs from the previous row. True for the first row."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def _hash_slots(rows: RaggedArray) -> np.ndarray:
    """Return the slot of each value, using a separate hash table per row."""
    return rows.owners * _HASH_TABLE_SIZE + rows.values


def _cumulative_missing_counts(
    probe_slots: np.ndarray, build_slots: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count the slots missing from ``build_slots`` among the first 0, 1, ... ``probe_slots``."""
    is_missing = np.ones(n_rows * _HASH_TABLE_SIZE, bool)
    is_missing[build_slots] = False
    return lengths_to_offsets(is_missing[probe_slots])


class CandidateFilter:
    """Finds the sources that could share a passage with a target through its cell's seed.

    If an excerpt was truncated at ``margin``, the omitted words may offset the cost of one more
    gap, so a passage on that side only needs to come within one gap of the seed.
    """

    def __init__(
        self, excerpts: Excerpts, width: int, min_words: int, max_gap: int, margin: int
    ) -> None:
        self.excerpts = excerpts
        self.width = width
        self.min_words = min_words
        max_step = width + max_gap
        n_trailing = excerpts.words.lengths - excerpts.last - width
        self._least_end = excerpts.at - max_step * (excerpts.at >= margin)
        self._latest_start = excerpts.last + max_step * (n_trailing >= margin)
        self.grams = hash_shingles(excerpts.words, width)
        seeds = self.grams.values[self.grams.offsets[:-1] + excerpts.at].repeat(
            self.grams.lengths
        )
        self.n_places = self.grams.where(self.grams.values == seeds).lengths
        self._word_keys, self._seed_keys = (
            RaggedArray(rows.values.astype(np.uint16) % _HASH_TABLE_SIZE, rows.offsets)
            for rows in (excerpts.words, self.grams)
        )

    def likely_sources(self) -> Iterator[tuple[int, np.ndarray | None]]:
        """Yield targets with their sorted candidate sources, or None if there are too many to screen.

        Each candidate is a row of the source index and the start and stop of the target words that
        it could cover.
        """
        excerpts = self.excerpts
        row_ids = self.grams.owners
        sources, starts, counts = self._earlier_sources(row_ids)
        probes = self._rarest_seeds(row_ids, counts)
        probes = probes[
            np.unique((row_ids[probes] << 32) + starts[probes], return_index=True)[1]
        ]
        exceeds_limit = self._crowded(row_ids, probes, counts[probes])
        yield from ((target, None) for target in np.flatnonzero(exceeds_limit))

        probes = probes[~exceeds_limit[row_ids[probes]]]
        targets = row_ids[probes]
        starts = starts[probes]
        counts = counts[probes]
        for batch in iter_batch_ranges(
            np.bincount(targets, counts), _ENTRIES_PER_BATCH
        ):
            batch_slice = slice(*np.searchsorted(targets, [batch.start, batch.stop]))
            matched_sources = sources[
                concat_ranges(starts[batch_slice], counts[batch_slice])
            ]
            keys = np.sort(
                (targets[batch_slice] << 32).repeat(counts[batch_slice])
                + matched_sources
            )
            candidates = self._likely(
                np.stack(np.divmod(keys[differs_from_previous(keys)], 2**32))
            )
            group_starts = np.flatnonzero(differs_from_previous(candidates[0]))
            yield from zip(
                candidates[0, group_starts],
                np.split(candidates[1:].T, group_starts[1:]),
            )

    def _crowded(
        self, row_ids: np.ndarray, probes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return whether each row is a target with too many sources in a cell with many documents."""
        excerpts, targets = self.excerpts, row_ids[probes]
        exceeds_limit = np.zeros(len(excerpts.at), bool)
        exceeds_limit[
            targets[counts > MAX_SCREENED_SOURCES * self.n_places[targets]]
        ] = True
        n_documents = np.bincount(
            excerpts.cells, differs_from_previous(excerpts.cells, excerpts.doc_ids)
        )
        return exceeds_limit & (n_documents[excerpts.cells] > MAX_SCREENED_SOURCES)

    def _earlier_sources(
        self, row_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build an inverted index of sources by cell and seed.

        Return the grouped sources and, per target seed, the start and count of its earlier sources.
        """
        excerpts = self.excerpts
        n_bits = len(row_ids).bit_length()
        keys = self.grams.values ^ mix64(excerpts.cells.astype(np.uint64))[row_ids]
        keys = np.sort(keys >> n_bits << n_bits | np.arange(len(keys), dtype=np.uint64))
        order = (keys & (2**n_bits - 1)).view(np.int64)
        is_new_seed = differs_from_previous(keys >> n_bits)
        sorted_rows = row_ids[order]
        is_new_row = is_new_seed | differs_from_previous(sorted_rows)
        is_indexed = is_new_row & excerpts.is_source[sorted_rows]
        n_indexed = np.cumsum(is_indexed, dtype=np.int32) - is_indexed
        lows, highs = (
            np.maximum.accumulate(n_indexed * mask)
            for mask in (is_new_seed, is_new_row)
        )
        matched = np.flatnonzero((lows < highs) & excerpts.is_target[sorted_rows])
        starts, counts = np.zeros((2, len(order)), np.int32)
        starts[order[matched]], counts[order[matched]] = (
            lows[matched],
            highs[matched] - lows[matched],
        )
        return sorted_rows[is_indexed], starts, counts

    def _rarest_seeds(self, row_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Select target seeds to probe, with at least one per passage through the cell's seed."""
        seeds = np.flatnonzero(counts)
        limit = 1
        probes = [np.empty(0, np.int64)]
        while len(seeds):
            targets = row_ids[seeds]
            limit = limit * RARITY_STEP
            positions = seeds - self.grams.offsets[targets]
            ends = find_span_ends(targets, positions, self.width)
            is_long = positions[ends] >= self._nearest_ends(targets, positions)
            seeds = seeds[
                in_candidate_spans(
                    ends, is_long & (positions <= self._latest_start[targets])
                )
            ]
            probes.append(seeds[counts[seeds] < limit])
            seeds = seeds[counts[seeds] >= limit]
        return np.concatenate(probes)

    def _nearest_ends(self, targets: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the minimum last-seed position for a passage starting at each of ``positions``."""
        return np.maximum(
            positions + self.min_words - self.width, self._least_end[targets]
        )

    def _likely(self, pairs: np.ndarray) -> np.ndarray:
        ids = self.excerpts.doc_ids[pairs]
        cells = self.excerpts.cells[pairs]
        pairs = pairs[:, (ids[0] > ids[1]) & (cells[0] == cells[1])]
        spans = np.zeros_like(pairs)
        for batch_start in range(0, pairs.shape[1], _PAIRS_PER_BATCH):
            batch = slice(batch_start, batch_start + _PAIRS_PER_BATCH)
            spans[:, batch] = self._possible_spans(*pairs[:, batch])
        targets, sources, starts, stops = np.vstack([pairs, spans])[
            :, spans[0] < spans[1]
        ]
        starts = np.minimum(starts, self.excerpts.last[targets])
        stops = np.maximum(stops, self.excerpts.at[targets] + self.width)
        return np.stack([targets, sources, starts, stops])

    def _common_seeds(
        self, targets: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each shared seed's pair index, target position, and first and last source position."""
        target_keys = self._seed_keys.take(targets)
        source_keys = self._seed_keys.take(sources)
        build_slots = _hash_slots(source_keys)
        probe_slots = _hash_slots(target_keys)
        end = source_keys.lengths.max()
        positions = concat_ranges(np.zeros_like(sources), source_keys.lengths)
        from_start, from_end = np.zeros(
            (2, len(targets) * _HASH_TABLE_SIZE), np.min_scalar_type(end)
        )
        np.maximum.at(from_start, build_slots, (positions + 1).astype(from_start.dtype))
        np.maximum.at(from_end, build_slots, (end - positions).astype(from_end.dtype))
        shared = np.flatnonzero(from_start[probe_slots])
        probe_slots, pairs = (
            probe_slots[shared],
            probe_slots[shared] // _HASH_TABLE_SIZE,
        )
        lows = end - from_end[probe_slots]
        highs = from_start[probe_slots] - np.int64(1)
        return pairs, shared - target_keys.offsets[pairs], lows, highs

    def _possible_spans(
        self, targets: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each target's word span between shared seeds that could start and end a passage.

        Between two such seeds, each word missing from the other sequence counts as an edit, as
        does each word by which that other sequence is longer.
        """
        target_keys = self._word_keys.take(targets)
        source_keys = self._word_keys.take(sources)
        slots = (_hash_slots(target_keys), _hash_slots(source_keys))
        width = self.width
        missing, source_missing = (
            _cumulative_missing_counts(*sides, len(target_keys))
            for sides in (slots, slots[::-1])
        )
        shared = self._common_seeds(targets, sources)
        flat_pos = target_keys.offsets[shared[0]] + shared[1]
        has_all_words = missing[flat_pos] == missing[flat_pos + width]
        pairs, positions, lows, highs, flat_pos = (
            column[has_all_words] for column in (*shared, flat_pos)
        )
        missing, lows, highs = (
            missing[flat_pos],
            lows + source_keys.offsets[pairs],
            highs + source_keys.offsets[pairs],
        )

        def fits_edit_budget(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            span = flat_pos[last] - flat_pos[first]
            max_source_span = highs[last] - lows[first]
            deleted = np.maximum(lows[last] - highs[first] - span, 0)
            unmatched = np.maximum(
                source_missing[lows[last]] - source_missing[highs[first]], 0
            )
            min_edits = np.maximum(
                missing[last] - missing[first] + deleted,
                unmatched + np.maximum(span - max_source_span, 0),
            )
            return min_edits * (EDIT_COST + 1) <= span + width

        ends = find_span_ends(pairs, positions, width, np.diff(missing, prepend=0))
        min_ends = self._nearest_ends(targets[pairs], positions)
        can_start = positions <= self._latest_start[targets[pairs]]
        first_seeds = np.flatnonzero(can_start & (positions[ends] >= min_ends))
        starts = target_keys.lengths
        stops = np.zeros_like(targets)

        def extend_spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            within_budget = fits_edit_budget(first, last)
            first = first[within_budget]
            last = last[within_budget]
            np.minimum.at(starts, pairs[first], positions[first])
            np.maximum.at(stops, pairs[last], positions[last] + width)
            return within_budget

        first_seeds = first_seeds[~extend_spans(first_seeds, ends[first_seeds])]
        is_earlier = positions[first_seeds] < starts[pairs[first_seeds]]
        first_seeds = first_seeds[
            is_earlier
            | (positions[ends[first_seeds]] + width > stops[pairs[first_seeds]])
        ]
        min_ends = np.searchsorted(
            flat_pos, target_keys.offsets[pairs[first_seeds]] + min_ends[first_seeds]
        )
        n_ends = ends[first_seeds] - min_ends
        for batch in iter_batch_ranges(n_ends, _ENTRIES_PER_BATCH):
            chunk = slice(batch.start, batch.stop)
            extend_spans(
                first_seeds[chunk].repeat(n_ends[chunk]),
                concat_ranges(min_ends[chunk], n_ends[chunk]),
            )
        return starts, stops
