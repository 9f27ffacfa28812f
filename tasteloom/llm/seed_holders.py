"""Compare occurrences of a seed with all its earlier occurrences, using the surrounding words.

Two bounds prune sources that cannot yield a passage through the seed, and the rest are aligned.
Sets of sources are stored as bitsets, and the first bound is computed for a batch of targets.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tasteloom.functions.arrow import search_sorted_ids
from tasteloom.llm.chaining import (
    EDIT_COST,
    Aligner,
    Match,
    Passage,
    align_chains,
    find_chains,
)
from tasteloom.llm.ragged import RaggedArray, concat_ranges
from tasteloom.llm.words import hash_shingles

TARGETS_PER_BATCH = 128
_BITSET_CACHE_SIZE = 2**14
# Bitsets with up to this many sources are built in bulk; only larger ones are worth caching.
_SMALL_SET_THRESHOLD = 96
# Counts are stored densely for words that occur in at least one in this many sources.
_COMMON_WORD_THRESHOLD = 32


class SeedOccurrence(NamedTuple):
    """The context ``words`` around a seed that starts at index ``at``.

    The first ``n_open`` seeds from there are not covered by a known passage. If the preceding seed
    is also uncovered, ``before`` is its first word, and sources that share that word are compared
    at that seed instead. Otherwise ``before`` is -1.
    """

    doc_id: int
    words: np.ndarray
    at: int
    before: int
    n_open: int


def _to_ragged(rows: list[np.ndarray]) -> RaggedArray:
    return RaggedArray(np.concatenate(rows), np.cumsum([0, *map(len, rows)]))


def find_maximal_matches(
    target: np.ndarray, source: np.ndarray, width: int
) -> list[Match]:
    """Return all maximal exact matches of at least ``width`` words.

    Only match endpoints are enumerated, because a text of one repeated word has too many seed pairs.
    """
    sequences = _to_ragged([target, source])
    shingles = hash_shingles(sequences, width)
    seed_keys = np.unique(shingles.values, return_inverse=True)[1] << 33
    target_keys, source_keys = np.split(seed_keys, shingles.offsets[1:2])
    target_padded, source_padded = (
        np.concatenate([[2**32 + side], words, [2**32 + side]])
        for side, words in enumerate(sequences)
    )

    def find_endpoints(offset: int) -> tuple[np.ndarray, np.ndarray]:
        probe_keys = target_keys + target_padded[offset : offset + len(target_keys)]
        build_keys = source_keys + source_padded[offset : offset + len(source_keys)]
        order = np.argsort(build_keys)
        bounds = np.concatenate(
            [target_keys, probe_keys + 1, probe_keys, target_keys + 2**33]
        )
        starts, stops = np.searchsorted(build_keys[order], bounds).reshape(2, -1)
        target_pos = np.tile(np.arange(len(target_keys)), 2).repeat(stops - starts)
        source_pos = order[concat_ranges(starts, stops - starts)]
        by_diagonal = np.lexsort((target_pos, target_pos - source_pos))
        return target_pos[by_diagonal], source_pos[by_diagonal]

    (target_starts, source_starts), (last_seeds, _) = find_endpoints(0), find_endpoints(
        width + 1
    )
    columns = (target_starts, source_starts, last_seeds + width - target_starts)
    return sorted(map(Match, *(column.tolist() for column in columns)))


class UncoveredSeeds:
    """Tracks a target's uncovered seeds and aligns it only with sources that could cover one."""

    def __init__(
        self,
        words: np.ndarray,
        is_open: np.ndarray,
        width: int,
        min_words: int,
        max_gap: int,
    ) -> None:
        self.words = words
        self.width = width
        self.min_words = min_words
        self.max_gap = max_gap
        self.seeds = hash_shingles(_to_ragged([words]), width).values
        self.open = np.flatnonzero(is_open[: len(self.seeds)])
        self.is_wanted = np.zeros(len(words), bool)
        self.is_wanted[self.open[:, None] + np.arange(width)] = True

    def passages(
        self, source: np.ndarray, start: int, stop: int, margin: int
    ) -> list[Passage]:
        """Return all passages shared with ``source`` if an uncovered seed yields a new passage.

        The check aligns the chains through uncovered seeds between ``start`` and ``stop``,
        extending them by at most ``margin`` words.
        """
        positions = self.open[(self.open >= start) & (self.open <= stop - self.width)]
        if len(positions):
            source_seeds = np.sort(
                hash_shingles(_to_ragged([source]), self.width).values
            )
            positions = positions[
                search_sorted_ids(source_seeds, self.seeds[positions])[1]
            ]
        if not len(positions):
            return []
        matches = find_maximal_matches(self.words, source, self.width)
        chains = list(find_chains(matches, self.max_gap))
        # Chaining trims overlapping matches, which can leave them shorter than a seed.
        last_seeds = {
            match[:2]: match.target + match.length - self.width for match in matches
        }
        sequences = (memoryview(self.words), memoryview(source))
        results = []
        aligner, uncovered = Aligner(*sequences, margin), [
            *positions.tolist(),
            len(self.words),
        ]

        def has_uncovered_seed(chain: list[Match]) -> bool:
            return any(
                uncovered[bisect_left(uncovered, m.target)] <= last_seeds[m[:2]]
                for m in chain
            )

        def align_or_split(subchains: Iterable[list[Match]]) -> Iterator[Passage]:
            for subchain in filter(has_uncovered_seed, subchains):
                passage = aligner.align(subchain)
                if passage.edits * (EDIT_COST + 1) > passage.stop - passage.start:
                    yield from align_or_split(
                        [subchain[len(subchain) // 2 :], subchain[: len(subchain) // 2]]
                    )
                elif passage.stop - passage.start >= self.min_words:
                    yield passage

        def iter_candidate_passages() -> Iterator[Passage]:
            for chain in filter(has_uncovered_seed, chains):
                yield from align_or_split([chain])
                if len(chain) > 2 and has_uncovered_seed(chain):
                    yield from align_or_split(
                        aligner.paying_parts(chain, self.min_words)
                    )

        for passage in iter_candidate_passages():
            if self.is_wanted[passage.start : passage.stop].any():
                new_passages = [
                    passage,
                    *(
                        []
                        if results
                        else align_chains(chains, *sequences, self.min_words)
                    ),
                ]
                self._cover(new_passages)
                results += new_passages
                uncovered = [
                    *np.intersect1d(positions, self.open).tolist(),
                    len(self.words),
                ]
        return sorted(set(results))

    def _cover(self, passages: list[Passage]) -> None:
        for passage in passages:
            self.is_wanted[passage.start : passage.stop] = False
        is_uncovered = self.is_wanted[self.open[:, None] + np.arange(self.width)]
        self.open = self.open[is_uncovered.any(axis=1)]


def _build_bitset(rows: np.ndarray, n_rows: int, bounds: int) -> bytes:
    """Build a bitset from ``rows[start:stop]``, where ``bounds`` is ``(start << 32) + stop``."""
    mask = np.zeros(-(-n_rows // 64) * 64, bool)
    mask[rows[slice(*divmod(bounds, 2**32))]] = True
    return np.packbits(mask).tobytes()


def _accumulate_suffix_unions(bitsets: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Union each bitset with all later ones in its group, in place. ``group_ids`` must be sorted."""
    group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1)).tolist()
    for start, stop in pairwise([*group_starts, len(group_ids)]):
        reversed_group = bitsets[start:stop][::-1]
        np.bitwise_or.accumulate(reversed_group, out=reversed_group)
    return bitsets


def has_earlier_partner(occurrences: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return whether any of ``others`` has a smaller id and is not compared at the preceding seed.

    Both arrays have a row of ids and a row of ``before`` words, as in :class:`SeedOccurrence`.
    """
    (ids, before), (other_ids, others_before) = occurrences, others
    min_id, min_id_word = others[:, other_ids.argmin()]
    fallback_id = other_ids[others_before != min_id_word].min(
        initial=np.iinfo(np.int64).max
    )
    return np.where((before == min_id_word) & (before >= 0), fallback_id, min_id) < ids


class WordCounts:
    """Word counts per source, indexed so that looking up a few words avoids a full scan."""

    def __init__(self, words: RaggedArray) -> None:
        keys, counts = np.unique(
            words.values * len(words) + words.owners, return_counts=True
        )
        word_ids, self._rows = np.divmod(keys, len(words))
        self._counts = counts.astype(np.min_scalar_type(counts.max()))
        self._starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
        self._kinds, sizes = word_ids[self._starts], np.diff(
            self._starts, append=len(keys)
        )
        is_common = sizes * _COMMON_WORD_THRESHOLD >= len(words)
        self._lines = np.cumsum(is_common) * is_common
        self._sizes = sizes * ~is_common
        self._table = np.zeros((is_common.sum() + 1, len(words)), self._counts.dtype)
        self._table[self._lines.repeat(sizes), self._rows] = self._counts
        self._table[0] = 0

    def of(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return a count matrix with one row per word and one column per source in ``rows``."""
        indices, is_present = search_sorted_ids(self._kinds, words)
        counts = self._table[self._lines[indices] * is_present]
        sizes = self._sizes[indices] * is_present
        entries = concat_ranges(self._starts[indices], sizes)
        counts[np.arange(len(words)).repeat(sizes), self._rows[entries]] = self._counts[
            entries
        ]
        return counts.take(rows, axis=1)


class SourceIndex:
    """Occurrences of one seed, indexed by the surrounding seeds and their offsets from it."""

    def __init__(
        self,
        occurrences: list[SeedOccurrence],
        width: int,
        min_words: int,
        max_gap: int,
    ) -> None:
        self.holders = occurrences
        self.width = width
        self.min_words = min_words
        self.max_gap = max_gap
        doc_ids, words, seed_pos, before, _ = zip(*occurrences)
        self.doc_ids, self.at, self.before = map(np.array, (doc_ids, seed_pos, before))
        self.words = _to_ragged(words)
        shingles = hash_shingles(self.words, width)
        self.seeds, seed_ids = np.unique(shingles.values, return_inverse=True)
        keys = (seed_ids << 32) + concat_ranges(-self.at, shingles.lengths)
        order = np.argsort(keys)
        self.keys = keys[order]
        self._rows = shingles.owners[order]
        self._set = lru_cache(_BITSET_CACHE_SIZE)(
            partial(_build_bitset, self._rows, len(occurrences))
        )

    def passages(
        self, targets: list[SeedOccurrence]
    ) -> Iterator[tuple[int, int, Passage]]:
        """Yield ``(target index, source index, passage)`` for each passage."""
        for batch_start in range(0, len(targets), TARGETS_PER_BATCH):
            batch = targets[batch_start : batch_start + TARGETS_PER_BATCH]
            for i, rows in self._with_distant_seeds(batch):
                for row, passage in self._passages_of(batch[i], rows):
                    yield batch_start + i, row, passage

    def _passages_of(
        self, target: SeedOccurrence, rows: np.ndarray
    ) -> Iterator[tuple[int, Passage]]:
        """Yield ``(source index, passage)`` until no source matches an uncovered word at the seed."""
        rows = rows[self._have_enough_words(target, rows)]
        if not len(rows):
            return
        covered = np.zeros(len(target.words), bool)
        target_words = target.words[
            target.at : target.at + target.n_open + self.width - 1
        ]
        positions = self.at[rows, None] + np.arange(len(target_words))
        source_words = self.words.values.take(
            self.words.offsets[rows, None] + positions, mode="clip"
        )
        is_equal = (source_words == target_words) & (
            positions < self.words.lengths[rows, None]
        )
        prefix_lengths = is_equal.cumprod(axis=1).sum(axis=1)
        while len(rows):
            source = self.holders[rows[0]]
            for passage in self._align_through_seed(target, source):
                if not covered[passage.start : passage.stop].all():
                    covered[passage.start : passage.stop] = True
                    yield rows[0], passage
            can_extend = prefix_lengths[1:] > covered[target.at :].cumprod().sum()
            rows = rows[1:][can_extend]
            prefix_lengths = prefix_lengths[1:][can_extend]

    def _align_through_seed(
        self, target: SeedOccurrence, source: SeedOccurrence
    ) -> Iterator[Passage]:
        """Chain all shared seeds and align the chain that contains this seed.

        Other chains are aligned when their own seeds are processed.
        """
        sequences = target.words, source.words
        matches = find_maximal_matches(*sequences, self.width)
        diagonal = target.at - source.at
        anchor = max(
            m[:2]
            for m in matches
            if m.target - m.source == diagonal and m.target <= target.at
        )
        chain = next(
            c
            for c in find_chains(matches, self.max_gap)
            if any(m[:2] == anchor for m in c)
        )
        return align_chains([chain], *map(memoryview, sequences), self.min_words)

    def _sets(self, min_keys: np.ndarray, max_keys: np.ndarray) -> np.ndarray:
        """For each inclusive key range, return a bitset of the sources with a key in that range."""
        order = np.argsort(min_keys)
        bounds = np.empty(len(min_keys), np.int64)
        starts, stops = np.searchsorted(
            self.keys, [min_keys[order], max_keys[order] + 1]
        )
        bounds[order] = ((starts << 32) + stops) * (starts < stops)
        bounds, inverse = np.unique(bounds, return_inverse=True)
        starts, stops = np.divmod(bounds, 2**32)
        is_large = stops - starts > _SMALL_SET_THRESHOLD
        n_bytes = -(-len(self.holders) // 64) * 8
        bitsets = np.zeros((len(bounds), n_bytes), np.uint8)
        lengths = (stops - starts) * ~is_large
        rows = self._rows[concat_ranges(starts, lengths)]
        byte_offsets = np.arange(0, bitsets.size, n_bytes).repeat(lengths) + (rows >> 3)
        np.bitwise_or.at(
            bitsets.ravel(), byte_offsets, (128 >> (rows & 7)).astype(np.uint8)
        )
        large_bitsets = b"".join(map(self._set, bounds[is_large].tolist()))
        bitsets[is_large] = np.frombuffer(large_bitsets, np.uint8).reshape(-1, n_bytes)
        return bitsets.view(np.uint64).take(inverse, axis=0)

    def _with_distant_seeds(
        self, targets: list[SeedOccurrence]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield targets with earlier sources that share seeds on both sides, a passage length apart.

        The longer side spans at least half the passage, which bounds how far edits can shift its end.
        """
        doc_ids, words, seed_pos, before, _ = zip(*targets)
        doc_ids, seed_pos, before = map(np.array, (doc_ids, seed_pos, before))
        shingles = hash_shingles(_to_ragged(words), self.width)
        seeds, inverse = np.unique(shingles.values, return_inverse=True)
        seed_ids, is_indexed = (
            column[inverse] for column in search_sorted_ids(self.seeds, seeds)
        )
        row_ids = shingles.owners[is_indexed]
        keys = seed_ids[is_indexed] << 32
        offsets = concat_ranges(-seed_pos, shingles.lengths)[is_indexed]
        min_span = self.min_words - self.width
        candidates = np.zeros((len(targets), -(-len(self.holders) // 64)), np.uint64)
        for distances in offsets, -offsets:
            positions = (row_ids << 32) + distances
            near = np.flatnonzero(distances >= 0)
            far = np.flatnonzero(-2 * distances >= min_span)
            near = near[np.argsort(positions[near])]
            nearest = np.searchsorted(positions[near], positions[far] + min_span)
            has_partner = np.append(row_ids[near], -1)[nearest] == row_ids[far]
            far = far[has_partner]
            nearest = nearest[has_partner]
            if not len(far):
                continue
            extents = 2**30 * np.sign(offsets[near])
            near_bitsets = self._sets(
                keys[near] + extents.clip(max=0), keys[near] + extents.clip(min=0)
            )
            max_shift = (2 * abs(offsets[far]) + self.width) // (EDIT_COST + 1)
            matched = self._sets(
                keys[far] + offsets[far] - max_shift,
                keys[far] + offsets[far] + max_shift,
            )
            matched &= _accumulate_suffix_unions(near_bitsets, row_ids[near])[nearest]
            rows, group_starts = np.unique(row_ids[far], return_index=True)
            candidates[rows] |= np.bitwise_or.reduceat(matched, group_starts)
        for i in np.flatnonzero(candidates.any(axis=1)):
            rows = np.flatnonzero(
                np.unpackbits(candidates[i].view(np.uint8)).view(bool)
            )
            is_new_pair = (self.before[rows] != before[i]) | (before[i] < 0)
            rows = rows[is_new_pair & (self.doc_ids[rows] < doc_ids[i])]
            if len(rows):
                yield i, rows

    def _have_enough_words(
        self, target: SeedOccurrence, rows: np.ndarray
    ) -> np.ndarray:
        """Return, per source, whether a passage through the seed could fit the edit budget.

        Word order is ignored on each side of the seed.
        """
        left_scores = self._best_scores(
            target.words[: target.at][::-1], rows, is_ahead=False
        )
        right_scores = self._best_scores(target.words[target.at :], rows, is_ahead=True)
        best_left = np.maximum.accumulate(left_scores[::-1])[::-1]
        lengths = np.arange(
            max(self.width, self.min_words - target.at), len(right_scores)
        )
        totals = (
            right_scores[lengths] + best_left[np.maximum(self.min_words - lengths, 0)]
        )
        return (totals >= 0).any(axis=0)

    def _best_scores(
        self, words: np.ndarray, rows: np.ndarray, is_ahead: bool
    ) -> np.ndarray:
        """Return, per source, a score upper bound for each prefix of ``words`` that ends in a seed.

        A word can match only as many times as it occurs in the source on that side of the seed.
        """
        order = np.argsort(words, kind="stable")
        ranks = np.empty(len(words), np.int32)
        ranks[order] = np.arange(len(words)) - np.searchsorted(
            words[order], words[order]
        )
        counts = self._word_counts.of(words.astype(np.int64) * 2 + is_ahead, rows)
        scores = np.zeros((len(words) + 1, len(rows)), np.int32)
        gains = (counts > ranks[:, None]) * np.int32(EDIT_COST + 1) - EDIT_COST
        np.cumsum(gains, axis=0, out=scores[1:])
        is_missing = counts == 0
        is_invalid_end = np.zeros(counts.shape, bool)
        for shift in range(min(self.width, len(words))):
            is_invalid_end[shift:] |= is_missing[: len(words) - shift]
        np.putmask(scores[1:], is_invalid_end, -(2**29))
        return scores

    @cached_property
    def _word_counts(self) -> WordCounts:
        """Word counts, with the lowest bit of each key encoding the word's side of the seed."""
        is_ahead = concat_ranges(-self.at, self.words.lengths) >= 0
        word_keys = self.words.values.astype(np.int64) * 2 + is_ahead
        return WordCounts(RaggedArray(word_keys, self.words.offsets))
