"""Seed-chain-extend alignment for finding passages shared by two word sequences."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import count, pairwise, starmap
from typing import NamedTuple

import numpy as np

# Penalty per edit. A matched word scores 1, so an alignment breaks even at 80% identity.
EDIT_COST = 4
# Stop extending an alignment once its score drops this far below the best score.
X_DROP = 20
# Penalty per word between two chained matches, in either sequence.
GAP_COST = 0.125
# Matches around an inserted or deleted word may overlap slightly and still be chained.
MAX_OVERLAP = 3


class Match(NamedTuple):
    """An exact match of ``length`` words, starting at offsets ``target`` and ``source``."""

    target: int
    source: int
    length: int


class Passage(NamedTuple):
    """Target words ``start`` to ``stop``, which align to the source with ``edits`` edits."""

    start: int
    stop: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over values that only increase."""

    def __init__(self, size: int, default: tuple) -> None:
        self._nodes = [default] * (size + 1)

    def raise_to(self, index: int, value: tuple) -> None:
        """Update the entry at 0-based ``index`` to ``value`` if that is greater."""
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def best_of_first(self, prefix_len: int) -> tuple:
        """Return the maximum of the first ``prefix_len`` entries."""
        best = self._nodes[0]
        while prefix_len:
            best = max(best, self._nodes[prefix_len])
            prefix_len &= prefix_len - 1
        return best


def merge_seeds(
    targets: np.ndarray, sources: np.ndarray, lengths: np.ndarray
) -> list[Match]:
    """Merge adjacent or overlapping seeds on the same diagonal."""
    diagonals = targets - sources
    stride = (targets + lengths).max() + 1
    order = np.lexsort((targets, diagonals))
    starts = (diagonals * stride + targets)[order]
    max_ends = np.maximum.accumulate(starts + lengths[order])
    first_idx = np.flatnonzero(np.append(True, starts[1:] > max_ends[:-1]))
    merged_lengths = (
        np.append(max_ends[first_idx[1:] - 1], max_ends[-1]) - starts[first_idx]
    )
    columns = (targets[order[first_idx]], sources[order[first_idx]], merged_lengths)
    return sorted(map(Match, *(column.tolist() for column in columns)))


def compute_chain_scores(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each match, and the match's predecessor.

    ``matches`` must be sorted by target. The gap cost separates into one term per endpoint, so the
    best predecessor is a maximum over the matches that have ended in both sequences. A sweep line
    enforces this for the target, and a Fenwick tree prefix query for the source.
    """
    source_ends = sorted({match.source + match.length for match in matches})
    pending = sorted(
        ((m.target + m.length, idx) for idx, m in enumerate(matches)), reverse=True
    )
    tree = MaxFenwickTree(len(source_ends), (-np.inf, -1))
    scores = []
    predecessors = []
    for match in matches:
        while pending[-1][0] <= match.target + MAX_OVERLAP:
            target_end, idx = pending.pop()
            source_end = matches[idx].source + matches[idx].length
            adjusted = scores[idx] + GAP_COST * (target_end + source_end)
            tree.raise_to(bisect_left(source_ends, source_end), (adjusted, idx))
        adjusted, idx = tree.best_of_first(
            bisect_right(source_ends, match.source + MAX_OVERLAP)
        )
        gain = adjusted - GAP_COST * (match.target + match.source)
        scores.append(match.length + max(gain, 0))
        predecessors.append(idx if gain > 0 else -1)
    return scores, predecessors


def find_chains(matches: Sequence[Match], max_gap: int) -> Iterator[list[Match]]:
    """Partition the matches into collinear chains, best first, with no gap over ``max_gap``."""
    scores, predecessors = compute_chain_scores(matches)
    unused = set(range(len(matches)))
    for idx in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while idx in unused:
            match = matches[idx]
            if chain:
                deltas = (
                    chain[-1].target - match.target,
                    chain[-1].source - match.source,
                )
                if max(deltas) - match.length > max_gap:
                    break
                match = match._replace(length=min(match.length, *deltas))
            chain.append(match)
            unused.remove(idx)
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def _iter_wavefronts(
    target: Sequence[int], source: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield the furthest target offset reachable on each diagonal with 0, 1, ... edits."""
    n_target = len(target)
    n_source = len(source)
    wavefront = {0: 0}
    while True:
        next_wavefront: dict[int, int] = {}
        for diag, pos in wavefront.items():
            end = min(n_target, n_source + diag)
            while pos < end and target[pos] == source[pos - diag]:
                pos += 1
            wavefront[diag] = pos
            for new_diag, new_pos in (
                (diag - 1, pos),
                (diag, pos + 1),
                (diag + 1, pos + 1),
            ):
                if (
                    next_wavefront.get(new_diag, -1)
                    < new_pos
                    <= min(n_target, n_source + new_diag)
                ):
                    next_wavefront[new_diag] = new_pos
        yield wavefront
        wavefront = next_wavefront


def edit_distance(target: Sequence[int], source: Sequence[int]) -> int:
    """Return the word-level Levenshtein distance between two sequences."""
    end_diag = len(target) - len(source)
    wavefronts = enumerate(_iter_wavefronts(target, source))
    return next(
        edits
        for edits, wavefront in wavefronts
        if wavefront.get(end_diag) == len(target)
    )


def extend(target: Sequence[int], source: Sequence[int]) -> tuple[int, int]:
    """Return the target word count and edit count of the best-scoring prefix alignment."""
    best = (0, 0)
    best_score = 0
    lookahead = X_DROP // EDIT_COST + 2
    # With no match in this window, the X-drop limit is exceeded before any later match is reached.
    if set(target[:lookahead]).isdisjoint(source[: 2 * lookahead]):
        return best
    for edits, wavefront in zip(count(), _iter_wavefronts(target, source)):
        max_pos = max(wavefront.values(), default=-np.inf)
        score = max_pos - edits * (EDIT_COST + 1)
        if score > best_score:
            best, best_score = (max_pos, edits), score
        if score < best_score - X_DROP or max_pos == len(target):
            break
    return best


class Aligner:
    """Aligns chains between two sequences, caching gap and extension results for subchains.

    If ``max_extension`` is set, a chain is extended by at most that many words at either end.
    """

    def __init__(
        self,
        target: Sequence[int],
        source: Sequence[int],
        max_extension: int | None = None,
    ) -> None:
        def align_gap(a: Match, b: Match) -> int:
            gaps = (
                target[a.target + a.length : b.target],
                source[a.source + a.length : b.source],
            )
            return edit_distance(*gaps)

        def extend_left(first: Match) -> tuple[int, int]:
            return extend(
                target[: first.target][::-1][:max_extension],
                source[: first.source][::-1],
            )

        def extend_right(last: Match) -> tuple[int, int]:
            target_suffix = target[last.target + last.length :][:max_extension]
            return extend(target_suffix, source[last.source + last.length :])

        self._between, self._before, self._after = map(
            cache, (align_gap, extend_left, extend_right)
        )

    def align(self, chain: Sequence[Match]) -> Passage:
        """Align the gaps within a chain and extend both ends to their best-scoring positions."""
        first, last = chain[0], chain[-1]
        (n_left, left_edits), (n_right, right_edits) = self._before(first), self._after(
            last
        )
        edits = left_edits + sum(starmap(self._between, pairwise(chain))) + right_edits
        return Passage(
            first.target - n_left, last.target + last.length + n_right, edits
        )

    def paying_parts(self, chain: list[Match], min_words: int) -> Iterator[list[Match]]:
        """Return the maximal subchains within the edit-rate limit, which halving could split."""
        starts, _, lengths = np.array(chain).T
        costs = np.cumsum([0, *starmap(self._between, pairwise(chain))]) * (
            EDIT_COST + 1
        )
        suffix_max = np.maximum.accumulate((starts + lengths - costs)[::-1])[::-1]
        stops = np.searchsorted(-suffix_max, costs - starts, "right")
        is_long = (starts + lengths)[stops - 1] - starts >= min_words
        is_maximal = np.diff(np.maximum.accumulate(stops), prepend=0) > 0
        return (
            chain[first : stops[first]]
            for first in np.flatnonzero(is_long & is_maximal)
        )


def find_common_passages(
    matches: Sequence[Match],
    target: Sequence[int],
    source: Sequence[int],
    min_words: int,
    max_gap: int,
) -> Iterator[Passage]:
    """Chain and align ``matches`` to find the passages shared by both sequences."""
    return align_chains(list(find_chains(matches, max_gap)), target, source, min_words)


def align_chains(
    ranked_chains: list[list[Match]],
    target: Sequence[int],
    source: Sequence[int],
    min_words: int,
) -> Iterator[Passage]:
    """Yield aligned passages of at least ``min_words`` words with at most one edit per five words.

    ``ranked_chains`` is ordered best first. A chain with too many edits is split in half and
    retried, so a long exact match is never discarded because its neighbors align poorly.
    """
    covered = np.zeros(len(target), bool)
    stack = ranked_chains[::-1]
    aligner = Aligner(target, source)
    while stack:
        chain = stack.pop()
        if covered[chain[0].target : chain[-1].target + chain[-1].length].all():
            continue
        passage = aligner.align(chain)
        length = passage.stop - passage.start
        if passage.edits * (EDIT_COST + 1) > length:
            stack += [chain[: len(chain) // 2], chain[len(chain) // 2 :]]
        elif length >= min_words:
            covered[passage.start : passage.stop] = True
            yield passage
