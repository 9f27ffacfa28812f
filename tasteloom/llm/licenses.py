"""Detect license notices: retrieve candidate templates by MinHash LSH, then verify by containment.

Templates are split into passages of half a window, and windows overlap by half, so a passage
anywhere in a text is fully contained in some window. The number of bands is derived from the
minimum similarity between such a window and the passage. The templates' band keys form a small
index that is shipped to every task, so a scan is a single pass with no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteloom.functions.arrow import search_sorted_ids
from tasteloom.llm.corpus import Columns, map_texts, select_texts
from tasteloom.llm.license_templates import TEMPLATES
from tasteloom.llm.ragged import RaggedArray, concat_ranges
from tasteloom.llm.words import (
    ASCII_ALPHANUMERIC,
    distinct,
    find_words,
    mix64,
    hash_shingles,
)

SHINGLE_WORDS = 2
STRIDE = 4
WINDOW = 2 * STRIDE
ROWS_PER_BAND = 2

# A window sharing this many shingles with a passage retrieves it with at least this probability.
MIN_SHARED = 2
COLLISION_PROBABILITY = 0.9999

MIN_CONTAINMENT = 0.8
# Maximum match length relative to its template, to allow for inserted names and numbering.
MAX_SPAN_RATIO = 1.5
# Cap the total template length, because the index is shipped to every task.
MAX_TEMPLATE_SHINGLES = 200_000
WINDOWS_PER_BATCH = 512

_MATCHES_SCHEMA = (
    "matches array<struct<license: string, start: int, stop: int, containment: double>>"
)


class _Hit(NamedTuple):
    first: int
    last: int
    n_found: int
    template: int


def min_lsh_bands(
    similarity: float, probability: float, rows: int = ROWS_PER_BAND
) -> int:
    """Return the smallest band count b with 1 - (1 - similarity ** rows) ** b >= probability."""
    return math.ceil(math.log(1 - probability) / math.log(1 - similarity**rows))


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    collision_probability: float = COLLISION_PROBABILITY,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, and ``matches`` in order of appearance.

    A match has the ``license``, the character offsets ``start`` and ``stop``, and ``containment``:
    the exact fraction of the template's word bigrams found in that span. Matching is
    case-insensitive and uses only ASCII letters and digits, so line wrapping and comment markers
    are ignored. When matches overlap, the best one is kept. Each input row produces one output row,
    even if its id is null or duplicated, and an empty or null text has no matches.
    """
    index = TemplateIndex.build(templates, min_containment, collision_probability)
    licenses = F.sort_array(F.array_distinct("matches.license")).alias("licenses")
    return map_texts(select_texts(docs), index.scan, _MATCHES_SCHEMA).select(
        "doc_id", licenses, "matches"
    )


def _sliding_windows(
    rows: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of each sliding window.

    Windows advance by ``STRIDE``, except that a row's last window is aligned to the end of the row.
    """
    lengths = rows.lengths
    counts = (-(-np.maximum(lengths - width, 0) // STRIDE) + 1) * (lengths > 0)
    row_ids = np.repeat(np.arange(len(rows)), counts)
    stops = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * STRIDE + width, lengths[row_ids]
    )
    return (
        row_ids,
        rows.offsets[row_ids] + np.maximum(stops - width, 0),
        rows.offsets[row_ids] + stops,
    )


def _compute_band_keys(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, n_bands: int
) -> np.ndarray:
    """Compute one LSH key per window and band by summing the band's MinHash values."""
    multipliers = mix64(
        np.arange(1, n_bands * ROWS_PER_BAND + 1, dtype=np.uint64)
    ) | np.uint64(1)
    signatures = hashes[starts, None] * multipliers
    for offset in range(1, WINDOW):
        shingle_hashes = hashes[np.minimum(starts + offset, stops - 1), None]
        np.minimum(signatures, shingle_hashes * multipliers, out=signatures)
    return signatures.reshape(len(starts), ROWS_PER_BAND, n_bands).sum(axis=1)


@dataclass(frozen=True)
class TemplateIndex:
    """LSH index from band keys to templates, with each one's license, length and shingle set."""

    licenses: list[str]
    lengths: np.ndarray
    sets: RaggedArray
    known: np.ndarray
    keys: np.ndarray
    templates: RaggedArray
    n_bands: int
    min_shared: int
    min_containment: float

    @classmethod
    def build(
        cls,
        templates: Mapping[str, Sequence[str]],
        min_containment: float,
        probability: float,
    ) -> TemplateIndex:
        """Build the index from each license's notice templates."""
        notices = [(name, text) for name, texts in templates.items() for text in texts]
        content = RaggedArray.from_bytes([text.encode() for _, text in notices])
        shingles = hash_shingles(
            find_words(content, ASCII_ALPHANUMERIC).hashes, SHINGLE_WORDS
        )
        if (
            not 0 < len(shingles.values) <= MAX_TEMPLATE_SHINGLES
            or not shingles.lengths.all()
        ):
            raise ValueError(
                f"Give templates of two words or more, {MAX_TEMPLATE_SHINGLES} in all"
            )
        sets = distinct(shingles)
        min_shared = min(MIN_SHARED, int(sets.lengths.min()))
        n_bands = min_lsh_bands(
            min_shared / (WINDOW + STRIDE - min_shared), probability
        )
        template_ids, starts, stops = _sliding_windows(shingles, STRIDE)
        band_keys = _compute_band_keys(shingles.values, starts, stops, n_bands).ravel()
        order = np.argsort(band_keys)
        keys, offsets = np.unique(band_keys[order], return_index=True)
        postings = RaggedArray(
            template_ids[order // n_bands].astype(np.int32),
            np.append(offsets, len(order)),
        )
        names = [name for name, _ in notices]
        known = np.unique(sets.values)
        return cls(
            names,
            shingles.lengths,
            sets,
            known,
            keys,
            postings,
            n_bands,
            min_shared,
            min_containment,
        )

    def scan(self, texts: RaggedArray) -> Columns:
        """Return the license matches in each text."""
        words = find_words(texts, ASCII_ALPHANUMERIC)
        shingles = hash_shingles(words.hashes, SHINGLE_WORDS)
        known_positions = np.flatnonzero(
            search_sorted_ids(self.known, shingles.values)[1]
        )
        positions_by_row = RaggedArray(
            known_positions, np.searchsorted(known_positions, shingles.offsets)
        )
        hits: dict[int, list[_Hit]] = {}
        for row, template_id in self._retrieve(shingles, known_positions):
            positions = positions_by_row[row]
            positions = positions[
                search_sorted_ids(self.sets[template_id], shingles.values[positions])[1]
            ]
            verified_hits = self._verify(
                template_id,
                positions - shingles.offsets[row],
                shingles.values[positions],
            )
            hits.setdefault(row, []).extend(verified_hits)
        matches = [[] for _ in range(len(texts))]
        for row in (row for row in hits if hits[row]):
            char_starts = np.flatnonzero(texts[row] & 0xC0 != 0x80) + texts.offsets[row]
            first_word = words.hashes.offsets[row]
            for hit in self._best_apart(
                hits[row], words.hashes.offsets[row + 1] - first_word
            ):
                start = words.starts[first_word + hit.first]
                stop = words.stops[first_word + hit.last + SHINGLE_WORDS - 1]
                span = np.searchsorted(char_starts, [start, stop]).tolist()
                containment = hit.n_found / len(self.sets[hit.template])
                matches[row].append((self.licenses[hit.template], *span, containment))
        return {"matches": matches}

    def _retrieve(
        self, shingles: RaggedArray, known_positions: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the candidate (text, template) pairs that collide in at least one window and band.

        Windows with too few template shingles are skipped to avoid computing their signatures.
        """
        row_ids, starts, stops = _sliding_windows(shingles, WINDOW)
        n_known = np.searchsorted(known_positions, stops) - np.searchsorted(
            known_positions, starts
        )
        eligible_windows = np.flatnonzero(n_known >= self.min_shared)
        candidates = set()
        for batch_start in range(0, len(eligible_windows), WINDOWS_PER_BATCH):
            windows = eligible_windows[batch_start : batch_start + WINDOWS_PER_BATCH]
            band_keys = _compute_band_keys(
                shingles.values, starts[windows], stops[windows], self.n_bands
            )
            key_indices, is_collision = search_sorted_ids(self.keys, band_keys)
            postings = self.templates.take(key_indices[is_collision])
            rows = row_ids[windows[np.nonzero(is_collision)[0]]][postings.owners]
            candidates.update(
                np.unique(rows * len(self.licenses) + postings.values).tolist()
            )
        return [divmod(pair_key, len(self.licenses)) for pair_key in sorted(candidates)]

    def _verify(
        self, template_id: int, positions: np.ndarray, hashes: np.ndarray
    ) -> Iterator[_Hit]:
        """Slide a window over the matching shingles and yield spans meeting ``min_containment``."""
        n_required = math.ceil(
            self.min_containment * len(self.sets[template_id]) - 1e-9
        )
        max_span = MAX_SPAN_RATIO * self.lengths[template_id]
        positions = positions.tolist()
        hashes = hashes.tolist()
        window_counts, first = Counter(), 0
        for last, shingle in enumerate(hashes):
            window_counts[shingle] += 1
            while (
                positions[last] - positions[first] >= max_span
                or window_counts[hashes[first]] > 1
            ):
                window_counts[hashes[first]] -= 1
                if not window_counts[hashes[first]]:
                    del window_counts[hashes[first]]
                first += 1
            if len(window_counts) >= n_required:
                yield _Hit(
                    positions[first], positions[last], len(window_counts), template_id
                )

    def _best_apart(self, hits: list[_Hit], n_words: int) -> list[_Hit]:
        """Greedily select the best non-overlapping hits.

        Hits are ranked by matched minus missing shingles, then by closeness to the template length.
        """

        def sort_key(hit: _Hit) -> tuple[int, int]:
            length_diff = hit.last + 1 - hit.first - self.lengths[hit.template]
            return len(self.sets[hit.template]) - 2 * hit.n_found, abs(length_diff)

        is_covered, selected = np.zeros(n_words, bool), []
        for hit in sorted(hits, key=sort_key):
            span = is_covered[hit.first : hit.last + SHINGLE_WORDS]
            if not span.any():
                span.fill(True)
                selected.append(hit)
        return sorted(selected)
