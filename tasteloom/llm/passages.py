"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Count all short seeds across the corpus. Spans with enough shared seeds to be a passage or its
   source become regions, stored as word hashes; the rest of the corpus needs no further work.
2. Deduplicate identical regions. Only the first is aligned, and its results apply to every copy.
   Copies in later documents are also duplicate passages in their own right.
3. Join winnowed shared seeds to their first occurrences, so a passage in a million documents yields
   only a million pairs. Every run of ``min_words`` words with no unshared seed is also a seed, which
   resolves all exact duplicates. :mod:`tasteloom.llm.chaining` chains and aligns each pair.
4. Compare seeds that these passages leave uncovered with all their earlier occurrences in bounded
   tiles, unless they cannot be in a passage, or only in one with a rarer uncovered seed.
   :mod:`tasteloom.llm.seed_roles` prunes most occurrences on both sides, and
   :mod:`tasteloom.llm.screening` filters out nearly all remaining pairs. If a target still has many
   sources, :mod:`tasteloom.llm.seed_holders` aligns them sequentially until none can add coverage.
5. Align each of the other pairs once in full, along with pairs that share a passage within a tile
   and extend beyond it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasteloom.functions.arrow import (
    search_sorted_ids,
    lengths_to_offsets,
    iter_batch_ranges,
    to_lists,
    to_numpy,
)
from tasteloom.llm.chaining import (
    EDIT_COST,
    MAX_OVERLAP,
    Passage,
    find_common_passages,
    merge_seeds,
)
from tasteloom.llm.corpus import (
    DOCUMENT_KEY,
    Columns,
    rebuild_documents,
    map_batches,
    exclude_spans,
    slice_batches,
    with_spans,
)
from tasteloom.llm.frequencies import (
    BLOCK_BYTES,
    DocFrequencyLookup,
    map_with_doc_frequencies,
)
from tasteloom.llm.ragged import RaggedArray, concat_ranges
from tasteloom.llm.screening import (
    RARITY_STEP,
    Excerpts,
    CandidateFilter,
    in_candidate_spans,
    differs_from_previous,
    find_span_ends,
)
from tasteloom.llm.seed_holders import (
    SeedOccurrence,
    UncoveredSeeds,
    SourceIndex,
    has_earlier_partner,
)
from tasteloom.llm.seed_roles import NO_SOURCE, NO_TARGET, prune_seed_roles
from tasteloom.llm.words import distinct, find_words, hash_shingles
from tasteloom.operators.skew import join_dimension
from tasteloom.operators.tiles import (
    PAYLOAD_SCHEMA,
    cogroup_tiles,
    hash_block,
    map_tiles,
    pack_payloads,
    tile_count,
    repartition_by_tile,
    unpack_payloads,
)
from tasteloom.session import (
    materialize_and_clean_shuffles,
    release_materialized,
    shuffle_partition_count,
)

# Matches a word and its trailing whitespace; the first word also includes any leading whitespace.
WORD_WITH_SPACE = r"[ \t-\r]*+[^ \t-\r]++[ \t-\r]*+"

# A seed's occurrences are split into groups of about this size, and all group pairs are compared.
OCCURRENCES_PER_GROUP = 4096
MIN_TILE_ROWS = 1000
TILE_ROWS = 20_000
# A seed that repeats within a section of this many words is shuffled once for the whole section.
SECTION_WORDS = 256
SCREENED_WORDS = 2**17
# A target with more candidate sources than this per seed position is aligned in its tile instead.
MAX_PAIRED_SOURCES = 4
# A region's sources are aligned sequentially, with one task per this many words of the region.
WORDS_PER_BATCH = 2**13

# Seeds are pre-aggregated per block of regions, so a seed in every region costs one entry per block.
MIN_BLOCK_WORDS = 2**15
BLOCK_WORDS = 2**19

_HASH_BYTES = 4
_PASSAGE_SCHEMA = "region long, start int, stop int, source_id long, edits int"
_OCCURRENCES_SCHEMA = (
    "doc_id long, region long, words binary, states binary, lasts array<int>, "
    "holders array<struct<seed: long, at: int, n_sources: long, n_targets: long, "
    "is_source: boolean, is_target: boolean>>"
)
_SEARCH_RESULT_COLUMNS = (
    "region",
    "start",
    "stop",
    "source_id",
    "edits",
    "source",
    "is_unfinished",
)
_NO_ID = np.iinfo(np.int64).max
# Document frequencies at which a seed enters the next rarity class. Only seeds in the last class
# can have too many sources to filter, so no other seed depends on one of them being searched.
_RARITY_THRESHOLDS = np.array([2, RARITY_STEP, RARITY_STEP**2, RARITY_STEP**3])
# A word's state is 1 if it starts an uncovered seed, or this value if that seed is searched.
_STATE_SEARCHED = 2


@dataclass(frozen=True)
class SeedConfig:
    """Seeding and chaining parameters for passage detection.

    A passage starts and ends with ``seed_words`` matching words, and chains bridge gaps of up to
    ``max_gap`` words. One edit in five words guarantees four consecutive matching words, but no
    more. Seeds are winnowed to the minimum of each ``window`` only for the join to first
    occurrences; the subsequent search of all occurrences uses every seed.
    """

    min_words: int = 50
    seed_words: int = 4
    window: int = 6
    max_gap: int = 48

    def __post_init__(self) -> None:
        if not MAX_OVERLAP < self.seed_words <= self.min_words - self.window + 1:
            raise ValueError(
                f"Seeds need over {MAX_OVERLAP} words, and a window must fit a passage"
            )
        if not 1 <= self.window <= self.max_gap:
            raise ValueError("The window must be at least 1 and at most max_gap")

    @property
    def least_core(self) -> int:
        """Minimum word count of a passage's source, reached when all edits are insertions."""
        return self.min_words - self.min_words // (EDIT_COST + 1)

    @property
    def margin(self) -> int:
        """Number of words searched on each side of a seed: one passage plus two gaps."""
        return self.min_words + 2 * self.max_gap

    @property
    def limits(self) -> tuple[int, int, int]:
        """Seed length, minimum passage length and maximum gap, all in words."""
        return self.seed_words, self.min_words, self.max_gap


def find_duplicate_passages(
    docs: DataFrame,
    seeding: SeedConfig = SeedConfig(),
    block_bytes: int = BLOCK_BYTES,
    group_size: int = OCCURRENCES_PER_GROUP,
) -> DataFrame:
    """Return the passages that each document shares with a document that has a smaller id.

    Each row is one passage: the ``DOCUMENT_KEY``, the word range ``start`` to ``stop``, the
    ``source_id`` and the number of ``edits`` from the source. Passages may overlap. They cover every
    run of ``min_words`` words that also occurs in an earlier document, and near duplicates with up
    to one edit in five words, from their first seed to their last. Words are split on ASCII
    whitespace, with A to Z lowercased. Duplicates within a single document are ignored. Rows with
    the same id are not compared with each other, and rows with a null id or text are skipped.
    """
    regions = materialize_and_clean_shuffles(
        map_with_doc_frequencies(
            docs,
            partial(_build_seed_sets, seeding),
            partial(_find_regions, seeding),
            "first_word int, words binary, is_shared binary",
            block_bytes,
        )
    )
    unique_regions = materialize_and_clean_shuffles(_deduplicate_regions(regions))
    seeds = _extract_seeds(unique_regions, seeding)
    first_occurrences = materialize_and_clean_shuffles(_find_first_occurrences(seeds))
    pairs = _pair_regions(
        unique_regions, join_dimension(seeds, first_occurrences, "seed"), seeding
    )
    known_passages = materialize_and_clean_shuffles(
        map_batches(pairs, partial(_align_pairs, seeding), _PASSAGE_SCHEMA)
    )
    extra_passages = _search_all_occurrences(
        unique_regions, known_passages, seeding, group_size
    )
    aligned = known_passages.union(extra_passages)
    result = materialize_and_clean_shuffles(
        _propagate_to_duplicate_regions(regions, unique_regions, aligned, seeding)
    )
    release_materialized(
        regions, unique_regions, first_occurrences, known_passages, extra_passages
    )
    return result


def strip_duplicate_passages(
    docs: DataFrame, seeding: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return each input ``row`` with its duplicate word ``spans`` and the ``text`` without them.

    Overlapping passages are merged into one span, which takes their minimum ``source_id``.
    """
    text, spans = F.col("row.text"), F.col("spans")
    words = F.regexp_extract_all(text, F.lit(WORD_WITH_SPACE), 0)
    stripped_text = F.array_join(exclude_spans(words, spans), "")
    docs_with_spans = with_spans(
        docs, _merge_overlaps(find_duplicate_passages(docs, seeding))
    )
    return docs_with_spans.withColumn(
        "text", F.when(spans.isNull(), text).otherwise(stripped_text)
    )


def deduplicate_passages(
    docs: DataFrame, seeding: SeedConfig = SeedConfig()
) -> DataFrame:
    """Remove duplicate passages and drop fully duplicated documents, preserving all columns."""
    return rebuild_documents(strip_duplicate_passages(docs, seeding))


def _hash_words(texts: RaggedArray) -> RaggedArray:
    words = find_words(texts).hashes
    return RaggedArray(words.values.astype(np.uint32), words.offsets)


def _winnow(words: RaggedArray, seeding: SeedConfig) -> tuple[RaggedArray, np.ndarray]:
    """Return all shingles and the argmin of the window starting at each, or -1 if none fits."""
    shingles = hash_shingles(words, seeding.seed_words)
    n_windows = max(len(shingles.values) - seeding.window + 1, 0)
    min_hashes = shingles.values[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, seeding.window):
        shifted = shingles.values[offset : offset + n_windows]
        min_offsets[shifted < min_hashes] = offset
        np.minimum(min_hashes, shifted, out=min_hashes)
    window_starts = concat_ranges(
        shingles.offsets[:-1], np.maximum(shingles.lengths - seeding.window + 1, 0)
    )
    min_indices = np.full(len(shingles.values), -1)
    min_indices[window_starts] = window_starts + min_offsets[window_starts]
    return shingles, min_indices


def _indices_to_mask(indices: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size + 1, bool)
    mask[indices] = True
    return mask[:-1]


def _build_seed_sets(seeding: SeedConfig, texts: RaggedArray) -> RaggedArray:
    return distinct(hash_shingles(_hash_words(texts), seeding.seed_words))


def _find_candidate_spans(
    row_indices: np.ndarray, positions: np.ndarray, seeding: SeedConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last shared seed of each span whose length offsets its unshared seeds.

    A substituted or deleted word invalidates at most ``seed_words`` seeds. A word inserted in the
    copy invalidates one fewer in the source and costs one less.
    """
    width = seeding.seed_words
    min_cost = min((EDIT_COST + 1) / width, EDIT_COST / (width - 1))
    deltas = np.diff(positions, prepend=0)
    is_boundary = (np.diff(row_indices, prepend=-1) > 0) | (
        deltas > width + seeding.max_gap
    )
    scores = np.cumsum(np.where(is_boundary, 0, deltas - (deltas - 1) * min_cost))
    scores -= np.cumsum(is_boundary) * 2 * (positions.max(initial=0) + width)
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
    last_seeds = np.searchsorted(-suffix_max, width - scores, "right") - 1
    first_seeds = np.flatnonzero(
        positions[last_seeds] + width - positions >= seeding.least_core
    )
    last_seeds = np.maximum.accumulate(last_seeds[first_seeds])
    is_disjoint = np.ones(len(first_seeds) + 1, bool)
    is_disjoint[1:-1] = first_seeds[1:] > last_seeds[:-1]
    return first_seeds[is_disjoint[:-1]], last_seeds[is_disjoint[1:]]


def _find_regions(
    seeding: SeedConfig, texts: RaggedArray, holders: DocFrequencyLookup
) -> tuple[np.ndarray, Columns]:
    """Find runs of shared seeds that could be a passage or the source of one.

    ``is_shared`` holds one byte per word: the rarity class of the seed starting at that word, or 0
    if the seed is not shared.
    """
    words = _hash_words(texts)
    shingles = hash_shingles(words, seeding.seed_words)
    doc_freqs = holders(shingles.values)
    is_shared_seed = doc_freqs > 1
    rarity_classes = np.zeros(len(words.values), np.uint8)
    shared_indices = concat_ranges(words.offsets[:-1], shingles.lengths)[is_shared_seed]
    rarity_classes[shared_indices] = np.searchsorted(
        _RARITY_THRESHOLDS, doc_freqs[is_shared_seed], "right"
    )

    row_indices = shingles.where(is_shared_seed).owners
    positions = np.flatnonzero(is_shared_seed) - shingles.offsets[row_indices]
    first_seeds, last_seeds = _find_candidate_spans(row_indices, positions, seeding)
    row_indices = row_indices[first_seeds]
    starts = positions[first_seeds]
    lengths = positions[last_seeds] + seeding.seed_words - starts
    word_indices = concat_ranges(words.offsets[row_indices] + starts, lengths)
    offsets = lengths_to_offsets(lengths)
    rarity_classes = rarity_classes[word_indices]
    # Drop the rarity of seeds that extend past the region, so it cannot distinguish equal regions.
    tail_indices = offsets[1:, None] - np.arange(1, seeding.seed_words)
    rarity_classes[tail_indices] = rarity_classes[tail_indices] > 0
    return row_indices, {
        "first_word": starts,
        "words": RaggedArray(words.values[word_indices], offsets).to_binary(),
        "is_shared": RaggedArray(rarity_classes, offsets).to_binary(),
    }


def _region_digest() -> Column:
    return F.unhex(F.sha2(F.concat("words", "is_shared"), 256)).alias("digest")


def _deduplicate_regions(regions: DataFrame) -> DataFrame:
    first = F.min(F.struct(*DOCUMENT_KEY, "first_word")).alias("first")
    return (
        regions.groupBy("words", "is_shared")
        .agg(first)
        .select("words", "is_shared", _region_digest(), "first.*")
        .withColumn("region", F.monotonically_increasing_id())
    )


def _propagate_to_duplicate_regions(
    regions: DataFrame,
    unique_regions: DataFrame,
    aligned: DataFrame,
    seeding: SeedConfig,
) -> DataFrame:
    """Propagate passages to all identical regions, and emit each later copy as a full passage."""
    passage = F.struct("start", "stop", "source_id", "edits")
    passages_by_region = aligned.groupBy("region").agg(
        F.collect_set(passage).alias("passages")
    )
    lookup = unique_regions.select(
        "digest", "region", F.col("doc_id").alias("source_id")
    )
    lookup = lookup.join(passages_by_region, "region", "left").hint("shuffle_hash")
    full_spans = regions.select(
        *DOCUMENT_KEY,
        "first_word",
        _region_digest(),
        F.lit(0).alias("start"),
        (F.length("words") / _HASH_BYTES).cast("int").alias("stop"),
        F.lit(0).alias("edits"),
    )
    is_duplicate = (F.col("doc_id") > F.col("source_id")) & (
        F.col("stop") >= seeding.min_words
    )
    inherited = F.coalesce("passages", F.array())
    passages = F.when(is_duplicate, F.array_append(inherited, passage)).otherwise(
        inherited
    )
    return (
        join_dimension(full_spans, lookup, "digest")
        .select(*DOCUMENT_KEY, "first_word", F.inline(passages))
        .withColumns(
            {bound: F.col(bound) + F.col("first_word") for bound in ("start", "stop")}
        )
        .drop("first_word")
    )


def _extract_seed_batches(
    seeding: SeedConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    n_seeds = seeding.min_words - seeding.seed_words + 1
    for batch, _ in slice_batches(batches, "words"):
        words = RaggedArray.from_binary(batch["words"], np.uint32)
        is_shared = RaggedArray.from_binary(batch["is_shared"]).values > 0
        (short, min_indices), long = _winnow(words, seeding), hash_shingles(
            words, seeding.min_words
        )
        short_pos, long_pos = (
            concat_ranges(words.offsets[:-1], shingles.lengths)
            for shingles in (short, long)
        )
        n_shared = lengths_to_offsets(is_shared)
        is_all_shared = n_shared[long_pos + n_seeds] - n_shared[long_pos] == n_seeds
        for shingles, width, is_seed in (
            (
                short,
                seeding.seed_words,
                _indices_to_mask(min_indices, len(min_indices)) & is_shared[short_pos],
            ),
            (long, seeding.min_words, is_all_shared),
        ):
            seeds = shingles.where(is_seed)
            yield {
                name: batch[name].take(seeds.owners) for name in ("doc_id", "region")
            } | {
                "seed": seeds.values.view(np.int64),
                "at": np.flatnonzero(is_seed) - shingles.offsets[seeds.owners],
                "width": np.full(len(seeds.values), width),
            }


def _extract_seeds(regions: DataFrame, seeding: SeedConfig) -> DataFrame:
    return map_batches(
        regions.select("doc_id", "region", "words", "is_shared"),
        partial(_extract_seed_batches, seeding),
        "seed long, doc_id long, region long, at int, width int",
    )


def _find_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Return the first occurrence of each seed that appears in multiple documents."""
    first = F.min(F.struct("doc_id", "region", "at")).alias("first")
    return (
        seeds.groupBy("seed")
        .agg(first, F.max("doc_id").alias("last"))
        .filter("first.doc_id < last")
        .select("seed", "first.*")
        .toDF("seed", "source_id", "source", "source_at")
    )


def _pair_regions(
    regions: DataFrame, matched_seeds: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Pair each region with the earlier regions where its seeds first occur, and list those seeds.

    A long region may be in many pairs, so each pair includes only the words around its seeds.
    Pairs whose seeds span too few words are deferred to the search of all occurrences.
    """
    margin = seeding.min_words + seeding.max_gap

    def seed_span(position_col: str) -> Column:
        return F.struct(
            F.min(position_col).alias("start"),
            F.expr(f"max({position_col} + width) AS stop"),
        )

    def slice_context(span: Column, words_col: str) -> dict[str, Column]:
        offset = F.greatest(span.start - margin, F.lit(0))
        n_bytes = (span.stop + margin - offset) * _HASH_BYTES
        excerpt = F.substring(words_col, offset * _HASH_BYTES + 1, n_bytes)
        return {words_col: excerpt, f"{words_col}_skipped": offset}

    target_span = F.col("core")
    source_span = F.col("source_core")
    seeds = F.flatten(F.collect_list(F.array("at", "source_at", "width"))).alias(
        "seeds"
    )
    shared_seeds = (
        matched_seeds.filter("doc_id > source_id")
        .groupBy("region", "source", "source_id")
        .agg(
            seeds,
            seed_span("at").alias("core"),
            seed_span("source_at").alias("source_core"),
        )
        .filter(
            F.least(
                target_span.stop - target_span.start,
                source_span.stop - source_span.start,
            )
            >= seeding.least_core
        )
    )
    sources = regions.select(
        F.col("region").alias("source"), F.col("words").alias("source_words")
    )
    with_source = join_dimension(shared_seeds, sources, "source").withColumns(
        slice_context(source_span, "source_words")
    )
    pairs = join_dimension(with_source, regions.select("region", "words"), "region")
    n_partitions = shuffle_partition_count(regions.sparkSession)
    return pairs.withColumns(slice_context(target_span, "words")).repartition(
        n_partitions, "region", "source"
    )


def _align_pairs(
    seeding: SeedConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    word_cols = ("words", "source_words")
    for batch in batches:
        targets, sources = (
            RaggedArray.from_binary(batch[name], np.uint32) for name in word_cols
        )
        target_offsets, source_offsets = (
            batch[f"{name}_skipped"].to_numpy() for name in word_cols
        )
        rows, passages = [], []
        for row, seeds in enumerate(RaggedArray.from_lists(batch["seeds"])):
            target_pos, source_pos, widths = seeds.astype(np.int64).reshape(-1, 3).T
            matches = merge_seeds(
                target_pos - target_offsets[row],
                source_pos - source_offsets[row],
                widths,
            )
            target = memoryview(targets[row])
            source = memoryview(sources[row])
            passages += find_common_passages(
                matches, target, source, seeding.min_words, seeding.max_gap
            )
            rows += [row] * (len(passages) - len(rows))
        rows = np.array(rows, int)
        starts, stops, edits = (
            np.array(passages, int).reshape(-1, len(Passage._fields)).T
        )
        offsets = target_offsets[rows]
        spans = {
            "start": starts + offsets,
            "stop": stops + offsets,
            "edits": edits.copy(),
        }
        yield {name: batch[name].take(rows) for name in ("region", "source_id")} | spans


def _find_uncovered_seeds(
    seeding: SeedConfig,
    row_indices: np.ndarray,
    positions: np.ndarray,
    rarity_classes: np.ndarray,
    is_covered: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the uncovered candidate seeds and of the subset that must be searched.

    A passage no longer than the margin can be found from any of its seeds, so searching its rarest
    uncovered seed is enough. That seed lies in a span of seeds that are covered or no rarer.
    """

    def measure_spans(
        seed_indices: np.ndarray | slice,
    ) -> tuple[np.ndarray, np.ndarray]:
        seed_positions = positions[seed_indices]
        ends = find_span_ends(
            row_indices[seed_indices], seed_positions, seeding.seed_words
        )
        return ends, seed_positions[ends] + seeding.seed_words - seed_positions

    ends, lengths = measure_spans(slice(None))
    has_min_length = lengths >= seeding.min_words
    exceeds_margin = lengths > seeding.margin
    is_candidate = in_candidate_spans(ends, has_min_length)
    is_searched = in_candidate_spans(ends, exceeds_margin)
    seed_indices = np.flatnonzero(
        in_candidate_spans(ends, has_min_length & ~exceeds_margin)
    )
    for rarity in range(1, len(_RARITY_THRESHOLDS) + 1):
        is_searched[seed_indices[rarity_classes[seed_indices] == rarity]] = True
        seed_indices = seed_indices[
            (rarity_classes[seed_indices] > rarity) | is_covered[seed_indices]
        ]
        ends, lengths = measure_spans(seed_indices)
        seed_indices = seed_indices[
            in_candidate_spans(ends, lengths >= seeding.min_words)
        ]
    return is_candidate & ~is_covered, is_searched & ~is_covered


def _list_occurrences(seeding: SeedConfig, regions: pa.Table) -> Columns:
    """List each shared seed occurrence with its region's ``row`` and the word ``before`` it.

    ``before`` is defined as in :class:`SeedOccurrence`. ``is_open`` marks seeds that could be in a
    passage and contain a word that no known passage covers. In each passage with such seeds, at
    least one is marked ``is_searched``. ``is_target`` and ``is_source`` flag the unpruned roles.
    """
    words = RaggedArray.from_binary(regions["words"], np.uint32)
    coverage_deltas = np.zeros(len(words.values) + 1, np.int64)
    for name, delta in ("starts", 1), ("stops", -1):
        bounds = RaggedArray.from_lists(regions[name])
        np.add.at(coverage_deltas, words.offsets[bounds.owners] + bounds.values, delta)
    n_uncovered = lengths_to_offsets(np.cumsum(coverage_deltas[:-1]) == 0)
    shingles = hash_shingles(words, seeding.seed_words)
    word_indices = concat_ranges(words.offsets[:-1], shingles.lengths)
    rarity_classes = RaggedArray.from_binary(regions["is_shared"]).values
    is_shared = rarity_classes[word_indices] > 0
    seeds = shingles.where(is_shared)
    word_indices = word_indices[is_shared]
    row_indices = seeds.owners
    positions = word_indices - words.offsets[row_indices]
    is_covered = (
        n_uncovered[word_indices + seeding.seed_words] == n_uncovered[word_indices]
    )
    pruned_roles = rarity_classes[word_indices] & (NO_TARGET | NO_SOURCE)
    is_uncovered, is_searched = _find_uncovered_seeds(
        seeding,
        row_indices,
        positions,
        rarity_classes[word_indices] ^ pruned_roles,
        is_covered,
    )
    has_predecessor = (np.diff(word_indices, prepend=-2) == 1) & (
        np.roll(is_searched, 1) | ~is_searched
    )
    return {
        "row": row_indices,
        "section": word_indices - positions % SECTION_WORDS,
        "doc_id": to_numpy(regions["doc_id"])[row_indices],
        "seed": seeds.values.view(np.int64),
        "at": positions,
        "before": np.where(
            has_predecessor, words.values[word_indices - 1].astype(np.int64), -1
        ),
        "is_open": is_uncovered,
        "is_searched": is_searched,
        "is_target": is_searched & (pruned_roles & NO_TARGET == 0),
        "is_source": pruned_roles & NO_SOURCE == 0,
    }


def _aggregate_by_seed(entries: Columns) -> tuple[Columns, np.ndarray]:
    """Aggregate entries sorted by seed, returning per-seed totals and each entry's group index.

    For both sources and targets, the totals hold the count, the minimum id, the word ``before`` the
    seed at that id, and the minimum id with a different preceding word (``unlike``). Target ids are
    bitwise inverted, so their minimum is the latest document.
    """
    is_first = differs_from_previous(entries["seed"])
    group_starts = np.flatnonzero(is_first)
    group_indices = np.cumsum(is_first) - 1
    totals = {"seed": entries["seed"][group_starts]}
    for side in "source", "target":
        ids = entries[f"{side}_id"]
        prev_words = entries[f"{side}_before"]
        min_ids = np.minimum.reduceat(ids, group_starts)
        min_id_words = np.maximum.reduceat(
            np.where(ids == min_ids[group_indices], prev_words, -1), group_starts
        )
        mismatch_ids = np.where(
            prev_words == min_id_words[group_indices],
            entries.get(f"{side}_unlike", _NO_ID),
            ids,
        )
        totals |= {
            f"n_{side}s": np.add.reduceat(entries[f"n_{side}s"], group_starts),
            f"{side}_id": min_ids,
            f"{side}_before": min_id_words,
            f"{side}_unlike": np.minimum.reduceat(mismatch_ids, group_starts),
        }
    return totals, group_indices


def _min_partner_id(totals: Columns, side: str, prev_words: np.ndarray) -> np.ndarray:
    """Return the minimum id on ``side`` that is not already paired through the preceding seed."""
    is_same_word = (prev_words == totals[f"{side}_before"]) & (prev_words >= 0)
    return np.where(is_same_word, totals[f"{side}_unlike"], totals[f"{side}_id"])


def _emit_seed_stats(seeding: SeedConfig, n_buckets: int, block: pa.Table) -> pa.Table:
    """Send the block's first source, last target and counts for each seed to that seed's bucket."""
    occurrences = _list_occurrences(seeding, block)
    order = np.flatnonzero(occurrences["is_source"] | occurrences["is_target"])
    order = order[np.argsort(occurrences["seed"][order], kind="stable")]
    seeds, sections, ids, prev_words = (
        occurrences.pop(name)[order] for name in ("seed", "section", "doc_id", "before")
    )
    entries = {"seed": seeds}
    for side, sort_keys in ("source", ids), ("target", ~ids):
        has_role = occurrences[f"is_{side}"][order]
        is_counted = has_role.copy()
        is_counted[has_role] = differs_from_previous(
            seeds[has_role], sections[has_role]
        )
        entries |= {
            f"n_{side}s": is_counted,
            f"{side}_id": np.where(has_role, sort_keys, _NO_ID),
            f"{side}_before": np.where(has_role, prev_words, -1),
        }
    totals, _ = _aggregate_by_seed(entries)
    block_ids = pa.repeat(block["tile"][0], len(totals["seed"]))
    buckets = (totals["seed"].view(np.uint64) >> 32) * np.uint64(n_buckets) >> 32
    return pack_payloads(
        pa.table(totals | {"block": block_ids}), buckets.astype(np.int32)
    )


def _emit_unresolved_totals(parcels: pa.Table) -> pa.Table:
    """Send the totals of a bucket's unresolved seeds back to the blocks that contain them."""
    stats = unpack_payloads(parcels)
    target_seeds = (
        stats["seed"].filter(to_numpy(stats["n_targets"]) > 0).combine_chunks()
    )
    stats = stats.filter(pc.is_in(stats["seed"], target_seeds)).sort_by("seed")
    totals, group_indices = _aggregate_by_seed(
        {name: to_numpy(stats[name]) for name in stats.column_names}
    )
    has_partner = (
        _min_partner_id(totals, "source", totals["target_before"])
        < ~totals["target_id"]
    )
    is_unresolved = (has_partner | (totals["source_id"] < ~totals["target_unlike"]))[
        group_indices
    ]
    return pack_payloads(
        pa.table(totals),
        to_numpy(stats["block"])[is_unresolved],
        group_indices[is_unresolved],
    )


def _assign_roles(seeding: SeedConfig, block: pa.Table, parcels: pa.Table) -> pa.Table:
    """Return the block's regions with unresolved seeds, listing their occurrences in ``holders``.

    Each entry represents all positions of a seed within one section, from ``at`` to the
    corresponding element of ``lasts``.
    """
    regions = {name: block[name] for name in ("doc_id", "region", "words")}
    if not len(parcels):
        null_columns = dict.fromkeys(
            ("states", "lasts", "holders"), pa.nulls(len(block))
        )
        return pa.table(regions | null_columns)[:0]
    totals, occurrences = unpack_payloads(parcels).sort_by("seed"), _list_occurrences(
        seeding, block
    )
    offsets = RaggedArray.from_binary(block["is_shared"]).offsets
    states = np.zeros(offsets[-1], np.uint8)
    indices = offsets[occurrences["row"]] + occurrences["at"]
    states[indices] = np.where(
        occurrences["is_searched"], _STATE_SEARCHED, occurrences["is_open"]
    )
    regions["states"] = RaggedArray(states, offsets).to_binary()

    indices, is_unresolved = search_sorted_ids(
        to_numpy(totals["seed"]), occurrences["seed"]
    )
    occurrences = {name: column[is_unresolved] for name, column in occurrences.items()}
    totals = totals.take(indices[is_unresolved])
    occurrences |= {name: to_numpy(totals[name]) for name in totals.column_names}
    ids = occurrences["doc_id"]
    prev_words = occurrences["before"]
    is_source = occurrences["is_source"] & (
        _min_partner_id(occurrences, "target", prev_words) < ~ids
    )
    is_target = occurrences["is_target"] & (
        _min_partner_id(occurrences, "source", prev_words) < ids
    )

    selected = np.flatnonzero(is_source | is_target)
    selected = selected[
        np.lexsort((occurrences["seed"][selected], occurrences["section"][selected]))
    ]
    group_starts = np.flatnonzero(
        differs_from_previous(
            occurrences["seed"][selected], occurrences["section"][selected]
        )
    )
    first_indices = selected[group_starts]
    fields = {
        name: occurrences[name][first_indices]
        for name in ("seed", "at", "n_sources", "n_targets")
    }
    for name, has_role in ("is_source", is_source), ("is_target", is_target):
        fields[name] = np.logical_or.reduceat(has_role[selected], group_starts)
    counts = np.bincount(occurrences["row"][first_indices], minlength=len(block))
    regions["lasts"] = to_lists(
        np.maximum.reduceat(occurrences["at"][selected], group_starts), counts
    )
    regions["holders"] = to_lists(pa.record_batch(fields).to_struct_array(), counts)
    return pa.table(regions).filter(counts > 0)


def _compute_block_count(regions: DataFrame) -> int:
    n_words = regions.agg(F.sum(F.length("is_shared"))).first()[0] or 0
    return tile_count(regions.sparkSession, n_words, MIN_BLOCK_WORDS, BLOCK_WORDS)


def _filter_candidate_regions(
    regions: DataFrame, known_passages: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Keep regions that could contain a passage, or the source of one that is not fully known."""
    covered_prefixes = (
        known_passages.filter("start = 0")
        .groupBy("region")
        .agg(F.max("stop").alias("n_covered"))
    )
    flagged = regions.join(
        covered_prefixes.hint("shuffle_hash"), "region", "left"
    ).withColumn("is_settled", F.col("n_covered").eqNullSafe(F.length("is_shared")))
    return materialize_and_clean_shuffles(
        prune_seed_roles(flagged, _compute_block_count(regions), *seeding.limits)
    )


def _find_unresolved_occurrences(
    regions: DataFrame, known_passages: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Return regions with the seed occurrences where an earlier match reaches uncovered words.

    Occurrences stay in their region's block. Only per-seed totals are shuffled, to buckets and back.
    """
    spans = known_passages.groupBy("region").agg(
        *(F.collect_list(bound).alias(f"{bound}s") for bound in ("start", "stop"))
    )
    n_blocks = _compute_block_count(regions)
    projected = regions.select("doc_id", "region", "words", "is_shared")
    regions_with_spans = projected.join(spans.hint("shuffle_hash"), "region", "left")
    blocks = repartition_by_tile(
        regions_with_spans.withColumn("tile", hash_block(n_blocks, "region")), n_blocks
    )
    stats = map_tiles(
        blocks, partial(_emit_seed_stats, seeding, n_blocks), PAYLOAD_SCHEMA
    )
    totals = map_tiles(
        repartition_by_tile(stats, n_blocks), _emit_unresolved_totals, PAYLOAD_SCHEMA
    )
    assign_roles = partial(_assign_roles, seeding)
    return materialize_and_clean_shuffles(
        cogroup_tiles(
            blocks,
            repartition_by_tile(totals, n_blocks),
            assign_roles,
            _OCCURRENCES_SCHEMA,
        )
    )


def _search_all_occurrences(
    regions: DataFrame, known_passages: DataFrame, seeding: SeedConfig, group_size: int
) -> DataFrame:
    """Find passages around the seeds that ``known_passages`` leaves uncovered."""
    candidate_regions = _filter_candidate_regions(regions, known_passages, seeding)
    occurrences = _find_unresolved_occurrences(
        candidate_regions, known_passages, seeding
    )
    release_materialized(candidate_regions)
    tile_results = materialize_and_clean_shuffles(
        _search_tiles(occurrences, seeding, group_size)
    )
    fully_aligned = _align_full_regions(
        occurrences, tile_results.filter("is_unfinished"), seeding
    )
    result = materialize_and_clean_shuffles(
        tile_results.select(fully_aligned.columns)
        .dropna(subset="edits")
        .union(fully_aligned)
    )
    release_materialized(occurrences, tile_results)
    return result


def _search_tiles(
    holders: DataFrame, seeding: SeedConfig, group_size: int
) -> DataFrame:
    """Compare each seed's occurrences in tiles and return the passages with their ``source``.

    ``is_unfinished`` marks region pairs that still have unaligned words. A candidate pair that was
    not aligned at all has the span that it could cover and null ``edits``.
    """
    n_source_groups, n_target_groups = (
        F.ceil(F.col(name) / group_size) for name in ("n_sources", "n_targets")
    )
    group_cols = {
        f"own_{side}s": F.when(
            F.col(f"is_{side}"), F.pmod(F.xxhash64("doc_id", "at"), n_groups)
        )
        for side, n_groups in (("source", n_source_groups), ("target", n_target_groups))
    }
    own_source_group, own_target_group = map(F.col, group_cols)

    def make_cell(source_group: Column, target_group: Column) -> Column:
        return F.struct(
            source_group.alias("source_group"), target_group.alias("target_group")
        )

    def list_cells(
        role_col: str, n_groups: Column, cell_fn: Callable[[Column], Column]
    ) -> Column:
        cells = F.transform(F.sequence(F.lit(0), n_groups - 1), cell_fn)
        return F.when(F.col(role_col), cells).otherwise(F.array())

    cells = F.array_union(
        list_cells(
            "is_source",
            n_target_groups,
            lambda group: make_cell(own_source_group, group),
        ),
        list_cells(
            "is_target",
            n_source_groups,
            lambda group: make_cell(group, own_target_group),
        ),
    )
    region_cols = ("doc_id", "region", "words", "states")
    with_cells = (
        holders.select(*region_cols, F.inline(F.arrays_zip("holders", "lasts")))
        .select(*region_cols, "holders.*", F.col("lasts").alias("last"))
        .withColumns(group_cols)
        .withColumn("cells", cells)
    )
    n_rows = with_cells.agg(F.sum(F.size("cells"))).first()[0] or 0
    n_tiles = tile_count(holders.sparkSession, n_rows, MIN_TILE_ROWS, TILE_ROWS)
    offset = F.greatest(F.col("at") - seeding.margin, F.lit(0))
    n_words = F.col("last") + seeding.seed_words + seeding.margin - offset
    excerpts = with_cells.select(
        *("seed", "doc_id", "region", *group_cols),
        offset.alias("skipped"),
        *((F.col(name) - offset).alias(name) for name in ("at", "last")),
        F.substring("words", offset * _HASH_BYTES + 1, n_words * _HASH_BYTES).alias(
            "words"
        ),
        F.when(F.col("is_target"), F.substring("states", offset + 1, n_words)).alias(
            "states"
        ),
        F.length("states").alias("region_words"),
        F.inline("cells"),
    ).withColumns(
        {
            "is_source": own_source_group.eqNullSafe(F.col("source_group")),
            "is_target": own_target_group.eqNullSafe(F.col("target_group")),
            "tile": hash_block(n_tiles, "seed", "source_group", "target_group"),
        }
    )
    tiles = repartition_by_tile(excerpts.drop(*group_cols), n_tiles)
    schema = f"{_PASSAGE_SCHEMA}, source long, is_unfinished boolean"
    return map_tiles(tiles, partial(_search_tile, seeding), schema)


def _search_tile(seeding: SeedConfig, tile: pa.Table) -> pa.Table:
    cell_cols = ("seed", "source_group", "target_group")
    sort_keys = [
        (name, "ascending") for name in (*cell_cols, "doc_id", "words", "at", "skipped")
    ]
    order = to_numpy(pc.sort_indices(tile, sort_keys))
    is_first = differs_from_previous(
        *(to_numpy(tile[name])[order] for name in cell_cols)
    )
    cell_ids = np.cumsum(is_first)
    cell_offsets = np.append(np.flatnonzero(is_first), len(tile))
    cell_bytes = np.add.reduceat(
        to_numpy(pc.binary_length(tile["words"]))[order], cell_offsets[:-1]
    )
    tile, results = tile.combine_chunks(), set()
    for batch in iter_batch_ranges(cell_bytes, SCREENED_WORDS * _HASH_BYTES):
        rows = slice(cell_offsets[batch.start], cell_offsets[batch.stop])
        results.update(_search_cells(seeding, tile.take(order[rows]), cell_ids[rows]))
    return pa.table(
        {
            name: [row[i] for row in results]
            for i, name in enumerate(_SEARCH_RESULT_COLUMNS)
        }
    )


def _search_cells(
    seeding: SeedConfig, rows: pa.Table, cell_ids: np.ndarray
) -> Iterator[tuple]:
    """Yield ``_SEARCH_RESULT_COLUMNS`` for each target's candidate pairs if few, else its passages."""
    doc_ids, region_ids, offsets, n_words = (
        to_numpy(rows[name]) for name in ("doc_id", "region", "skipped", "region_words")
    )
    words = RaggedArray.from_binary(rows["words"], np.uint32)
    states = RaggedArray.from_binary(rows["states"])
    occurrence_fields = (
        to_numpy(rows[name]) for name in ("at", "last", "is_source", "is_target")
    )
    excerpts = Excerpts(cell_ids, doc_ids, words, *occurrence_fields)
    high_fanout_targets = []

    def make_result(
        target: int, source: int, passage: Passage, shift: int, is_unfinished: bool
    ) -> tuple:
        span = (bound + offsets[target] + shift for bound in passage[:2])
        return (
            region_ids[target],
            *span,
            doc_ids[source],
            passage.edits,
            region_ids[source],
            bool(is_unfinished),
        )

    candidate_filter = CandidateFilter(excerpts, *seeding.limits, seeding.margin)
    is_partial = words.lengths < n_words
    for target, sources in candidate_filter.likely_sources():
        if sources is None:
            high_fanout_targets.append(target)
        elif len(sources) <= MAX_PAIRED_SOURCES * candidate_filter.n_places[target]:
            for source, *span in sources:
                yield make_result(target, source, Passage(*span, None), 0, True)
        else:
            seeds = UncoveredSeeds(words[target], states[target], *seeding.limits)
            for source, *span in sources:
                for passage in seeds.passages(words[source], *span, seeding.margin):
                    yield make_result(
                        target, source, passage, 0, is_partial[[target, source]].any()
                    )

    for cell_id, target_rows in groupby(high_fanout_targets, cell_ids.__getitem__):
        for targets in _batch_positions(
            _iter_seed_positions(seeding, excerpts, target_rows, states)
        ):
            source_rows = np.flatnonzero(excerpts.is_source & (cell_ids == cell_id))
            sources = _iter_seed_positions(seeding, excerpts, source_rows)
            for target, source, passage in _align_in_batches(seeding, targets, sources):
                is_unfinished = any(
                    len(pos.holder.words) < n_words[pos.row] for pos in (target, source)
                )
                yield make_result(
                    target.row, source.row, passage, target.skipped, is_unfinished
                )


class _SeedPosition(NamedTuple):
    """A seed position in excerpt ``row``; ``skipped`` is the word offset of ``holder`` within it."""

    row: int
    skipped: int
    holder: SeedOccurrence


def _iter_seed_positions(
    seeding: SeedConfig,
    excerpts: Excerpts,
    rows: Iterable[int],
    states: RaggedArray | None = None,
) -> Iterator[_SeedPosition]:
    """Yield the seed's positions in the given excerpts, or only searched ones if given ``states``."""
    width = seeding.seed_words
    for row in rows:
        words = excerpts.words[row]
        first_pos = excerpts.at[row]
        seed = words[first_pos : first_pos + width].tobytes()
        for pos in range(first_pos, excerpts.last[row] + 1):
            if words[pos : pos + width].tobytes() != seed:
                continue
            has_predecessor, n_searched = pos > 0, 0
            if states is not None:
                is_searched = np.append(states[row] == _STATE_SEARCHED, False)
                has_predecessor = is_searched[pos - 1]
                n_searched = int(is_searched[pos:].argmin())
                if not n_searched:
                    continue
            offset = max(pos - seeding.margin, 0)
            prev_word = int(words[pos - 1]) if has_predecessor else -1
            context = words[offset : pos + width + seeding.margin]
            occurrence = SeedOccurrence(
                int(excerpts.doc_ids[row]), context, pos - offset, prev_word, n_searched
            )
            yield _SeedPosition(row, offset, occurrence)


def _batch_positions(
    positions: Iterator[_SeedPosition],
) -> Iterator[list[_SeedPosition]]:
    while batch := list(islice(positions, OCCURRENCES_PER_GROUP)):
        yield batch


def _align_in_batches(
    seeding: SeedConfig,
    targets: Sequence[_SeedPosition],
    sources: Iterator[_SeedPosition],
) -> Iterator[tuple[_SeedPosition, _SeedPosition, Passage]]:
    """Align targets with their sources, indexing one bounded batch of sources at a time."""

    def get_keys(positions: Sequence[_SeedPosition]) -> np.ndarray:
        return np.array([(pos.holder.doc_id, pos.holder.before) for pos in positions]).T

    target_keys = get_keys(targets)
    for batch in _batch_positions(sources):
        if matched_targets := list(
            compress(targets, has_earlier_partner(target_keys, get_keys(batch)))
        ):
            source_index = SourceIndex([pos.holder for pos in batch], *seeding.limits)
            for target, source, passage in source_index.passages(
                [pos.holder for pos in matched_targets]
            ):
                yield matched_targets[target], batch[source], passage


def _align_regions(
    seeding: SeedConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    current_region = seeds = None
    for batch in batches:
        words, source_words = (
            RaggedArray.from_binary(batch[name], np.uint32)
            for name in ("words", "others")
        )
        states, rows, passages = RaggedArray.from_binary(batch["states"]), [], []
        pairs = zip(*(batch[name].to_pylist() for name in ("region", "start", "stop")))
        for row, (region, *span) in enumerate(pairs):
            if region != current_region:
                current_region = region
                seeds = UncoveredSeeds(words[row], states[row], *seeding.limits)
            passages += seeds.passages(source_words[row], *span, seeding.margin)
            rows += [row] * (len(passages) - len(rows))
        spans = np.array(passages, int).reshape(-1, len(Passage._fields)).T.copy()
        keys = {
            name: batch[name].take(np.array(rows, int))
            for name in ("region", "source_id")
        }
        yield keys | dict(zip(Passage._fields, spans))


def _align_full_regions(
    holders: DataFrame, pairs: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Align each ``region`` with its ``source`` regions sequentially, using all shared seeds."""
    sources = holders.selectExpr("region AS source", "words AS others")
    span_aggs = F.min("start").alias("start"), F.max("stop").alias("stop")
    pairs = join_dimension(
        pairs.groupBy("region", "source", "source_id").agg(*span_aggs),
        sources,
        "source",
    )
    pairs = join_dimension(pairs, holders.select("region", "words", "states"), "region")
    salt = F.pmod(F.xxhash64("source_id"), F.ceil(F.length("states") / WORDS_PER_BATCH))
    partitioned = pairs.repartition(
        shuffle_partition_count(holders.sparkSession), "region", salt
    )
    sorted_pairs = partitioned.sortWithinPartitions("region", "source_id", "others")
    return map_batches(sorted_pairs, partial(_align_regions, seeding), _PASSAGE_SCHEMA)


def _merge_overlaps(passages: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn(
            "opens", F.col("start") > F.coalesce(prev_max_stop, F.lit(-1))
        )
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min("source_id").alias("source_id"),
        )
        .drop("span")
    )
