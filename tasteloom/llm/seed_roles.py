"""Prune seeds that cannot be targets or sources before enumerating their occurrences.

The larger the corpus, the more seeds are shared by chance or through boilerplate. However, the text
that a copy retains must occur in an earlier document, and the text copied from a source must occur
in a later one that is not yet settled. Each fragment (a shingle one word shorter than a seed) is
checked for such occurrences. Fragments without them imply edits, and too many rule out a passage.

A fragment takes one entry per block regardless of frequency. Hash collisions only reduce pruning.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tasteloom.functions.arrow import to_numpy
from tasteloom.llm.chaining import EDIT_COST
from tasteloom.llm.ragged import RaggedArray, concat_ranges
from tasteloom.llm.screening import in_candidate_spans, differs_from_previous
from tasteloom.llm.words import hash_shingles
from tasteloom.operators.tiles import (
    cogroup_tiles,
    hash_block,
    map_tiles,
    repartition_by_tile,
)

# Bit flags set in a shared seed's ``is_shared`` byte for the roles that have been pruned.
NO_TARGET, NO_SOURCE = np.uint8(64), np.uint8(128)

# Edit counting is vectorized over chunks of this many words. Edits across a boundary are missed.
_PIECE_WORDS = 512
_NO_ID = np.iinfo(np.int64).min


def prune_seed_roles(
    regions: DataFrame, n_blocks: int, width: int, min_words: int, max_gap: int
) -> DataFrame:
    """Return the regions where a seed still has a role, with pruned roles flagged in ``is_shared``.

    A region marked ``is_settled`` needs no more sources, but can still be a source itself.
    """
    projected = regions.select("doc_id", "region", "words", "is_shared", "is_settled")
    blocks = repartition_by_tile(
        projected.withColumn("tile", hash_block(n_blocks, "region")), n_blocks
    )
    requests = map_tiles(
        blocks,
        partial(_build_bucket_requests, width, n_blocks),
        "tile int, block int, keys binary, firsts binary, lasts binary",
    )
    responses = map_tiles(
        repartition_by_tile(requests, n_blocks),
        _build_block_responses,
        "tile int, bucket int, has_earlier binary, has_later binary, lasts binary",
    )
    return cogroup_tiles(
        blocks,
        repartition_by_tile(responses, n_blocks),
        partial(_mark_block, width, min_words, max_gap, n_blocks),
        "doc_id long, region long, words binary, is_shared binary",
    )


def _id_ranges_by_key(
    keys: np.ndarray, min_ids: np.ndarray, max_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, the inverse indices, and the minimum and maximum id per key."""
    order = np.argsort(keys)
    inverse = np.empty(len(keys), np.int32)
    is_first = differs_from_previous(keys[order])
    starts, inverse[order] = np.flatnonzero(is_first), np.cumsum(is_first) - 1
    id_ranges = np.minimum.reduceat(min_ids[order], starts), np.maximum.reduceat(
        max_ids[order], starts
    )
    return keys[order[starts]], inverse, *id_ranges


def _extract_fragments(
    width: int, n_buckets: int, block: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return each fragment's document id, followed by :func:`_id_ranges_by_key` of the fragments.

    The upper 32 bits of a fragment's key identify its bucket.
    """
    shingles = hash_shingles(
        RaggedArray.from_binary(block["words"], np.uint32), width - 1
    )
    ids, is_settled = (
        to_numpy(block[n]).repeat(shingles.lengths) for n in ("doc_id", "is_settled")
    )
    keys = shingles.values % np.uint64(n_buckets << 32)
    return ids, *_id_ranges_by_key(keys, ids, np.where(is_settled, _NO_ID, ids))


def _build_bucket_requests(width: int, n_buckets: int, block: pa.Table) -> pa.Table:
    _, keys, _, min_ids, max_ids = _extract_fragments(width, n_buckets, block)
    offsets = np.searchsorted(keys, np.arange(n_buckets + 1, dtype=np.uint64) << 32)
    entries = {"keys": keys.astype(np.uint32), "firsts": min_ids, "lasts": max_ids}
    routing = {
        "tile": np.arange(n_buckets),
        "block": pa.repeat(block["tile"][0], n_buckets),
    }
    payload = {
        name: RaggedArray(values, offsets).to_binary()
        for name, values in entries.items()
    }
    return pa.table(routing | payload).filter(np.diff(offsets) > 0)


def _build_block_responses(bucket: pa.Table) -> pa.Table:
    """For each requested key, report whether another block has a smaller id, and any larger max id."""
    keys = RaggedArray.from_binary(bucket["keys"], np.uint32)
    min_ids, max_ids = (
        RaggedArray.from_binary(bucket[n], np.int64).values for n in ("firsts", "lasts")
    )
    _, inverse, global_min, global_max = _id_ranges_by_key(
        keys.values, min_ids, max_ids
    )
    has_later = global_max[inverse] > max_ids
    responses = {
        "has_earlier": RaggedArray(
            global_min[inverse] < min_ids, keys.offsets
        ).to_binary(),
        "has_later": RaggedArray(has_later, keys.offsets).to_binary(),
        "lasts": RaggedArray(global_max[inverse], keys.offsets)
        .where(has_later)
        .to_binary(),
    }
    return pa.table({"tile": bucket["block"], "bucket": bucket["tile"]} | responses)


def _flag_shared_fragments(
    width: int, n_buckets: int, block: pa.Table, answers: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return masks of the fragments found in an earlier document and in a later, unsettled one."""
    ids, _, inverse, min_ids, max_ids = _extract_fragments(width, n_buckets, block)
    answers = answers.sort_by("bucket")
    has_earlier, has_later = (
        RaggedArray.from_binary(answers[name], bool).values
        for name in ("has_earlier", "has_later")
    )
    max_ids[has_later] = RaggedArray.from_binary(answers["lasts"], np.int64).values
    return has_earlier[inverse] | (min_ids[inverse] < ids), max_ids[inverse] > ids


def _mark_block(
    width: int,
    min_words: int,
    max_gap: int,
    n_buckets: int,
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    classes = RaggedArray.from_binary(block["is_shared"])
    in_earlier, in_later = np.zeros((2, len(classes.values)), bool)
    fragments = concat_ranges(
        classes.offsets[:-1], np.maximum(classes.lengths - width + 2, 0)
    )
    in_earlier[fragments], in_later[fragments] = _flag_shared_fragments(
        width, n_buckets, block, answers
    )
    in_earlier &= ~to_numpy(block["is_settled"]).repeat(classes.lengths)
    # An insertion lengthens the passage in the copy but not in the source, where it costs less.
    roles = (
        (NO_TARGET, in_earlier, EDIT_COST + 1, min_words),
        (NO_SOURCE, in_later, EDIT_COST, min_words - min_words // (EDIT_COST + 1)),
    )
    flags = classes.values | (classes.values > 0) * (NO_TARGET | NO_SOURCE)
    has_candidate = np.zeros(len(block), bool)
    for bit, has_match, break_cost, min_length in roles:
        row_ids, seeds = find_candidate_seeds(
            classes, has_match, break_cost, width, min_length, max_gap
        )
        flags[seeds] ^= bit
        has_candidate[row_ids] = True
    regions = block.select(["doc_id", "region", "words"])
    is_shared = RaggedArray(flags, classes.offsets).to_binary()
    return regions.append_column("is_shared", is_shared).filter(has_candidate)


def _min_edit_costs(run_starts: np.ndarray, break_cost: int) -> np.ndarray:
    """Return the minimum edit cost of each prefix of 0, 1, ... words.

    An exact match ending at word ``i`` starts no earlier than ``run_starts[i]``. It is preceded by
    an edited word or, at ``break_cost``, by a word that occurs only in the other sequence.
    """
    n_words = len(run_starts)
    chunks = np.pad(run_starts, (0, -n_words % _PIECE_WORDS)).reshape(-1, _PIECE_WORDS)
    chunk_ids = np.arange(len(chunks))
    flat_starts = (chunks.T - chunk_ids * _PIECE_WORDS).clip(min=0) * len(
        chunks
    ) + chunk_ids
    costs, start_costs = np.zeros((2, _PIECE_WORDS + 1, len(chunks)), np.int32)
    for length, starts in enumerate(flat_starts, 1):
        costs[length] = start_costs.take(starts)
        start_costs[length] = np.minimum(
            costs[length] + break_cost, costs[length - 1] + EDIT_COST + 1
        )
    return np.append(0, np.cumsum(np.diff(costs, axis=0).T)[:n_words])


def find_candidate_seeds(
    is_shared: RaggedArray,
    has_match: np.ndarray,
    break_cost: int,
    width: int,
    min_length: int,
    max_gap: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and flat positions of seeds in spans that fit the edit budget.

    Spans must have at least ``min_length`` words. ``has_match`` indicates, for each word, whether
    the fragment starting there could occur in the other sequence.
    """
    is_seed = (is_shared.values > 0) & has_match & np.append(has_match[1:], False)
    run_starts = np.zeros(len(has_match) + width, np.int64)
    for length, can_match in (width, is_seed), (width - 1, has_match):
        unmatched = np.flatnonzero(~can_match)
        run_starts[unmatched + length - 1] = unmatched + 1
    costs = _min_edit_costs(np.maximum.accumulate(run_starts[:-width]), break_cost)

    seeds = np.flatnonzero(is_seed)
    row_ids = np.searchsorted(is_shared.offsets, seeds, "right") - 1
    is_new_group = differs_from_previous(row_ids) | (
        np.diff(seeds, prepend=0) > width + max_gap
    )
    base_scores = seeds - np.cumsum(is_new_group) * (len(costs) + break_cost)
    costs_after_edit = np.where(
        seeds % _PIECE_WORDS, costs[seeds - 1] + EDIT_COST + 1, costs[seeds]
    )
    start_scores = base_scores - np.minimum(costs[seeds] + break_cost, costs_after_edit)
    suffix_max = np.maximum.accumulate(
        (base_scores + width - costs[seeds + width])[::-1]
    )[::-1]
    ends = np.searchsorted(-suffix_max, -start_scores, "right") - 1
    is_candidate = in_candidate_spans(ends, seeds[ends] + width - seeds >= min_length)
    return row_ids[is_candidate], seeds[is_candidate]
