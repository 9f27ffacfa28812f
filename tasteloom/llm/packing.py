"""Pack tokenized documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Each document is split into as many full sequences as possible, and those need no shuffle. Its
remainder is shorter than a sequence, so the histogram of remainder lengths has at most ``capacity``
entries. The packing plan is computed from that histogram, and each remainder is assigned a position
based on its rank among remainders of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteloom.llm.corpus import Columns, map_batches, slice_batches, select_texts
from tasteloom.llm.ragged import RaggedArray, concat_ranges
from tasteloom.llm.vocabulary import ENCODING_SLICE_BYTES, ID_TYPE, Vocabulary
from tasteloom.operators.skew import number_rows
from tasteloom.session import materialize

CAPACITY = 1024
SEPARATOR_ID = 0
MAX_PADDING = 8

# Remainder rows include their token ids, so they use a lower skew threshold than ordinary rows.
HOT_LENGTH_ROWS = 20_000

_PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "ids",
)
_SPLIT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, full_before long"


class Slot(NamedTuple):
    """The placement of ``count`` remainders of the same length, starting at rank ``first``.

    Positions are global token offsets across all sequences. Remainders are stored in contiguous
    groups of ``copies``, starting at position ``place`` and repeating every ``stride`` tokens.
    """

    length: int
    first: int
    count: int
    copies: int
    place: int
    stride: int


def find_best_fill(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Solves subset sum with a bitset in which bit s marks sum s as reachable. Lengths are added in
    descending order, and backtracking uses as few short pieces as possible to save them for the
    final gaps.
    """
    reachable = 1
    capacity_mask = (1 << capacity + 1) - 1
    steps = []
    for length in sorted((n for n in available if n <= capacity), reverse=True):
        steps.append((length, reachable))
        for _ in range(min(available[length], capacity // length)):
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    chosen = Counter()
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def plan_slots(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[Slot]:
    """Build a greedy packing plan from a histogram of remainder lengths.

    Each step finds the best pattern containing the longest unassigned remainder and repeats it as
    often as the counts allow. Remainders whose best pattern leaves more than ``max_slack`` tokens
    unused are instead concatenated at the end, to be split at sequence boundaries.
    """
    remaining = dict(histogram)
    deferred = {}
    slots = []
    position = 0
    while remaining:
        longest = max(remaining)
        pattern = find_best_fill(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        if capacity - sum(pattern.elements()) > max_slack:
            deferred[longest] = remaining.pop(longest)
            continue
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first_rank = histogram[length] - remaining[length]
            slots.append(
                Slot(
                    length,
                    first_rank,
                    repeats * copies,
                    copies,
                    position + offset,
                    capacity,
                )
            )
            offset += length * copies
            remaining[length] -= repeats * copies
            if not remaining[length]:
                del remaining[length]
        position += repeats * capacity
    for length, count in deferred.items():
        slots.append(
            Slot(length, histogram[length] - count, count, 1, position, length)
        )
        position += length * count
    return slots


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    separator_id: int = SEPARATOR_ID,
    max_slack: int = MAX_PADDING,
) -> DataFrame:
    """Tokenize each document, append ``separator_id`` and pack the token ids into sequences.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence (both contiguous from 0),
    and its binary ``ids``. Every sequence except the last has at most ``max_slack`` unused tokens;
    set it to ``capacity`` to avoid splitting documents that fit in one sequence. Rows with null or
    duplicate ids are packed too, and an empty or null text produces only the separator.
    """
    split_fn = partial(_tokenize_and_split, vocabulary, capacity, separator_id)
    pieces = map_batches(select_texts(docs), split_fn, _SPLIT_SCHEMA)
    pieces = materialize(
        pieces.withColumn("task", F.spark_partition_id()), compression="zstd"
    )
    full_pieces, n_full = _assign_full_sequence_ids(
        pieces.filter(F.col("length") == capacity)
    )
    packed = _pack_remainders(
        pieces.filter(F.col("length") < capacity), capacity, max_slack
    )
    return full_pieces.unionByName(
        packed.withColumn("sequence_id", F.col("sequence_id") + n_full)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the pieces' ``offsets`` and binary ``ids``. A sequence is
    padded to ``capacity`` unless its length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.full(capacity, pad_id, ID_TYPE).tobytes())
    padded = F.substring(F.concat(ids, padding), 1, capacity * ID_TYPE.itemsize)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _tokenize_and_split(
    vocabulary: Vocabulary,
    capacity: int,
    separator_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Tokenize texts, split every ``capacity`` tokens and number full pieces per partition."""
    n_full = 0
    for batch, texts in slice_batches(batches, slice_bytes=ENCODING_SLICE_BYTES):
        encoded = vocabulary.encode(texts)
        ids = np.insert(encoded.values, encoded.offsets[1:], separator_id)
        doc_lengths = encoded.lengths + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        starts = concat_ranges(np.zeros_like(doc_lengths), n_pieces) * capacity
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        running_full_counts = n_full + np.cumsum(lengths == capacity)
        n_full = running_full_counts[-1]
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": RaggedArray(ids, np.append(0, np.cumsum(lengths))).to_binary(),
            "full_before": running_full_counts - 1,
        }


def _create_broadcast_table(
    df: DataFrame, rows: list[tuple], names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return F.broadcast(
        df.sparkSession.createDataFrame(pa.table(dict(zip(names, columns))))
    )


def _assign_full_sequence_ids(pieces: DataFrame) -> tuple[DataFrame, int]:
    """Assign each full piece its own sequence id, using per-partition counts to avoid a shuffle."""
    counts = dict(sorted(pieces.groupBy("task").count().collect()))
    offsets = list(zip(counts, accumulate(counts.values(), initial=0)))
    numbered = pieces.join(
        _create_broadcast_table(pieces, offsets, ("task", "first")), "task"
    ).withColumns(
        {
            "sequence_id": F.col("first") + F.col("full_before"),
            "offset": F.lit(0).cast("long"),
        }
    )
    return numbered.select(*_PIECE_COLUMNS), sum(counts.values())


def _pack_remainders(remainders: DataFrame, capacity: int, max_slack: int) -> DataFrame:
    histogram = dict(remainders.groupBy("length").count().collect())
    slots = _create_broadcast_table(
        remainders, plan_slots(histogram, capacity, max_slack), Slot._fields
    )
    remainders = remainders.drop("task", "full_before")
    # Break ties between duplicate doc ids so that ranks are deterministic across task retries.
    sort_keys = ["doc_id", "start", F.xxhash64("ids")]
    ranked = number_rows(remainders, ["length"], sort_keys, "rank", HOT_LENGTH_ROWS)
    slot_rank = F.col("rank") - 1 - F.col("first")
    group = _int_div(slot_rank, F.col("copies"))
    index_in_group = slot_rank % F.col("copies")
    position = (
        F.col("place") + group * F.col("stride") + index_in_group * F.col("length")
    )
    assigned = ranked.join(slots, "length").filter(
        (slot_rank >= 0) & (slot_rank < F.col("count"))
    )
    return _split_at_sequence_boundaries(
        assigned.withColumn("place", position), capacity
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    """Map global positions to sequence ids and offsets, splitting pieces that cross a boundary."""
    length = F.col("length")
    part_offset = F.col("skip")
    size = F.col("size")
    head_length = F.least(length, capacity - F.col("place") % capacity)
    splits = F.array(
        F.struct(F.lit(0).cast("long").alias("skip"), head_length.alias("size")),
        F.struct(head_length.alias("skip"), (length - head_length).alias("size")),
    )
    parts = pieces.select(
        "*", F.inline(F.filter(splits, lambda part: part["size"] > 0))
    )
    position = F.col("place") + part_offset
    itemsize = ID_TYPE.itemsize
    return parts.select(
        "doc_id",
        (F.col("start") + part_offset).alias("start"),
        size.alias("length"),
        "doc_tokens",
        _int_div(position, F.lit(capacity)).alias("sequence_id"),
        (position % capacity).alias("offset"),
        F.substring(
            "ids",
            (part_offset * itemsize + 1).cast("int"),
            (size * itemsize).cast("int"),
        ).alias("ids"),
    )
