"""Tests for sequence packing: subset-sum search, slot planning and token placement."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasteloom.llm.packing import (
    assemble_sequences,
    find_best_fill,
    pack_documents,
    plan_slots,
)
from tasteloom.llm.vocabulary import load_vocabulary, vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, library_ids


def histograms(max_count, max_size):
    return st.dictionaries(
        st.integers(1, 31), st.integers(1, max_count), max_size=max_size
    )


@settings(deadline=None)
@given(histograms(3, 5), st.integers(0, 60))
def test_best_fill_maximizes_total_within_capacity(available, capacity):
    choices = product(*(range(count + 1) for count in available.values()))
    sums = (
        sum(n * length for n, length in zip(choice, available)) for choice in choices
    )
    best_fill = find_best_fill(available, capacity)
    assert best_fill <= Counter(available)
    assert sum(best_fill.elements()) == max(
        total for total in sums if total <= capacity
    )


@settings(deadline=None)
@given(histograms(40, 12), st.sampled_from([0, 2, 32]))
def test_plan_assigns_each_remainder_once_within_max_slack(histogram, max_slack):
    rank_counts = Counter()
    position_counts = Counter()
    for slot in plan_slots(histogram, 32, max_slack):
        for i in range(slot.count):
            pos = (
                slot.place
                + i // slot.copies * slot.stride
                + i % slot.copies * slot.length
            )
            rank_counts[slot.length, slot.first + i] += 1
            position_counts.update(range(pos, pos + slot.length))
            assert max_slack < 32 or pos % 32 + slot.length <= 32
    assert rank_counts == Counter(
        (length, n) for length in histogram for n in range(histogram[length])
    )
    sequence_lengths = Counter(pos // 32 for pos in position_counts)
    assert position_counts == Counter(
        32 * n + offset
        for n in range(len(sequence_lengths))
        for offset in range(sequence_lengths[n])
    )
    assert all(
        32 - sequence_lengths[n] <= max_slack for n in range(len(sequence_lengths) - 1)
    )


def test_best_fill_finds_exact_fit_where_greedy_fails():
    assert find_best_fill({6: 1, 4: 1, 3: 1}, 7) == {4: 1, 3: 1}


def test_plan_size_is_bounded_for_large_counts():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9) + 1 for length in range(1, 1024)}
    assert len(plan_slots(histogram, 1024, 8)) < 10_000


@pytest.mark.parametrize("max_slack", [1, 64])
def test_each_token_is_packed_exactly_once(spark, monkeypatch, max_slack):
    monkeypatch.setattr("tasteloom.llm.packing.HOT_LENGTH_ROWS", 20)
    rng = random.Random(3)
    rows = [
        (doc_id, " the" * rng.randrange(200)) for doc_id in range(60)
    ] + EDGE_CASE_ROWS
    rows += [(doc_id, " a" * 39) for doc_id in range(100, 160)] + [
        (200, " a" * 63),
        (201, " a" * 127),
    ]
    vocabulary = load_vocabulary(vocabulary_path("byte_bpe_50k.json"))
    packed_df = pack_documents(
        make_documents_df(spark, rows), vocabulary, 64, 7, max_slack
    )
    segments = packed_df.sort("sequence_id", "offset").collect()

    packed_tokens, sequences = Counter(), {}
    for segment in segments:
        ids, sequence = np.frombuffer(segment.ids, "<u4"), sequences.setdefault(
            segment.sequence_id, []
        )
        assert (segment.length, segment.offset) == (len(ids), len(sequence))
        packed_tokens.update(
            (segment.doc_id, segment.doc_tokens, *item)
            for item in enumerate(ids, segment.start)
        )
        sequence += ids.tolist()
    encoded_docs = [(doc_id, library_ids(text) + [7]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *item)
        for doc_id, ids in encoded_docs
        for item in enumerate(ids)
    )
    assert list(sequences) == list(range(len(sequences)))
    assert all(0 <= 64 - len(ids) <= max_slack for ids in list(sequences.values())[:-1])
    assert max_slack < 64 or all(segment.start % 64 == 0 for segment in segments)

    for row in assemble_sequences(packed_df, 64, pad_id=9).collect():
        ids = sequences[row.sequence_id]
        padding = [] if len(ids).bit_count() == 1 else [9] * (64 - len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + padding


def test_packing_with_duplicate_doc_ids_is_order_independent(spark):
    rows = [(None, f" {letter}" * 20) for letter in "abcdefghijkl"]
    vocabulary = load_vocabulary(vocabulary_path("byte_bpe_50k.json"))
    forward_df, reversed_df = (
        pack_documents(
            make_documents_df(spark, ordered_rows, n_partitions), vocabulary, 64
        )
        for ordered_rows, n_partitions in ((rows, 1), (rows[::-1], 3))
    )
    assert sorted(forward_df.drop("doc_id").collect()) == sorted(
        reversed_df.drop("doc_id").collect()
    )
