"""Tests for ragged arrays, word hashing and shingling."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tasteloom.llm.corpus import slice_batches
from tasteloom.llm.ragged import RaggedArray
from tasteloom.llm.words import distinct, find_words, hash_shingles
from tests.llm.corpora import to_ragged_bytes, shingle_set, words_of

PARTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "\x00",
    "abcdefgh",
    "ABCDEFGH",
]
texts = st.lists(st.lists(st.sampled_from(PARTS), max_size=30).map("".join), max_size=6)


@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(rows):
    hashes = find_words(to_ragged_bytes(rows)).hashes
    words = [word for row in rows for word in words_of(row)]
    assert hashes.lengths.tolist() == [len(words_of(row)) for row in rows]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@given(texts, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(rows, width):
    hashed_sets = [
        set(row)
        for row in distinct(
            hash_shingles(find_words(to_ragged_bytes(rows)).hashes, width, True)
        )
    ]
    reference_sets = [shingle_set(row, width) for row in rows]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_from_binary_reads_sliced_column_with_nulls():
    column = pa.array(["skipped", "ab", None, "", "é"]).slice(1)
    assert [bytes(row) for row in RaggedArray.from_binary(column)] == [
        b"ab",
        b"",
        b"",
        "é".encode(),
    ]


def test_slice_batches_splits_on_row_boundaries():
    rows = ["x" * size for size in (3, 3, 50, 0, 1, 9)] + [None]
    batch = pa.record_batch({"text": rows})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice, _ in slice_batches([batch, batch[:0]], slice_bytes=8)
    ]
    assert len(slices) > 2 and sum(slices, []) == rows
