"""Tests for content-defined line chunking and chunk deduplication."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tasteloom.llm import line_chunks
from tasteloom.llm.corpus import select_keyed_texts
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_words
from tests.support import assert_rows


def to_document_rows(texts):
    return [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]


def get_chunk_bounds(spark, texts):
    """Return each text's chunk boundaries from the rolling hash alone, asserting contiguity."""
    windows_df = line_chunks.rolling_hashes(
        select_keyed_texts(make_documents_df(spark, to_document_rows(texts)))
    )
    bounds = [[0] for _ in texts]
    for doc_id, _, start, stop in sorted(
        line_chunks.split_into_chunks(windows_df).collect()
    ):
        assert start == bounds[doc_id][-1]
        bounds[doc_id].append(stop)
    return bounds


def find_repeated_runs(texts):
    """Yield (doc_id, start, stop) for each run of adjacent line pairs that occur more than once."""
    pair_counts = Counter(
        pair for lines in texts for pair in pairwise(lines) if all(pair)
    )
    for doc_id, lines in enumerate(texts):
        for is_repeated, pairs in groupby(
            enumerate(pairwise(lines)), lambda item: pair_counts[item[1]] > 1
        ):
            if is_repeated:
                positions = [pos for pos, _ in pairs]
                yield doc_id, positions[0], positions[-1] + 2


def test_chunks_cover_text_and_respect_size_limits(spark):
    rng = random.Random(0)
    texts = [random_words(rng, n) for n in range(2, 60)] + [
        ["same"] * n for n in (16, 17, 18, 100)
    ]
    texts += [
        ["same"] * n + random_words(rng, 4) for n in range(12, 20) for _ in range(5)
    ]
    for lines, bounds in zip(texts, get_chunk_bounds(spark, texts)):
        assert (bounds[0], bounds[-1]) == (0, len(lines))
        assert all(2 <= stop - start <= 17 for start, stop in pairwise(bounds))


def test_chunk_boundaries_shift_with_inserted_lines(spark):
    rng = random.Random(1)
    block = random_words(rng, 80)
    doc_bounds = get_chunk_bounds(
        spark, [random_words(rng, shift) + block for shift in range(8)]
    )
    block_bounds = [
        [pos - shift for pos in bounds if pos >= shift + 3]
        for shift, bounds in enumerate(doc_bounds)
    ]
    assert len(block_bounds[0]) > 15 and all(
        bounds == block_bounds[0] for bounds in block_bounds
    )


def test_dedup_keeps_first_occurrence_of_each_chunk(spark):
    rng = random.Random(2)
    shared_lines = [f"größer {word}" for word in random_words(rng, 30)]
    texts = [
        random_words(rng, rng.randrange(9)) + shared_lines + random_words(rng, 3)
        for _ in range(40)
    ]
    texts += [texts[5], ["again"] * 70, [""] * 9, [""] * 9, ["alone"], ["alone"]]
    texts += [random_words(rng, 20_000) + shared_lines, random_words(rng, 9)]
    runs, seen_chunks, removed_positions = list(find_repeated_runs(texts)), set(), set()
    run_bounds = get_chunk_bounds(
        spark, [texts[doc_id][start:stop] for doc_id, start, stop in runs]
    )
    for (doc_id, run_start, _), bounds in zip(runs, run_bounds):
        for start, stop in pairwise(run_start + pos for pos in bounds):
            if (chunk := tuple(texts[doc_id][start:stop])) in seen_chunks:
                removed_positions |= {(doc_id, pos) for pos in range(start, stop)}
            seen_chunks.add(chunk)
    expected = []
    for doc_id, lines in enumerate(texts):
        retained_lines = [
            line
            for pos, line in enumerate(lines)
            if (doc_id, pos) not in removed_positions
        ]
        expected += [(doc_id, "\n".join(retained_lines))] if retained_lines else []
    assert (
        sum(shared_lines[15] in text for _, text in expected) == 1
        and len(expected) == len(texts) - 1
    )

    rows = to_document_rows(texts) + EDGE_CASE_ROWS
    docs_df = make_documents_df(spark, [*rows, rows[3]]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    result_df = line_chunks.deduplicate_chunks(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected += [*EDGE_CASE_ROWS, expected[3]]
    expected_with_lengths = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    ]
    assert_rows(result_df.select("doc_id", "text", "n_chars"), expected_with_lengths)


@pytest.mark.parametrize("window_lines", [2, 3])
def test_dedup_removes_entire_duplicate_block_among_unique_lines(spark, window_lines):
    rng, texts, expected = random.Random(3), [], []
    for n_lines in range(1, 25):
        block = random_words(rng, n_lines)
        for occurrence in range(3):
            prefix, suffix = (
                random_words(rng, rng.randrange(min_lines, 5)) for min_lines in (1, 0)
            )
            is_retained = occurrence == 0 or n_lines < window_lines
            texts.append(prefix + block + suffix)
            expected.append(prefix + block * is_retained + suffix)
    docs_df = make_documents_df(spark, to_document_rows(texts))
    result_df = line_chunks.deduplicate_chunks(docs_df, window_lines=window_lines)
    assert_rows(result_df.select("doc_id", "text"), to_document_rows(expected))


def test_blank_lines_do_not_create_or_split_chunks(spark):
    rows = [
        (doc_id, f"top {doc_id}\n\nSummary\n\nbody {doc_id}\n\nShare\n \nPrint")
        for doc_id in (1, 2)
    ]
    assert_rows(
        line_chunks.find_duplicate_chunks(make_documents_df(spark, rows)).drop(
            "text_key"
        ),
        [(2, 6, 9)],
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    def force_hash_collisions(*args, original_fn=line_chunks.rolling_hashes):
        return original_fn(*args).withColumn("hash", F.lit(1))

    monkeypatch.setattr(line_chunks, "rolling_hashes", force_hash_collisions)
    docs_df = make_documents_df(spark, [(1, "a\nb"), (2, "a\nB"), (3, "a\nb")])
    assert_rows(
        line_chunks.find_duplicate_chunks(docs_df).drop("text_key"), [(3, 0, 2)]
    )
