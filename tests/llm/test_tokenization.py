"""Tests for BPE encoding, decoding and prefix token counts against reference tokenizers."""

from __future__ import annotations

import random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tasteloom.llm import bpe, merges, token_counts
from tasteloom.llm.vocabulary import load_vocabulary, vocabulary_path
from tests.llm.corpora import (
    FRAGMENTS,
    EDGE_CASE_ROWS,
    make_documents_df,
    library_ids,
    to_ragged_bytes,
    rank_encoder,
    edge_case_texts,
)
from tests.support import assert_rows

hypothesis_settings = settings(max_examples=60, deadline=None, derandomize=True)
parametrize_recurrences = pytest.mark.parametrize(
    "fewest", [1, 10**9], ids=["in step", "singly"]
)


def load_named_vocabulary(name="byte_bpe_50k.json"):
    return load_vocabulary(vocabulary_path(name))


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@parametrize_recurrences
@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@hypothesis_settings
@given(st.lists(edge_case_texts, max_size=12))
def test_rank_file_encoding_matches_tiktoken(fewest, name, texts):
    with mock.patch.object(merges, "FEWEST_IN_STEP", fewest):
        encoded = load_named_vocabulary(name).encode(to_ragged_bytes(texts))
    assert [ids.tolist() for ids in encoded] == list(
        map(rank_encoder(name).encode_ordinary, texts)
    )


@hypothesis_settings
@given(st.lists(edge_case_texts, max_size=12))
def test_json_file_encoding_matches_tokenizers(texts):
    encoded = load_named_vocabulary().encode(to_ragged_bytes(texts))
    assert [ids.tolist() for ids in encoded] == list(map(library_ids, texts))


@hypothesis_settings
@given(st.lists(edge_case_texts, max_size=8))
def test_prefix_counts_match_encoding_each_prefix_separately(texts):
    counts = token_counts._count_prefixes(
        load_named_vocabulary(), to_ragged_bytes(texts)
    )["counts"].to_pylist()
    assert counts == [
        [len(library_ids(text[: n + 1])) for n in range(len(text))] for text in texts
    ]


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="Only byte-level BPE"):
        load_named_vocabulary("word_bpe_49k.json")


@pytest.mark.parametrize(
    ("name", "chunk_bytes"), [("byte_bpe_50k.tiktoken", 7), ("byte_bpe_50k.json", 40)]
)
def test_chunked_encoding_matches_reference_and_round_trips(spark, name, chunk_bytes):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(150))) for _ in range(100)]
    texts += ["a" * 2000, " " * 500 + "x", "'ll" * 200, "😀" * 100]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, texts[-1]),
        (None, texts[-1]),
        (None, texts[-2]),
    ]
    reference_encoder = (
        library_ids if name.endswith(".json") else rank_encoder().encode_ordinary
    )
    encoded_df = bpe.encode(
        make_documents_df(spark, rows), load_named_vocabulary(name), chunk_bytes
    )
    decoded_df = bpe.decode(encoded_df, load_named_vocabulary(name))
    expected = [
        (doc_id, pack_token_ids(reference_encoder(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows(decoded_df, expected)


def test_encodes_and_counts_very_long_texts_and_words(spark):
    rng = random.Random(1)
    rows = [
        (1, "".join(rng.choices(FRAGMENTS, k=400_000))),
        (2, "".join(rng.choices("ab", k=10**5))),
    ]
    expected = {doc_id: library_ids(text) for doc_id, text in rows}
    docs_df = make_documents_df(spark, rows)
    assert_rows(
        bpe.encode(docs_df, load_named_vocabulary()),
        [(doc_id, pack_token_ids(expected[doc_id])) for doc_id in expected],
    )
    totals_df = token_counts.count_prefix_tokens(
        docs_df, load_named_vocabulary()
    ).select("doc_id", token_counts.total_tokens(F.col("counts")))
    assert_rows(totals_df, [(doc_id, len(ids)) for doc_id, ids in expected.items()])


@pytest.mark.parametrize("budget", [0, 4])
def test_truncation_keeps_longest_prefix_within_budget(spark, budget):
    rows = [
        (1, "An extraordinary misunderstanding, they'll say"),
        (2, "😀😀😀"),
        *EDGE_CASE_ROWS,
    ]

    def find_longest_prefix(text):
        prefixes = (text[:n] for n in range(len(text), -1, -1))
        return next(prefix for prefix in prefixes if len(library_ids(prefix)) <= budget)

    truncated_rows = [
        (doc_id, find_longest_prefix(text or "")) for doc_id, text in rows
    ]
    expected = [
        (doc_id, text, len(library_ids(text))) for doc_id, text in truncated_rows
    ]
    assert_rows(
        token_counts.truncate_to_budget(
            make_documents_df(spark, rows), load_named_vocabulary(), budget
        ),
        expected,
    )
