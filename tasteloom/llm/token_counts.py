"""Exact token counts for every prefix of every text, for truncation and token budgeting.

A prefix's count is the sum over its complete pre-tokens plus the count of the trailing partial one,
which the dynamic program in :mod:`tasteloom.llm.merges` computes as one more than the count before
its last token. The result matches encoding the prefix on its own, so it can decrease when a word is
completed, and differs from counting the full text's tokens up to that position.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteloom.functions.arrow import lengths_to_offsets
from tasteloom.llm.corpus import Columns, map_texts, select_texts
from tasteloom.llm.pretokens import LETTER, SPACE, Characters
from tasteloom.llm.ragged import RaggedArray, concat_ranges
from tasteloom.llm.vocabulary import Vocabulary, deduplicate_pieces


def count_prefix_tokens(
    docs: DataFrame, vocabulary: Vocabulary, keep_text: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and the prefix token ``counts`` of each document.

    Entry i is the token count of the first i + 1 characters; an empty or null text has no entries.
    Produces one output row per input row, including rows with null or duplicate ids. A special
    token's string counts as a single token once it is complete.
    """
    schema = "n_bytes long, counts array<int>" + (", text string" if keep_text else "")
    return map_texts(select_texts(docs), partial(_count_prefixes, vocabulary), schema)


def tokens_in_prefix(counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or the full text if shorter."""
    return F.coalesce(
        F.get(counts, F.least(F.lit(n_chars), F.size(counts)) - 1), F.lit(0)
    )


def total_tokens(counts: Column) -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(counts, F.size(counts)).cast("long")


def chars_within_budget(counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    pos_from_end = F.array_position(
        F.reverse(F.transform(counts, lambda n: n <= budget)), True
    )
    prefix_length = F.coalesce(
        F.size(counts) + 1 - F.nullif(pos_from_end, F.lit(0)), F.lit(0)
    )
    return (
        F.when(total_tokens(counts) <= budget, F.size(counts))
        .otherwise(prefix_length)
        .cast("int")
    )


def truncate_to_budget(
    docs: DataFrame, vocabulary: Vocabulary, budget: int
) -> DataFrame:
    """Truncate each text to its longest prefix with at most ``budget`` tokens.

    Returns ``doc_id``, ``text`` and ``n_tokens``.
    """
    counts = F.col("counts")
    n_chars = F.col("n_chars")
    counts_df = count_prefix_tokens(docs, vocabulary, keep_text=True)
    return counts_df.withColumn("n_chars", chars_within_budget(counts, budget)).select(
        "doc_id",
        F.left("text", n_chars).alias("text"),
        tokens_in_prefix(counts, n_chars).cast("long").alias("n_tokens"),
    )


def _count_prefixes(vocabulary: Vocabulary, texts: RaggedArray) -> Columns:
    # A special token is treated as ordinary text until complete; tokenization restarts after it.
    special_spans = vocabulary.special_spans(texts)
    segments = RaggedArray(texts.values, np.union1d(texts.offsets, special_spans[:, 1]))
    chars = vocabulary.splitter.characters(segments)
    totals = _cumulative_token_counts(vocabulary, texts.values, chars)
    if len(special_spans):
        span_starts, span_stops = np.searchsorted(chars.starts, special_spans).T
        corrections = np.zeros_like(totals)
        corrections[span_stops] = totals[span_starts] + 1 - totals[span_stops]
        totals += np.cumsum(corrections, dtype=np.int32)
    offsets = np.searchsorted(chars.starts, texts.offsets)
    counts = RaggedArray(
        totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets)), offsets
    )
    return {
        "n_bytes": texts.lengths,
        "counts": counts.to_lists(),
        "text": texts.to_binary(),
    }


def _cumulative_token_counts(
    vocabulary: Vocabulary, data: np.ndarray, chars: Characters
) -> np.ndarray:
    """Return running token counts over all texts; entry i assumes truncation at i characters."""
    char_offsets = np.flatnonzero(chars.opens_piece)
    byte_offsets = chars.starts[char_offsets]
    piece_lengths = np.diff(char_offsets)
    unique_pieces, inverse = deduplicate_pieces(RaggedArray(data, byte_offsets))
    _, prefix_counts = vocabulary.merges.prefixes(unique_pieces)
    token_offsets = lengths_to_offsets(
        prefix_counts[unique_pieces.offsets[inverse + 1] - 1]
    ).astype(np.int32)
    last_bytes = (
        np.repeat(unique_pieces.offsets[inverse] - byte_offsets[:-1] - 1, piece_lengths)
        + chars.starts[1:]
    )
    totals = np.zeros(len(chars.starts), np.int32)
    totals[1:] = (
        np.repeat(token_offsets[:-1], piece_lengths) + prefix_counts[last_bytes]
    )

    # A two-letter contraction truncated after its first letter becomes an apostrophe and a word.
    three_char_starts = char_offsets[:-1][piece_lengths == 3]
    contractions = three_char_starts[
        (chars.leads[three_char_starts] == ord("'"))
        & (chars.kinds[three_char_starts + 1] == LETTER)
    ]
    totals[contractions + 2] = totals[contractions] + 2

    # A whitespace run keeps its last character when the text is truncated before the next word.
    splits = char_offsets[1:-1]
    is_space = chars.kinds == SPACE
    split_runs = np.flatnonzero(
        is_space[splits] & is_space[splits - 1] & ~chars.opens_text[splits]
    )
    run_starts = char_offsets[split_runs]
    run_stops = splits[split_runs] + 1
    sizes = chars.starts[run_stops] - chars.starts[run_starts]
    runs = RaggedArray(
        data[concat_ranges(chars.starts[run_starts], sizes)], lengths_to_offsets(sizes)
    )
    _, run_prefix_counts = vocabulary.merges.prefixes(runs)
    totals[run_stops] = totals[run_starts] + run_prefix_counts[runs.offsets[1:] - 1]
    return totals
