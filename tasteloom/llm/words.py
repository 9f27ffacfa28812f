"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

from tasteloom.functions.arrow import lengths_to_offsets
from tasteloom.llm.ragged import RaggedArray, concat_ranges

_WHITESPACE = string.whitespace.encode()
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))

# Byte-to-class lookup tables for splitting text. A word is a run of the same nonzero class.
NON_WHITESPACE = bytes(byte not in _WHITESPACE for byte in range(256))
ASCII_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
WORDS_AND_SYMBOLS = bytes(
    NON_WHITESPACE[byte] + (byte in _WORD_BYTES) for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


@dataclass(frozen=True)
class Words:
    """The word hashes of each text, and each word's byte offsets in the concatenated texts."""

    hashes: RaggedArray
    starts: np.ndarray
    stops: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_spans(content: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte chunks; most words fit in the first chunk."""
    chunks = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=(1,))

    def hash_chunks(offsets: np.ndarray, span_stops: np.ndarray) -> np.ndarray:
        return mix64(
            chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(span_stops - offsets, 8)]
        )

    hashes = hash_chunks(starts, stops)
    lengths = stops - starts
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_extra_chunks)
    chunk_indices = concat_ranges(np.ones_like(long_spans), n_extra_chunks)
    extra_hashes = hash_chunks(
        starts[spans] + 8 * chunk_indices, stops[spans]
    ) + chunk_indices.view(np.uint64)
    np.add.at(hashes, spans, mix64(extra_hashes))
    return mix64(hashes + lengths.view(np.uint64))


def find_words(
    texts: RaggedArray, class_table: bytes = NON_WHITESPACE, fold_case: bool = True
) -> Words:
    """Split texts into words and hash them. ``fold_case`` lowercases ASCII letters only."""
    content = texts.values.tobytes()
    byte_classes = np.frombuffer(content.translate(class_table), np.uint8)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    stops = boundaries[1:][word_runs]
    hashes = _hash_spans(content.lower() if fold_case else content, starts, stops)
    return Words(
        RaggedArray(hashes, np.searchsorted(starts, texts.offsets)), starts, stops
    )


def hash_shingles(
    words: RaggedArray, width: int, keep_short: bool = False
) -> RaggedArray:
    """Hash each shingle of ``width`` consecutive words, in order.

    Shorter texts produce no shingles. With ``keep_short``, a short, non-empty text instead produces
    one shingle containing all its words.
    """
    lengths = words.lengths
    counts = np.maximum(lengths - width + 1, keep_short & (lengths > 0))
    starts = concat_ranges(words.offsets[:-1], counts)
    stops = starts + np.repeat(np.minimum(lengths, width), counts)
    powers, inverses = (
        np.cumprod(np.full(len(words.values), base, np.uint64))
        for base in (_BASE, _BASE_INVERSE)
    )
    prefix_sums = np.zeros(len(words.values) + 1, np.uint64)
    np.cumsum(words.values * powers, out=prefix_sums[1:])
    return RaggedArray(
        mix64((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]),
        lengths_to_offsets(counts),
    )


def distinct(rows: RaggedArray) -> RaggedArray:
    """Return the sorted distinct values of each row."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.offsets)
    for row in sorted_rows:
        row.sort()
    is_first_occurrence = np.ones(len(sorted_rows.values) + 1, bool)
    is_first_occurrence[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first_occurrence[sorted_rows.offsets] = True
    return sorted_rows.where(is_first_occurrence[:-1])
