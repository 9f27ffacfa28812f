r"""Split text into pre-tokens, the substrings that byte-level BPE encodes separately.

Pre-tokens are the matches of the split pattern used by byte-level vocabularies:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on the four characters before it and the one
after. Boundary detection can therefore be vectorized, and a parse that starts at an arbitrary
offset quickly resynchronizes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tasteloom.llm.ragged import RaggedArray

OTHER, LETTER, NUMBER, SPACE = range(4)

# The character classes and contraction suffixes used in the split pattern.
CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

N_CODE_POINTS = 0x110000
SURROGATES = slice(0xD800, 0xE000)


@dataclass(frozen=True)
class Characters:
    """Per-character arrays for a batch of texts, each with a sentinel for the end of the last text."""

    starts: np.ndarray
    leads: np.ndarray
    kinds: np.ndarray
    opens_text: np.ndarray
    opens_piece: np.ndarray


@dataclass(frozen=True)
class Splitter:
    """Finds pre-tokens using the character class of each code point range."""

    range_starts: np.ndarray
    range_kinds: np.ndarray

    @classmethod
    def probing(cls, extract_matches: Callable[[str, str], str]) -> Splitter:
        """Derive character classes from a library's own regex engine, so Unicode versions match."""
        code_points = np.delete(np.arange(N_CODE_POINTS, dtype="<u4"), SURROGATES)
        all_chars = code_points.tobytes().decode("utf-32-le")
        char_classes = np.full(N_CODE_POINTS, OTHER, np.uint8)
        for char_class, pattern in CLASS_PATTERNS.items():
            matched_chars = extract_matches(pattern, all_chars).encode("utf-32-le")
            char_classes[np.frombuffer(matched_chars, "<u4")] = char_class
        starts = np.flatnonzero(np.diff(char_classes, prepend=-1))
        return cls(starts, char_classes[starts])

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        return self.range_kinds[
            np.searchsorted(self.range_starts, code_points, "right") - 1
        ]

    def characters(self, texts: RaggedArray) -> Characters:
        """Locate and classify the UTF-8 characters of ``texts``, and mark where pre-tokens start."""
        data = np.append(texts.values, np.uint8(0))
        is_start = (data & 0xC0) != 0x80
        is_start[texts.offsets] = True
        starts = np.flatnonzero(is_start)
        lead_bytes = data[starts]
        byte_classes = self._kinds_of(np.arange(256)).tobytes()
        char_classes = np.frombuffer(
            bytearray(lead_bytes).translate(byte_classes), np.uint8
        )
        multibyte_indices = np.flatnonzero(lead_bytes >= 0x80)
        char_classes[multibyte_indices] = self._kinds_of(
            _code_points(data, starts[multibyte_indices])
        )
        is_text_start = np.zeros(len(starts), bool)
        is_text_start[np.searchsorted(starts, texts.offsets)] = True
        return Characters(
            starts,
            lead_bytes,
            char_classes,
            is_text_start,
            _find_pretoken_starts(lead_bytes, char_classes, is_text_start),
        )

    def boundaries(self, texts: RaggedArray) -> np.ndarray:
        """Return the starting byte offset of each pre-token, followed by the end of the last."""
        characters = self.characters(texts)
        return characters.starts[np.flatnonzero(characters.opens_piece)]


def _code_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the two- to four-byte UTF-8 characters that begin at ``starts``."""
    lead_bytes = data[starts].astype(np.int32)
    n_bytes = 2 + (lead_bytes >= 0xE0).astype(np.int32) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> n_bytes)
    for offset in (1, 2, 3):
        continuation_bits = data.take(starts + offset, mode="clip") & 0x3F
        code_points = np.where(
            offset < n_bytes, code_points << 6 | continuation_bits, code_points
        )
    return code_points


def _find_pretoken_starts(
    lead_bytes: np.ndarray, char_classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    is_start = is_text_start.copy()
    is_start[1:] |= char_classes[1:] != char_classes[:-1]

    # Split the last whitespace before a word from its run; a plain space becomes part of the word.
    precedes_word = (
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~is_text_start[1:]
    )
    is_start[:-1] |= precedes_word
    is_start[1:] &= ~(precedes_word & (lead_bytes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (lead_bytes == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (lead_bytes[matches + offset] == letter)
                & ~is_text_start[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start
