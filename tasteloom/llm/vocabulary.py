"""Byte-level BPE vocabularies, loaded once on the driver and serialized with each task."""

from __future__ import annotations

import base64
import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Regex, normalizers

from tasteloom.functions.arrow import to_numpy
from tasteloom.llm.merges import N_BYTES, MergeTable
from tasteloom.llm.pretokens import Splitter
from tasteloom.llm.ragged import RaggedArray, concat_ranges

# Token ids are stored as little-endian unsigned 32-bit integers, as training loaders expect.
ID_TYPE = np.dtype("<u4")

# Each distinct pre-token is encoded once per slice, so larger slices reduce repeated work.
ENCODING_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class Vocabulary:
    """A BPE pre-tokenizer and merge table, with token index-to-id and id-to-bytes mappings."""

    splitter: Splitter
    merges: MergeTable
    ids: np.ndarray
    spellings: RaggedArray
    specials: dict[bytes, int]

    def special_spans(self, texts: RaggedArray) -> np.ndarray:
        """Return each special token's start and stop byte offsets in the concatenated ``texts``."""
        spans = []
        if self.specials:
            longest_first = sorted(self.specials, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            content = texts.values.tobytes()
            for start, stop in pairwise(texts.offsets.tolist()):
                spans += [
                    match.span() for match in pattern.finditer(content, start, stop)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def encode_pieces(self, pieces: RaggedArray) -> RaggedArray:
        """Encode each pre-token or special token as token ids."""
        unique_pieces, inverse = deduplicate_pieces(pieces)
        tokens = self.merges.encode(unique_pieces)
        special_ids = np.array(list(self.specials.values()), ID_TYPE)
        id_lookup = RaggedArray(
            np.append(self.ids[tokens.values], special_ids),
            np.append(
                tokens.offsets, len(tokens.values) + 1 + np.arange(len(special_ids))
            ),
        )
        special_indices = pc.index_in(
            unique_pieces.to_binary(), pa.array(self.specials, pa.large_binary())
        )
        rows = pc.coalesce(
            pc.add(special_indices, len(unique_pieces)),
            pa.array(np.arange(len(unique_pieces))),
        )
        return id_lookup.take(to_numpy(rows)[inverse])

    def boundaries(self, texts: RaggedArray) -> np.ndarray:
        """Return the start byte offset of each pre-token or special token, plus the end offset."""
        spans = self.special_spans(texts)
        offsets = self.splitter.boundaries(
            RaggedArray(texts.values, np.union1d(texts.offsets, spans))
        )
        start_indices, stop_indices = np.searchsorted(offsets, spans).T
        return np.delete(
            offsets, concat_ranges(start_indices + 1, stop_indices - start_indices - 1)
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text as token ids."""
        piece_offsets = self.boundaries(texts)
        ids = self.encode_pieces(RaggedArray(texts.values, piece_offsets))
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(piece_offsets, texts.offsets)]
        )


def deduplicate_pieces(pieces: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct rows of ``pieces`` and each input row's index into them."""
    encoded = pieces.to_binary().dictionary_encode()
    return RaggedArray.from_binary(encoded.dictionary), to_numpy(
        encoded.indices
    ).astype(np.int64)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``.tiktoken`` rank file, or the ``.json`` of a plain byte-level BPE tokenizer."""
    content = Path(path).read_bytes()
    return (
        _from_json(json.loads(content))
        if path.endswith(".json")
        else _from_ranks(content)
    )


def _build_vocabulary(
    splitter: Splitter,
    ids: dict[bytes, int],
    pairs: list[tuple[bytes, bytes]],
    special_tokens: dict[bytes, int],
) -> Vocabulary:
    token_indices = {bytes([byte]): byte for byte in range(N_BYTES)}
    for left, right in pairs:
        if (
            left not in token_indices
            or right not in token_indices
            or left + right in token_indices
        ):
            raise ValueError(
                f"{left + right!r} is not made by one merge of two earlier tokens"
            )
        token_indices[left + right] = len(token_indices)
    merges = MergeTable.of(
        [(token_indices[left], token_indices[right]) for left, right in pairs]
    )
    id_to_token = {
        token_id: token for token, token_id in (ids | special_tokens).items()
    }
    token_bytes = RaggedArray.from_bytes(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)]
    )
    index_to_id = np.array([ids[token] for token in token_indices], ID_TYPE)
    return Vocabulary(splitter, merges, index_to_id, token_bytes, special_tokens)


def _infer_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """Recover a token's final merge by running BPE on its bytes, since rank files omit merges."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, np.inf) for left, right in pairwise(parts)
        ]
        i = pair_ranks.index(min(pair_ranks))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def _from_ranks(content: bytes) -> Vocabulary:
    def keep_matches(pattern: str, text: str) -> str:
        byte_ranks = {bytes([byte]): byte for byte in range(N_BYTES)}
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        return bytes(encoding.encode_ordinary(text)).decode()

    lines = (line.split() for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pairs = [
        _infer_last_merge(token, ranks)
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    ]
    return _build_vocabulary(Splitter.probing(keep_matches), ranks, pairs, {})


def _from_json(config: dict) -> Vocabulary:
    def keep_matches(pattern: str, text: str) -> str:
        return normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(text)

    # The file encodes each byte as a visible character: itself, or the next code point from U+0100.
    remapped_bytes = [
        byte
        for byte in range(N_BYTES)
        if not chr(byte).isprintable() or byte == ord(" ")
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, N_BYTES))

    def to_bytes(token: str) -> bytes:
        return token.translate(codepoint_to_byte).encode("latin-1")

    _validate_byte_level_bpe(config)
    model = config["model"]
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    ids = {
        to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token.encode() not in special_tokens
    }
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    pairs = [(to_bytes(left), to_bytes(right)) for left, right in merges]
    return _build_vocabulary(Splitter.probing(keep_matches), ids, pairs, special_tokens)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers that leave the text as it is are supported"
        )
