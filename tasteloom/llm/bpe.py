"""Byte-level BPE encoding in overlapping chunks, and decoding.

Each text is split into overlapping chunks, which tasks pre-tokenize independently. A parse that
starts mid-text resynchronizes with the full-text parse within the overlap, so adjacent chunks agree
on boundaries from the split point onward. Each chunk encodes the complete pre-tokens between its
first and last boundary. The bytes between two chunks' boundaries form one pre-token, however many
chunks it spans; it is encoded when the chunks are stitched together. A text that fits in a single
chunk needs no stitching and is encoded in its input partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteloom.llm.corpus import (
    Columns,
    bind_once,
    map_batches,
    map_texts,
    slice_batches,
    select_texts,
)
from tasteloom.llm.ragged import RaggedArray
from tasteloom.llm.vocabulary import ENCODING_SLICE_BYTES, ID_TYPE, Vocabulary
from tasteloom.operators.skew import repeat_rows
from tasteloom.session import shuffle_partition_count

CHUNK_BYTES = 2**15

# Enough for a partial character plus the four complete characters a boundary can depend on.
OVERLAP_BYTES = 32

STITCH_BATCH_SIZE = 64

_TEXT_KEY = ("doc_id", "digest", "copies")
_DECODED_SCHEMA = "ids binary, decoded binary"
_CHUNK_SCHEMA = "doc_id long, digest string, copies long, start int, head binary, ids binary, tail binary"


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each text, returning ``doc_id`` and ``ids`` packed as little-endian 32-bit integers.

    Each input row gives one output row, even if its id is null or duplicated. Empty or null text
    has no token ids. The result does not depend on ``chunk_bytes``. ``round_trip`` adds the
    ``decoded`` column without the second Python worker per task that :func:`decode` would need.
    """

    def encode_unchunked(texts: RaggedArray) -> Columns:
        ids = vocabulary.encode(texts)
        return (
            _decode_batch(vocabulary, ids) if round_trip else {"ids": ids.to_binary()}
        )

    texts_df = select_texts(docs_df)
    is_single_chunk = F.octet_length("text") <= chunk_bytes
    unchunked_df = map_texts(
        texts_df.filter(is_single_chunk),
        encode_unchunked,
        _DECODED_SCHEMA if round_trip else "ids binary",
        slice_bytes=ENCODING_SLICE_BYTES,
    )
    chunked_df = _encode_in_chunks(
        texts_df.filter(~is_single_chunk), vocabulary, chunk_bytes
    )
    return unchunked_df.unionByName(
        decode(chunked_df, vocabulary) if round_trip else chunked_df
    )


def _encode_in_chunks(
    texts_df: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> DataFrame:
    overlap = OVERLAP_BYTES + max(map(len, vocabulary.specials), default=0)
    chunks_df = _split_overlapping_chunks(texts_df, chunk_bytes, overlap)
    encode_fn = partial(_encode_chunks, vocabulary, chunk_bytes, overlap)
    parts = F.sort_array(
        F.collect_list(F.struct("start", "head", "ids", "tail"))
    ).alias("parts")
    parts_df = (
        map_batches(chunks_df, encode_fn, _CHUNK_SCHEMA).groupBy(*_TEXT_KEY).agg(parts)
    )
    stitched_df = map_batches(
        parts_df,
        partial(_stitch_chunks, vocabulary),
        "doc_id long, ids binary, copies long",
    )
    return repeat_rows(stitched_df, F.col("copies")).drop("copies")


def _split_overlapping_chunks(
    texts_df: DataFrame, chunk_bytes: int, overlap: int
) -> DataFrame:
    """Split each distinct row into chunks with ``overlap`` bytes on each side, and repartition."""

    def split_content(content: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            prefix_len = F.least(start, F.lit(overlap))
            text = F.substring(
                content, start - prefix_len + 1, prefix_len + chunk_bytes + overlap
            )
            return F.struct(start.alias("start"), text.alias("text"))

        return F.transform(
            F.sequence(F.lit(0), F.length(content) - 1, F.lit(chunk_bytes)), build_chunk
        )

    distinct_df = texts_df.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    chunks_df = distinct_df.withColumn("digest", F.sha2("text", 256)).select(
        *_TEXT_KEY, F.inline(bind_once(F.col("text").cast("binary"), split_content))
    )
    return chunks_df.repartition(
        shuffle_partition_count(texts_df.sparkSession), *_TEXT_KEY, "start"
    )


def _encode_chunks(
    vocabulary: Vocabulary,
    chunk_bytes: int,
    overlap: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Encode each chunk between its first and last pre-token boundary.

    The bytes before and after are returned as ``head`` and ``tail``. A chunk with no boundary goes
    entirely into ``head`` and has a null ``tail``.
    """
    for batch, chunks in slice_batches(batches, slice_bytes=ENCODING_SLICE_BYTES):
        bounds = vocabulary.boundaries(chunks)
        ids = vocabulary.encode_pieces(RaggedArray(chunks.values, bounds))
        starts = chunks.offsets[:-1] + np.minimum(batch["start"].to_numpy(), overlap)
        stops = np.minimum(starts + chunk_bytes, chunks.offsets[1:])
        first_idx = np.searchsorted(bounds, starts)
        last_idx = np.searchsorted(bounds, stops) - 1
        content = chunks.values.tobytes()
        heads = []
        chunk_tokens = []
        tails = []
        for start, stop, first, last in zip(starts, stops, first_idx, last_idx):
            heads.append(content[start : min(bounds[first], stop)])
            chunk_tokens.append(
                ids.values[ids.offsets[first] : ids.offsets[last]].tobytes()
            )
            tails.append(content[bounds[last] : stop] if first <= last else None)
        keys = {name: batch[name] for name in (*_TEXT_KEY, "start")}
        yield keys | {"head": heads, "ids": chunk_tokens, "tail": tails}


def _stitch_chunks(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Encode the pre-tokens that span chunks and insert them between the adjacent chunks' ids."""
    for batch in batches:
        for offset in range(0, len(batch), STITCH_BATCH_SIZE):
            rows = batch.slice(offset, STITCH_BATCH_SIZE)
            parts_per_doc, pieces = rows["parts"].to_pylist(), []
            for part in (part for parts in parts_per_doc for part in parts):
                if part["head"]:
                    pieces[-1].append(part["head"])
                if part["tail"]:
                    pieces.append([part["tail"]])
            encoded = vocabulary.encode_pieces(
                RaggedArray.from_bytes([b"".join(p) for p in pieces])
            )
            piece_ids = (ids.tobytes() for ids in encoded)
            ids = [
                b"".join(
                    part["ids"] + next(piece_ids) for part in parts if part["tail"]
                )
                for parts in parts_per_doc
            ]
            yield {"doc_id": rows["doc_id"], "ids": ids, "copies": rows["copies"]}


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated raw bytes of the tokens in packed ``ids``.

    The column is binary because a partial text may end mid-character. Null ids become empty, an
    existing ``decoded`` column is replaced, and an out-of-vocabulary id raises an error.
    """

    def decode_packed(packed: RaggedArray) -> Columns:
        ids = RaggedArray(
            packed.values.view(ID_TYPE), packed.offsets // ID_TYPE.itemsize
        )
        return _decode_batch(vocabulary, ids)

    return map_texts(
        encoded_df.drop("decoded"), decode_packed, _DECODED_SCHEMA, column="ids"
    )


def _decode_batch(vocabulary: Vocabulary, ids: RaggedArray) -> Columns:
    tokens = vocabulary.spellings.take(ids.values)
    texts = RaggedArray(tokens.values, tokens.offsets[ids.offsets])
    return {"ids": ids.to_binary(), "decoded": texts.to_binary()}


def count_token_ids(ids: Column) -> Column:
    """Return the number of token ids in a packed column."""
    return (F.length(ids) / ID_TYPE.itemsize).cast("long")
