"""Deduplicate runs of lines across a corpus using content-defined chunking.

A rolling hash is computed over each text's line hashes, and a chunk ends at every local minimum.
A boundary thus depends only on nearby lines: it shifts with the content when a line is inserted
above, and a block shared by two texts is split the same way in both. Minima alone would merge the
ends of such a block, or an entire short footer, with the surrounding unique lines. So chunks also
end where the rolling hash is unique in the corpus, as in frequency-based chunking (Lu et al.,
2010). Only chunks between those positions can be duplicates, so only they are shuffled for
byte-by-byte comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasteloom.llm.corpus import (
    DOCUMENT_KEY,
    rebuild_documents,
    join_to_texts,
    select_keyed_texts,
    bind_once,
    exclude_spans,
    with_spans,
)
from tasteloom.operators.skew import join_dimension
from tasteloom.session import materialize_and_clean_shuffles, release_materialized

WINDOW_LINES = 2
MAX_CHUNK_LINES = 16

_LOCATION_COLUMNS = (*DOCUMENT_KEY, "start", "stop")


def find_duplicate_chunks(
    docs: DataFrame, window_lines: int = WINDOW_LINES, max_lines: int = MAX_CHUNK_LINES
) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` and line range (``start``, ``stop``) of each duplicate chunk.

    A duplicate repeats a chunk from a document with a smaller id, or from earlier in the same text.
    Lines are split on line feeds. A chunk has at least two non-blank lines, so single lines and
    empty, blank or null texts are never reported. Duplicate rows count as one document, and rows
    with a null id are ignored.
    """
    if min(window_lines, max_lines) < 2:
        raise ValueError("Windows and chunks need at least two lines")
    texts = select_keyed_texts(docs)
    windows = materialize_and_clean_shuffles(rolling_hashes(texts, window_lines))
    chunks = materialize_and_clean_shuffles(
        split_into_chunks(_find_duplicate_windows(windows), max_lines)
    )
    first_occurrences = (
        _extract_chunk_bytes(texts, chunks)
        .groupBy("bytes")
        .agg(F.min("place").alias("first"))
    )
    result = materialize_and_clean_shuffles(
        chunks.join(
            first_occurrences.select("first.*"), list(_LOCATION_COLUMNS), "left_anti"
        )
    )
    release_materialized(windows, chunks)
    return result


def strip_duplicate_chunks(docs: DataFrame, **options: int) -> DataFrame:
    """Return each input ``row``, the ``spans`` of its duplicate lines, and the cleaned ``text``."""
    text, spans = F.col("row.text"), F.col("spans")
    cleaned_text = F.array_join(exclude_spans(_lines(text), spans), "\n")
    docs_with_spans = with_spans(docs, find_duplicate_chunks(docs, **options))
    return docs_with_spans.withColumn(
        "text", F.when(spans.isNull(), text).otherwise(cleaned_text)
    )


def deduplicate_chunks(docs: DataFrame, **options: int) -> DataFrame:
    """Remove duplicate chunks and drop fully duplicated documents, preserving all columns."""
    return rebuild_documents(strip_duplicate_chunks(docs, **options))


def rolling_hashes(texts: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return the ``DOCUMENT_KEY``, line range (``start``, ``stop``) and ``hash`` of each window.

    The hash is a cyclic polynomial over the hashes of ``window_lines`` lines, skipping blank ones.
    """

    def hash_line(line: Column, line_number: Column) -> Column:
        line_hash = F.when(line.rlike(r"\S"), F.xxhash64(line))
        return F.struct(line_number.alias("number"), line_hash.alias("hash"))

    def hash_windows(lines: Column) -> Column:
        def hash_window(last_line: Column, first_index: Column) -> Column:
            window_hash = last_line.hash
            for lag in range(1, window_lines):
                line_hash = lines[first_index + (window_lines - 1 - lag)].hash
                rotated = F.shiftleft(line_hash, lag).bitwiseOR(
                    F.shiftrightunsigned(line_hash, 64 - lag)
                )
                window_hash = window_hash.bitwiseXOR(rotated)
            start = lines[first_index].number.alias("start")
            stop = (last_line.number + 1).alias("stop")
            return F.struct(start, stop, F.xxhash64(window_hash).alias("hash"))

        return F.transform(F.slice(lines, window_lines, F.size(lines)), hash_window)

    non_blank_lines = F.filter(
        F.transform(_lines("text"), hash_line), lambda line: line.hash.isNotNull()
    )
    return texts.select(
        *DOCUMENT_KEY, F.inline(bind_once(non_blank_lines, hash_windows))
    )


def split_into_chunks(
    windows: DataFrame, max_lines: int = MAX_CHUNK_LINES
) -> DataFrame:
    """Split each run of overlapping ``windows`` into chunks at local minima of the rolling hash.

    Each boundary falls after the first line of the minimum window. A range with no local minimum,
    such as one line repeated many times, is split every ``max_lines`` lines.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    start, stop, is_run_start, is_run_end = (
        F.col(name) for name in ("start", "stop", "opens", "closes")
    )
    row_number = F.col("nth")
    is_minimum = F.col("is_minimum")
    is_cut = F.col("is_cut")
    is_interior = ~is_run_start & ~is_run_end
    min_neighbor_hash = F.least(
        F.lag("hash").over(doc_window), F.lead("hash").over(doc_window)
    )
    last_boundary = F.max(
        F.when(is_run_start, row_number - 1).when(is_minimum, row_number)
    ).over(doc_window)
    is_forced_cut = ((row_number - last_boundary) % max_lines == 0) & ~F.lead(
        is_minimum
    ).over(doc_window)
    end = F.when(is_run_end, stop).otherwise(start + 1)
    return (
        windows.withColumns(
            {
                "nth": F.row_number().over(doc_window),
                "opens": F.lag(stop, default=0).over(doc_window) <= start,
                "closes": F.coalesce(F.lead(start).over(doc_window), stop) >= stop,
                "neighbours": min_neighbor_hash,
            }
        )
        .withColumn("is_minimum", is_interior & (F.col("hash") < F.col("neighbours")))
        .withColumn("is_cut", is_minimum | (is_interior & is_forced_cut))
        .filter(is_run_start | is_cut | is_run_end)
        .withColumn(
            "stop", F.when(is_run_end, end).otherwise(F.lead(end).over(doc_window))
        )
        .filter(is_run_start | is_cut)
        .select(*DOCUMENT_KEY, (start + is_cut.cast("int")).alias("start"), "stop")
    )


def _lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the distinct windows whose hash occurs at more than one location."""
    location_hash = F.xxhash64(*_LOCATION_COLUMNS)
    hash_stats = windows.groupBy("hash").agg(
        (F.min(location_hash) < F.max(location_hash)).alias("repeats")
    )
    duplicate_hashes = hash_stats.filter("repeats").select("hash").hint("shuffle_hash")
    return join_dimension(windows, duplicate_hashes, "hash").distinct()


def _extract_chunk_bytes(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the location (``place``) and content (``bytes``) of each chunk."""

    def extract_spans(lines: Column) -> Column:
        def with_bytes(span: Column) -> Column:
            span_lines = F.slice(lines, span.start + 1, span.stop - span.start)
            return span.withField("bytes", F.array_join(span_lines, "\n"))

        return F.transform("spans", with_bytes)

    spans = F.collect_list(F.struct("start", "stop")).alias("spans")
    texts_with_spans = join_to_texts(
        texts, chunks.groupBy(*DOCUMENT_KEY).agg(spans), "inner"
    )
    chunk_contents = texts_with_spans.select(
        *DOCUMENT_KEY, F.inline(bind_once(_lines("text"), extract_spans))
    )
    return chunk_contents.select(
        F.struct(*_LOCATION_COLUMNS).alias("place"), F.col("bytes").cast("binary")
    )
