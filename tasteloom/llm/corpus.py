"""Helpers to read a corpus, process its texts in slices with NumPy, and remove text spans."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasteloom.functions.arrow import to_numpy
from tasteloom.llm.ragged import RaggedArray
from tasteloom.operators.skew import join_dimension
from tasteloom.session import apply_job_defaults
from tasteloom.sources.tables import Data, table_path

Columns = dict[str, pa.Array | np.ndarray | list]

# Processing a slice takes tens of times its size in memory.
SLICE_BYTES = 2**20

# Join key for edits. The text hash distinguishes rows that share an id.
DOCUMENT_KEY = ("doc_id", "text_key")


def read_corpus_table(
    spark: SparkSession, data: Data, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return apply_job_defaults(spark).read.parquet(table_path(data, name))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs_df.select(F.col("doc_id").cast("long"), text.alias("text"))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` and ``text`` of rows with a non-null id."""
    valid_df = select_texts(docs_df).filter(F.col("doc_id").isNotNull())
    return valid_df.withColumn("text_key", F.xxhash64("text"))


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select each row's ``DOCUMENT_KEY``, with all original columns nested in a ``row`` struct."""
    text_key = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs_df.select(
        F.col("doc_id").cast("long"),
        text_key.alias("text_key"),
        F.struct("*").alias("row"),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield similarly sized slices of whole rows, each paired with the bytes of its ``column``."""
    for batch in batches:
        ends = np.cumsum(
            to_numpy(pc.binary_length(batch[column]).fill_null(0)), dtype=np.int64
        )
        slice_starts = np.flatnonzero(np.diff(ends // slice_bytes, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(batch)]):
            rows = batch.slice(start, stop - start)
            yield rows, RaggedArray.from_binary(rows[column])


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches and cast its output to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers run garbage collection after every task; freeze once so it skips imported modules.
        if not gc.get_freeze_count():
            gc.freeze()
        for columns in work(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    work: Callable[[RaggedArray], Columns],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``column`` with the columns in ``schema``, which ``work`` derives from its bytes."""
    passthrough = df.drop(column).schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in slice_batches(batches, column, slice_bytes):
            yield {name: batch[name] for name in passthrough.names} | work(texts)

    return map_batches(
        df, process_partition, ", ".join(filter(None, [passthrough.toDDL(), schema]))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Inside a lambda, Spark would otherwise re-evaluate it for each element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def join_to_texts(texts_df: DataFrame, per_doc_df: DataFrame, how: str) -> DataFrame:
    """Join on ``DOCUMENT_KEY`` with a shuffle hash join, to avoid sorting the texts.

    The smaller ``per_doc_df`` is not broadcast because it grows with the corpus and is far larger
    in memory than on disk.
    """
    return join_dimension(texts_df, per_doc_df.hint("shuffle_hash"), DOCUMENT_KEY, how)


def with_spans(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return :func:`select_keyed_rows` with a sorted ``spans`` array, null for rows with no spans.

    ``spans_df`` has the ``DOCUMENT_KEY``, then ``start`` and ``stop``, then any other columns.
    """
    span = F.struct(*spans_df.drop(*DOCUMENT_KEY).columns)
    grouped_df = spans_df.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    return join_to_texts(select_keyed_rows(docs_df), grouped_df, "left")


def exclude_spans(elements: Column, spans: Column) -> Column:
    """Return the ``elements`` outside ``spans``, which must be sorted and disjoint."""

    def concat_gaps(array: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.size(array))
        gaps = F.zip_with(
            starts, stops, lambda start, stop: F.slice(array, start + 1, stop - start)
        )
        return F.flatten(gaps)

    return bind_once(elements, concat_gaps)


def total_span_length(spans: Column) -> Column:
    """Return the total length of ``spans``, or 0 if null."""
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(spans, zero, lambda acc, span: acc + span.stop - span.start), zero
    )


def rebuild_documents(edited_df: DataFrame) -> DataFrame:
    """Convert :func:`with_spans` rows with an updated ``text`` back to the document schema.

    ``n_chars`` is recomputed if present. Edited documents left with only whitespace are dropped;
    unedited documents are kept even if blank.
    """
    row = F.col("row").withField("text", F.col("text"))
    is_unedited = F.col("spans").isNull()
    row_schema = edited_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", F.length("text").cast(row_schema["n_chars"].dataType)
        )
    # Avoid a filter for the blank check: predicate pushdown would compute each edited text twice.
    output = F.when(is_unedited, F.array("row")).when(
        F.col("text").rlike(r"\S"), F.array(row)
    )
    return edited_df.select(F.inline(output))
