"""Jobs that each apply one operator to a whole table and report the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteloom.llm import bpe, quality, token_counts
from tasteloom.llm.corpus import read_corpus_table, total_span_length
from tasteloom.llm.jaccard import find_near_duplicate_clusters
from tasteloom.llm.licenses import scan_licenses
from tasteloom.llm.line_chunks import strip_duplicate_chunks
from tasteloom.llm.packing import CAPACITY, pack_documents
from tasteloom.llm.passages import strip_duplicate_passages
from tasteloom.llm.vector_search import quantize, top_inner_products
from tasteloom.llm.vocabulary import load_vocabulary, vocabulary_path
from tasteloom.sources.tables import Data

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def near_duplicates(spark: SparkSession, data: Data) -> DataFrame:
    """Give every document its class of near duplicates and its number of links."""
    return find_near_duplicate_clusters(read_corpus_table(spark, data)).drop("text_key")


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = shingled.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = shingled.doc_id) AS n_links
FROM shingled
"""


def embedding_neighbors(
    spark: SparkSession, data: Data, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the exact top-k inner products for each vector whose id is a multiple of ``every``."""
    vectors = quantize(read_corpus_table(spark, data, "embeddings"))
    return top_inner_products(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def line_dedup(spark: SparkSession, data: Data) -> DataFrame:
    """Remove duplicate line chunks and report removed chunk and line counts per document."""
    return strip_duplicate_chunks(read_corpus_table(spark, data)).select(
        "doc_id",
        "text",
        F.coalesce(F.array_size("spans"), F.lit(0)).alias("n_removed_chunks"),
        total_span_length(F.col("spans")).alias("n_removed_lines"),
    )


def bpe_round_trip(
    spark: SparkSession, data: Data, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, returning SHA-256 digests of both outputs for auditing."""
    vocabulary = load_vocabulary(vocabulary_path(RANKS_FILE, tokenizer_dir))
    return bpe.encode(
        read_corpus_table(spark, data), vocabulary, round_trip=True
    ).select(
        "doc_id",
        bpe.count_token_ids(F.col("ids")).alias("n_tokens"),
        *(F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")),
    )


def substring_dedup(spark: SparkSession, data: Data) -> DataFrame:
    """Remove passages that appear in an earlier document and report removal counts per document."""
    return strip_duplicate_passages(read_corpus_table(spark, data)).select(
        "doc_id",
        "text",
        F.coalesce(F.array_size("spans"), F.lit(0)).alias("n_removed_passages"),
        total_span_length(F.col("spans")).alias("n_removed_words"),
        F.array_min("spans.source_id").alias("source_doc_id"),
    )


def sequence_layout(
    spark: SparkSession, data: Data, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each segment's position and checksum."""
    vocabulary = load_vocabulary(vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    return pack_documents(read_corpus_table(spark, data), vocabulary).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset"),
    )


def license_scan(spark: SparkSession, data: Data) -> DataFrame:
    """List the license notices in every document."""
    return scan_licenses(read_corpus_table(spark, data))


def fit_on_training_labels(
    spark: SparkSession, docs: DataFrame, data: Data
) -> quality.QualityModel:
    """Fit the quality model on ``docs``, excluding the labels in the 20% holdout set."""
    labels = read_corpus_table(spark, data, "labels")
    return quality.fit_quality_model(
        docs, labels.filter(~quality.is_held_out(F.col("doc_id")))
    )


def quality_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Score every document for quality and flag those in the holdout set."""
    docs = read_corpus_table(spark, data)
    scored = quality.score_documents(docs, fit_on_training_labels(spark, docs, data))
    held_out = quality.is_held_out(F.col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def token_budget(
    spark: SparkSession,
    data: Data,
    limit: int = CAPACITY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count every document's tokens, and how many of its characters fit within ``limit`` tokens."""
    vocabulary = load_vocabulary(vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    counts = F.col("counts")
    n_tokens = token_counts.total_tokens(counts)
    return token_counts.count_prefix_tokens(
        read_corpus_table(spark, data), vocabulary
    ).select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
        token_counts.chars_within_budget(counts, limit).alias("chars_within_limit"),
    )
