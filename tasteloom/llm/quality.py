"""Score document quality using only the text.

Word vectors are trained unsupervised on the whole corpus, and a classifier network is fitted to a
bounded sample of labelled documents. Both are sent to the executors to score all texts in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteloom.functions.arrow import from_matrix, flatten_list_values, to_numpy
from tasteloom.llm.corpus import map_texts, slice_batches, select_texts
from tasteloom.llm.network import Network, fit_network
from tasteloom.llm.ragged import RaggedArray
from tasteloom.llm.word_vectors import fit_word_vectors, pool_word_vectors

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.3
N_FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a network that classifies documents from their pooled vectors."""

    vectors: np.ndarray
    network: Network

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. Null and blank texts count as empty."""

        def score_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batches = (pa.record_batch({"text": column}) for column in columns)
            for _, texts in slice_batches(batches):
                # Round because the low-order bits of a matrix product depend on the batch size.
                yield pa.array(
                    self.network.probabilities(
                        pool_word_vectors(self.vectors, texts)
                    ).round(9)
                )

        return F.arrow_udf(score_batches, "double")(text.cast("string"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the held-out test fold (one in five). False for a null id."""
    return (F.crc32(doc_id.cast("string")) % N_FOLDS).eqNullSafe(0)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit word vectors on all ``docs`` and a ``quality`` classifier on up to ``max_examples``.

    Examples are sampled by a hash of ``doc_id`` and deduplicated by ``doc_id``. Labels that are not
    0 or 1, conflict with each other or match no document are ignored.
    """
    vectors = fit_word_vectors(docs)
    texts = select_texts(docs)
    quality = F.col("quality").cast("int")
    sampled_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    pooled = map_texts(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        lambda batch: {"features": from_matrix(pool_word_vectors(vectors, batch))},
        "features array<float>",
    )
    deduplicated = pooled.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    examples = (
        deduplicated.withColumn("draw", F.xxhash64("doc_id")).toArrow().sort_by("draw")
    )
    n_features = pool_word_vectors(vectors, RaggedArray.from_bytes([])).shape[1]
    features = flatten_list_values(examples["features"]).reshape(
        len(examples), n_features
    )
    return QualityModel(vectors, fit_network(features, to_numpy(examples["label"])))


def score_documents(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= min_score``, otherwise 0).

    There is one output row per input row, even for null or duplicate ids.
    """
    scored = select_texts(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(model.score(F.col("text")) >= min_score)
