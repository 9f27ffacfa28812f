"""Jobs that encode ratings as a sparse matrix with contiguous indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteloom.operators import interactions
from tasteloom.operators.cleaning import RELEVANCE_THRESHOLD, filter_relevant
from tasteloom.plans import sql_parts as sql
from tasteloom.sources.sinks import output_folder, stage_parquet, write_report
from tasteloom.sources.tables import Data, read_table


def id_index(spark: SparkSession, data: Data) -> DataFrame:
    """Map the user and item ids in the training set to contiguous matrix indices."""
    return interactions.build_id_index(read_table(spark, data, "train_ratings"))


ID_INDEX_SQL = f"WITH {sql.ID_INDEX} SELECT * FROM id_index"


def interaction_shape(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the exact number of rows and columns in the training matrix."""
    ids_df = interactions.matrix_ids(read_table(spark, data, "train_ratings"))
    return interactions.interaction_shape(ids_df)


INTERACTION_SHAPE_SQL = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM train_ratings WHERE item_id IS NOT NULL
"""


def binary_interactions(spark: SparkSession, data: Data) -> DataFrame:
    """Encode the training pairs as a binary interaction matrix for implicit-feedback models."""
    return interactions.binary_matrix(read_table(spark, data, "train_ratings"))


BINARY_INTERACTIONS_SQL = f"""
WITH {sql.ID_INDEX}
SELECT DISTINCT u.idx AS user_idx, i.idx AS item_idx, 1::DOUBLE AS weight,
       max(u.idx) OVER () + 1 AS n_users, max(i.idx) OVER () + 1 AS n_items
FROM train_ratings
JOIN id_index u ON u.side = 'user' AND u.raw_id = user_id
JOIN id_index i ON i.side = 'item' AND i.raw_id = item_id
"""


def encode_relevant_heldout(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    *,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Encode the relevant held-out ratings using the training matrix's indices.

    Rows with an unknown user or item are excluded from the result. They are still written to
    ``encoded_heldout`` with a null index, and counted in ``encoding_report``.
    """
    folder = output_folder(spark, output_dir, "encode_relevant_heldout")
    relevant_df = filter_relevant(read_table(spark, data, "heldout_ratings"), threshold)
    encoded_df = interactions.encode_interactions(
        relevant_df, id_index(spark, data), unknown="keep"
    )
    encoded_df = encoded_df.select("split", "user_idx", "item_idx", "rating")
    encoded_df = stage_parquet(encoded_df, folder, "encoded_heldout")
    is_unknown_user = F.col("user_idx").isNull()
    is_unknown_item = F.col("item_idx").isNull()
    counts_df = encoded_df.groupBy("split").agg(
        F.count("*").alias("n_relevant"),
        F.count_if(is_unknown_user).alias("n_unknown_user"),
        F.count_if(is_unknown_item).alias("n_unknown_item"),
        F.count_if(is_unknown_user | is_unknown_item).alias("n_dropped"),
    )
    write_report(counts_df, folder, "encoding_report")
    return encoded_df.filter(~is_unknown_user & ~is_unknown_item)


ENCODED_HELDOUT_SQL = f"""
WITH {sql.ID_INDEX}
SELECT split, u.idx AS user_idx, i.idx AS item_idx, rating
FROM heldout_ratings
JOIN id_index u ON u.side = 'user' AND u.raw_id = user_id
JOIN id_index i ON i.side = 'item' AND i.raw_id = item_id
WHERE rating >= 2
"""
