"""Streaming jobs that monitor a deployed recommender against subsequent user ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteloom.functions.ranking import DEFAULT_TOP_K
from tasteloom.models.factors import FactorModel
from tasteloom.operators.cleaning import (
    USER_ITEM_KEY,
    RELEVANCE_THRESHOLD,
    drop_incomplete,
    filter_relevant,
)
from tasteloom.operators.evaluation import collect_served_positions
from tasteloom.operators.recommend import predict_ratings
from tasteloom.operators.skew import join_dimension
from tasteloom.plans import sql_parts as sql
from tasteloom.sources.tables import Data, read_table, table_path
from tasteloom.sources.versioned import UpsertTable, totals_table
from tasteloom.streaming.runner import StreamJob, deduplicate_stream


def daily_error_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table that :func:`stream_prediction_error` maintains in ``folder``."""
    return totals_table(
        spark,
        f"{folder}/daily_error",
        "log_date date, n_events bigint, n_scored bigint, cold_share double, rmse double, "
        "squared_error double",
        "log_date",
        cold_share=(F.col("n_events") - F.col("n_scored")) / F.col("n_events"),
        rmse=F.sqrt(F.try_divide("squared_error", "n_scored")),
    )


def stream_prediction_error(
    spark: SparkSession, data: Data, output_dir: str | None = None, **pace: object
) -> DataFrame:
    """Monitor a saved model for drift using daily RMSE and cold-start rate (unknown users or items)."""
    job = StreamJob.open(spark, "stream_prediction_error", output_dir, **pace)
    model = FactorModel.load(spark, data)
    table = daily_error_table(spark, job.folder)
    error = F.col("prediction") - F.col("rating")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = predict_ratings(model, batch_df, keep_unknown=True).select(
            F.to_date("logged_at").alias("log_date"),
            F.lit(1).alias("n_events"),
            error.isNotNull().cast("long").alias("n_scored"),
            (error * error).alias("squared_error"),
        )
        table.upsert(increments_df, batch_id)

    job.for_each_batch(drop_incomplete(job.read_events(data)), process_batch)
    return table.read().drop("squared_error")


DAILY_ERROR_SQL = f"""
WITH {sql.EVENTS}, scored AS (
    SELECT logged_at::DATE AS log_date, {sql.DOT} - rating AS error FROM events
    LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id)
    WHERE {sql.COMPLETE}
)
SELECT log_date, count(*) AS n_events, count(error) AS n_scored,
       (n_events - n_scored) / n_events AS cold_share, sqrt(avg(error * error)) AS rmse
FROM scored GROUP BY log_date
"""


def served_scores_table(
    spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K
) -> UpsertTable:
    """Return the per-user metrics table that :func:`stream_served_precision` maintains in ``folder``."""

    def merge_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.sum("n_relevant").alias("n_relevant"),
            F.sum("n_hits").alias("n_hits"),
            (F.sum("n_hits") / k).alias(f"precision_at_{k}"),
            F.min("first_hit_pos").alias("first_hit_pos"),
        )

    schema = (
        f"user_id bigint, n_relevant bigint, n_hits bigint, precision_at_{k} double, "
        "first_hit_pos int"
    )
    return UpsertTable(
        spark, f"{folder}/served_scores", schema, ["user_id"], merge_metrics
    )


def stream_served_precision(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    threshold: float = RELEVANCE_THRESHOLD,
    **pace: object,
) -> DataFrame:
    """Compute precision@k of each user's served recommendations against their subsequent ratings.

    An item is relevant once a rating meets ``threshold``, even if the user later rates it lower.
    """
    job = StreamJob.open(spark, "stream_served_precision", output_dir, **pace)
    positions_df = collect_served_positions(read_table(spark, data, "served_lists"), k)
    served_df = job.side_table(
        "served_slots", positions_df, table_path(data, "served_lists"), k
    )
    table = served_scores_table(spark, job.folder, k)
    item_index = F.array_position("served_items", F.col("item_id")).cast("int")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = join_dimension(batch_df, served_df, "user_id").select(
            "user_id",
            F.lit(1).alias("n_relevant"),
            (item_index > 0).cast("long").alias("n_hits"),
            F.get("served_positions", item_index - 1).alias("first_hit_pos"),
        )
        table.upsert(increments_df, batch_id)

    relevant_df = drop_incomplete(
        filter_relevant(job.read(data, "rating_feed"), threshold)
    )
    job.for_each_batch(
        deduplicate_stream(relevant_df.select(*USER_ITEM_KEY), USER_ITEM_KEY),
        process_batch,
    )
    return table.read()


SERVED_PRECISION_SQL = """
SELECT user_id, count(*) AS n_relevant, count(pos) AS n_hits, n_hits / 100 AS precision_at_100,
       min(pos) AS first_hit_pos
FROM (SELECT DISTINCT user_id, item_id FROM rating_feed WHERE rating >= 2 AND item_id IS NOT NULL)
SEMI JOIN served_lists USING (user_id)
LEFT JOIN (SELECT user_id, item_id, min(pos) AS pos FROM served_lists WHERE pos <= 100 GROUP BY ALL)
USING (user_id, item_id)
GROUP BY user_id
"""
